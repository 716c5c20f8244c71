"""Training corpus from raw documents: filter, deduplicate, redact and pack.

Each stage takes (spark, docs, base_dir) and returns a DataFrame, written as
Parquet and read again as the next stage's documents.  All but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailsmith.llm.packing import pack_documents
from retailsmith.llm.quality import keep_good_documents
from retailsmith.llm.queries import fitted_toxicity, tokenizer_file
from retailsmith.llm.secret_scan import redact_secrets
from retailsmith.llm.simhash import without_near_duplicates
from retailsmith.llm.toxicity import drop_toxic
from retailsmith.session import stored
from retailsmith.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good_documents(docs)


def toxicity(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the toxicity model marks; it learns from the labelled documents of the folder."""
    return drop_toxic(docs, fitted_toxicity(spark, base_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages applied to the folder's documents."""
    docs = read_table(spark, base_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, base_dir)
        if i < len(STAGES) - 1:
            docs = stored(docs, f"corpus-stage-{i}")
    return docs

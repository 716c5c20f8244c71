"""The corpus operators applied to a folder of stored tables, with production settings.

Each function takes (spark, base_dir) and returns one row per document (or
piece, or speaker) of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailsmith.llm import (byte_bpe, chunk_fingerprints, language_id, packing, perspectives, quality, secret_scan, simhash,
                             token_counts, token_files, toxicity)
from retailsmith.session import fresh_dir
from retailsmith.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as packed token-id files and describe each document as read back from them."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_table(read_table(spark, base_dir, "documents"), path,
                                  tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.token_table_digest(spark, path)


def chunk_fingerprint_likeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's chunk fingerprint, next to those of an edited version and of the next document."""
    return chunk_fingerprints.edit_sensitivity(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash over three-word shingles and its group at three bits or fewer."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of each document: counts and digest of the clear ones, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, base_dir, "documents"), ["doc_id"])
    counts = (secret_scan.span_count(F.col("clear"), k.name).alias(f"n_{k.name}") for k in secret_scan.CLEAR)
    return found.select("row.doc_id", *counts, F.sha2(secret_scan.span_list(F.col("clear")), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("spans")).alias("spans"))


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document encoded to byte-level BPE ids and decoded again, as digests."""
    digest = byte_bpe.bpe_round_trip(F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return read_table(spark, base_dir, "documents").select("doc_id", digest.alias("d")).select("doc_id", "d.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    judged = quality.judge(read_table(spark, base_dir, "documents"), ["doc_id"])
    return judged.select("row.doc_id", *(f"counts.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed", "kept")


def speaker_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation rendered once for each of its participants."""
    return perspectives.rotate_perspectives(read_table(spark, base_dir, "conversations"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 2048 tokens."""
    docs = read_table(spark, base_dir, "documents")
    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          token_counts.token_count(F.col("text"), tokenizer_file("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fitted_toxicity(spark: SparkSession, base_dir: str) -> toxicity.ToxicityModel:
    """Toxicity model learned from the labelled documents that are not held out."""
    return toxicity.fit_toxicity(read_table(spark, base_dir, "documents"),
                                 read_table(spark, base_dir, "labels").filter(~held_out()))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of each document."""
    model = fitted_toxicity(spark, base_dir)
    scored = read_table(spark, base_dir, "documents").select(
        "doc_id", held_out().alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of all, by a checksum of the id, is kept from training."""
    docs = read_table(spark, base_dir, "documents")
    left_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit_languages(docs.filter(~left_out))
    return docs.select("doc_id", left_out.alias("held_out"),
                       language_id.predicted_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")

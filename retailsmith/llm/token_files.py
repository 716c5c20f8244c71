"""Token-id files: a corpus encoded, packed with Simple-8b and written in document order.

A token table is a folder of Parquet files, one per range of document ids.
Each row is a block of whole documents that decodes on its own:

* ``part``, ``block``: the range and the block's place in it; blocks read in
  this order give the corpus in ascending document order,
* ``first_id``: ids in the part before this block, the block's offset,
* ``doc_ids``, ``lengths``: the block's documents and their number of ids,
* ``words``: the ids, packed (see ``simple8b``), little-endian.

Spark's writer commits whole files, so a lost executor leaves no half-written
part, and the table can live in any store Spark can write to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailsmith.llm.encoders import ID_TYPE, piece_encoder
from retailsmith.llm.simple8b import WORD, pack, unpack

BLOCK_SCHEMA = ("part int, block int, first_id long, doc_ids array<long>, lengths array<long>, words binary")


def write_token_table(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None,
                      key: str = "doc_id", text: str = "text", block_ids: int = 1 << 16) -> None:
    """Encode every text with the tokenizer file and write a token table to ``path`` (a new folder).

    ``end_id`` follows each document; a null text is empty, and a null key
    sorts first.  Rows that share a key stay separate documents, in order of
    their text.  A block closes once it holds ``block_ids`` ids.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_all, part = piece_encoder(tokenizer).encode_all, TaskContext.get().partitionId()
        end = np.array([] if end_id is None else [end_id], ID_TYPE)
        block, before, keys, held = 0, 0, [], []

        def closed() -> pd.DataFrame:
            lengths = [len(x) for x in held]
            words = pack(np.concatenate(held)).tobytes()
            return pd.DataFrame([(part, block, before, keys, lengths, words)],
                                columns=["part", "block", "first_id", "doc_ids", "lengths", "words"])

        size = 0
        for batch in batches:
            for doc, body in zip(batch["doc"], encode_all(batch["body"])):
                ids = np.concatenate([body, end])
                keys.append(None if pd.isna(doc) else int(doc))
                held.append(ids)
                size += len(ids)
                if size >= block_ids:
                    yield closed()
                    block, before, size, keys, held = block + 1, before + size, 0, [], []
        if keys:
            yield closed()

    (docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("body"))
     .repartitionByRange(F.col("doc").asc_nulls_first())
     .sortWithinPartitions(F.col("doc").asc_nulls_first(), "body")
     .mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(path))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document; ``start`` counts the ids of all documents before it."""
    return _decoded(spark, path, "doc_id long, start long, ids array<long>",
                    lambda ids: {"ids": ids.astype(np.int64)})


def token_table_digest(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, decoded from the files.

    ``ids_crc32`` covers the document's ids as little-endian unsigned 32-bit integers.
    """
    return _decoded(spark, path, "doc_id long, start long, n_tokens long, ids_crc32 long",
                    lambda ids: {"n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.astype(ID_TYPE).tobytes())})


def _decoded(spark: SparkSession, path: str, schema: str, describe) -> DataFrame:
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per part: their number is set when the table is written, not by the corpus.
    ids = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = blocks.groupBy("part").agg(F.sum(ids).alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, start, found = unpack(np.frombuffer(row.words, WORD)), int(row.start), []
                at = 0
                for doc, n in zip(row.doc_ids, row.lengths):
                    n = int(n)
                    found.append({"doc_id": None if pd.isna(doc) else int(doc), "start": start + at,
                                  **describe(ids[at:at + n])})
                    at += n
                out = pd.DataFrame(found)
                out["doc_id"] = out["doc_id"].astype("Int64")
                yield out

    return (blocks.join(F.broadcast(offsets), "part")
            .select((F.col("part_start") + F.col("first_id")).alias("start"), "doc_ids", "lengths", "words")
            .mapInPandas(documents, schema))

"""Document fingerprints from content-defined chunks.

A text's UTF-8 bytes are cut where a gear hash of the last 32 bytes has zero
upper bits, so equal passages are cut alike wherever they stand.  Chunking is
normalised as in FastCDC: below the usual size a cut needs more zero bits,
above it fewer, which keeps sizes close together.  A fingerprint is the set of
distinct chunks, each as a digest with its length; two fingerprints are
compared by containment, the shared length over that of the smaller set.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One random-looking 32-bit value for each byte value, by rule.
GEAR = np.array([int.from_bytes(hashlib.blake2b(bytes([b]), digest_size=4).digest(), "little")
                 for b in range(256)], np.uint32)
# Small enough that a text of a few sentences has several chunks, so an edit leaves some of them as they were.
MIN_CHUNK, USUAL_CHUNK, MAX_CHUNK = 16, 32, 256
# Upper bits that must be zero for a cut: more below the usual size, fewer above.
STRICT_BITS, LOOSE_BITS = 6, 3
# A chunk is one integer: 48 bits of digest, then 16 of length.
LENGTH_BITS = 16


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``, in order; the last is its length."""
    h = GEAR[np.frombuffer(data, np.uint8)]
    span = 1
    while span < 32:  # h[i] then covers the bytes from i - span + 1 to i
        h[span:] += h[:-span] << np.uint32(span)
        span *= 2
    loose = np.flatnonzero(h < 1 << (32 - LOOSE_BITS))
    strict = (loose[h[loose] < 1 << (32 - STRICT_BITS)] + 1).tolist()
    loose = (loose + 1).tolist()
    ends, start, n = [], 0, len(data)
    while n - start > MIN_CHUNK:
        end = min(start + MAX_CHUNK, n)
        at = bisect_left(strict, start + MIN_CHUNK)
        if at < len(strict) and strict[at] < start + USUAL_CHUNK:
            end = strict[at]
        else:
            at = bisect_left(loose, start + USUAL_CHUNK)
            if at < len(loose) and loose[at] < end:
                end = loose[at]
        ends.append(end)
        start = end
    return ends + [n] * (start < n)


def fingerprint(text: str | None) -> np.ndarray:
    """Sorted distinct chunks of the whole text (None: empty) as unsigned 64-bit integers."""
    data = (text or "").encode()
    chunks, start = set(), 0
    for end in chunk_ends(data):
        digest = xxhash.xxh3_64_intdigest(data[start:end]) >> LENGTH_BITS
        chunks.add(digest << LENGTH_BITS | end - start)
        start = end
    return np.array(sorted(chunks), np.uint64)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Shared length over the length of the smaller set, 0 to 1; two empty sets are alike, one is not."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    length = lambda x: int((x & np.uint64((1 << LENGTH_BITS) - 1)).sum())
    return length(np.intersect1d(a, b, assume_unique=True)) / min(length(a), length(b))


def as_text(chunks: np.ndarray) -> str:
    """A fingerprint as hexadecimal text, 16 digits for each chunk."""
    return chunks.astype(">u8").tobytes().hex()


def from_text(value: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(value), ">u8").astype(np.uint64)


def chunk_fingerprint(text: Column) -> Column:
    """Fingerprint of a text (null: empty) as hexadecimal text; equal texts have equal fingerprints."""
    @F.pandas_udf("string")
    def printed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: as_text(fingerprint(t)))

    return printed(F.coalesce(text, F.lit("")))


def fingerprint_likeness(a: Column, b: Column) -> Column:
    """Containment of two fingerprints given as text; null if either is."""
    @F.pandas_udf("double")
    def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else containment(from_text(x), from_text(y))
                          for x, y in zip(left, right)], dtype="float64")

    return likeness(a, b)


LOWEST = -(2 ** 63)


def with_successor(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents in runs of descending key, each run closed by the first document of the next.

    Returns (run, guest, doc, place, body), sorted within partitions, a run
    never split: the document after a row is the one in the following row.
    ``guest`` marks the copies that close a run; the last run is closed by the
    first document of all.  Texts are shuffled once and no task sees more than
    its runs.  A null key sorts last, as the lowest; ties go by text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(text, F.lit("")).alias("body"),
                       F.coalesce(F.col(key).cast("long"), F.lit(LOWEST)).alias("place"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Bounds of the runs: a number set by the cluster, not by the corpus.
    wanted = 4 * partitions
    inner = rows.select(F.col("place").cast("double").alias("at")).approxQuantile(
        "at", [i / wanted for i in range(1, wanted)], 0.2 / wanted)
    bounds = [-float("inf"), *sorted({x for x in inner if x > LOWEST}), float("inf")]
    if len(bounds) > 2:
        split = Bucketizer(splits=bounds, inputCol="at", outputCol="run")
        runs = split.transform(rows.withColumn("at", F.col("place").cast("double"))).drop("at")
        runs = runs.withColumn("run", -F.col("run").cast("int"))
    else:
        runs = rows.withColumn("run", F.lit(0))
    first = runs.groupBy("run").agg(F.max("place").alias("place")).orderBy("run").collect()
    if not first:
        return runs.withColumn("guest", F.lit(False)).select("run", "guest", "doc", "place", "body")
    hosts = [(r.run, r.place, first[i - 1].run) for i, r in enumerate(first)]
    closing = spark.createDataFrame(hosts, "run int, place long, host int")
    guests = (runs.join(F.broadcast(closing), ["run", "place"])
              .groupBy("host", "place").agg(F.max("body").alias("body"))
              .select(F.col("host").alias("run"), F.lit(True).alias("guest"), F.lit(None).cast("long").alias("doc"),
                      "place", "body"))
    return (runs.select("run", F.lit(False).alias("guest"), "doc", "place", "body").unionByName(guests)
            .repartitionByRange(partitions, "run")
            .sortWithinPartitions("run", "guest", F.desc("place"), F.desc("body")))


def edit_sensitivity(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How a document's fingerprint reacts to an edit of half the text, and to another document.

    The edited text has its last floor(n_chars / 2) code points replaced by as
    many from the start of the next document in descending key order (all of
    it, if shorter; after the last document comes the first).  Returns
    (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next).  Null texts are empty; rows that share a key all
    stay; a document alone is its own successor.
    """
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            found = []
            for guest, doc, body in zip(batch["guest"], batch["doc"], batch["body"]):
                mark = fingerprint(body)
                if waiting is not None:
                    found.append(describe(*waiting, body, mark))
                waiting = None if guest else (None if pd.isna(doc) else int(doc), body, mark)
            out = pd.DataFrame(found, columns=columns)
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    def describe(doc: int | None, body: str, mark: np.ndarray, after: str, next_mark: np.ndarray) -> tuple:
        half = len(body) // 2
        edited = body[:len(body) - half] + after[:half]
        edited_mark = fingerprint(edited)
        return (doc, len(body), hashlib.sha256(edited.encode()).hexdigest(), as_text(mark), as_text(edited_mark),
                containment(mark, edited_mark), containment(mark, next_mark))

    return with_successor(docs, key, text).select("guest", "doc", "body").mapInPandas(
        compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")

"""Near-duplicate documents by SimHash, with ball hashing to find all close fingerprints.

Two fingerprints at most ``d`` bits apart meet at a value halfway between
them, so every fingerprint emits the values around it and is shuffled on them:

1. A cheap first pass drops fingerprints that have nothing near them.  The bits
   are cut into four blocks more than the distance.  The fingerprint emits what
   is left of it without each choice of ``distance`` blocks: 35 values for three
   bits.  Two fingerprints within the distance differ in no more blocks
   than that, so without these they are equal.
2. Those that met another one emit their variants over all 64 bits.  A
   fingerprint within half the distance of a value (rounded down) is its hub:
   everything that meets there is linked to the smallest hub, which is within
   the distance of all.  So groups of any size take one link for each
   member and value, never all pairs.

An odd distance has unequal halves.  Two fingerprints that far apart have
different parity; only the even one emits the larger half, and only values
that differ in one half of the bits, since most of any odd number of differing
bits lie in one half.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailsmith.operators.components import connected_components
from retailsmith.session import stored

SEED = 42
# Blocks that two close fingerprints share for certain; more would sift finer, but emit more values.
SHARED_BLOCKS = 4


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 without words.

    A-Z are lower-cased, words end at ASCII white space, and a text with fewer
    words than a shingle is one shingle.  A bit is set if over half the
    shingles' XXH64 hashes have it, repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter((digest(b" ".join(s), SEED) for s in shingles), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text (null: 0) as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle_words)).astype("int64")

    return hashed(F.coalesce(text, F.lit("")))


def _signed(bits: tuple[int, ...]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def _flips(bits: list[int], least: int, most: int) -> Column:
    """Array of all masks with ``least`` to ``most`` of the given bits set."""
    return F.lit([_signed(c) for n in range(least, most + 1) for c in combinations(bits, n)])


def _shared_parts(distance: int) -> Column:
    """Array of masks: any two fingerprints at most ``distance`` bits apart are equal under one of them."""
    n = SHARED_BLOCKS + distance
    blocks = [range(64 * i // n, 64 * (i + 1) // n) for i in range(n)]
    return F.lit([_signed(tuple(bit for block in kept for bit in block)) for kept in combinations(blocks, SHARED_BLOCKS)])


def close_links(fingerprints: DataFrame, distance: int = 3, column: str = "fingerprint") -> DataFrame:
    """Links (a, b) between distinct fingerprints at most ``distance`` bits apart.

    Not all such pairs, but enough to connect each: two fingerprints within
    the distance are linked to each other or to a common third.
    """
    half, odd = divmod(distance, 2)
    everything = range(64)
    a = F.col("a")
    prints = fingerprints.select(F.col(column).alias("a")).filter("a IS NOT NULL").distinct()

    around = Window.partitionBy("value")
    met = (prints.select("a", F.explode(F.transform(_shared_parts(distance), lambda m: a.bitwiseAND(m))).alias("value"))
           .select("a", (F.min("a").over(around) != F.max("a").over(around)).alias("met"))
           .filter("met").select("a").distinct())
    met = stored(met, "simhash-met")

    near = F.transform(_flips(everything, 0, half), lambda m: a.bitwiseXOR(m))
    values = met.select("a", F.explode(near).alias("value"), F.lit(True).alias("hub"))
    if odd:
        larger = F.concat(*(_flips(everything[i:i + 32], half + 1, half + 1) for i in (0, 32)))
        values = values.unionByName(
            met.filter(F.bit_count("a") % 2 == 0)
            .select("a", F.explode(F.transform(larger, lambda m: a.bitwiseXOR(m))).alias("value"),
                    F.lit(False).alias("hub")))
    return (values.select("a", F.min(F.when(F.col("hub"), a)).over(around).alias("b"))
            .filter("a <> b").distinct()
            .filter(F.bit_count(a.bitwiseXOR(F.col("b"))) <= distance))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_hash, simhash, component, component_id) of every document.

    ``component_id`` is the smallest key reachable over links of at most
    ``distance`` bits, the document's own included; null if no document of the
    group has a key.  ``component`` names the group by a fingerprint.  Documents without words have fingerprint 0 and link like
    any other.  ``text_hash`` tells apart rows that share a key.
    """
    marked = stored(docs.select(F.col(key).cast("long").alias("doc_id"),
                                F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash"),
                                simhash(F.col(text), shingle_words).alias("simhash")), "simhash")
    first = marked.groupBy("simhash").agg(F.min("doc_id").alias("first"))
    linked = connected_components(close_links(marked, distance, "simhash"), "a", "b")
    groups = stored(first.join(linked.withColumnRenamed("node", "simhash"), "simhash", "left")
                    .select("simhash", "first", F.coalesce("component", "simhash").alias("component")), "simhash-groups")
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = stored(groups.join(least, "component").select("simhash", "component", "component_id"), "simhash-components")
    return marked.join(groups, "simhash").select("doc_id", "text_hash", "simhash", "component", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3,
                            key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one of each group of near duplicates kept: the one with the smallest key.

    All columns stay.  Among rows that share that key, the one with the
    smallest text hash stays; a null key counts as larger than any other.
    """
    found = near_duplicates(docs, shingle_words, distance, key, text)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "n")
    kept = (found.groupBy("component", "doc_id", "text_hash").agg(F.count("*").alias("n"))
            .groupBy("component").agg(F.min(order).alias("kept")).select("kept.*"))
    kept = stored(kept, "simhash-kept")

    def matching(some: DataFrame) -> DataFrame:
        d, k = docs.alias("d"), some.alias("k")
        same = (F.col(f"d.{key}").cast("long").eqNullSafe(F.col("k.doc_id"))
                & (F.xxhash64(F.coalesce(F.col(f"d.{text}"), F.lit(""))) == F.col("k.text_hash")))
        return d.join(k, same, "left_semi")

    # Only rows found more than once are compared as a whole.
    return matching(kept.filter("n = 1")).unionByName(matching(kept.filter("n > 1")).dropDuplicates([key, text]))

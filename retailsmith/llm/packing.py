"""Best-fit packing of tokenised documents into sequences of a fixed capacity.

A document longer than the capacity is cut into full pieces, the first of
which may be shorter; every other document is one piece.  How pieces combine
depends on their lengths alone, so the plan is made on the number of pieces
of each length, a table no longer than the capacity however large the corpus:

1. Dominance reduction after Martello and Toth: for each length, largest
   first, a set of at most three pieces is fixed for good when no other way of
   filling its sequence could save one.
2. Best-fit decreasing over what remains.

Spark then numbers the pieces of each length and looks their place up in the
plan.  Numbering is spread over salts, so a length that most documents share
does not meet in one task.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailsmith.llm.encoders import ID_TYPE, piece_encoder
from retailsmith.session import stored

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Shape(NamedTuple):
    """``copies`` sequences filled alike: runs of (length, how many), in order."""

    copies: int
    runs: tuple[tuple[int, int], ...]


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's pieces.

    Null texts are empty: one piece that holds ``end_id`` alone.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_all = piece_encoder(tokenizer).encode_all
        for batch in batches:
            rows = []
            for doc, body in zip(batch["doc"], encode_all(batch["body"])):
                ids = np.append(body, end_id).astype(ID_TYPE)
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(None if pd.isna(doc) else int(doc), i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    return (docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("body"))
            .mapInPandas(cut, PIECE_SCHEMA))


def dominant_sets(counts: np.ndarray, capacity: int) -> list[Shape]:
    """Fix every set that provably dominates its alternatives; takes its pieces out of ``counts``.

    For the largest length left, with ``room`` beside it, the best partner is
    the largest that fits.  Any filling of the room can be swapped for that
    partner, at no loss, if the partner fills the room, if no two pieces fit
    the room, or if no three do and no two are together longer than it.  If no
    three do, any filling can also be swapped for the partner and the largest
    piece that fits beside it, unless two pieces longer than the latter fit.
    """
    fixed = []
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            others = partners(counts, capacity - length)
            counts[length] += 1
            if others is None:
                break
            chosen = Counter((length, *others))
            n = min(int(counts[piece]) // each for piece, each in chosen.items())
            fixed.append(Shape(n, tuple(chosen.items())))
            for piece, each in chosen.items():
                counts[piece] -= n * each
    return fixed


def partners(counts: np.ndarray, room: int) -> tuple[int, ...] | None:
    """The pieces that dominate every other filling of ``room``; None if no set of up to two does."""
    present = np.flatnonzero(counts[:room + 1])
    if not len(present):
        return ()

    def least(pieces: int, above: int = 0) -> int:
        """Length of the shortest ``pieces`` longer than ``above``; more than the room if there are fewer."""
        lengths = present[np.searchsorted(present, above, side="right"):][:pieces]
        shortest = np.repeat(lengths, np.minimum(counts[lengths], pieces))[:pieces]
        return int(shortest.sum()) if len(shortest) == pieces else room + 1

    partner = int(present[-1])
    if partner == room or least(2) > room:
        return (partner,)
    if least(3) <= room:
        return None
    # The longest pair that fits the room, for each piece the largest that fits beside it.
    beside = np.searchsorted(present, room - present, side="right") - 1
    beside -= (present[beside] == present) & (counts[present] == 1) & (beside >= 0)
    if (present + present[beside])[beside >= 0].max(initial=0) <= partner:
        return (partner,)
    second = int(beside[-1])
    if second >= 0 and least(2, int(present[second])) > room:
        return (partner, int(present[second]))
    return None


def best_fit(counts: np.ndarray, capacity: int) -> list[Shape]:
    """Best-fit decreasing over the pieces in ``counts``, equal sequences handled together."""
    rooms: list[int] = []  # distinct room left in open sequences, ascending
    open_: dict[int, list[Shape]] = {}

    def put(room: int, shape: Shape) -> None:
        if room not in open_:
            insort(rooms, room)
            open_[room] = []
        open_[room].append(shape)

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                if left >= each:
                    put(capacity - each * length, Shape(left // each, ((length, each),)))
                if left % each:
                    put(capacity - left % each * length, Shape(1, ((length, left % each),)))
                break
            room = rooms[at]
            shape = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[at]
            each = min(room // length, left)
            copies = min(shape.copies, left // each)
            if copies < shape.copies:
                put(room, Shape(shape.copies - copies, shape.runs))
            put(room - each * length, Shape(copies, (*shape.runs, (length, each))))
            left -= copies * each
    return [shape for shapes in open_.values() for shape in shapes]


def packing_plan(counts: np.ndarray, capacity: int) -> list[Shape]:
    """Sequences for ``counts[n]`` pieces of each length n."""
    left = counts.astype(np.int64).copy()
    return dominant_sets(left, capacity) + best_fit(left, capacity)


def places(plan: list[Shape]) -> np.ndarray:
    """One row per run of the plan, sorted by length and first piece number:
    length, first, pieces per sequence, first sequence, offset in it."""
    rows, sequence, used = [], 0, {}
    for shape in plan:
        offset = 0
        for length, each in shape.runs:
            first = used.get(length, 0)
            rows.append((length, first, each, sequence, offset))
            used[length] = first + each * shape.copies
            offset += length * each
        sequence += shape.copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (columns as ``document_pieces`` gives them).

    Reads ``pieces`` more than once: pass a stored table.
    """
    spark = pieces.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(salts)).cast("int"))
    sizes = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[row.length] = row.n
    table = places(packing_plan(counts, capacity))
    # Runs of one length are consecutive, so length and piece number make one sorted key.
    span = int(counts.max()) + 1
    keys = table[:, 0] * span + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        length, number = lengths.to_numpy(np.int64), numbers.to_numpy(np.int64)
        _, first, each, sequence, offset = table[np.searchsorted(keys, length * span + number, side="right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (number - first) // each,
                             "offset": offset + (number - first) % each * length})

    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    among = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    numbered = salted.withColumn("rank", F.row_number().over(among) - 1).join(starts, ["length", "salt"])
    return (numbered.withColumn("place", place("length", F.col("before") + F.col("rank")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's pieces with their sequence and their place in it.

    Sequences are filled from offset 0 without gaps.  Rows that share a key
    are packed as separate documents; an empty table gives no rows.
    """
    pieces = stored(document_pieces(docs, tokenizer, end_id, capacity, key, text), "pieces")
    return pack_pieces(pieces, capacity)

"""Secrets in whole texts, with the parts of a credential linked to each other.

Clear secrets (assigned passwords and tokens, access key ids, long hexadecimal
keys) are reported wherever they stand.  Weak candidates (account names,
service addresses, short passwords, keys that could be any identifier) are
reported only next to a part that completes them: a secret needs an
account or an address within reach, and these need a secret.  Parts meet in an
interval join on their document and stretch of text, so even a document full
of candidates compares neighbours only.

Everything is DataFrame functions; positions are code points, end exclusive.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailsmith.llm.arrays import blocks, bound, running
from retailsmith.session import stored


class Kind(NamedTuple):
    """A part of a credential: its pattern, its role, and text that any match holds.

    ``value`` is the group that has to be ``least`` to ``most`` characters long.
    """

    name: str
    pattern: str
    role: str
    holds: tuple[str, ...] = ()
    value: int = 0
    least: int = 0
    most: int = 1 << 30


VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED = r"(?i)(password|passwd|secret|token|api_?key)" + VALUE
# Listed in the order in which spans at the same position are reported.
CLEAR = [
    Kind("assign", ASSIGNED, "secret", (":", "="), 2, 6),
    Kind("access", "AKIA[A-Z0-9]{16,}", "account", ("AKIA",)),
    Kind("hex", "[0-9a-f]{24,}", "secret"),
]
WEAK = [
    Kind("short", ASSIGNED, "secret", (":", "="), 2, 1, 5),
    Kind("account", r"(?i)\b(user|username|login|account|client_?id|key_?id)" + VALUE, "account", (":", "="), 2, 1),
    Kind("endpoint", r"\b[a-z][a-z0-9+]{1,20}://[^\s\"'<>]+", "address", ("://",)),
    Kind("key", r"\b(?=[A-Za-z/+]{0,60}[0-9])(?=[a-z0-9/+]{0,60}[A-Z])(?=[A-Z0-9/+]{0,60}[a-z])[A-Za-z0-9/+]{32,}",
         "secret"),
]
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,role:string>>"


def _placed(kind: Kind, rank: int, found: Column, between: Column) -> Column:
    """Spans of a kind's matches: each starts where the match before ended, plus the text between."""
    def span(match: Column, end: Column) -> Column:
        size = F.length(F.regexp_extract(match, kind.pattern, kind.value)) if kind.value else F.lit(kind.least)
        return F.when(size.between(kind.least, kind.most), F.struct(
            (end - F.length(match)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
            F.lit(kind.name).alias("kind"), F.lit(kind.role).alias("role")))

    steps = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda match, gap: gap + F.length(match))
    spans = F.zip_with(found, running(steps, lambda a, b: a + b), span)
    return F.when(F.size(found) > 0, F.filter(spans, lambda s: s.isNotNull())).otherwise(F.array().cast(SPAN))


def _with_spans(docs: DataFrame, text: str, kinds: list[Kind], first_rank: int, into: str) -> DataFrame:
    """Add a sorted array of the kinds' matches in column ``text``."""
    body, out = F.col(text), docs
    for i, k in enumerate(kinds):
        possible = F.lit(not k.holds)
        for part in k.holds:
            possible |= body.contains(part)
        out = (out.withColumn(f"found{i}", F.when(possible, F.regexp_extract_all(body, F.lit(k.pattern), F.lit(0))))
               .withColumn(f"between{i}", F.when(F.size(f"found{i}") > 0,
                                                 F.transform(F.split(body, k.pattern, -1), F.length))))
    spans = (_placed(k, first_rank + i, F.col(f"found{i}"), F.col(f"between{i}")) for i, k in enumerate(kinds))
    return (out.withColumn(into, F.array_sort(F.concat(*spans)))
            .drop(*(f"{c}{i}" for i in range(len(kinds)) for c in ("found", "between"))))


def find_secrets(docs: DataFrame, columns: list[str] | None = None, text: str = "text", reach: int = 200) -> DataFrame:
    """(row, clear, spans) of every document.

    ``row`` holds the given columns, or all, so that no name can clash;
    ``clear`` the clear secrets and ``spans`` these and the linked weak
    candidates, both sorted by start.  Parts are linked within ``reach``
    characters.  Null texts are empty, and repeated rows each keep their own.
    """
    rows = docs.select(F.struct(*(F.col(c) for c in columns or docs.columns)).alias("row"),
                       F.coalesce(text, F.lit("")).alias("body"))
    rows = _with_spans(_with_spans(rows, "body", CLEAR, 0, "clear"), "body", WEAK, len(CLEAR), "weak").drop("body")
    rows = stored(rows, "secret-parts").select(
        "*", F.struct("_metadata.file_name", "_metadata.row_index").alias("id"))

    def stretches(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / reach), F.floor(end / reach)))

    some = rows.filter(F.size("weak") > 0)
    weak = some.select("id", F.explode("weak").alias("w"))
    weak = weak.select("id", "w", stretches(F.col("w.start") - reach, F.col("w.end") + reach).alias("stretch"))
    part = some.select("id", F.explode(F.concat("clear", "weak")).alias("p"))
    part = part.select("id", "p", stretches(F.col("p.start"), F.col("p.end")).alias("stretch"))
    completes = ((F.col("w.role") == "secret") != (F.col("p.role") == "secret")) & (
        F.col("p.start") <= F.col("w.end") + reach) & (F.col("p.end") >= F.col("w.start") - reach)
    w, p = weak.alias("a"), part.alias("b")
    linked = (w.join(p, (F.col("a.id") == F.col("b.id")) & (F.col("a.stretch") == F.col("b.stretch")) & completes,
                     "left_semi")
              .groupBy("id").agg(F.collect_set("w").alias("linked")))
    return (rows.join(linked, "id", "left")
            .select("row", "clear", F.array_sort(F.concat("clear", F.coalesce("linked", F.array().cast(SPAN))))
                    .alias("spans")))


def span_count(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, text: str = "text", reach: int = 200, mask: str = "[SECRET]") -> DataFrame:
    """The documents with every reported span replaced by ``mask``; overlapping spans get one mask."""
    found = find_secrets(docs, text=text, reach=reach)
    body = F.col("row").getField(text)
    # A span's mask follows the text since the farthest end before it, if it starts there or later.
    ends = running(F.col("spans.end"), lambda a, b: F.greatest(a, b))
    cuts = F.zip_with("spans", F.concat(F.array(F.lit(0)), ends), lambda span, at: F.struct(
        at.alias("at"), F.coalesce(span["start"], F.length(body)).alias("start"), span.isNull().alias("last")))

    def without(block: Column) -> Column:
        # Finding a place in a text takes time in proportion to it, so each block of spans has its own stretch.
        first, size = block[0]["at"], F.greatest(F.array_max(F.transform(block, lambda c: c["start"])) - block[0]["at"], F.lit(0))
        return bound(F.substring(body, first + 1, size), lambda part: F.array_join(F.transform(block, lambda c: F.when(
            c["start"] >= c["at"], F.concat(F.substring(part, c["at"] - first + 1, c["start"] - c["at"]),
                                            F.when(c["last"], "").otherwise(mask))).otherwise("")), ""))

    clean = F.array_join(F.transform(blocks(F.col("cuts")), without), "")
    found = found.withColumn("cuts", F.when(F.size("spans") > 0, cuts))
    return found.select(*(F.when(F.size("spans") > 0, clean).otherwise(body).alias(c) if c == text
                          else F.col("row").getField(c).alias(c) for c in docs.columns))

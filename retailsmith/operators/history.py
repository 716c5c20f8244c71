"""Type-2 (versioned) history built from a change log.

A version is one row per (key, sequence value).  ``__START_AT`` is the
sequence value and ``__END_AT`` the next version's start for the same key
(NULL for the current one), so intervals are half-open, contiguous and never
overlap.  Late changes take their place by sequence, not by arrival, and
repeated changes collapse, because the history is a function of the set of
change rows only.

Each step is one shuffle on the key: duplicates are collapsed with a top-1
per (key, sequence) that is pre-limited before the shuffle, and the intervals
come from a ``lead`` window whose partitions hold a single key's versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailsmith.operators.dedup import latest_per_key

START, END = "__START_AT", "__END_AT"


def scd2_versions(changes: DataFrame, key: str, sequence: str, columns: Sequence[str],
                  arrival: str = "_ingested_at", keep_arrival: bool = False) -> DataFrame:
    """Versioned history of ``columns`` keyed by ``key`` and ordered by ``sequence``.

    Rows with a NULL sequence never enter the history.  Several rows with the
    same (key, sequence) resolve to the greatest ``arrival``, then the
    greatest row by ``columns``.  ``keep_arrival`` keeps the winner's
    ``arrival`` (needed to merge later batches into a stored history).
    """
    columns = list(columns)
    rows = changes.filter(F.col(sequence).isNotNull()).select(*columns, arrival)
    versions = latest_per_key(rows, [key, sequence], [arrival])
    versions = versions if keep_arrival else versions.drop(arrival)
    w = Window.partitionBy(key).orderBy(sequence)
    return (versions.withColumn(START, F.col(sequence))
            .withColumn(END, F.lead(sequence).over(w)))


def current_versions(changes: DataFrame, key: str, sequence: str, columns: Sequence[str],
                     arrival: str = "_ingested_at") -> DataFrame:
    """The version a key would have open now: greatest sequence, then arrival.

    Equal to ``scd2_versions(...)`` filtered on ``__END_AT IS NULL`` but done
    with a single top-1-per-key pass, without the interval window.
    """
    columns = list(columns)
    rows = changes.filter(F.col(sequence).isNotNull()).select(*columns, arrival)
    return latest_per_key(rows, [key], [sequence, arrival]).select(*columns)


def open_versions(history: DataFrame) -> DataFrame:
    return history.filter(F.col(END).isNull())


def attribute_transitions(history: DataFrame, key: str, attribute: str,
                          carry: Sequence[str] = ()) -> DataFrame:
    """Changes of one attribute between consecutive versions of a key.

    For each version with a successor: the earlier value, the later value and
    the change time (successor's start).  Only real changes are kept: both
    values present and different.
    """
    w = Window.partitionBy(key).orderBy(START)
    nxt = (history
           .withColumn("_next_value", F.lead(attribute).over(w))
           .withColumn("_next_start", F.lead(START).over(w)))
    return (nxt.filter(F.col("_next_start").isNotNull() & F.col(attribute).isNotNull()
                       & F.col("_next_value").isNotNull() & (F.col(attribute) != F.col("_next_value")))
            .select(key, *carry, F.col(attribute).alias("_from"), F.col("_next_value").alias("_to"),
                    F.col(START).alias("_start"), F.col(END).alias("_end"),
                    F.col("_next_start").alias("_change")))


def tracked_history(history: DataFrame, key: str, tracked: Sequence[str],
                    columns: Sequence[str]) -> DataFrame:
    """History that opens a version only when one of ``tracked`` changes.

    A version is kept when it is the key's first or when its tracked values
    differ from the previous version's (NULL equal to NULL).  Kept versions
    end where the next kept version starts.
    """
    w = Window.partitionBy(key).orderBy(START)
    same = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    first = F.lag(START).over(w).isNull()
    kept = history.withColumn("_keep", first | ~same).filter("_keep")
    return (kept.withColumn(END, F.lead(START).over(w))
            .select(*columns, START, END))

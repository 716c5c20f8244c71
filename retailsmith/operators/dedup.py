"""Keep one row per key: the greatest (or smallest) by a list of ordering columns.

Written as ``row_number() over (partition by key order by ...) = 1``.
Catalyst turns this into a window group limit that also runs *before* the
shuffle (a partial top-1 per key in every input partition), so a key holding
a large share of the rows is cut to one row per partition before it moves,
and no task ever holds a whole hot key.

Ordering treats NULL as the lowest value, and the remaining columns in table
order break ties, so the winner never depends on input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], greatest: bool) -> DataFrame:
    keys = list(keys)
    order = [c for c in order if c not in keys]
    ranked = order + [c for c in df.columns if c not in keys and c not in order]
    sort = [F.col(c).desc_nulls_last() if greatest else F.col(c).asc_nulls_first() for c in ranked]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the greatest ``order`` tuple, NULL lowest."""
    return _pick(df, keys, order, greatest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the smallest ``order`` tuple, NULL lowest."""
    return _pick(df, keys, order, greatest=False)

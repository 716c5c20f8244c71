"""Referential joins: parent checks, quarantine of orphans, point-in-time lookup.

No join here is forced to broadcast.  Adaptive execution broadcasts a side
only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and otherwise shuffles both sides, splitting skewed partitions (a customer
with a large share of the orders) at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def require_parent(child: DataFrame, parent_keys: DataFrame, child_key: str,
                   parent_key: str | None = None) -> DataFrame:
    """Keep child rows whose key exists among the parent keys (left semi join).

    A semi join never fans out, however many rows the parent has per key, and
    a NULL child key never matches.
    """
    parent_key = parent_key or child_key
    keys = parent_keys.select(F.col(parent_key).alias("_pk")).filter(F.col("_pk").isNotNull())
    return child.join(keys, child[child_key] == keys["_pk"], "left_semi")


def missing_parent(child: DataFrame, parent_keys: DataFrame, child_key: str,
                   parent_key: str | None = None) -> DataFrame:
    """Child rows whose key is NULL or absent from the parent keys (left anti join)."""
    parent_key = parent_key or child_key
    keys = parent_keys.select(F.col(parent_key).alias("_pk")).filter(F.col("_pk").isNotNull())
    return child.join(keys, child[child_key] == keys["_pk"], "left_anti")


def point_in_time_join(facts: DataFrame, versions: DataFrame, key: str, at: str,
                       attributes: Sequence[str], start: str = "__START_AT",
                       end: str = "__END_AT", prefix: str = "",
                       extend_first: bool = False) -> DataFrame:
    """Attach the attributes of the version valid at ``facts[at]``.

    Left join on the key with ``start <= at < end`` (``end`` NULL = open).
    Versions of one key do not overlap, so a fact matches at most one version
    and is never repeated; facts with no covering version get NULLs.  With
    ``extend_first`` a key's first version also covers everything before its
    start (for facts older than the first recorded version).
    """
    v = versions.select(F.col(key).alias("_vk"), F.col(start).alias("_vs"), F.col(end).alias("_ve"),
                        *[F.col(a).alias(f"{prefix}{a}") for a in attributes])
    if extend_first:
        first = F.lag("_vs").over(Window.partitionBy("_vk").orderBy("_vs")).isNull()
        v = v.withColumn("_vs", F.when(first, F.lit(None).cast("timestamp")).otherwise(F.col("_vs")))
    cond = ((facts[key] == v["_vk"]) & facts[at].isNotNull() & (v["_vs"].isNull() | (v["_vs"] <= facts[at]))
            & (v["_ve"].isNull() | (facts[at] < v["_ve"])))
    return facts.join(v, cond, "left").drop("_vk", "_vs", "_ve")

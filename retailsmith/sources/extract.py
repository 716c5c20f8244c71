"""Incremental extraction from a source by high-water mark.

A run selects the rows changed since the previous run's mark and stores the
next mark (the greatest change time it saw, or the old mark when nothing
changed) for the following run.  The mark is computed and stored by Spark
(one aggregate row written to the state folder); it is never a list of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailsmith.session import stored
from retailsmith.sources.tables import path_exists


def changed_since(df: DataFrame, column: str, last_mark: dt.datetime) -> DataFrame:
    """Rows whose ``column`` is strictly after the mark (NULL never selected)."""
    return df.filter(F.col(column) > F.lit(last_mark).cast("timestamp"))


def next_mark(changed: DataFrame, column: str, last_mark: dt.datetime) -> DataFrame:
    """One-row frame holding the next high-water mark."""
    return changed.agg(F.coalesce(F.max(column), F.lit(last_mark).cast("timestamp")).alias("mark"))


def stored_mark(spark: SparkSession, state_dir: str, default: dt.datetime) -> dt.datetime:
    """The mark stored by the previous run, or ``default`` on the first run."""
    if not path_exists(spark, state_dir):
        return default
    row = spark.read.parquet(state_dir).agg(F.max("mark").alias("m")).first()
    return default if row is None or row["m"] is None else row["m"]


def extract_since_mark(spark: SparkSession, df: DataFrame, column: str, state_dir: str,
                       default_mark: dt.datetime) -> DataFrame:
    """Load the rows changed since the previous run, then store the next mark.

    The rows are stored before the mark moves, so a load that fails is
    repeated in full by the next run.
    """
    last = stored_mark(spark, state_dir, default_mark)
    changed = stored(changed_since(df, column, last), "changed-rows")
    next_mark(changed, column, last).write.mode("append").parquet(state_dir)
    return changed


def extract_jdbc_since(spark: SparkSession, url: str, table: str, column: str, last_mark: dt.datetime,
                       partition_column: str, lower_bound: int, upper_bound: int, num_partitions: int,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Changed rows of a database table, read in ``num_partitions`` parallel key ranges.

    The mark filter is a simple comparison, which the JDBC source pushes into
    each range query's WHERE clause, so only changed rows leave the database.
    """
    src = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                          upperBound=upper_bound, numPartitions=num_partitions,
                          properties=properties or {})
    return changed_since(src, column, last_mark)

"""Writing results out: stored tables, BI exports, CSV for tools that cannot read tables.

A version is written to a new folder per run and published by appending one
row to a publish log last; readers follow the newest row.  An appended file
appears whole (the commit protocol renames it into place), so a reader never
sees a half-written export or a missing pointer, and a failed run leaves the
previous export current.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailsmith.operators.schema import SchemaLog

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
}


def write_version(tables: dict[str, DataFrame], root: str) -> str:
    """Write every table to a new folder ``<root>/runs/<run>``; readers do not see it before ``make_current``.

    Each table is held to the schema it was last written with; one that is not
    compatible stops the run before anything is written.
    """
    root = root.rstrip("/")
    logs = {name: SchemaLog(df.sparkSession, f"{root}/schemas/{name}") for name, df in tables.items()}
    held = {name: logs[name].held(df) for name, df in tables.items()}
    run_dir = f"{root}/runs/{uuid.uuid4().hex[:12]}"
    for name, df in held.items():
        df.write.mode("error").parquet(f"{run_dir}/{name}")
        logs[name].record(df.schema)
    return run_dir


def append_log(spark: SparkSession, rows: list[tuple], schema: str, log_dir: str) -> None:
    """Add a few rows to a log; each call has its own folder, so that runs at the same time cannot meet."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{log_dir}/{uuid.uuid4().hex[:12]}")


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").parquet(log_dir)


def make_current(spark: SparkSession, root: str, run_dir: str) -> None:
    """Switch readers of ``root`` to a written version."""
    append_log(spark, [(run_dir, dt.datetime.now(dt.timezone.utc))], "path string, published_at timestamp",
               f"{root.rstrip('/')}/published")


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], export_root: str) -> DataFrame:
    """Replace the export in ``export_root`` by these tables, all at once.

    Returns (table_name, row_count), counted from the written folders.
    """
    run_dir = write_version(tables, export_root)
    make_current(spark, export_root, run_dir)
    report = None
    for name in tables:
        part = spark.read.parquet(f"{run_dir}/{name}").agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        report = part if report is None else report.unionByName(part)
    return report


def current_export(spark: SparkSession, export_root: str, name: str) -> DataFrame:
    """Read one table of the most recently published export."""
    log = read_log(spark, f"{export_root.rstrip('/')}/published")
    path = log.orderBy(F.col("published_at").desc(), F.col("path").desc()).first()["path"]
    return spark.read.parquet(f"{path}/{name}")


def export_csv(df: DataFrame, path: str, drop_columns: list[str] | tuple[str, ...] = ()) -> None:
    """Headered CSV without helper columns; quotes only where a value needs them."""
    df.drop(*drop_columns).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an ``export_csv`` folder back with the original types."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)

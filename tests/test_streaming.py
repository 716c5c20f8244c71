"""Incremental runs over input split into arrival-ordered parts equal the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from retailsmith import jobs
from retailsmith.streaming.silver import run_silver_customers
from tests.conftest import data_dir
from tests.rows import assert_same_rows, spark_rows


def thirds(df, column):
    """Three parts of ``df`` split at the terciles of a timestamp column (NULLs in the last)."""
    t = F.unix_micros(column)
    q = df.select(F.percentile_approx(t, [0.33, 0.66]).alias("q")).first().q
    return [df.filter(t <= q[0]), df.filter((t > q[0]) & (t <= q[1])), df.filter((t > q[1]) | t.isNull())]


def test_silver_customer_stream_over_parts_and_rerun(spark, scratch_dir):
    folder = data_dir("odd")
    raw = spark.read.parquet(os.path.join(folder, "raw_customers.parquet"))
    root = os.path.join(scratch_dir, "silver-customers-parts")
    want = spark_rows(jobs.silver_customers(spark, folder).drop("_processed_at"))
    for part in thirds(raw, "_ingested_at"):
        part.write.mode("append").parquet(os.path.join(root, "log"))
        stream = spark.readStream.schema(raw.schema).parquet(os.path.join(root, "log"))
        got = run_silver_customers(spark, stream, os.path.join(root, "table"), os.path.join(root, "cp"))
    assert_same_rows(spark_rows(got.drop("_processed_at")), want, "silver customers")
    stream = spark.readStream.schema(raw.schema).parquet(os.path.join(root, "log"))
    again = run_silver_customers(spark, stream, os.path.join(root, "table"), os.path.join(root, "cp"))
    assert again.count() == len(want)


def test_daily_refresh_rerun_ingests_nothing_twice(spark, scratch_dir):
    from retailsmith.plans.refresh import daily_refresh
    from retailsmith.sources.sinks import current_export
    folder = data_dir("odd")
    root = os.path.join(scratch_dir, "daily-refresh")
    first = {(r.layer, r.table_name): r.row_count for r in daily_refresh(spark, folder, root).collect()}
    second = {(r.layer, r.table_name): r.row_count for r in daily_refresh(spark, folder, root).collect()}
    assert len(first) == 14 and first == second
    landed = spark.read.parquet(os.path.join(folder, "landing_csv_lines.parquet"))
    assert first[("silver", "silver_orders")] >= jobs.silver_orders(spark, folder).count()
    assert landed.count() > 0
    assert current_export(spark, os.path.join(root, "gold"), "fact_orders").count() == first[("gold", "fact_orders")]


def _click(event, offset, minute, kind="purchase", time="2025-07-01T10:00:00"):
    """A made-up topic record."""
    import datetime as dt
    import json
    return ("clicks", 0, offset, dt.datetime(2025, 7, 1, 10) + dt.timedelta(minutes=minute), "s", json.dumps(
        {"event_id": event, "event_type": kind, "customer_id": 1, "product_id": 2, "session_id": "s",
         "timestamp": time, "channel": "web"}))


def _counted(df, column):
    """The rows, and a counter of how often a value of this column is worked out."""
    reads = df.sparkSession.sparkContext.accumulator(0)

    @F.udf(df.schema[column].dataType)
    def passed(value):
        reads.add(1)
        return value

    return df.withColumn(column, passed(column)), reads

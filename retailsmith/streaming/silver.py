"""Silver customers as a stream: each bronze row cleaned once and appended.

Cleaning customers is stateless (every version is kept), so the stream is a
plain projection with the drop rule as a filter and a Parquet file sink,
whose checkpoint and commit log make each row land exactly once across
reruns and restarts.  Expectation counts ride on the same plan through
``observe`` and are reported in each micro-batch's progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailsmith.plans.silver import EXPECTATIONS, customers_checked
from retailsmith.operators.quality import apply_drops, violation_metrics
from retailsmith.streaming.tables import run_to_completion


def stream_silver_customers(raw_customers_stream: DataFrame, table_dir: str, checkpoint: str,
                            available_now: bool = True):
    checked = customers_checked(raw_customers_stream)
    rules = EXPECTATIONS["customers"]
    observed = checked.observe("customers_expectations", *violation_metrics(rules))
    writer = (apply_drops(observed, rules).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", table_dir)
              .outputMode("append").queryName("silver_customers"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_silver_customers(spark: SparkSession, raw_customers_stream: DataFrame, table_dir: str,
                         checkpoint: str) -> DataFrame:
    run_to_completion(stream_silver_customers(raw_customers_stream, table_dir, checkpoint))
    return spark.read.parquet(table_dir)

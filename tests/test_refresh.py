"""Stored tables after refreshes, their counts and quarantine, and the splitting of a hot customer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from retailsmith import jobs
from retailsmith.plans.lakehouse import Lakehouse
from retailsmith.plans.refresh import refresh_customer_history, refresh_orphans, refresh_silver
from retailsmith.sources.sinks import current_export, read_log
from retailsmith.sources.tables import RAW_KEYS
from tests.conftest import data_dir
from tests.rows import assert_same_rows, spark_rows


def test_a_refresh_replaces_tables_and_adds_counts(spark, scratch_dir):
    root = os.path.join(scratch_dir, "refreshed")
    first = Lakehouse(spark, data_dir("odd"))
    orders = first.raw("raw_orders")
    fewer = first.having(raw_orders=orders.filter("OrderID % 2 = 0"))
    for lakehouse in (first, fewer):
        silver = refresh_silver(lakehouse, root)
        refresh_orphans(silver, root)
        refresh_customer_history(silver.silver_customers, root)
    for name in ("silver_orders", "silver_order_items", "silver_payments"):
        want = getattr(fewer, name).drop("_processed_at")
        assert_same_rows(spark_rows(current_export(spark, f"{root}/{name}", name).drop("_processed_at")),
                         spark_rows(want), name)
    counts = read_log(spark, f"{root}/expectations")
    assert counts.select("run").distinct().count() == 2 and counts.count() == 26
    keyless = first.raw("raw_customers").filter("CustomerID IS NULL").count()
    assert {r.violations for r in counts.filter("rule = 'valid_customer_id'").collect()} == {keyless}
    undated = first.silver_customers.filter("UpdatedAt IS NULL").count()
    assert current_export(spark, f"{root}/quarantine_customers", "quarantine_customers").count() == undated
    lost = current_export(spark, f"{root}/quarantine_orphans", "quarantine_orphans").filter("entity = 'order_items'")
    assert lost.filter(F.col("parent_id") % 2 == 1).count() > 0


def test_empty_feeds_refresh_to_empty_tables(spark, scratch_dir):
    full = Lakehouse(spark, data_dir("odd"))
    empty = full.having(**{name: spark.createDataFrame([], full.raw(name).schema) for name in RAW_KEYS})
    root = os.path.join(scratch_dir, "refreshed-empty")
    assert refresh_silver(empty, root).silver_payments.count() == 0
    assert {(r.rows_checked, r.violations) for r in read_log(spark, f"{root}/expectations").collect()} == {(0, 0)}


@pytest.mark.parametrize("job", ["silver_orders", "fact_order_headers", "order_lines_enriched"])
def test_a_hot_customer_is_split(spark, job):
    # Sizes scaled down to the test table, so that it is read and shuffled in several parts.
    settings = {"spark.sql.files.openCostInBytes": "1k", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df = (Lakehouse(spark, data_dir("sf0.1")).silver_orders if job == "silver_orders"
              else getattr(jobs, job)(spark, data_dir("sf0.1")))
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)

"""Type-2 history: the manual scenario, late and repeated changes, incremental runs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from retailsmith.plans import gold as G
from retailsmith.plans.silver import silver_customers
from retailsmith.sources.tables import read_table
from retailsmith.streaming.history import history_table, run_customer_history
from tests.conftest import data_dir
from tests.rows import assert_same_rows, spark_rows

RAW_DDL = ("CustomerID bigint, FullName string, Email string, Phone string, City string, Country string, "
           "Segment string, SignupDate date, CreatedAt timestamp, UpdatedAt timestamp, _rescued_data string, "
           "_ingested_at timestamp")
T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def change(cid, segment, updated, ingested, city="Lima"):
    # Made-up customer rows for the test.
    return (cid, "ana perez", "a@x.com", "999999999", city, "PE", segment, dt.date(2023, 1, 1),
            dt.datetime(2023, 1, 1), updated, None, ingested)


def history_of(spark, rows):
    return G.dim_customer(silver_customers(spark.createDataFrame(rows, RAW_DDL)))


def test_manual_scenario_and_late_change(spark):
    rows = [change(1, "Regular", T1, T1), change(1, "VIP", T3, T3)]
    h = history_of(spark, rows).orderBy("__START_AT").collect()
    assert [(r.Segment, r["__START_AT"], r["__END_AT"]) for r in h] == [("Regular", T1, T3), ("VIP", T3, None)]
    seg = G.customer_segment_changes(history_of(spark, rows)).collect()
    assert [(r.LastSegment, r.NewSegment, r.ChangeDate) for r in seg] == [("Regular", "VIP", T3)]
    late = rows + [change(1, "Premium", T2, T3 + dt.timedelta(days=1)),
                   change(1, "Premium", T2, T3 + dt.timedelta(days=2))]
    h = history_of(spark, late).orderBy("__START_AT").collect()
    assert [(r.Segment, r["__START_AT"], r["__END_AT"]) for r in h] == [
        ("Regular", T1, T2), ("Premium", T2, T3), ("VIP", T3, None)]


def test_null_segment_between_is_not_a_change(spark):
    rows = [change(5, "Regular", T1, T1), change(5, None, T2, T2), change(5, "VIP", T3, T3),
            change(5, "VIP", None, T3)]
    h = history_of(spark, rows)
    assert h.count() == 3  # the NULL UpdatedAt row is quarantined
    assert G.customer_segment_changes(h).count() == 0
    tracked = G.tracked_attribute_history(h).orderBy("__START_AT").collect()
    assert [r.Segment for r in tracked] == ["Regular", None, "VIP"]


def test_tracked_history_ignores_phone_changes(spark):
    rows = [change(7, "Regular", T1, T1), change(7, "Regular", T2, T2), change(7, "Regular", T3, T3, city="Cusco")]
    rows[1] = rows[1][:3] + ("111111111",) + rows[1][4:]
    tracked = G.tracked_attribute_history(history_of(spark, rows)).orderBy("__START_AT").collect()
    assert [(r.City, r["__START_AT"], r["__END_AT"]) for r in tracked] == [("Lima", T1, T3), ("Cusco", T3, None)]


def test_incremental_history_equals_batch_for_any_split(spark, scratch_dir):
    path = data_dir("sf0.01")
    raw = read_table(spark, path, "raw_customers")
    root = os.path.join(scratch_dir, "history-split")
    log = os.path.join(root, "log")
    # Feed the log in three arrival-ordered parts, one micro-batch each.
    cuts = raw.select(F.percentile_approx(F.unix_micros("_ingested_at"), [0.33, 0.66]).alias("q")).first().q
    bounds = [None, *cuts, None]
    parts = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros("_ingested_at") > lo)
        if hi is not None:
            cond = cond & (F.unix_micros("_ingested_at") <= hi)
        parts.append(raw.filter(cond))
    want = spark_rows(G.dim_customer(silver_customers(raw)))
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(log)
        stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(log)
        got = run_customer_history(spark, stream, os.path.join(root, "history"))
    assert_same_rows(spark_rows(got), want, "incremental history")
    # A rerun with nothing new changes nothing.
    stream = spark.readStream.schema(raw.schema).parquet(log)
    again = run_customer_history(spark, stream, os.path.join(root, "history"))
    assert_same_rows(spark_rows(again), want, "rerun")
    # Replaying every change a second time (a repeated delivery) changes nothing either.
    raw.write.mode("append").parquet(log)
    stream = spark.readStream.schema(raw.schema).parquet(log)
    replayed = run_customer_history(spark, stream, os.path.join(root, "history"))
    assert_same_rows(spark_rows(replayed), want, "replay")
    h = history_table(spark, os.path.join(root, "history"))
    assert h.groupBy("CustomerID").agg(F.count_if(F.col("__END_AT").isNull()).alias("n")) \
        .filter("n != 1").count() == 0


def test_point_in_time_join_boundaries_and_extension(spark):
    from retailsmith.operators.joins import point_in_time_join
    rows = [change(1, "Regular", T1, T1), change(1, "VIP", T3, T3), change(3, "VIP", T1, T1)]
    h = history_of(spark, rows)
    before = T1 - dt.timedelta(days=1)
    # Made-up orders: before the first version, at each boundary, inside, and unknown customer.
    facts = spark.createDataFrame([(10, 1, before), (11, 1, T1), (12, 1, T2), (13, 1, T3), (14, 2, T2),
                                   (15, 1, None), (16, 3, None)], "OrderID long, CustomerID long, OrderDate timestamp")
    got = {r.OrderID: r.Segment for r in point_in_time_join(facts, h, "CustomerID", "OrderDate",
                                                             ["Segment"]).collect()}
    assert got == {10: None, 11: "Regular", 12: "Regular", 13: "VIP", 14: None, 15: None, 16: None}
    ext = {r.OrderID: r.Segment for r in point_in_time_join(facts, h, "CustomerID", "OrderDate", ["Segment"],
                                                             extend_first=True).collect()}
    assert ext == {10: "Regular", 11: "Regular", 12: "Regular", 13: "VIP", 14: None, 15: None, 16: None}

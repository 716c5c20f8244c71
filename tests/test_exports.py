"""Exports round-trip exactly; the schema guard refuses incompatible changes."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from retailsmith import jobs
from retailsmith.operators.schema import SchemaViolation, enforce_schema
from retailsmith.sources.extract import extract_since_mark
from retailsmith.sources.sinks import current_export, export_csv, publish_tables, read_csv_export
from tests.conftest import data_dir
from tests.rows import assert_same_rows, spark_rows


def test_csv_round_trip_with_awkward_values(spark, scratch_dir):
    # Made-up rows with commas, quotes, line breaks, empty strings and NULLs.
    rows = [(1, 'a,b', 'say "hi"', Decimal("1.50"), dt.datetime(2025, 1, 1, 2, 3, 4, 5)),
            (2, None, "line\nbreak", None, None), (3, "", " pad ", Decimal("-0.01"), dt.datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, "id long, a string, b string, m decimal(12,2), t timestamp")
    path = os.path.join(scratch_dir, "csv-round-trip")
    export_csv(df.withColumn("_helper", df.id), path, ["_helper"])
    back = read_csv_export(spark, path, df.schema)
    got = {r.id: r for r in back.collect()}
    assert got[1].a == "a,b" and got[1].b == 'say "hi"' and got[2].b == "line\nbreak"
    assert got[2].a is None and got[2].m is None and got[1].t == dt.datetime(2025, 1, 1, 2, 3, 4, 5)


def test_silver_csv_export_equals_silver_orders(spark):
    folder = data_dir("odd")
    back = jobs.silver_csv_export(spark, folder)
    orders = jobs.silver_orders(spark, folder).drop("_ingested_at", "_processed_at")
    assert_same_rows(spark_rows(back), spark_rows(orders), "csv export")


def test_publish_replaces_whole_export(spark, scratch_dir):
    root = os.path.join(scratch_dir, "exports")
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(1,), (2,)], "x int")
    publish_tables(spark, {"t": a}, root)
    report = publish_tables(spark, {"t": b}, root).collect()
    assert [(r.table_name, r.row_count) for r in report] == [("t", 2)]
    assert current_export(spark, root, "t").count() == 2


def test_schema_guard(spark):
    declared = spark.createDataFrame([], "a bigint, b decimal(12,2)").schema
    ok = enforce_schema(spark.createDataFrame([(1, Decimal("1.00"), "new")], "a int, b decimal(14,2), c string"),
                        declared)
    assert ok.columns == ["a", "b", "c"]
    assert ok.schema["a"].dataType.simpleString() == "bigint" and ok.schema["b"].dataType.simpleString() == "decimal(14,2)"
    with pytest.raises(SchemaViolation):
        enforce_schema(spark.createDataFrame([("x",)], "a string"), declared)


def test_extract_since_mark_moves_forward(spark, scratch_dir):
    folder = data_dir("sf0.01")
    orders = spark.read.parquet(os.path.join(folder, "raw_orders.parquet"))
    state = os.path.join(scratch_dir, "mark-state")
    start = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    first = extract_since_mark(spark, orders, "UpdatedAt", state, start)
    n = first.count()
    assert n == orders.filter(orders.UpdatedAt > start).count() and n > 0
    assert extract_since_mark(spark, orders, "UpdatedAt", state, start).count() == 0

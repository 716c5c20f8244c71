"""Landing CSV records -> bronze: header binding, quoting, rescue, widening, reruns."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from retailsmith.sources.landing import landing_schema_drift_report, landing_type_inference, parse_landing
from retailsmith.streaming.landing import bronze_from_landing

A1 = dt.datetime(2025, 12, 29, 1, 0, 0)
A2 = dt.datetime(2025, 12, 30, 1, 0, 0)

# Made-up landing files for the test: a second file reorders two columns and
# adds one, a quoted field holds a comma, a doubled quote and a line break,
# junk values must be rescued, and there are blank and short/long lines.
LINES = [
    ("/landing/csv/orders_20251229_n000_00.csv", 1,
     "OrderID,CustomerID,OrderDate,Channel,Status,TotalAmount,CreatedAt,UpdatedAt\r", A1),
    ("/landing/csv/orders_20251229_n000_00.csv", 2,
     "1,7,2025-01-02 03:04:05,Web,Pending,10.50,2025-01-02 03:04:05,2025-01-02 03:04:05\r", A1),
    ("/landing/csv/orders_20251229_n000_00.csv", 3, "", A1),
    ("/landing/csv/orders_20251229_n000_00.csv", 4,
     '2,abc,2025-02-30 00:00:00,"tienda, fisica",Shipped,"12,50",2025-01-02 03:04:05', A1),
    ("/landing/csv/orders_20251229_n000_00.csv", 5,
     "3,8,2025-01-02 03:04:05,App,Pending,1.5,2025-01-02 03:04:05,2025-01-02 03:04:05,extra", A1),
    ("/landing/csv/orders_20251230_n000_01.csv", 1,
     "OrderID,CustomerID,OrderDate,Status,Channel,TotalAmount,CreatedAt,UpdatedAt,CouponCode", A2),
    ("/landing/csv/orders_20251230_n000_01.csv", 2,
     '4,9,2025-03-01 00:00:00.5,Completed,App,-3.00,2025-03-01 00:00:00,,"say ""hi""\nthere"', A2),
    ("/landing/csv/order_items_20251230_n000_01.csv", 1, "OrderItemID,OrderID,ProductID,Quantity,UnitPrice,CreatedAt", A2),
    ("/landing/csv/order_items_20251230_n000_01.csv", 2, "10,4,5,#REF!,1.239,2025-03-01 00:00:00", A2),
]
LINES_DDL = "file_path string, line_number int, line string, arrived_at timestamp"


def test_orders_bind_by_header_and_rescue(spark):
    lines = spark.createDataFrame(LINES, LINES_DDL)
    rows = {r.OrderID or -r._line_number: r for r in parse_landing(lines, "orders").collect()}
    assert len(rows) == 4
    r1 = rows[1]
    assert (r1.Channel, r1.Status, str(r1.TotalAmount), r1._rescued_data, r1.CouponCode) == \
        ("Web", "Pending", "10.50", None, None)
    r2 = rows[2]
    assert r2.CustomerID is None and r2.OrderDate is None and r2.TotalAmount is None and r2.UpdatedAt is None
    assert r2.Channel == "tienda, fisica"
    assert json.loads(r2._rescued_data) == {"CustomerID": "abc", "OrderDate": "2025-02-30 00:00:00",
                                            "TotalAmount": "12,50"}
    assert rows[3].TotalAmount is not None and rows[3]._rescued_data is None
    r4 = rows[4]
    # Channel and Status were swapped in this file's header; values still land right.
    assert (r4.Status, r4.Channel, str(r4.TotalAmount)) == ("Completed", "App", "-3.00")
    assert r4.OrderDate == dt.datetime(2025, 3, 1, 0, 0, 0, 500000)
    assert r4.UpdatedAt is None and r4.CouponCode == 'say "hi"\nthere'
    assert (r4._source_file, r4._line_number) == ("/landing/csv/orders_20251230_n000_01.csv", 2)


def test_order_items_rescue_quantity_and_price(spark):
    lines = spark.createDataFrame(LINES, LINES_DDL)
    (r,) = parse_landing(lines, "order_items").collect()
    assert r.Quantity is None and r.UnitPrice is None
    assert json.loads(r._rescued_data) == {"Quantity": "#REF!", "UnitPrice": "1.239"}


def test_drift_report(spark):
    lines = spark.createDataFrame(LINES, LINES_DDL)
    rep = {(r.entity, r.column_name): r for r in landing_schema_drift_report(lines).collect()}
    assert rep[("orders", "Channel")].positions == [4, 5]
    assert (rep[("orders", "CouponCode")].files_with, rep[("orders", "CouponCode")].files_total) == (1, 2)
    assert rep[("orders", "CouponCode")].first_seen == A2
    assert rep[("order_items", "Quantity")].files_total == 1


def test_stream_ingest_is_incremental(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing-stream")
    src = os.path.join(root, "lines")
    schema = spark.createDataFrame(LINES, LINES_DDL).schema
    spark.createDataFrame(LINES[:5], schema).write.mode("append").parquet(src)

    def run():
        stream = spark.readStream.schema(schema).parquet(src)
        return bronze_from_landing(spark, stream, "orders", os.path.join(root, "tables"),
                                   os.path.join(root, "checkpoint"))

    first = run()
    assert first.count() == 3 and "CouponCode" not in first.columns
    assert run().count() == 3  # rerun adds nothing
    spark.createDataFrame(LINES[5:7], schema).write.mode("append").parquet(src)
    widened = run()
    assert widened.count() == 4
    assert widened.filter("CouponCode IS NOT NULL").count() == 1
    assert widened.filter("OrderID = 1").first().CouponCode is None


def test_types_fit_every_value_of_a_column(spark):
    # Made-up landing files; the second has a further column and the third no records.
    files = [["a,phone,amount,day,tier,m,t", "12,0057 311,1.50,2025-01-02,Oro,1.50,2025-01-02 03:04:05",
              "-3,+57 311,2,2025-02-28,Plata,2,", ",311,x,2025-02-30,,-0.5,2025-01-02 03:04:05.5"],
             ["code,a,day,big", "0057,7,2025-02-28,99999999999999999999", '"1,5",8,,1'], ["empty,a"]]
    rows = [(f"/landing/orders_20250101_a_{i}.csv", n + 1, line, A1)
            for i, lines in enumerate(files) for n, line in enumerate(lines)]
    found = {r.column_name: r for r in landing_type_inference(spark.createDataFrame(rows, LINES_DDL)).collect()}
    assert {name: r.inferred_type for name, r in found.items()} == {
        "a": "BIGINT", "phone": "STRING", "amount": "STRING", "day": "STRING", "tier": "STRING", "m": "DECIMAL",
        "t": "TIMESTAMP", "code": "STRING", "big": "STRING", "empty": "STRING"}
    day, amount = found["day"], found["amount"]
    assert (day.filled, day.dates, amount.filled, amount.integers, amount.decimals) == (4, 3, 3, 1, 2)
    assert found["empty"].filled == 0 and found["a"].filled == 4


def test_repeated_landing_records_land_once(spark):
    from retailsmith.sources.tables import read_table
    from tests.conftest import data_dir
    lines = read_table(spark, data_dir("odd"), "landing_csv_lines")
    for entity in ("customers", "orders", "order_items", "payments", "products", "support_tickets"):
        bronze = parse_landing(lines, entity)
        assert bronze.groupBy("_source_file", "_line_number").count().filter("count > 1").count() == 0
        records = (lines.filter(lines.file_path.contains(f"/{entity}_") & (lines.line_number > 1))
                   .selectExpr("file_path", "line_number", "regexp_replace(line, '\\r$', '') AS l")
                   .filter("l != ''").select("file_path", "line_number").distinct())
        assert bronze.count() == records.count()


@pytest.mark.parametrize("header_first", [True, False])
def test_file_split_over_batches_lands_whole(spark, scratch_dir, header_first):
    import datetime as dt

    from retailsmith.streaming.landing import bronze_from_landing
    # Made-up landing records.
    at, path = dt.datetime(2025, 7, 1), "/landing/customers_20250701_a_01.csv"
    parts = [[(path, 1, "CustomerID,FullName", at), (path, 2, "1,Ann", at)], [(path, 3, "2,Bob", at), (path, 4, "3,Cid", at)]]
    schema = "file_path string, line_number int, line string, arrived_at timestamp"
    root = os.path.join(scratch_dir, f"split-{header_first}")
    for part in parts if header_first else parts[::-1]:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{root}/lines")
        lines = spark.readStream.schema(schema).parquet(f"{root}/lines")
        out = bronze_from_landing(spark, lines, "customers", f"{root}/tables", f"{root}/checkpoint")
    assert sorted((r.CustomerID, r.FullName) for r in out.collect()) == [(1, "Ann"), (2, "Bob"), (3, "Cid")]


@pytest.mark.parametrize("entity", ["customers", "products", "orders", "order_items", "payments", "support_tickets"])
def test_a_record_delivered_again_lands_once(spark, scratch_dir, entity):
    # Made-up landing records; lines 2 and 4 come again in later batches, once before their file's header is known.
    from retailsmith.sources.landing import ENTITY_SCHEMAS
    key, root = ENTITY_SCHEMAS[entity][0][0], os.path.join(scratch_dir, f"again-{entity}")
    first, other = f"/landing/{entity}_20250701_a_01.csv", f"/landing/{entity}_20250702_a_01.csv"
    parts = [[(first, 1, key), (first, 2, "1"), (first, 4, "3"), (other, 2, "7")],
             [(first, 2, "1"), (first, 3, "2"), (other, 2, "7")],
             [(other, 1, key), (first, 4, "3"), (first, 5, "4")],
             [(other, 2, "7"), (other, 1, key), (first, 3, "2")]]
    for i, part in enumerate(parts):
        (spark.createDataFrame([(*record, A1) for record in part], LINES_DDL).coalesce(1)
         .write.mode("append").parquet(f"{root}/lines"))
        stream = spark.readStream.schema(LINES_DDL).parquet(f"{root}/lines")
        out = bronze_from_landing(spark, stream, entity, f"{root}/tables", f"{root}/checkpoint")
    found = sorted((r[key], r._source_file[-19:], r._line_number) for r in out.collect())
    assert [(k, line) for k, _, line in found] == [(1, 2), (2, 3), (3, 4), (4, 5), (7, 2)]

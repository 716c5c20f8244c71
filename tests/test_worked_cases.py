"""Facts, measures and reports on small made-up tables whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from retailsmith.plans import follow_ups as U
from retailsmith.plans import gold as G
from retailsmith.plans import metrics as M
from retailsmith.plans import reports as R


def day(month: int, n: int = 1, hour: int = 0, **more) -> dt.datetime:
    return dt.datetime(2025, month, n, hour, **more)


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(
        [(1, 1, day(1, 31, 23), "Web", "Shipped", D("30.00"), day(2)), (2, 1, day(5, 1), "App", "Pending", None, day(5)),
         (3, 2, None, None, None, D("10.00"), None), (4, 3, day(3), "Web", "Pending", D("5.00"), day(3))],
        "OrderID long, CustomerID long, OrderDate timestamp, Channel string, Status string, TotalAmount decimal(12,2), "
        "CreatedAt timestamp")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(
        [(10, 1, 7, 2, D("10.00")), (11, 1, 8, 1, D("10.00")), (12, 2, 7, 3, None), (13, 3, 9, 1, D("9.99"))],
        "OrderItemID long, OrderID long, ProductID long, Quantity int, UnitPrice decimal(10,2)")


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame(
        [(1, "Ann", "Peru", "VIP", dt.date(2025, 1, 15)), (2, "Bob", None, None, dt.date(2025, 1, 20)),
         (3, "Cid", "Peru", "VIP", None), (4, "Dee", "Peru", "VIP", dt.date(2025, 6, 1))],
        "CustomerID long, FullName string, Country string, Segment string, SignupDate date")


def rows(df, *columns) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=lambda r: [(v is not None, v) for v in r])


def test_order_lines_carry_their_order(orders, items):
    found = G.fact_orders(orders, items)
    assert rows(found, "OrderItemID", "CustomerID", "OrderDateSK", "LineTotalAmount", "OrderTotalAmount") == [
        (10, 1, 20250131, D("20.00"), D("30.00")), (11, 1, 20250131, D("10.00"), D("30.00")),
        (12, 1, 20250501, None, None), (13, 2, -1, D("9.99"), D("10.00"))]


def test_order_totals_against_lines(orders, items):
    assert rows(R.reconcile_order_totals(orders, items), "OrderID", "LineCount", "LinesTotal", "Difference", "status") == [
        (1, 2, D("30.00"), D("0.00"), "match"), (2, 1, None, None, "null_total"),
        (3, 1, D("9.99"), D("0.01"), "mismatch"), (4, 0, None, None, "no_lines")]


def test_order_totals_against_payments(spark, orders):
    paid = spark.createDataFrame([(1, "Approved", D("15.00")), (1, "Approved", D("14.99")), (1, "Failed", D("30.00")),
                                  (2, "Approved", D("1.00")), (3, "Approved", D("10.02")), (4, "Pending", D("5.00"))],
                                 "OrderID long, Status string, Amount decimal(12,2)")
    assert rows(R.order_payment_reconciliation(orders, paid), "OrderID", "Payments", "Approved", "Balance", "state") == [
        (1, 3, 2, D("0.01"), "paid"), (2, 1, 1, None, "unknown"), (3, 1, 1, D("-0.02"), "overpaid"),
        (4, 1, 0, D("5.00"), "unpaid")]


def test_customer_profiles(spark, customers, orders):
    tickets = spark.createDataFrame([(1, "Open"), (1, "Closed"), (1, "In Progress"), (2, None)],
                                    "CustomerID long, Status string")
    changes = spark.createDataFrame([(3,), (3,)], "CustomerID long")
    found = M.customer_360(customers, orders, tickets, changes)
    assert rows(found, "CustomerID", "Orders", "Revenue", "FirstOrderDate", "LastOrderDate", "Tickets", "OpenTickets",
                "SegmentChanges") == [
        (1, 2, D("30.00"), day(1, 31, 23), day(5, 1), 3, 2, 0), (2, 1, D("10.00"), None, None, 1, 0, 0),
        (3, 1, D("5.00"), day(3), day(3), 0, 0, 2), (4, 0, D("0.00"), None, None, 0, 0, 0)]


def test_cohorts_count_months_from_signup(customers, orders):
    january = dt.date(2025, 1, 1)
    assert rows(M.signup_cohort_retention(customers, orders)) == [(january, 0, 1, 2), (january, 4, 1, 2)]


def test_a_failed_payment_is_followed_to_its_next_approval(spark):
    attempts = [(1, 1, "Card", "Failed", day(1, 1, 10)), (1, 2, "Cash", "Failed", day(1, 1, 11)),
                (1, 3, "Cash", "Approved", day(1, 1, 12, minute=30)), (1, 4, "Card", "Approved", day(1, 1, 20)),
                (2, 1, "Cash", "Approved", day(1)), (2, 2, "Cash", "Failed", day(2)), (2, 3, "Cash", "Pending", day(3)),
                (3, 1, None, "Failed", day(1)), (3, 2, "Card", "Approved", None)]
    payments = spark.createDataFrame(attempts, "OrderID long, payment_attempt_number int, PaymentMethod string, "
                                               "Status string, CreatedAt timestamp")
    assert rows(U.payment_retry_outcomes(payments)) == [
        (None, 1, 1, 1.0, None), ("Card", 1, 1, 1.0, 2.5), ("Cash", 2, 1, 0.5, 1.5)]


def test_second_orders_count_up_to_the_limit(spark, customers):
    late = dt.timedelta(days=90, microseconds=1)
    bought = [(1, 1, day(1)), (1, 2, day(1) + dt.timedelta(days=90)), (2, 3, day(1)), (2, 4, day(1) + late),
              (4, 5, day(1)), (4, 6, day(1)), (4, 7, None), (3, 8, day(1))]
    orders = spark.createDataFrame(bought, "CustomerID long, OrderID long, OrderDate timestamp")
    assert rows(U.repeat_purchase_rate(customers, orders)) == [
        (dt.date(2025, 1, 1), 2, 1, 0.5), (dt.date(2025, 6, 1), 1, 1, 1.0)]


def test_an_order_reaches_a_status_at_its_earliest_update(spark, orders):
    versions = spark.createDataFrame(
        [(1, "shipped", day(2, 2, 23)), (1, " SHIPPED ", day(2, 1, 23)), (1, "Completed", None), (3, "Cancelled", day(4)),
         (4, "Completed", day(2, 28))], "OrderID long, Status string, UpdatedAt timestamp")
    assert rows(U.order_fulfilment_times(orders, versions)) == [
        (None, None, 1, 0, 0, 1, None, None), ("App", dt.date(2025, 5, 1), 1, 0, 0, 0, None, None),
        ("Web", dt.date(2025, 1, 1), 1, 1, 0, 0, 1.0, None), ("Web", dt.date(2025, 3, 1), 1, 0, 1, 0, None, -1.0)]


def test_lines_are_compared_with_the_price_of_their_time(spark):
    products = spark.createDataFrame(
        [(7, D("10.00"), day(2), day(2)), (7, D("11.00"), day(2), day(1)), (7, D("-1.00"), day(3), day(3)),
         (7, D("0.00"), day(4), day(4)), (7, D("99.00"), None, day(5))],
        "ProductID long, UnitPrice decimal(10,2), UpdatedAt timestamp, _ingested_at timestamp")
    sold = [(7, day(1), 1), (7, day(2), 2), (7, day(3), 1), (7, day(4), 3), (7, None, 1), (8, day(4), 1)]
    lines = spark.createDataFrame([(*line, D("9.00")) for line in sold] + [(7, day(2), 1, None)],
                                  "ProductID long, OrderDate timestamp, Quantity int, HistoricalUnitPrice decimal(10,2)")
    assert rows(U.list_price_deviation(lines, U.list_price_history(products))) == [
        (7, 6, 2, D("20.00"), D("45.00"), D("25.00")), (8, 1, 0, D("0.00"), D("0.00"), D("0.00"))]


def test_pairs_are_counted_once_an_order(spark):
    lines = spark.createDataFrame([(1, 7), (1, 8), (1, 7), (2, 7), (3, 9), (3, 8), (3, 7)], "OrderID long, ProductID long")
    assert rows(U.products_bought_together(lines)) == [(7, 8, 2, 3, 2, 1.0), (7, 9, 1, 3, 1, 1.0), (8, 9, 1, 2, 1, 1.5)]


def test_books_change_with_late_rows(spark):
    orders = spark.createDataFrame(
        [(1, 1, day(1), D("100.00"), day(1, 9), day(1, 9)), (1, 1, day(2), D("80.00"), day(3, 9), day(3, 9)),
         (2, 2, day(1), D("5.00"), day(1, 9), day(1, 9)), (3, 1, None, D("7.00"), day(1, 9), day(1, 9)),
         (4, 9, day(1), D("3.00"), day(1, 9), day(1, 9)), (5, 1, day(1), None, day(2, 9), day(2, 9))],
        "OrderID long, CustomerID long, OrderDate timestamp, TotalAmount decimal(12,2), UpdatedAt timestamp, "
        "_ingested_at timestamp")
    customers = spark.createDataFrame([(1, day(1)), (1, day(4)), (2, day(2, 20))], "CustomerID long, _ingested_at timestamp")
    january, february, march = (dt.date(2025, m, 1) for m in (1, 2, 3))
    assert rows(U.revenue_restatements(orders, customers)) == [
        (january, january, 1, D("100.00"), D("100.00")), (january, february, 3, D("105.00"), D("5.00")),
        (january, march, 2, D("5.00"), D("-100.00")), (february, march, 1, D("80.00"), D("80.00"))]

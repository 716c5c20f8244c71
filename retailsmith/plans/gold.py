"""Gold layer: the star schema over the silver datasets.

Dimensions: versioned customers (type 2) and their current view, products
(type 1) and a calendar.  Facts: order lines, order headers with the customer
attributes valid at order time, payments and support tickets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailsmith.functions import keys as K
from retailsmith.operators import history as H
from retailsmith.operators.joins import point_in_time_join
from retailsmith.plans.silver import CUSTOMER_COLUMNS

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

CURRENT_CUSTOMER_COLUMNS = ["CustomerID", "FullName", "Email", "Phone", "City", "Country",
                            "Segment", "SignupDate"]


def dim_customer(silver_customers: DataFrame) -> DataFrame:
    """Type-2 customer history keyed by CustomerID, sequenced by UpdatedAt.

    Rows with NULL UpdatedAt are left out (see ``quarantined_customer_changes``).
    """
    return H.scd2_versions(silver_customers, "CustomerID", "UpdatedAt", CUSTOMER_COLUMNS)


def quarantined_customer_changes(silver_customers: DataFrame) -> DataFrame:
    """Customer changes that cannot be placed in the history (NULL UpdatedAt)."""
    return silver_customers.filter(F.col("UpdatedAt").isNull())


def dim_customer_current(silver_customers: DataFrame) -> DataFrame:
    """One row per customer: the version with the greatest UpdatedAt."""
    current = H.current_versions(silver_customers, "CustomerID", "UpdatedAt", CUSTOMER_COLUMNS)
    return current.select(*CURRENT_CUSTOMER_COLUMNS)


def customer_segment_changes(history: DataFrame) -> DataFrame:
    """Every real segment change (both sides known and different) in the history."""
    t = H.attribute_transitions(history, "CustomerID", "Segment", carry=["FullName"])
    return t.select("CustomerID", "FullName", F.col("_from").alias("LastSegment"),
                    F.col("_to").alias("NewSegment"), F.col("_start").alias("StartDate"),
                    F.col("_end").alias("EndDate"), F.col("_change").alias("ChangeDate"))


def ordered_segment_history(changes: DataFrame) -> DataFrame:
    """Segment changes sorted by customer, then start (a range-partitioned global sort)."""
    return changes.orderBy("CustomerID", "StartDate")


def tracked_attribute_history(history: DataFrame) -> DataFrame:
    """Versions that open only when Segment, City or Country change."""
    return H.tracked_history(history, "CustomerID", ["Segment", "City", "Country"],
                             ["CustomerID", "FullName", "Email", "Phone", "City", "Country", "Segment"])


def dim_product(silver_products: DataFrame) -> DataFrame:
    return silver_products.select("ProductID", "SKU", "ProductName", "Category", "Description",
                                  F.col("UnitPrice").alias("CurrentUnitPrice"), "Status",
                                  "CreatedAt", "UpdatedAt")


def calendar(days: DataFrame) -> DataFrame:
    """Calendar attributes for a one-column DataFrame of dates named ``Date``."""
    d = F.col("Date")
    dow = F.dayofweek(d)
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("DateSK"), d,
        F.year(d).alias("Year"), F.quarter(d).alias("Quarter"), F.month(d).alias("Month"),
        F.date_format(d, "MMMM").alias("MonthName"), F.dayofmonth(d).alias("Day"),
        dow.alias("DayOfWeek"), F.date_format(d, "EEEE").alias("DayName"),
        dow.isin(1, 7).alias("IsWeekend"))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (4,018 rows by default)."""
    one = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("Date"))
    return calendar(one)


def dim_date_from_data(*dated: DataFrame) -> DataFrame:
    """A calendar spanning exactly the dates present in the given one-column frames.

    The bounds come from one small aggregate; the days are generated from it
    without any join, so the calendar's size depends on the date range only.
    """
    dates = None
    for df in dated:
        col = df.columns[0]
        d = df.select(F.to_date(F.col(col)).alias("d")).filter(F.col("d").isNotNull())
        dates = d if dates is None else dates.unionByName(d)
    bounds = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).filter(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("Date"))
    return calendar(days)


def fact_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Line-grain sales fact; OrderTotalAmount repeats per line and must not be summed."""
    o = orders.select("OrderID", F.col("CustomerID").alias("_cust"), "OrderDate", "Channel",
                      F.col("Status").alias("OrderStatus"),
                      F.col("TotalAmount").alias("OrderTotalAmount"),
                      F.col("CreatedAt").alias("_order_created"))
    i = items.select("OrderItemID", "OrderID", "ProductID", "Quantity", "UnitPrice")
    j = i.join(o, "OrderID", "inner")
    return j.select(
        "OrderItemID", "OrderID", K.unknown_member("_cust").alias("CustomerID"), "ProductID",
        K.date_key("OrderDate").alias("OrderDateSK"), "OrderDate", "Channel", "OrderStatus",
        "Quantity", F.col("UnitPrice").alias("HistoricalUnitPrice"),
        K.line_total("Quantity", "UnitPrice").alias("LineTotalAmount"),
        "OrderTotalAmount", F.col("_order_created").alias("CreatedAt"))


def fact_order_items(items: DataFrame) -> DataFrame:
    return items.select("OrderItemID", "OrderID", "ProductID", "Quantity", "UnitPrice",
                        K.line_total("Quantity", "UnitPrice").alias("LineTotalAmount"), "CreatedAt")


def fact_order_headers(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Order-grain fact with the segment, city and country valid at the order time."""
    o = orders.select("OrderID", "CustomerID", "OrderDate",
                      K.date_key("OrderDate").alias("OrderDateSK"), "Channel",
                      F.col("Status").alias("OrderStatus"), "TotalAmount")
    j = point_in_time_join(o, history, "CustomerID", "OrderDate", ["Segment", "City", "Country"],
                           prefix="Customer")
    return j.select("OrderID", "CustomerID", "OrderDate", "OrderDateSK", "Channel", "OrderStatus",
                    "TotalAmount", "CustomerSegment", "CustomerCity", "CustomerCountry")


def fact_payments(payments: DataFrame) -> DataFrame:
    return payments.select("PaymentID", "OrderID", K.date_key("PaymentDate").alias("PaymentDateSK"),
                           "PaymentDate", "PaymentMethod", "Amount",
                           F.col("Status").alias("PaymentStatus"), "CreatedAt")


def fact_support_tickets(tickets: DataFrame) -> DataFrame:
    closed = F.col("Status").isin("Closed", "Resolved") & F.col("UpdatedAt").isNotNull()
    return tickets.select(
        "TicketID", K.unknown_member("CustomerID").alias("CustomerID"),
        K.date_key("CreatedAt").alias("CreatedDateSK"), "CreatedAt", "UpdatedAt", "Subject",
        F.col("Status").alias("TicketStatus"), "Priority",
        F.when(closed, K.whole_second_days("CreatedAt", "UpdatedAt")).alias("ResolutionTimeDays"))

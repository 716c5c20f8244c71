"""Dashboard measures and business aggregates over the star schema.

Revenue is summed at order grain (one term per order), never over the line
fact, where an order's total repeats on each of its lines.  Every aggregate
is a hash/sort aggregate with a partial (map-side) step, so a customer or
channel holding a large share of the orders is pre-combined before the
shuffle.  Calendar lookups broadcast the fixed-size date dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailsmith.functions.keys import fractional_days, whole_second_days

MONEY = "decimal(22,2)"


def _revenue(col: str = "TotalAmount") -> F.Column:
    return F.sum(col).cast(MONEY)


def kpi_total_revenue(orders: DataFrame) -> DataFrame:
    return orders.agg(_revenue().alias("TotalRevenue"))


def kpi_average_order_value(orders: DataFrame) -> DataFrame:
    # OrderID is unique in silver orders, so count(OrderID) is the distinct count.
    return orders.agg(F.try_divide(F.sum("TotalAmount"), F.count("OrderID")).cast("double")
                      .alias("AverageOrderValue"))


def kpi_total_orders(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count("OrderID").alias("TotalOrders"))


def kpi_open_tickets(tickets: DataFrame) -> DataFrame:
    return tickets.agg(F.count_if(F.col("Status") == "Open").alias("OpenTickets"))


def kpi_avg_resolution_days(ticket_facts: DataFrame) -> DataFrame:
    return ticket_facts.agg(F.avg("ResolutionTimeDays").cast("double").alias("AvgResolutionDays"))


def dashboard_measures(orders: DataFrame, tickets: DataFrame, ticket_facts: DataFrame) -> DataFrame:
    """All scalar cards from one aggregate over one snapshot.

    Orders and tickets are stacked into one narrow frame and aggregated with
    conditional aggregates: one pass, no join between the single-row results.
    """
    o = orders.select(F.lit("o").alias("_src"), "OrderID", "TotalAmount",
                      F.lit(None).cast("string").alias("Status"),
                      F.lit(None).cast("double").alias("ResolutionTimeDays"))
    t = ticket_facts.select(F.lit("t").alias("_src"), F.lit(None).cast("bigint").alias("OrderID"),
                            F.lit(None).cast("decimal(12,2)").alias("TotalAmount"),
                            F.col("TicketStatus").alias("Status"), "ResolutionTimeDays")
    both = o.unionByName(t)
    is_order = F.col("_src") == "o"
    return both.agg(
        _revenue().alias("TotalRevenue"),
        F.try_divide(F.sum("TotalAmount"), F.count_if(is_order)).cast("double").alias("AverageOrderValue"),
        F.count_if(is_order).alias("TotalOrders"),
        F.count_if((F.col("_src") == "t") & (F.col("Status") == "Open")).alias("OpenTickets"),
        F.avg("ResolutionTimeDays").cast("double").alias("AvgResolutionDays"))


def revenue_by_channel(orders: DataFrame) -> DataFrame:
    return orders.groupBy("Channel").agg(_revenue().alias("Revenue"), F.count("*").alias("Orders"))


def _with_calendar(orders: DataFrame, dates: DataFrame) -> DataFrame:
    # The calendar has a fixed number of rows (one per day of a bounded range),
    # so broadcasting it is safe at any data volume.
    return orders.join(F.broadcast(dates), F.to_date("OrderDate") == dates["Date"], "inner")


def revenue_by_month(orders: DataFrame, dates: DataFrame) -> DataFrame:
    return (_with_calendar(orders, dates).groupBy("Month", "MonthName")
            .agg(_revenue().alias("Revenue"), F.count("*").alias("Orders")))


def revenue_by_year(orders: DataFrame, dates: DataFrame) -> DataFrame:
    return (_with_calendar(orders, dates).groupBy("Year")
            .agg(_revenue().alias("Revenue"), F.count("*").alias("Orders")))


def customers_by(current_customers: DataFrame, attribute: str) -> DataFrame:
    return current_customers.groupBy(attribute).agg(F.count("*").alias("Customers"))


def _lines_with_products(lines: DataFrame, products: DataFrame, cols: list[str]) -> DataFrame:
    return lines.join(products.select("ProductID", *cols), "ProductID", "inner")


def orders_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    j = _lines_with_products(lines, products, ["Category"])
    return j.groupBy("Category").agg(F.count_distinct("OrderID").alias("Orders"))


def top_products(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` product names by units sold; ties by name (code points), NULL last."""
    j = _lines_with_products(lines, products, ["ProductName"])
    units = j.groupBy("ProductName").agg(F.sum("Quantity").cast("bigint").alias("UnitsSold"))
    order = [F.col("UnitsSold").desc(), F.col("ProductName").asc_nulls_last()]
    top = units.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("Rank"),
                      "ProductName", "UnitsSold")


def top_customers_by_revenue(orders: DataFrame, k: int = 20) -> DataFrame:
    per = (orders.groupBy("CustomerID")
           .agg(_revenue().alias("Revenue"), F.count("*").alias("Orders"))
           .filter(F.col("Revenue").isNotNull()))
    order = [F.col("Revenue").desc(), F.col("CustomerID").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("Rank"),
                      "CustomerID", "Revenue", "Orders")


def revenue_by_segment_at_order_time(order_headers: DataFrame) -> DataFrame:
    return (order_headers.groupBy(F.year("OrderDate").alias("Year"), "CustomerSegment")
            .agg(F.count("*").alias("Orders"), _revenue().alias("Revenue")))


def segment_migration_matrix(changes: DataFrame) -> DataFrame:
    return (changes.groupBy(F.year("ChangeDate").alias("Year"), "LastSegment", "NewSegment")
            .agg(F.count("*").alias("Changes"), F.count_distinct("CustomerID").alias("Customers")))


def monthly_category_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    j = _lines_with_products(lines, products, ["Category"])
    return (j.groupBy(F.trunc(F.to_date("OrderDate"), "month").alias("MonthStart"), "Category")
            .agg(F.sum("LineTotalAmount").cast("decimal(31,2)").alias("LineRevenue"),
                 F.sum("Quantity").cast("bigint").alias("Units"),
                 F.count_distinct("OrderID").alias("Orders")))


def payment_method_summary(payments: DataFrame) -> DataFrame:
    return (payments.groupBy("PaymentMethod", "Status")
            .agg(F.count("*").alias("Payments"), _revenue("Amount").alias("Amount"),
                 F.count_distinct("OrderID").alias("Orders"),
                 F.count_if(F.col("payment_attempt_number") > 1).alias("Retries"),
                 F.count_if(F.col("amount_mismatch_flag")).alias("Mismatches")))


def daily_orders_by_channel(orders: DataFrame) -> DataFrame:
    return (orders.groupBy(F.to_date("OrderDate").alias("OrderDay"), "Channel")
            .agg(F.count("*").alias("Orders"), _revenue().alias("Revenue"),
                 F.count_if(F.col("Status") == "Cancelled").alias("Cancelled")))


def ticket_backlog_by_priority(tickets: DataFrame, as_of: dt.datetime) -> DataFrame:
    at = F.lit(as_of).cast("timestamp")
    backlog = tickets.filter(F.col("Status").isin("Open", "In Progress") & (F.col("CreatedAt") <= at))
    return (backlog.groupBy("Priority", "Status")
            .agg(F.count("*").alias("Tickets"), F.min("CreatedAt").alias("OldestCreatedAt"),
                 F.avg(fractional_days(F.col("CreatedAt"), at)).alias("AvgAgeDays")))


def ticket_resolution_by_priority(ticket_facts: DataFrame) -> DataFrame:
    closed = ticket_facts.filter(F.col("ResolutionTimeDays").isNotNull())
    return (closed.groupBy("Priority", F.trunc(F.to_date("CreatedAt"), "month").alias("MonthStart"))
            .agg(F.count("*").alias("ClosedTickets"),
                 F.avg("ResolutionTimeDays").alias("AvgResolutionDays"),
                 F.max("ResolutionTimeDays").alias("MaxResolutionDays")))


def ticket_days_to_update(tickets: DataFrame) -> DataFrame:
    return tickets.select("TicketID", "Status",
                          whole_second_days("CreatedAt", "UpdatedAt").alias("DaysToUpdate"))


def customer_360(current: DataFrame, orders: DataFrame, tickets: DataFrame,
                 changes: DataFrame) -> DataFrame:
    """One profile row per current customer.

    Each side is aggregated to one row per customer first (partial aggregates
    absorb hot customers), so the left joins never fan out.
    """
    o = orders.groupBy("CustomerID").agg(
        F.count("*").alias("Orders"), _revenue().alias("_rev"),
        F.min("OrderDate").alias("FirstOrderDate"), F.max("OrderDate").alias("LastOrderDate"))
    t = tickets.groupBy("CustomerID").agg(
        F.count("*").alias("Tickets"),
        F.count_if(F.col("Status").isin("Open", "In Progress")).alias("OpenTickets"))
    s = changes.groupBy("CustomerID").agg(F.count("*").alias("SegmentChanges"))
    j = (current.select("CustomerID", "FullName", "Country", "Segment")
         .join(o, "CustomerID", "left").join(t, "CustomerID", "left").join(s, "CustomerID", "left"))
    zero = F.lit(0).cast("bigint")
    return j.select("CustomerID", "FullName", "Country", "Segment",
                    F.coalesce("Orders", zero).alias("Orders"),
                    F.coalesce("_rev", F.lit(0).cast(MONEY)).alias("Revenue"),
                    "FirstOrderDate", "LastOrderDate",
                    F.coalesce("Tickets", zero).alias("Tickets"),
                    F.coalesce("OpenTickets", zero).alias("OpenTickets"),
                    F.coalesce("SegmentChanges", zero).alias("SegmentChanges"))


def signup_cohort_retention(current: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly signup cohorts and their ordering customers per month offset.

    Orders are first reduced to distinct (customer, order month) pairs, so a
    customer with many orders contributes one row per month to the join.
    """
    cohorts = (current.filter(F.col("SignupDate").isNotNull())
               .select("CustomerID", F.trunc("SignupDate", "month").alias("CohortMonth")))
    sizes = cohorts.groupBy("CohortMonth").agg(F.count("*").alias("CohortSize"))
    months = (orders.filter(F.col("OrderDate").isNotNull())
              .select("CustomerID", F.trunc(F.to_date("OrderDate"), "month").alias("_m")).distinct())
    offset = ((F.year("_m") - F.year("CohortMonth")) * 12 + F.month("_m") - F.month("CohortMonth"))
    active = (months.join(cohorts, "CustomerID", "inner")
              .withColumn("MonthOffset", offset.cast("int")).filter(F.col("MonthOffset") >= 0)
              .groupBy("CohortMonth", "MonthOffset")
              .agg(F.count_distinct("CustomerID").alias("ActiveCustomers")))
    return active.join(sizes, "CohortMonth", "inner").select(
        "CohortMonth", "MonthOffset", "ActiveCustomers", "CohortSize")


def discontinued_product_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    disc = products.filter(F.col("Status") == "Discontinued").select(
        "ProductID", "ProductName", F.col("UpdatedAt").alias("_disc_at"))
    sold = lines.join(disc, "ProductID", "inner").filter(F.col("OrderDate") > F.col("_disc_at"))
    return (sold.groupBy("ProductID", "ProductName")
            .agg(F.count("*").alias("Lines"), F.sum("Quantity").cast("bigint").alias("Units"),
                 F.sum("LineTotalAmount").cast("decimal(31,2)").alias("Revenue"),
                 F.max("OrderDate").alias("LastOrderDate")))


def order_lines_enriched(lines: DataFrame, dates: DataFrame, products: DataFrame,
                         current: DataFrame) -> DataFrame:
    """Each sales line with calendar, product and current-customer attributes.

    All lookups are left joins on keys unique in the looked-up table, so no
    line is dropped or repeated.  The calendar is fixed-size and broadcast.
    """
    d = dates.select(F.col("DateSK").alias("OrderDateSK"), "Year", "Month")
    p = products.select("ProductID", "ProductName", "Category")
    c = current.select("CustomerID", "Country", "Segment")
    j = (lines.join(F.broadcast(d), "OrderDateSK", "left").join(p, "ProductID", "left")
         .join(c, "CustomerID", "left"))
    return j.select("OrderItemID", "OrderID", "OrderDate", "Year", "Month", "Channel", "OrderStatus",
                    "ProductID", "ProductName", "Category", "CustomerID", "Country", "Segment",
                    "Quantity", "LineTotalAmount")


def approx_order_total_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of order totals per channel.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    rank error is at most n / accuracy whatever the group size.
    """
    o = orders.filter(F.col("TotalAmount").isNotNull())
    q = F.percentile_approx(F.col("TotalAmount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (o.groupBy("Channel").agg(F.count("*").alias("orders"), q.alias("_q"))
            .select("Channel", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))

"""What happened after an order, a payment, a price or a month end.

Each report follows rows through later events: retries after failed payments,
second orders, status changes, sales after a price change, and corrections to
months already reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailsmith.functions import cleanse as C
from retailsmith.functions.keys import fractional_days
from retailsmith.operators.dedup import latest_per_key
from retailsmith.operators.history import END, START, scd2_versions
from retailsmith.operators.ranges import as_of_join
from retailsmith.session import stored

HOUR_MICROS = 3_600_000_000


def _month(column: str) -> F.Column:
    return F.trunc(column, "month")


def payment_retry_outcomes(payments: DataFrame) -> DataFrame:
    """Per payment method: failed attempts, those approved later on the same order, and the hours until then."""
    later = (Window.partitionBy("OrderID").orderBy(F.desc("payment_attempt_number"))
             .rowsBetween(Window.unboundedPreceding, -1))
    # Attempts are read backwards, so the last approval met is the next one in time.
    approved = F.when(F.col("Status") == "Approved", F.struct("CreatedAt"))
    retry = F.last(approved, ignorenulls=True).over(later)
    failed = (payments.select("PaymentMethod", "Status", "CreatedAt", retry.alias("retry"))
              .filter("Status = 'Failed'"))
    hours = (F.unix_micros("retry.CreatedAt") - F.unix_micros("CreatedAt")) / F.lit(float(HOUR_MICROS))
    return (failed.groupBy("PaymentMethod")
            .agg(F.count("*").alias("FailedAttempts"), F.count("retry").alias("Recovered"),
                 F.avg(hours).alias("AvgHoursToApproval"))
            .select("PaymentMethod", "FailedAttempts", "Recovered",
                    (F.col("Recovered") / F.col("FailedAttempts")).alias("RecoveryRate"), "AvgHoursToApproval"))


def repeat_purchase_rate(current_customers: DataFrame, orders: DataFrame, days: int = 90) -> DataFrame:
    """Per signup month: buyers, and those whose second order came within ``days`` of the first.

    Only the two earliest orders matter; the rank limit also runs before the
    shuffle, so a customer with very many orders sends two per input partition.
    """
    earliest = Window.partitionBy("CustomerID").orderBy("OrderDate", "OrderID")
    two = (orders.filter("OrderDate IS NOT NULL").select("CustomerID", "OrderID", "OrderDate")
           .withColumn("rank", F.row_number().over(earliest)).filter("rank <= 2"))
    gap = F.unix_micros(F.max("OrderDate")) - F.unix_micros(F.min("OrderDate"))
    buyers = two.groupBy("CustomerID").agg(((F.count("*") == 2) & (gap <= days * 24 * HOUR_MICROS)).alias("repeats"))
    cohorts = (current_customers.filter("SignupDate IS NOT NULL")
               .select("CustomerID", _month("SignupDate").alias("CohortMonth")))
    return (cohorts.join(buyers, "CustomerID").groupBy("CohortMonth")
            .agg(F.count("*").alias("Buyers"), F.count_if("repeats").alias("RepeatBuyers"))
            .withColumn("RepeatRate", F.col("RepeatBuyers") / F.col("Buyers")))


def order_fulfilment_times(orders: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Per channel and order month: orders that were ever shipped, completed or cancelled, and the days it took.

    An order reaches a status at the earliest update that carries it, in any
    of its bronze versions.
    """
    status = C.clean_order_status("Status")
    reached = (raw_orders.filter("OrderID IS NOT NULL").groupBy("OrderID")
               .agg(*(F.min(F.when(status == name, F.col("UpdatedAt"))).alias(name)
                      for name in ("Shipped", "Completed", "Cancelled"))))
    return (orders.select("OrderID", "Channel", "OrderDate", _month("OrderDate").alias("OrderMonth"))
            .join(reached, "OrderID", "left").groupBy("Channel", "OrderMonth")
            .agg(F.count("*").alias("Orders"), F.count("Shipped").alias("Shipped"),
                 F.count("Completed").alias("Completed"), F.count("Cancelled").alias("Cancelled"),
                 F.avg(fractional_days("OrderDate", "Shipped")).alias("AvgDaysToShip"),
                 F.avg(fractional_days("OrderDate", "Completed")).alias("AvgDaysToComplete")))


def list_price_history(raw_products: DataFrame) -> DataFrame:
    """List price of every product over time; a negative price is unknown (null)."""
    products = raw_products.filter("ProductID IS NOT NULL")
    columns = [c for c in products.columns if c != "_ingested_at"]
    return (scd2_versions(products, "ProductID", "UpdatedAt", columns)
            .select("ProductID", F.when(F.col("UnitPrice") >= 0, F.col("UnitPrice")).alias("ListPrice"), START, END))


def list_price_deviation(order_lines: DataFrame, price_history: DataFrame) -> DataFrame:
    """Per product: what its lines sold for against the list prices valid at the order time.

    Lines and prices are merged in order of time, day by day, so neither a product
    with very many prices nor one with a large share of the lines slows it.
    """
    lines = as_of_join(order_lines, price_history, ["ProductID"], "OrderDate", START, ["ListPrice"])
    compared = F.col("ListPrice").isNotNull() & F.col("HistoricalUnitPrice").isNotNull()

    def amount(price: str) -> F.Column:
        total = F.sum(F.when(compared, F.col("Quantity").cast("decimal(10,0)") * F.col(price)))
        return F.coalesce(total, F.lit(0)).cast("decimal(31,2)")

    return (lines.groupBy("ProductID")
            .agg(F.count("*").alias("Lines"), F.count_if(compared).alias("ComparedLines"),
                 amount("ListPrice").alias("ListAmount"), amount("HistoricalUnitPrice").alias("SoldAmount"))
            .withColumn("Deviation", (F.col("SoldAmount") - F.col("ListAmount")).cast("decimal(32,2)")))


def products_bought_together(order_lines: DataFrame) -> DataFrame:
    """Pairs of products found in the same order, with their lift over chance.

    Pairs form within one order only, so the work grows with the number of
    orders and the square of what a single order holds.
    """
    baskets = stored(order_lines.select("OrderID", "ProductID").distinct(), "baskets")
    total = baskets.select("OrderID").distinct().count()
    sold = baskets.groupBy("ProductID").agg(F.count("*").alias("n"))
    a, b = (baskets.withColumnRenamed("ProductID", name) for name in ("ProductA", "ProductB"))
    pairs = (a.join(b, "OrderID").filter("ProductA < ProductB")
             .groupBy("ProductA", "ProductB").agg(F.count("*").alias("Orders")))
    for side in "AB":
        pairs = pairs.join(sold.select(F.col("ProductID").alias(f"Product{side}"), F.col("n").alias(f"Orders{side}")),
                           f"Product{side}")
    lift = F.col("Orders") * F.lit(float(total)) / (F.col("OrdersA").cast("double") * F.col("OrdersB"))
    return pairs.select("ProductA", "ProductB", "Orders", "OrdersA", "OrdersB", lift.alias("Lift"))


def revenue_restatements(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """How the orders and revenue of a month changed from one month end to the next.

    An order version counts from the month in which it and its customer were
    known until the month in which a newer version arrives.  Both ends become
    signed entries, so the books of all month ends are running sums and no
    month end is computed on its own.
    """
    known = raw_orders.filter("OrderID IS NOT NULL AND _ingested_at IS NOT NULL").withColumn("known", _month("_ingested_at"))
    by_month = latest_per_key(known.drop("_rescued_data"), ["OrderID", "known"], ["_ingested_at", "UpdatedAt"])
    replaced = F.lead("known").over(Window.partitionBy("OrderID").orderBy("known"))
    versions = by_month.select("CustomerID", _month("OrderDate").alias("OrderMonth"), "TotalAmount", "known",
                               replaced.alias("replaced"))
    first_known = (raw_customers.filter("CustomerID IS NOT NULL AND _ingested_at IS NOT NULL").groupBy("CustomerID")
                   .agg(F.min(_month("_ingested_at")).alias("customer_known")))
    # Stored, so that adaptive execution can split a customer with a large share of the orders.
    counted = (stored(versions, "order-versions").join(stored(first_known, "customers-known"), "CustomerID")
               .withColumn("start", F.greatest("known", "customer_known"))
               .filter("OrderMonth IS NOT NULL AND (replaced IS NULL OR start < replaced)"))
    amount = F.coalesce("TotalAmount", F.lit(0).cast("decimal(12,2)"))
    entries = F.array(F.struct(F.col("start").alias("KnownMonth"), F.lit(1).alias("n"), amount.alias("amount")),
                      F.struct(F.col("replaced").alias("KnownMonth"), F.lit(-1).alias("n"), (-amount).alias("amount")))
    changes = (counted.select("OrderMonth", F.inline(entries)).filter("KnownMonth IS NOT NULL")
               .groupBy("OrderMonth", "KnownMonth")
               .agg(F.sum("n").alias("n"), F.sum("amount").cast("decimal(23,2)").alias("RevenueChange"))
               .filter("n <> 0 OR RevenueChange <> 0"))
    so_far = Window.partitionBy("OrderMonth").orderBy("KnownMonth")
    return changes.select("OrderMonth", "KnownMonth", F.sum("n").over(so_far).alias("Orders"),
                          F.sum("RevenueChange").over(so_far).cast("decimal(22,2)").alias("Revenue"), "RevenueChange")

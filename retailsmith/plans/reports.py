"""Data quality, referential and reconciliation reports.

These make visible what the silver layer silently rejects or tolerates:
orphans with a reason, shared attributes, totals that do
not add up, unpaid orders and out-of-order customer changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailsmith.operators.components import connected_components
from retailsmith.operators.joins import missing_parent
from retailsmith.plans.silver import newest_versions
from retailsmith.session import stored

MONEY = "decimal(22,2)"


def orphan_quarantine(raw: dict[str, DataFrame], orders: DataFrame, products: DataFrame,
                      customer_keys: DataFrame) -> DataFrame:
    """Newest-version rows rejected for a missing parent, with the reason."""
    def rows(df, entity, key, parent, reason):
        return df.select(F.lit(entity).alias("entity"), F.col(key).alias("record_id"),
                         F.col(parent).alias("parent_id"), F.lit(reason).alias("reason"))

    o = missing_parent(newest_versions(raw["raw_orders"], "OrderID"), customer_keys, "CustomerID")
    items = newest_versions(raw["raw_order_items"], "OrderItemID", with_updated_at=False)
    no_order = missing_parent(items, orders, "OrderID")
    no_product = missing_parent(items.join(orders.select("OrderID"), "OrderID", "left_semi"),
                                products, "ProductID")
    p = missing_parent(newest_versions(raw["raw_payments"], "PaymentID"), orders, "OrderID")
    t = missing_parent(newest_versions(raw["raw_support_tickets"], "TicketID"), customer_keys, "CustomerID")
    return (rows(o, "orders", "OrderID", "CustomerID", "missing_customer")
            .unionByName(rows(no_order, "order_items", "OrderItemID", "OrderID", "missing_order"))
            .unionByName(rows(no_product, "order_items", "OrderItemID", "ProductID", "missing_product"))
            .unionByName(rows(p, "payments", "PaymentID", "OrderID", "missing_order"))
            .unionByName(rows(t, "support_tickets", "TicketID", "CustomerID", "missing_customer")))


def duplicate_attribute_report(current_customers: DataFrame, products: DataFrame) -> DataFrame:
    """Emails held by several customers and SKUs held by several products."""
    def shared(df, attribute, value, key):
        g = (df.filter(F.col(value).isNotNull()).groupBy(F.col(value).alias("value"))
             .agg(F.count_distinct(key).alias("key_count"),
                  F.sort_array(F.collect_set(F.col(key).cast("bigint"))).alias("keys"))
             .filter(F.col("key_count") >= 2))
        return g.select(F.lit(attribute).alias("attribute"), "value", "key_count", "keys")
    return (shared(current_customers, "email", "Email", "CustomerID")
            .unionByName(shared(products, "sku", "SKU", "ProductID")))


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's header total against the exact sum of its valid lines."""
    lines = items.groupBy("OrderID").agg(
        F.count("*").alias("LineCount"),
        F.sum(F.when(F.col("UnitPrice").isNotNull(), F.col("Quantity").cast("decimal(10,0)") * F.col("UnitPrice")))
        .cast("decimal(32,2)").alias("LinesTotal"))
    j = orders.select("OrderID", "TotalAmount").join(lines, "OrderID", "left")
    count = F.coalesce("LineCount", F.lit(0).cast("bigint"))
    diff = (F.col("TotalAmount") - F.col("LinesTotal")).cast("decimal(33,2)")
    status = (F.when(count == 0, "no_lines").when(F.col("TotalAmount").isNull(), "null_total")
              .when(diff == 0, "match").otherwise("mismatch"))
    return j.select("OrderID", "TotalAmount", count.alias("LineCount"), "LinesTotal",
                    diff.alias("Difference"), status.alias("status"))


def orders_without_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    unpaid = orders.join(payments.select("OrderID"), "OrderID", "left_anti")
    return unpaid.select("OrderID", "CustomerID", "OrderDate", "Status", "TotalAmount")


def order_payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Approved payments against the order total: unknown, unpaid, paid, under- or overpaid."""
    approved = F.col("Status") == "Approved"
    per = payments.groupBy("OrderID").agg(
        F.count("*").alias("Payments"), F.count_if(approved).alias("Approved"),
        F.sum(F.when(approved, F.col("Amount"))).cast(MONEY).alias("_paid"))
    j = orders.select("OrderID", "TotalAmount").join(per, "OrderID", "left")
    zero = F.lit(0).cast("bigint")
    paid = F.coalesce("_paid", F.lit(0).cast(MONEY))
    balance = (F.col("TotalAmount") - paid).cast("decimal(23,2)")
    approved_n = F.coalesce("Approved", zero)
    tol = F.lit("0.01").cast("decimal(3,2)")
    state = (F.when(F.col("TotalAmount").isNull(), "unknown").when(approved_n == 0, "unpaid")
             .when(F.abs(balance) <= tol, "paid").when(balance > tol, "underpaid").otherwise("overpaid"))
    return j.select("OrderID", "TotalAmount", F.coalesce("Payments", zero).alias("Payments"),
                    approved_n.alias("Approved"), paid.alias("PaidAmount"), balance.alias("Balance"),
                    state.alias("state"))


def late_customer_changes(silver_customers: DataFrame) -> DataFrame:
    """Changes that arrived after a newer change of the same customer.

    A row is late when a row of the same customer with a greater UpdatedAt was
    ingested strictly earlier.  Per customer, a range window over the ingest
    time (in microseconds, frame ending one microsecond before the row) gives
    the newest change already received.
    """
    rows = (silver_customers.filter(F.col("UpdatedAt").isNotNull())
            .select("CustomerID", "UpdatedAt", "_ingested_at").distinct()
            .withColumn("_t", F.unix_micros("_ingested_at")))
    earlier = Window.partitionBy("CustomerID").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    late = (rows.withColumn("newer_updated_at", F.max("UpdatedAt").over(earlier))
            .filter(F.col("newer_updated_at") > F.col("UpdatedAt")))
    first_seen = rows.groupBy("CustomerID", F.col("UpdatedAt").alias("newer_updated_at")).agg(
        F.min("_ingested_at").alias("_newer_ingested"))
    j = late.join(first_seen, ["CustomerID", "newer_updated_at"], "inner")
    delay = F.floor((F.unix_micros("_ingested_at") - F.unix_micros("_newer_ingested")) / F.lit(86_400_000_000))
    return j.select("CustomerID", "UpdatedAt", "_ingested_at", "newer_updated_at",
                    delay.cast("int").alias("delay_days"))


def rescued_values_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per bronze table and column: rows with a rescued value, distinct texts, an example."""
    out = None
    for table, df in raw.items():
        r = df.select(F.col("_rescued_data").alias("j")).filter(F.col("j").isNotNull())
        keys = F.json_object_keys("j")
        parsed = F.from_json("j", "map<string,string>")
        kv = r.select(F.when(keys.isNull(), F.map_from_arrays(F.array(F.lit("_unparsable")), F.array("j")))
                      .otherwise(F.map_filter(parsed, lambda k, v: k != "_file_path")).alias("m"))
        ex = kv.select(F.explode("m").alias("column_name", "value"))
        agg = (ex.groupBy("column_name")
               .agg(F.count("*").alias("rescued_rows"), F.count_distinct("value").alias("distinct_values"),
                    F.min("value").alias("example"))
               .select(F.lit(table).alias("table_name"), "column_name", "rescued_rows",
                       "distinct_values", "example"))
        out = agg if out is None else out.unionByName(agg)
    return out


def duplicate_customer_groups(current_customers: DataFrame) -> DataFrame:
    """Customers that share an email or phone, directly or through a chain.

    Each shared value links its customers to the value's smallest customer (a
    star, never all pairs); groups are the connected components of the links.
    Both sides of each join are stored first: shuffles alone then feed it, and
    adaptive execution can split a value that very many customers share.
    """
    customers = stored(current_customers.select("CustomerID", "Email", "Phone"), "customer-contacts")
    edges = None
    for attr in ("Email", "Phone"):
        held = customers.select("CustomerID", F.col(attr).alias("v")).filter(F.col("v").isNotNull())
        anchor = held.groupBy("v").agg(F.min("CustomerID").alias("anchor"), F.count("*").alias("n"))
        e = (held.join(stored(anchor.filter(F.col("n") >= 2), "shared-values"), "v")
             .select(F.col("CustomerID").alias("src"), F.col("anchor").alias("dst")))
        edges = e if edges is None else edges.unionByName(e)
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count("*").alias("GroupSize"))
    return (comp.join(sizes, "component").filter(F.col("GroupSize") >= 2)
            .select(F.col("node").alias("CustomerID"), F.col("component").alias("GroupID"), "GroupSize"))

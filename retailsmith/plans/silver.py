"""Silver layer: cleaned, deduplicated and referentially checked datasets.

Each builder takes bronze DataFrames and returns the silver rows.  The
``*_checked`` builders return the rows the dataset's expectations are tested
on (before drop rules), so quality counts and the dataset share one plan.

Deduplication keeps the newest version per key (``_ingested_at``, then
``UpdatedAt``, then the remaining columns, NULL lowest).  Parent checks run
on the newest version only, so an order whose newest version names an unknown
customer is dropped even if an older version was valid, and rejection
cascades from orders to their lines and payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailsmith.functions import cleanse as C
from retailsmith.operators.dedup import latest_per_key
from retailsmith.operators.joins import require_parent
from retailsmith.operators.quality import Expectation, apply_drops

PROCESSED_AT = "_processed_at"

EXPECTATIONS = {
    "customers": [
        Expectation("customers", "valid_customer_id", "drop", "CustomerID IS NOT NULL"),
        Expectation("customers", "valid_email_format", "warn", "Email IS NULL OR Email LIKE '%@%.%'"),
    ],
    "products": [
        Expectation("products", "valid_product_id", "drop", "ProductID IS NOT NULL"),
        Expectation("products", "non_negative_price", "warn", "UnitPrice IS NULL OR UnitPrice >= 0"),
    ],
    "orders": [
        Expectation("orders", "valid_order_id", "drop", "OrderID IS NOT NULL"),
        Expectation("orders", "valid_customer_reference", "warn", "CustomerID IS NOT NULL"),
        Expectation("orders", "non_negative_total", "warn", "TotalAmount IS NULL OR TotalAmount >= 0"),
    ],
    "order_items": [
        Expectation("order_items", "valid_order_item_id", "drop", "OrderItemID IS NOT NULL"),
        Expectation("order_items", "valid_quantity", "drop", "Quantity > 0"),
        Expectation("order_items", "valid_unit_price", "warn", "UnitPrice IS NULL OR UnitPrice > 0"),
    ],
    "payments": [
        Expectation("payments", "valid_payment_id", "drop", "PaymentID IS NOT NULL"),
        Expectation("payments", "valid_amount", "warn", "Amount IS NULL OR Amount >= 0"),
    ],
    "support_tickets": [
        Expectation("support_tickets", "valid_ticket_id", "drop", "TicketID IS NOT NULL"),
    ],
}

CUSTOMER_COLUMNS = ["CustomerID", "FullName", "Email", "Phone", "City", "Country", "Segment",
                    "SignupDate", "CreatedAt", "UpdatedAt"]
PRODUCT_COLUMNS = ["ProductID", "SKU", "ProductName", "Category", "Description", "UnitPrice",
                   "had_invalid_price", "Status", "CreatedAt", "UpdatedAt"]
ORDER_COLUMNS = ["OrderID", "CustomerID", "OrderDate", "Channel", "Status", "TotalAmount",
                 "CreatedAt", "UpdatedAt"]
ORDER_ITEM_COLUMNS = ["OrderItemID", "OrderID", "ProductID", "Quantity", "UnitPrice", "CreatedAt"]
PAYMENT_COLUMNS = ["PaymentID", "OrderID", "PaymentMethod", "Amount", "Status", "PaymentDate",
                   "CreatedAt", "UpdatedAt", "payment_attempt_number", "amount_mismatch_flag"]
TICKET_COLUMNS = ["TicketID", "CustomerID", "Subject", "Body", "Status", "Priority",
                  "CreatedAt", "UpdatedAt"]


def _stamped(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns, "_ingested_at", F.current_timestamp().alias(PROCESSED_AT))


def newest_versions(raw: DataFrame, key: str, with_updated_at: bool = True) -> DataFrame:
    """Newest version per key.

    ``_rescued_data`` is not carried: it is not a silver column, and a
    tie-break on it could only choose between rows equal in every silver
    column, so leaving it out changes no result and prunes it from the scan.
    """
    order = ["_ingested_at", "UpdatedAt"] if with_updated_at else ["_ingested_at"]
    rows = raw.filter(F.col(key).isNotNull()).drop("_rescued_data")
    return latest_per_key(rows, [key], order)


def customers_checked(raw_customers: DataFrame) -> DataFrame:
    """Every bronze customer row, cleaned; works on a stream (no state)."""
    cleaned = raw_customers.select(
        F.col("CustomerID").cast("bigint").alias("CustomerID"),
        C.clean_name("FullName").alias("FullName"),
        C.clean_email("Email").alias("Email"),
        C.clean_phone("Phone").alias("Phone"),
        F.col("City"),
        C.clean_country("Country").alias("Country"),
        C.clean_segment("Segment").alias("Segment"),
        "SignupDate", "CreatedAt", "UpdatedAt", "_ingested_at")
    return _stamped(cleaned, CUSTOMER_COLUMNS)


def silver_customers(raw_customers: DataFrame) -> DataFrame:
    """Cleaned change log of customers: every version kept, NULL keys dropped."""
    return apply_drops(customers_checked(raw_customers), EXPECTATIONS["customers"])


def customer_keys(raw_customers: DataFrame) -> DataFrame:
    """Keys present in silver customers (what orders and tickets must reference).

    Keys may repeat: a semi join never fans out, and with nothing between its
    shuffle and the join, adaptive execution can split a hot customer.
    """
    return raw_customers.select("CustomerID").filter(F.col("CustomerID").isNotNull())


def products_checked(raw_products: DataFrame) -> DataFrame:
    newest = newest_versions(raw_products, "ProductID")
    cleaned = newest.select(
        "ProductID", "SKU",
        C.clean_name("ProductName").alias("ProductName"),
        C.clean_category("Category").alias("Category"),
        "Description",
        C.negative_to_null("UnitPrice").alias("UnitPrice"),
        C.is_negative("UnitPrice").alias("had_invalid_price"),
        C.clean_product_status("Status").alias("Status"),
        "CreatedAt", "UpdatedAt", "_ingested_at")
    return _stamped(cleaned, PRODUCT_COLUMNS)


def silver_products(raw_products: DataFrame) -> DataFrame:
    return apply_drops(products_checked(raw_products), EXPECTATIONS["products"])


def orders_checked(raw_orders: DataFrame, customer_keys_df: DataFrame) -> DataFrame:
    newest = require_parent(newest_versions(raw_orders, "OrderID"), customer_keys_df, "CustomerID")
    cleaned = newest.select(
        "OrderID", "CustomerID", "OrderDate",
        C.clean_channel("Channel").alias("Channel"),
        C.clean_order_status("Status").alias("Status"),
        "TotalAmount", "CreatedAt", "UpdatedAt", "_ingested_at")
    return _stamped(cleaned, ORDER_COLUMNS)


def silver_orders(raw_orders: DataFrame, customer_keys_df: DataFrame) -> DataFrame:
    return apply_drops(orders_checked(raw_orders, customer_keys_df), EXPECTATIONS["orders"])


def order_items_checked(raw_order_items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Newest line versions with a silver order and product, before the quantity rule."""
    newest = newest_versions(raw_order_items, "OrderItemID", with_updated_at=False)
    with_parents = require_parent(require_parent(newest, orders, "OrderID"), products, "ProductID")
    return _stamped(with_parents, ORDER_ITEM_COLUMNS)


def silver_order_items(raw_order_items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Newest version of each line, kept if its order and product exist and Quantity > 0.

    The quantity rule runs after deduplication: a line whose newest version
    has quantity 0 disappears even if an older version was valid.
    """
    return apply_drops(order_items_checked(raw_order_items, orders, products),
                       EXPECTATIONS["order_items"])


def payments_checked(raw_payments: DataFrame, orders: DataFrame) -> DataFrame:
    newest = newest_versions(raw_payments, "PaymentID")
    totals = orders.select("OrderID", F.col("TotalAmount").alias("_order_total"))
    joined = newest.join(totals, "OrderID", "inner")
    attempt = Window.partitionBy("OrderID").orderBy("CreatedAt", "PaymentID")
    cleaned = joined.select(
        "PaymentID", "OrderID",
        C.clean_payment_method("PaymentMethod").alias("PaymentMethod"),
        "Amount",
        C.clean_payment_status("Status").alias("Status"),
        "PaymentDate", "CreatedAt", "UpdatedAt",
        F.row_number().over(attempt).cast("int").alias("payment_attempt_number"),
        C.differs_by_more_than("Amount", "_order_total").alias("amount_mismatch_flag"),
        "_ingested_at")
    return _stamped(cleaned, PAYMENT_COLUMNS)


def silver_payments(raw_payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Newest payment versions of silver orders, numbered per order, flagged on amount."""
    return apply_drops(payments_checked(raw_payments, orders), EXPECTATIONS["payments"])


def support_tickets_checked(raw_tickets: DataFrame, customer_keys_df: DataFrame) -> DataFrame:
    newest = require_parent(newest_versions(raw_tickets, "TicketID"), customer_keys_df, "CustomerID")
    cleaned = newest.select(
        "TicketID", "CustomerID", "Subject", "Body",
        C.clean_ticket_status("Status").alias("Status"),
        C.clean_priority("Priority").alias("Priority"),
        "CreatedAt", "UpdatedAt", "_ingested_at")
    return _stamped(cleaned, TICKET_COLUMNS)


def silver_support_tickets(raw_tickets: DataFrame, customer_keys_df: DataFrame) -> DataFrame:
    return apply_drops(support_tickets_checked(raw_tickets, customer_keys_df),
                       EXPECTATIONS["support_tickets"])

"""Runnable jobs: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is a lakehouse folder holding the bronze tables
(``raw_customers.parquet`` ...).  Every job reads whole tables and derives
its result with Spark; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailsmith.operators.schema import enforce_schema
from retailsmith.plans import clickstream as CS
from retailsmith.plans import follow_ups as U
from retailsmith.plans import gold as G
from retailsmith.plans import metrics as M
from retailsmith.plans import reports as R
from retailsmith.plans.lakehouse import Lakehouse
from retailsmith.plans.refresh import (daily_refresh, publish_gold, refresh_customer_history, refresh_dataset,
                                       refresh_orphans, refresh_table, refresh_with_counts)
from retailsmith.session import derived_dir, fresh_dir, stored
from retailsmith.sources import landing
from retailsmith.sources.extract import extract_since_mark
from retailsmith.sources.sinks import export_csv, read_csv_export
from retailsmith.sources.tables import (CLICKSTREAM, LANDING_LINES, RAW_KEYS, declared_schema, read_table,
                                        stream_table)
from retailsmith.streaming.clickstream import bronze_events, run_clickstream, stream_clickstream_bronze
from retailsmith.streaming.history import run_customer_history
from retailsmith.streaming.landing import bronze_from_landing
from retailsmith.streaming.silver import run_silver_customers
from retailsmith.streaming.tables import run_to_completion

def _lh(spark: SparkSession, base_dir: str) -> Lakehouse:
    return Lakehouse(spark, base_dir)


# silver; each job replaces its stored table and logs the table's expectation counts
def _refreshed(spark: SparkSession, base_dir: str, dataset: str) -> DataFrame:
    return refresh_dataset(_lh(spark, base_dir), dataset, derived_dir(spark, base_dir))


def silver_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lh(spark, base_dir).silver_customers


def silver_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return _refreshed(spark, base_dir, "products")


def silver_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return _refreshed(spark, base_dir, "orders")


def silver_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return _refreshed(spark, base_dir, "order_items")


def silver_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _refreshed(spark, base_dir, "payments")


def silver_support_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return _refreshed(spark, base_dir, "support_tickets")


# gold
def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer history from the silver customer stream, stored with the quarantine of undated changes."""
    return refresh_customer_history(silver_customers_incremental(spark, base_dir), derived_dir(spark, base_dir))


def dim_customer_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lh(spark, base_dir).dim_customer_current


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh_table(_lh(spark, base_dir).dim_product, derived_dir(spark, base_dir), "dim_product")


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lh(spark, base_dir).dim_date


def dim_date_from_data(spark: SparkSession, base_dir: str) -> DataFrame:
    lh = _lh(spark, base_dir)
    return G.dim_date_from_data(lh.silver_orders.select("OrderDate"),
                                lh.silver_payments.select("PaymentDate"),
                                lh.silver_support_tickets.select("CreatedAt"))


def fact_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lh(spark, base_dir).fact_orders


def fact_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lh(spark, base_dir).fact_order_items


def fact_order_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with the customer as of the order time.

    Both sides are stored first: shuffles alone then feed the join, and
    adaptive execution can split a customer with a large share of the orders.
    """
    lh = _lh(spark, base_dir)
    return G.fact_order_headers(stored(lh.silver_orders, "orders"), stored(lh.dim_customer, "customer-history"))


def fact_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lh(spark, base_dir).fact_payments


def fact_support_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lh(spark, base_dir).fact_support_tickets


def customer_segment_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lh(spark, base_dir).customer_segment_changes


def ordered_segment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.ordered_segment_history(_lh(spark, base_dir).customer_segment_changes)


def tracked_attribute_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.tracked_attribute_history(_lh(spark, base_dir).dim_customer)


def customer_versions_lookup(spark: SparkSession, base_dir: str, customer_id: int = 2) -> DataFrame:
    """All history versions of one customer, oldest first."""
    h = _lh(spark, base_dir).dim_customer
    return h.filter(F.col("CustomerID") == F.lit(customer_id).cast("bigint")).orderBy("__START_AT")


# dashboard measures
def kpi_total_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.kpi_total_revenue(_lh(spark, base_dir).silver_orders)


def kpi_average_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.kpi_average_order_value(_lh(spark, base_dir).silver_orders)


def kpi_total_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.kpi_total_orders(_lh(spark, base_dir).silver_orders)


def kpi_open_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.kpi_open_tickets(_lh(spark, base_dir).silver_support_tickets)


def kpi_avg_resolution_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.kpi_avg_resolution_days(_lh(spark, base_dir).fact_support_tickets)


def dashboard_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    lh = _lh(spark, base_dir)
    return M.dashboard_measures(lh.silver_orders, lh.silver_support_tickets, lh.fact_support_tickets)


def revenue_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.revenue_by_channel(_lh(spark, base_dir).silver_orders)


def revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    lh = _lh(spark, base_dir)
    return M.revenue_by_month(lh.silver_orders, lh.dim_date)


def revenue_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    lh = _lh(spark, base_dir)
    return M.revenue_by_year(lh.silver_orders, lh.dim_date)


def customers_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.customers_by(_lh(spark, base_dir).dim_customer_current, "Country")


def customers_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.customers_by(_lh(spark, base_dir).dim_customer_current, "Segment")


def orders_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    lh = _lh(spark, base_dir)
    return M.orders_by_category(lh.fact_orders, lh.dim_product)


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    lh = _lh(spark, base_dir)
    return M.top_products(lh.fact_orders, lh.dim_product)


def top_customers_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.top_customers_by_revenue(_lh(spark, base_dir).silver_orders)


def revenue_by_segment_at_order_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.revenue_by_segment_at_order_time(fact_order_headers(spark, base_dir))


def segment_migration_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.segment_migration_matrix(_lh(spark, base_dir).customer_segment_changes)


def monthly_category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    lh = _lh(spark, base_dir)
    return M.monthly_category_revenue(lh.fact_orders, lh.dim_product)


def payment_method_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.payment_method_summary(_lh(spark, base_dir).silver_payments)


def daily_orders_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.daily_orders_by_channel(_lh(spark, base_dir).silver_orders)


def ticket_backlog_by_priority(spark: SparkSession, base_dir: str,
                               as_of: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    return M.ticket_backlog_by_priority(_lh(spark, base_dir).silver_support_tickets, as_of)


def ticket_resolution_by_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.ticket_resolution_by_priority(_lh(spark, base_dir).fact_support_tickets)


def ticket_days_to_update(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.ticket_days_to_update(_lh(spark, base_dir).silver_support_tickets)


def customer_360(spark: SparkSession, base_dir: str) -> DataFrame:
    lh = _lh(spark, base_dir)
    return M.customer_360(lh.dim_customer_current, lh.silver_orders, lh.silver_support_tickets,
                          lh.customer_segment_changes)


def signup_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    lh = _lh(spark, base_dir)
    return M.signup_cohort_retention(lh.dim_customer_current, lh.silver_orders)


def discontinued_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    lh = _lh(spark, base_dir)
    return M.discontinued_product_sales(lh.fact_orders, lh.dim_product)


def order_lines_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines with their lookups; the customers are stored first, so that a hot one can be split."""
    lh = _lh(spark, base_dir)
    return M.order_lines_enriched(lh.fact_orders, lh.dim_date, lh.dim_product,
                                  stored(lh.dim_customer_current, "current-customers"))


# quality and reconciliation reports
def _raw_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in RAW_KEYS}


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows checked and violations per silver dataset and expectation, counted by a refresh of silver."""
    return refresh_with_counts(_lh(spark, base_dir), derived_dir(spark, base_dir))


def orphan_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh_orphans(_lh(spark, base_dir), derived_dir(spark, base_dir))


def duplicate_attribute_report(spark: SparkSession, base_dir: str) -> DataFrame:
    lh = _lh(spark, base_dir)
    return R.duplicate_attribute_report(lh.dim_customer_current, lh.silver_products)


def reconcile_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    lh = _lh(spark, base_dir)
    return R.reconcile_order_totals(lh.silver_orders, lh.silver_order_items)


def orders_without_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    lh = _lh(spark, base_dir)
    return R.orders_without_payment(lh.silver_orders, lh.silver_payments)


def order_payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    lh = _lh(spark, base_dir)
    return R.order_payment_reconciliation(lh.silver_orders, lh.silver_payments)


def late_customer_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.late_customer_changes(_lh(spark, base_dir).silver_customers)


def rescued_values_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.rescued_values_report(_raw_tables(spark, base_dir))


def duplicate_customer_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.duplicate_customer_groups(_lh(spark, base_dir).dim_customer_current)


# what followed an order, a payment, a price or a month end
def payment_retry_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.payment_retry_outcomes(_lh(spark, base_dir).silver_payments)


def repeat_purchase_rate(spark: SparkSession, base_dir: str, days: int = 90) -> DataFrame:
    lh = _lh(spark, base_dir)
    return U.repeat_purchase_rate(lh.dim_customer_current, lh.silver_orders, days)


def order_fulfilment_times(spark: SparkSession, base_dir: str) -> DataFrame:
    lh = _lh(spark, base_dir)
    return U.order_fulfilment_times(lh.silver_orders, lh.raw("raw_orders"))


def list_price_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales against list prices; replaces the stored price history first."""
    lh = _lh(spark, base_dir)
    history = refresh_table(U.list_price_history(lh.raw("raw_products")), derived_dir(spark, base_dir),
                            "list_price_history")
    lines = lh.fact_orders.select("ProductID", "OrderDate", "Quantity", "HistoricalUnitPrice")
    return U.list_price_deviation(lines, history)


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.products_bought_together(_lh(spark, base_dir).fact_orders)


def revenue_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    lh = _lh(spark, base_dir)
    return U.revenue_restatements(lh.raw("raw_orders"), lh.raw("raw_customers"))


# click events
def clickstream_silver_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lh(spark, base_dir).clickstream_silver


def clickstream_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return CS.clickstream_funnel(_lh(spark, base_dir).clickstream_silver)


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return CS.session_summary(_lh(spark, base_dir).clickstream_silver)


def product_view_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return CS.product_view_conversion(_lh(spark, base_dir).clickstream_silver)


def cart_abandonment(spark: SparkSession, base_dir: str) -> DataFrame:
    return CS.cart_abandonment(_lh(spark, base_dir).clickstream_silver)


def hourly_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return CS.hourly_event_counts(_lh(spark, base_dir).clickstream_silver)


def approx_daily_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return CS.approx_daily_active_customers(_lh(spark, base_dir).clickstream_silver)


def approx_top_viewed_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return CS.approx_top_viewed_products(_lh(spark, base_dir).clickstream_silver)


def approx_order_total_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.approx_order_total_quantiles(_lh(spark, base_dir).silver_orders)


def clickstream_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return CS.clickstream_delivery_report(_lh(spark, base_dir).click_records)


# incremental (streaming) jobs; each run keeps its tables and checkpoint in a
# fresh folder under the shared spark.checkpoint.dir
def _bronze_from_landing(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    root = fresh_dir(spark, f"bronze-{entity}")
    lines = stream_table(spark, base_dir, LANDING_LINES)
    return bronze_from_landing(spark, lines, entity, f"{root}/tables", f"{root}/checkpoint")


def bronze_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bronze_from_landing(spark, base_dir, "customers")


def bronze_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bronze_from_landing(spark, base_dir, "products")


def bronze_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bronze_from_landing(spark, base_dir, "orders")


def bronze_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bronze_from_landing(spark, base_dir, "order_items")


def bronze_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bronze_from_landing(spark, base_dir, "payments")


def bronze_support_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bronze_from_landing(spark, base_dir, "support_tickets")


def landing_schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.landing_schema_drift_report(read_table(spark, base_dir, LANDING_LINES))


def landing_type_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.landing_type_inference(read_table(spark, base_dir, LANDING_LINES))


def clickstream_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_dir(spark, "clickstream")
    run_to_completion(stream_clickstream_bronze(stream_table(spark, base_dir, CLICKSTREAM), root))
    return bronze_events(spark, root)


def customer_history_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_dir(spark, "customer-history")
    return run_customer_history(spark, stream_table(spark, base_dir, "raw_customers"), root)


def silver_customers_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver customers produced by the checkpointed stream over bronze customers."""
    root = fresh_dir(spark, "silver-customers")
    return run_silver_customers(spark, stream_table(spark, base_dir, "raw_customers"),
                                f"{root}/table", f"{root}/checkpoint")


# exports, extraction and the daily job
def publish_gold_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight gold tables exported for the BI tool; (table_name, row_count) of what was written."""
    return publish_gold(_lh(spark, base_dir), derived_dir(spark, base_dir))


def silver_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver orders written as headered CSV without audit columns, read back typed."""
    orders = _lh(spark, base_dir).silver_orders
    path = fresh_dir(spark, "silver-orders-csv")
    helpers = ["_ingested_at", "_processed_at"]
    export_csv(orders, path, helpers)
    return read_csv_export(spark, path, orders.drop(*helpers).schema)


def incremental_extract_since_watermark(spark: SparkSession, base_dir: str,
                                        last_mark: dt.datetime = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc),
                                        state_dir: str | None = None) -> DataFrame:
    """raw_orders rows changed after the mark; the next mark is stored for the next run.

    Runs that share a ``state_dir`` continue from each other; without one the
    run starts from ``last_mark``.
    """
    orders = _lh(spark, base_dir).raw("raw_orders")
    return extract_since_mark(spark, orders, "UpdatedAt", state_dir or fresh_dir(spark, "orders-mark"),
                              last_mark)


def enforce_layer_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze orders held to their declared schema (additions pass, type changes are refused)."""
    return enforce_schema(_lh(spark, base_dir).raw("raw_orders"), declared_schema("raw_orders"))


def medallion_daily_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_refresh(spark, base_dir, fresh_dir(spark, "daily-refresh"))


def _click_streams(spark: SparkSession, base_dir: str, through: str) -> dict[str, DataFrame]:
    return run_clickstream(spark, stream_table(spark, base_dir, CLICKSTREAM), fresh_dir(spark, "clickstream"),
                           through=through)


def clickstream_silver_events_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver click events produced by the checkpointed bronze and silver streams."""
    return _click_streams(spark, base_dir, "silver")["silver"]


def hourly_event_counts_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly counts maintained by the checkpointed click streams (late events update their hour)."""
    return _click_streams(spark, base_dir, "hourly")["hourly"]

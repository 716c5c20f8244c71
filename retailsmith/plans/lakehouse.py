"""One lakehouse folder and the datasets derived from it.

``Lakehouse`` builds each dataset lazily from the bronze tables in a folder
and memoizes the DataFrame object, so every dataset that reads silver orders
shares one sub-plan.  Within a query Spark reuses an identical shuffle
(``ReusedExchange``) instead of computing it twice.  Nothing is collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from retailsmith.plans import clickstream as CS
from retailsmith.plans import gold as G
from retailsmith.plans import silver as S
from retailsmith.sources import clickstream as CR
from retailsmith.sources.tables import CLICKSTREAM, read_table, spread


class Lakehouse:
    def __init__(self, spark: SparkSession, base_dir: str | None,
                 tables: dict[str, DataFrame] | None = None):
        """``tables`` supplies datasets directly (bronze by table name, or any
        derived dataset by attribute name, e.g. silver read back from storage)."""
        self.spark = spark
        self.base_dir = base_dir
        self._raw: dict[str, DataFrame] = {}
        self._supplied: dict[str, DataFrame] = {}
        for name, df in (tables or {}).items():
            if name.startswith("raw_") or name == "landing_csv_lines":
                self._raw[name] = df
            else:
                self._supplied[name] = self.__dict__[name] = df

    def having(self, **tables: DataFrame) -> Lakehouse:
        """The same lakehouse with some datasets supplied, for example as stored."""
        return Lakehouse(self.spark, self.base_dir, {**self._raw, **self._supplied, **tables})

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.base_dir, name)
        return self._raw[name]

    # silver
    def checked(self, dataset: str) -> DataFrame:
        """A silver dataset before its drop rules: the rows that its expectations are tested on."""
        parents = {"orders": ["customer_keys"], "order_items": ["silver_orders", "silver_products"],
                   "payments": ["silver_orders"], "support_tickets": ["customer_keys"]}
        build = {"customers": S.customers_checked, "products": S.products_checked, "orders": S.orders_checked,
                 "order_items": S.order_items_checked, "payments": S.payments_checked,
                 "support_tickets": S.support_tickets_checked}[dataset]
        return build(self.raw(f"raw_{dataset}"), *(getattr(self, p) for p in parents.get(dataset, [])))

    @cached_property
    def customer_keys(self) -> DataFrame:
        return S.customer_keys(self.raw("raw_customers"))

    @cached_property
    def silver_customers(self) -> DataFrame:
        return S.silver_customers(self.raw("raw_customers"))

    @cached_property
    def silver_products(self) -> DataFrame:
        return S.silver_products(self.raw("raw_products"))

    @cached_property
    def silver_orders(self) -> DataFrame:
        return S.silver_orders(self.raw("raw_orders"), self.customer_keys)

    @cached_property
    def silver_order_items(self) -> DataFrame:
        return S.silver_order_items(self.raw("raw_order_items"), self.silver_orders, self.silver_products)

    @cached_property
    def silver_payments(self) -> DataFrame:
        return S.silver_payments(self.raw("raw_payments"), self.silver_orders)

    @cached_property
    def silver_support_tickets(self) -> DataFrame:
        return S.silver_support_tickets(self.raw("raw_support_tickets"), self.customer_keys)

    # gold
    @cached_property
    def dim_customer(self) -> DataFrame:
        return G.dim_customer(self.silver_customers)

    @cached_property
    def dim_customer_current(self) -> DataFrame:
        return G.dim_customer_current(self.silver_customers)

    @cached_property
    def customer_segment_changes(self) -> DataFrame:
        return G.customer_segment_changes(self.dim_customer)

    @cached_property
    def dim_product(self) -> DataFrame:
        return G.dim_product(self.silver_products)

    @cached_property
    def dim_date(self) -> DataFrame:
        return G.dim_date(self.spark)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return G.fact_orders(self.silver_orders, self.silver_order_items)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return G.fact_order_items(self.silver_order_items)

    @cached_property
    def fact_order_headers(self) -> DataFrame:
        return G.fact_order_headers(self.silver_orders, self.dim_customer)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return G.fact_payments(self.silver_payments)

    @cached_property
    def fact_support_tickets(self) -> DataFrame:
        return G.fact_support_tickets(self.silver_support_tickets)

    # click events
    @cached_property
    def click_records(self) -> DataFrame:
        # Parsing JSON payloads is the costly step; spread a thinly split input first.
        return spread(self.raw(CLICKSTREAM))

    @cached_property
    def clickstream_bronze(self) -> DataFrame:
        return CR.clickstream_bronze(self.click_records)

    @cached_property
    def clickstream_silver(self) -> DataFrame:
        # A replay repeats a record exactly (same event id and kafka position),
        # so deduplicating parsed records by event id alone yields the same rows
        # as going through the record-level bronze dedup, with one shuffle less.
        return CS.clickstream_silver_events(CR.parse_events(self.click_records))

    def gold_tables(self) -> dict[str, DataFrame]:
        """The eight tables the dashboard imports."""
        return {
            "dim_customer": self.dim_customer,
            "dim_customer_current": self.dim_customer_current,
            "dim_product": self.dim_product,
            "dim_date": self.dim_date,
            "fact_orders": self.fact_orders,
            "fact_payments": self.fact_payments,
            "fact_support_tickets": self.fact_support_tickets,
            "customer_segment_changes": self.customer_segment_changes,
        }

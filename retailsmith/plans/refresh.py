"""Refreshes: derived tables stored whole, with their expectation counts and quarantine.

A refresh writes a new version of a table and switches to it last, so readers
see the old version or the new one.  Silver is refreshed in dependency order,
each dataset reading its parents as stored, and its expectations are counted
by the write itself.  Under the folder of derived tables lie

* ``<table>``: the versions of one table (see ``sinks.current_export``),
* ``expectations``: rows checked and violations of every rule and refresh,
* ``gold``: the export for the BI tool, all tables of one run together.

The daily refresh runs landing -> bronze -> silver -> quarantine -> gold; its
landing stream is checkpointed, so a rerun ingests nothing twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailsmith.operators.quality import apply_drops, observe_violations
from retailsmith.plans import gold as G
from retailsmith.plans.lakehouse import Lakehouse
from retailsmith.plans.reports import orphan_quarantine
from retailsmith.plans.silver import EXPECTATIONS
from retailsmith.sources.sinks import append_log, make_current, publish_tables, read_log, write_version
from retailsmith.sources.tables import LANDING_LINES, RAW_KEYS, read_table, stream_table
from retailsmith.streaming.landing import bronze_table, ingest_landing
from retailsmith.streaming.tables import run_to_completion

COUNT_SCHEMA = ("run string, run_at timestamp, dataset string, rule string, action string, rows_checked long, "
                "violations long")


def refresh_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace the stored table ``name`` by ``df`` and return it as stored."""
    run_dir = write_version({name: df}, f"{root}/{name}")
    make_current(df.sparkSession, f"{root}/{name}", run_dir)
    return df.sparkSession.read.parquet(f"{run_dir}/{name}")


def refresh_dataset(lakehouse: Lakehouse, dataset: str, root: str, run: str | None = None) -> DataFrame:
    """Replace one stored silver dataset, log its expectation counts and return it as stored."""
    rules, name = EXPECTATIONS[dataset], f"silver_{dataset}"
    checked, counts = observe_violations(lakehouse.checked(dataset), rules, name)
    rows = apply_drops(checked, rules)
    run_dir = write_version({name: rows}, f"{root}/{name}")
    found, now = counts.get, dt.datetime.now(dt.timezone.utc)
    append_log(lakehouse.spark, [(run or uuid.uuid4().hex, now, r.dataset, r.rule, r.action, found["rows_checked"],
                                  found[r.rule]) for r in rules], COUNT_SCHEMA, f"{root}/expectations")
    make_current(lakehouse.spark, f"{root}/{name}", run_dir)
    return lakehouse.spark.read.parquet(f"{run_dir}/{name}")


def refresh_silver(lakehouse: Lakehouse, root: str, run: str | None = None) -> Lakehouse:
    """Replace the six stored silver datasets and return a lakehouse that reads them."""
    run = run or uuid.uuid4().hex
    for dataset in EXPECTATIONS:  # parents come first
        table = refresh_dataset(lakehouse, dataset, root, run)
        lakehouse = lakehouse.having(**{f"silver_{dataset}": table})
        if dataset == "customers":
            lakehouse = lakehouse.having(customer_keys=table.select("CustomerID"))
    return lakehouse


def refresh_with_counts(lakehouse: Lakehouse, root: str) -> DataFrame:
    """Refresh silver; returns rows checked and violations per dataset and expectation of this run."""
    run = uuid.uuid4().hex
    refresh_silver(lakehouse, root, run)
    return (read_log(lakehouse.spark, f"{root}/expectations").filter(F.col("run") == run)
            .select("dataset", "rule", "action", "rows_checked", "violations"))


def refresh_orphans(lakehouse: Lakehouse, root: str) -> DataFrame:
    """Replace the quarantine of rows without a parent, beside the silver tables."""
    raw = {name: lakehouse.raw(name) for name in RAW_KEYS}
    return refresh_table(orphan_quarantine(raw, lakehouse.silver_orders, lakehouse.silver_products,
                                           lakehouse.customer_keys), root, "quarantine_orphans")


def refresh_customer_history(silver_customers: DataFrame, root: str) -> DataFrame:
    """Replace the customer history, and the quarantine of changes that have no place in it."""
    refresh_table(G.quarantined_customer_changes(silver_customers), root, "quarantine_customers")
    return refresh_table(G.dim_customer(silver_customers), root, "dim_customer")


def publish_gold(lakehouse: Lakehouse, root: str) -> DataFrame:
    """Refresh silver, build the eight gold tables from it and replace the export by them."""
    return publish_tables(lakehouse.spark, refresh_silver(lakehouse, root).gold_tables(), f"{root}/gold")


def daily_refresh(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Ingest new landing files and refresh every table; (layer, table_name, row_count) of silver and gold."""
    root = root.rstrip("/")
    entities = [name[len("raw_"):] for name in RAW_KEYS]
    run_to_completion(ingest_landing(stream_table(spark, base_dir, LANDING_LINES), entities,
                                     f"{root}/landing_bronze", f"{root}/_checkpoints/landing"))
    bronze = {}
    for raw_name in RAW_KEYS:
        feed = read_table(spark, base_dir, raw_name)
        landed = bronze_table(spark, f"{root}/landing_bronze", raw_name[len("raw_"):])
        bronze[raw_name] = feed.unionByName(landed.select(*feed.columns))
    silver = refresh_silver(Lakehouse(spark, None, bronze), root)
    refresh_orphans(silver, root)
    history = refresh_customer_history(silver.silver_customers, root)
    gold = publish_tables(spark, silver.having(dim_customer=history).gold_tables(), f"{root}/gold")
    report = gold.select(F.lit("gold").alias("layer"), "table_name", "row_count")
    for name in (f"silver_{dataset}" for dataset in EXPECTATIONS):
        report = report.unionByName(getattr(silver, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("silver").alias("layer"), F.lit(name).alias("table_name"), "row_count"))
    return report

"""Type-2 customer history maintained incrementally from the customer stream.

The history is a table keyed by customer (``retailsmith.streaming.keyed``).
Each micro-batch reads the stored versions of the customers it touches and
stores their complete versions anew, so its work follows the size of the batch
and not that of the history:

1. the batch is cleaned as silver customers; rows without ``UpdatedAt`` go
   to a quarantine table and never enter the history;
2. the stored versions of the touched customers and the batch rows are
   versioned again (``scd2_versions``), so a late change is inserted at its
   place and a repeat collapses.

A retried batch starts from the history before it, so restarts neither lose nor
repeat changes.  The stored rows keep the winning ``_ingested_at`` for later
tie-breaks; ``history_table`` hides it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailsmith.operators.history import END, START, scd2_versions
from retailsmith.operators.quality import apply_drops
from retailsmith.plans.silver import CUSTOMER_COLUMNS, EXPECTATIONS, customers_checked
from retailsmith.streaming.keyed import KeyedTable
from retailsmith.streaming.tables import run_to_completion, write_batch

KEY, SEQUENCE, ARRIVAL = "CustomerID", "UpdatedAt", "_ingested_at"
VERSION_SCHEMA = ("CustomerID long, FullName string, Email string, Phone string, City string, Country string, "
                  f"Segment string, SignupDate date, CreatedAt timestamp, UpdatedAt timestamp, {ARRIVAL} timestamp, "
                  f"{START} timestamp, {END} timestamp")


def _versions(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/versions", [KEY], VERSION_SCHEMA)


def apply_history_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store the new versions of every customer that the batch touches."""
    versions = _versions(batch.sparkSession, root)
    cleaned = apply_drops(batch, EXPECTATIONS["customers"])
    write_batch(cleaned.filter(F.col(SEQUENCE).isNull()), f"{root}/quarantine", batch_id)
    changes = cleaned.filter(F.col(SEQUENCE).isNotNull()).select(*CUSTOMER_COLUMNS, ARRIVAL)
    changes = changes.unionByName(versions.rows_of(changes, batch_id).select(*changes.columns))
    versions.put(scd2_versions(changes, KEY, SEQUENCE, CUSTOMER_COLUMNS, ARRIVAL, keep_arrival=True), batch_id)


def maintain_customer_history(raw_customers_stream: DataFrame, root: str, available_now: bool = True):
    """Start the incremental history job over a stream of bronze customer rows."""
    cleaned = customers_checked(raw_customers_stream)
    writer = (cleaned.writeStream.foreachBatch(lambda df, bid: apply_history_batch(df, bid, root))
              .option("checkpointLocation", f"{root}/checkpoint").queryName("customer_history"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def history_table(spark: SparkSession, root: str) -> DataFrame:
    """The current history (columns of dim_customer)."""
    return _versions(spark, root).rows().select(*CUSTOMER_COLUMNS, START, END)


def run_customer_history(spark: SparkSession, raw_customers_stream: DataFrame, root: str) -> DataFrame:
    run_to_completion(maintain_customer_history(raw_customers_stream, root))
    return history_table(spark, root)

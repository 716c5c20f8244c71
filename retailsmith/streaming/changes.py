"""Successive change batches of a source system, landed as CSV or Parquet files.

Each entity's batches land in its own folder.  A checkpointed file stream
picks up only files it has not seen; each micro-batch is converted to bronze
rows and appended to the entity's bronze table (one folder per batch, so a
replayed batch rewrites its own files):

* CSV files go through ``sources.files.csv_records`` and the landing parser,
  so columns bind by header name, bad values are rescued and new columns
  widen the table;
* Parquet files carry their own schema and bind by column name; columns
  missing from a file read NULL, unknown ones are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailsmith.sources.files import csv_records, with_file_columns
from retailsmith.sources.landing import ENTITY_SCHEMAS, parse_landing
from retailsmith.streaming.tables import run_to_completion, write_batch


def _start(stream: DataFrame, apply, checkpoint: str, name: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_csv_changes(spark: SparkSession, landing_dir: str, entity: str, table_dir: str,
                       checkpoint: str, available_now: bool = True, pattern: str | None = None):
    """Start the CSV change ingest; ``pattern`` (a file-name glob such as
    ``orders_*.csv``) routes files of a shared folder to this entity."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", True)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(landing_dir)
    files = with_file_columns(files).select("file_path", "arrived_at", "split_start", "value")

    def apply(batch: DataFrame, batch_id: int) -> None:
        stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
        # Every file of this folder belongs to the entity, whatever its name.
        records = csv_records(batch).persist()
        write_batch(parse_landing(records, entity, stamp, select_by_name=False), table_dir, batch_id, source="csv")
        records.unpersist()

    return _start(files, apply, checkpoint, f"{entity}_csv_changes", available_now)


def ingest_parquet_changes(spark: SparkSession, landing_dir: str, entity: str, table_dir: str,
                           checkpoint: str, schema, available_now: bool = True):
    files = (spark.readStream.schema(schema).option("recursiveFileLookup", True)
             .option("mergeSchema", True).parquet(landing_dir))
    files = with_file_columns(files).drop("split_start")
    declared = [c for c, _ in ENTITY_SCHEMAS[entity]]

    def apply(batch: DataFrame, batch_id: int) -> None:
        stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
        cols = [F.col(c).cast(t).alias(c) if c in batch.columns else F.lit(None).cast(t).alias(c)
                for c, t in ENTITY_SCHEMAS[entity]]
        extras = [c for c in batch.columns
                  if c not in declared and c not in ("file_path", "arrived_at", "_ingested_at")]
        rescued = F.col("_rescued_data") if "_rescued_data" in batch.columns else F.lit(None).cast("string")
        extras = [c for c in extras if c != "_rescued_data"]
        out = batch.select(*cols, *extras, rescued.alias("_rescued_data"),
                           F.col("file_path").alias("_source_file"),
                           F.lit(None).cast("int").alias("_line_number"), stamp.alias("_ingested_at"))
        write_batch(out, table_dir, batch_id, source="parquet")

    return _start(files, apply, checkpoint, f"{entity}_parquet_changes", available_now)


def ingest_change_batches(spark: SparkSession, landing_dir: str, entity: str, fmt: str, table_dir: str,
                          checkpoint: str, schema=None, pattern: str | None = None) -> None:
    """Run one catch-up pass over the entity's change folder (``fmt`` is csv or parquet)."""
    if fmt == "csv":
        run_to_completion(ingest_csv_changes(spark, landing_dir, entity, table_dir, checkpoint,
                                             pattern=pattern))
    elif fmt == "parquet":
        run_to_completion(ingest_parquet_changes(spark, landing_dir, entity, table_dir, checkpoint, schema))
    else:
        raise ValueError(f"unsupported change-batch format {fmt!r}")

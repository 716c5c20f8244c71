"""Landing CSV records -> append-only bronze tables, incrementally.

The stream reads the landing record table; each new file of records is
taken once (the checkpoint remembers which), parsed with header binding and
rescue (``retailsmith.sources.landing``) and appended to the entity's bronze
table.  New header columns widen the table from the batch they appear in.
A file may be spread over batches: headers are remembered, and records that
come before their header wait for it.  The lines of each file that have landed
are kept as ranges, so a record that is delivered again, in whatever batch,
adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailsmith.operators.ranges import merged_ranges, number_ranges, outside_ranges
from retailsmith.sources.landing import ENTITY_SCHEMAS, parse_landing
from retailsmith.streaming.keyed import KeyedTable
from retailsmith.streaming.tables import read_batches, run_to_completion, write_batch


def ingest_landing(lines_stream: DataFrame, entities: list[str], table_root: str,
                   checkpoint: str, available_now: bool = True):
    """Start the ingest of landing records into ``<table_root>/<entity>`` tables."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = _with_earlier_lines(batch, batch_id, f"{checkpoint}_files")
        landed = KeyedTable(batch.sparkSession, f"{checkpoint}_files/landed", ["file_path"],
                            "file_path string, first long, last long")
        lines, ranges = _not_landed(lines, landed, batch_id)
        lines = lines.persist()
        stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
        for entity in entities:
            write_batch(parse_landing(lines, entity, stamp),
                        f"{table_root}/{entity}", batch_id)
        landed.put(ranges, batch_id)
        lines.unpersist()

    writer = (lines_stream.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint).queryName("landing_ingest"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _not_landed(lines: DataFrame, landed: KeyedTable, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Headers and the records that no earlier batch landed; and the ranges of lines landed after this batch."""
    is_header = F.col("line_number") == 1
    headers = lines.filter(is_header)
    # Records without a header wait, and have not landed yet.
    records = lines.filter(~is_header).join(headers.select("file_path"), "file_path", "left_semi").select(*lines.columns)
    ranges = number_ranges(records, ["file_path"], "line_number")
    if landed.live(batch_id):
        known = landed.rows_of(records, batch_id)
        records = outside_ranges(records, known, ["file_path"], "line_number")
        ranges = merged_ranges(ranges.unionByName(known), ["file_path"])
    return headers.unionByName(records), ranges


def _with_earlier_lines(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """The batch's records, the headers that came before it, and records that waited for its headers."""
    spark, columns = batch.sparkSession, batch.columns
    is_header = F.col("line_number") == 1
    write_batch(batch.filter(is_header), f"{folder}/headers", batch_id)
    own = spark.read.parquet(f"{folder}/headers/batch={batch_id}")
    earlier = read_batches(spark, f"{folder}/headers", without=batch_id).select(*columns)
    known = own.select("file_path").unionByName(earlier.select("file_path"))
    write_batch(batch.filter(~is_header).join(known, "file_path", "left_anti").select(*columns),
                f"{folder}/waiting", batch_id)
    fresh = own.join(earlier.select("file_path"), "file_path", "left_anti").select("file_path")
    waited = read_batches(spark, f"{folder}/waiting", without=batch_id).join(fresh, "file_path", "left_semi")
    return (batch.unionByName(earlier.join(batch.select("file_path"), "file_path", "left_semi").select(*columns))
            .unionByName(waited.select(*columns)))


def bronze_from_landing(spark: SparkSession, lines_stream: DataFrame, entity: str, table_root: str,
                        checkpoint: str) -> DataFrame:
    """Run the ingest for one entity until caught up and return its bronze table."""
    run_to_completion(ingest_landing(lines_stream, [entity], table_root, checkpoint))
    return bronze_table(spark, table_root, entity)


def bronze_table(spark: SparkSession, table_root: str, entity: str) -> DataFrame:
    """The bronze table of an entity, declared columns first, then added ones."""
    df = read_batches(spark, f"{table_root}/{entity}")
    declared = [c for c, _ in ENTITY_SCHEMAS[entity]]
    audit = ["_rescued_data", "_source_file", "_line_number", "_ingested_at"]
    extras = sorted(c for c in df.columns if c not in declared and c not in audit)
    return df.select(*declared, *extras, *audit)

"""Landing files -> landing records.

A quoted field of a CSV file may hold line breaks, so a line alone does not
tell whether it starts a record.  The number of quotes before it does: if that
is even, the line stands outside quotes.  (A doubled quote inside a field
counts twice and changes nothing.)  A large file is therefore read in splits by
many tasks: each counts its quotes, the counts are added up over the splits
of the file, and every line then knows its record.  Only records of several
lines are brought together.  An unclosed quote makes the rest of its file one
record, as in any CSV reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def csv_records(lines: DataFrame, text: str = "value") -> DataFrame:
    """(file_path, line_number, line, arrived_at) of every record, numbered from 1; blank lines are left out.

    ``lines`` are the lines of files read as text with ``\\n`` as the separator, with ``file_path``, ``arrived_at``
    and ``split_start``, the place in the file at which their split begins.
    """
    split = ["file_path", "split_start"]
    lines = lines.select(*split, "arrived_at", F.regexp_replace(text, "\r$", "").alias("ended"), F.col(text).alias("line"),
                         F.monotonically_increasing_id().alias("at"))
    in_split = Window.partitionBy(*split).orderBy("at")
    quotes = F.length(F.regexp_replace("line", '[^"]', ""))
    lines = (lines.withColumn("quotes", quotes).withColumn("filled", F.col("ended") != "")
             .withColumn("before", F.sum("quotes").over(in_split) - F.col("quotes")))
    outside = F.col("before") % 2 == 0
    # Whether a split begins inside quotes is not known yet, so records are counted for both cases.
    splits = lines.groupBy(*split).agg(F.sum("quotes").alias("own"), F.count_if(outside & F.col("filled")).alias("if_outside"),
                                       F.count_if(~outside & F.col("filled")).alias("if_inside"))
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("quotes_before", F.coalesce(F.sum("own").over(earlier), F.lit(0)))
    records = F.when(F.col("quotes_before") % 2 == 0, F.col("if_outside")).otherwise(F.col("if_inside"))
    splits = splits.withColumn("records", records).select(
        *split, "quotes_before", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("records_before"))

    inside = (F.col("quotes_before") + F.col("before")) % 2 == 1
    placed = (lines.join(splits, split).withColumn("inside", inside)
              .withColumn("starts", (~F.col("inside") & F.col("filled")).cast("int"))
              .withColumn("line_number", (F.col("records_before") + F.sum("starts").over(in_split)).cast("int"))
              .filter("inside OR filled"))
    whole = ~F.col("inside") & (F.col("quotes") % 2 == 0)
    parts = F.array_sort(F.collect_list(F.struct("split_start", "at", "line")))
    joined = (placed.filter(~whole).groupBy("file_path", "arrived_at", "line_number").agg(parts.alias("parts"))
              .withColumn("line", F.regexp_replace(F.array_join("parts.line", "\n"), "\r$", "")))
    columns = ["file_path", "line_number", "line", "arrived_at"]
    return placed.filter(whole).withColumn("line", F.col("ended")).select(*columns).unionByName(joined.select(*columns))


def with_file_columns(df: DataFrame) -> DataFrame:
    """Add the source file path, its modification time and where the split begins, from the file metadata."""
    return (df.withColumn("file_path", F.col("_metadata.file_path"))
            .withColumn("arrived_at", F.col("_metadata.file_modification_time"))
            .withColumn("split_start", F.col("_metadata.file_block_start")))

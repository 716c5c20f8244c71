"""Every write is held to the table's schema; large CSV files are cut anywhere."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from retailsmith.operators.schema import SchemaLog, SchemaViolation
from retailsmith.sources.files import csv_records, with_file_columns
from retailsmith.sources.sinks import current_export, make_current, write_version


def test_an_incompatible_table_stops_the_run_before_any_write(spark, scratch_dir):
    root = os.path.join(scratch_dir, "held")
    good = spark.createDataFrame([(1, "a")], "id int, name string")
    make_current(spark, root, write_version({"first": good, "second": good}, root))
    runs = os.listdir(f"{root}/runs")
    for bad in (good.withColumn("id", F.lit("x")), good.drop("name")):
        with pytest.raises(SchemaViolation):
            write_version({"first": good, "second": bad}, root)
    assert os.listdir(f"{root}/runs") == runs
    wider = good.withColumn("id", F.col("id").cast("long")).withColumn("more", F.lit(2.5))
    make_current(spark, root, write_version({"first": wider}, root))
    # A narrower column is cast up again; the added one is now expected.
    make_current(spark, root, write_version({"first": good.withColumn("more", F.lit(1.0))}, root))
    assert current_export(spark, root, "first").dtypes == [("id", "bigint"), ("name", "string"), ("more", "double")]
    assert SchemaLog(spark, f"{root}/schemas/first").versions() == [1, 2]


@pytest.mark.parametrize("split_bytes", [5, 17, 64, 100_000])
def test_a_csv_file_cut_anywhere_gives_the_same_records(spark, scratch_dir, split_bytes):
    # Made-up files with quoted line breaks, doubled quotes, blank lines and both line ends.
    files = ['id,text\r\n1,"a\nb"\r\n\r\n2,"say ""hi""\n\n\nthere, é"\n3,plain\n\n"4\n",x', 'h\n' + '"\n",1\n' * 40, "\n\nonly,one\n", ""]
    folder = os.path.join(scratch_dir, f"cut-{split_bytes}")
    os.makedirs(folder)
    for i, text in enumerate(files):
        with open(f"{folder}/{i}.csv", "w", newline="", encoding="utf-8") as f:
            f.write(text)
    record = re.compile(r'(?:"(?:[^"]|"")*"|[^"\r\n])+')
    want = [(i, n, line) for i, text in enumerate(files) for n, line in enumerate(record.findall(text), 1)]
    settings = {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        lines = with_file_columns(spark.read.option("lineSep", "\n").text(folder))
        assert split_bytes > 64 or lines.select("split_start").distinct().count() > 3
        found = [(int(r.file_path[-5]), r.line_number, r.line) for r in csv_records(lines).collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(found) == want

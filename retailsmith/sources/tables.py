"""Reading the stored tables of a lakehouse folder.

A lakehouse folder holds one Parquet table per dataset, ``<name>.parquet``.
Readers return lazy DataFrames so Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retailsmith.session import use_job_settings

# The six bronze feeds with their business key (first column).
RAW_KEYS = {
    "raw_customers": "CustomerID",
    "raw_products": "ProductID",
    "raw_orders": "OrderID",
    "raw_order_items": "OrderItemID",
    "raw_payments": "PaymentID",
    "raw_support_tickets": "TicketID",
}

CLICKSTREAM = "raw_clickstream"
LANDING_LINES = "landing_csv_lines"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the current snapshot of one stored table."""
    use_job_settings(spark)
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Deal a batch input to as many tasks as ``spark.retailsmith.inputTasks`` says; as scanned if it is not set.

    A table stored as one small file is read by one task; where the next step
    is costly (JSON parsing), this lets every core work.  Large tables have
    enough splits and need no such shuffle.
    """
    tasks = df.sparkSession.conf.get("spark.retailsmith.inputTasks", None)
    return df.repartition(int(tasks)) if tasks and not df.isStreaming else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under a path; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return [status.getPath().getName() for status in found]


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an append-only stored table as a stream (new files only).

    A table stored as a folder of Parquet files is streamed directly; a table
    stored as one file is streamed through its folder with a name filter.
    """
    use_job_settings(spark)
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))

# Declared schemas of the bronze feeds (what a layer is held to on write).
DECLARED_DDL = {
    "raw_orders": ("OrderID BIGINT, CustomerID BIGINT, OrderDate TIMESTAMP, Channel STRING, Status STRING, "
                   "TotalAmount DECIMAL(12,2), CreatedAt TIMESTAMP, UpdatedAt TIMESTAMP, _rescued_data STRING, "
                   "_ingested_at TIMESTAMP"),
}


def declared_schema(name: str) -> StructType:
    """The declared schema of a stored table (parsed by the active session)."""
    return StructType.fromDDL(DECLARED_DDL[name])

"""Session settings and storage locations used by every job."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on.  Times are compared and formatted in UTC, and
# adaptive execution re-plans joins (broadcast by measured size, skew splits)
# and coalesces small shuffle partitions at run time.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_job_settings(spark: SparkSession) -> SparkSession:
    """Apply the settings every job assumes (UTC clock, adaptive execution)."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "retailsmith",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied.

    Set ``shuffle_partitions`` to a few times the cluster's cores; without it,
    the cluster's own setting holds.
    """
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; a job never falls back to a
    machine-local folder, because executors may be lost at any time.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for state")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/retailsmith/{label}-{uuid.uuid4().hex[:12]}"


def derived_dir(spark: SparkSession, base_dir: str) -> str:
    """The folder of the tables derived from a lakehouse folder, the same in every run."""
    name = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/retailsmith/derived-{name}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a new folder under the shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read of the file, not a
    second run of the work behind it.  A join of two stored tables is fed by
    shuffles alone, so adaptive execution can split its skewed keys.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))

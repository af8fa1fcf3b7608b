"""Session helpers: time zone, shared work folders and a local builder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# All rental times are interpreted and reported in UTC.
JOB_TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; dates and hours are UTC calendar values."""
    spark.conf.set("spark.sql.session.timeZone", JOB_TIME_ZONE)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and streaming jobs keep their
    progress there. The folder must be visible to every executor, so it is
    never invented here: configure ``spark.checkpoint.dir`` (or call
    ``SparkContext.setCheckpointDir``) before running such jobs.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession) -> str:
    """Default folder for published tables: ``fleetlens.output.dir`` or the warehouse."""
    configured = spark.conf.get("fleetlens.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def input_format(spark: SparkSession) -> str:
    """Format of the input tables: ``parquet`` (default) or ``csv`` via ``fleetlens.input.format``."""
    return spark.conf.get("fleetlens.input.format", "parquet").lower()


def local_session(app_name: str = "fleetlens", cores: str = "*") -> SparkSession:
    """A local session with adaptive execution on, for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", JOB_TIME_ZONE)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    return builder.getOrCreate()

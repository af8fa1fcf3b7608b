"""The streaming jobs over the landing log, its deliveries replayed as they arrived.

The landing log keeps every delivered line in one table, while the streams read a
folder that receives the deliveries as files. Spark writes that folder from the log,
one task per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import scratch_dir, use_utc
from fleetlens.sources.sinks import join_path
from fleetlens.sources.tables import read_raw_drops
from fleetlens.streaming import deliveries


# The log is dealt over at least so many files, and a file holds about so many lines at most.
LANDING_FILES = 32
LANDING_FILE_LINES = 1_000_000


def replay_deliveries(spark: SparkSession, drops: DataFrame, landing_dir: str) -> None:
    """Write the deliveries of the log to files, in the order of arrival.

    Each file holds the whole deliveries of one stretch of time, and stretches hold about
    the same number of lines. A file stream takes the oldest file first, so the files' times are set
    one second apart. Only the stretches' limits and file names pass through this
    process. Lines without a ``drop_id`` belong to no delivery.
    """
    delivered = drops.where("drop_id is not null")
    files = max(LANDING_FILES, drops.count() // LANDING_FILE_LINES)
    shares = [place / files for place in range(1, files)]
    limits = delivered.agg(F.percentile_approx(F.unix_micros("received_at"), shares)).first()[0] or []
    arrivals = delivered.groupBy("drop_id").agg(F.unix_micros(F.min("received_at")).alias("arrived"))
    passed = F.size(F.filter(F.lit(sorted(set(limits))).cast("array<bigint>"), lambda limit: limit <= F.col("arrived")))
    stretch = F.when(F.col("arrived").isNull(), files).otherwise(passed)
    named = arrivals.select("drop_id", F.lpad(stretch.cast("string"), 10, "0").alias("delivery"))
    drops.join(named, "drop_id").select(*drops.columns, "delivery").repartition("delivery").write.option(
        "maxRecordsPerFile", 0
    ).partitionBy("delivery").parquet(landing_dir)

    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(landing_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hadoop.Path(root, "delivery=*/*.parquet")) or []
    files = sorted((status.getPath() for status in found), key=lambda path: path.getParent().getName())
    first = 1_600_000_000
    for place, path in enumerate(files):
        fs.setTimes(path, (first + place) * 1000, -1)


def landing_and_work(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """A new run's landing folder, filled from the landing log, and its work folder.

    New state gets as many partitions as there are cores, unless it is configured.
    """
    if not spark.conf.get(deliveries.STATE_PARTITIONS_KEY, None):
        spark.conf.set(deliveries.STATE_PARTITIONS_KEY, str(spark.sparkContext.defaultParallelism))
    run = scratch_dir(spark, "stream-run")
    landing = join_path(run, "landing")
    replay_deliveries(spark, read_raw_drops(use_utc(spark), data_dir), landing)
    return landing, join_path(run, "work")


def stream_rental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = deliveries.ingest_rentals(spark, *landing_and_work(spark, data_dir))
    return rows.select(*deliveries.INGESTED_COLUMNS)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.daily_revenue(spark, *landing_and_work(spark, data_dir))


def stream_hourly_pickup_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.hourly_pickup_windows(spark, *landing_and_work(spark, data_dir))


def stream_first_arrival_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.first_arrivals(spark, *landing_and_work(spark, data_dir))


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.user_sessions(spark, *landing_and_work(spark, data_dir))


def stream_fleet_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.fleet_position(spark, *landing_and_work(spark, data_dir))

"""Scheduled incremental refresh of the rental table and daily_metrics.

Each run applies the deliveries not applied before. Delivered rows
replace base rows by rental_id (newest delivery wins, and only the latest
delivery of each file counts), and daily_metrics is recomputed only for
the dates whose rentals changed, including dates that lose all rentals.

State under ``state_root``, all written once and never modified:

* ``base/<attempt>``: the base rentals, partitioned by month, so a
  run reads only the months of the dates it recomputes;
* ``delivered/<attempt>``: parsed lines of the deliveries a run applied;
* ``overlay/<attempt>``: the winning delivered row of every delivered id;
* ``daily/<attempt>``: daily_metrics after the run;
* ``runs/<n>_<attempt>``: the run's ledger entry (applied drop_ids),
  written last. A run counts only once its ledger entry is committed, so
  a run stopped at any point is redone from the previous committed run
  under a new attempt id: nothing is lost and nothing is applied twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timeparse import parse_time
from fleetlens.operators.metrics import daily_metrics
from fleetlens.operators.prepare import RENTAL_COLUMNS, prepare_rentals
from fleetlens.schemas import INPUT_SCHEMAS
from fleetlens.sources.landing import bind_fields, data_lines
from fleetlens.sources.sinks import join_path

DELIVERY_KEYS = ("drop_id", "received_at", "file_name", "line_no")


@dataclass(frozen=True)
class CommittedRun:
    number: int
    attempt: str
    base_attempt: str


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path, jvm


def committed_runs(spark: SparkSession, state_root: str) -> list[CommittedRun]:
    """Ledger entries with a commit marker, oldest first."""
    fs, runs, jvm = _fs(spark, join_path(state_root, "runs"))
    if not fs.exists(runs):
        return []
    found = []
    for status in fs.listStatus(runs):
        name = status.getPath().getName()
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if status.isDirectory() and fs.exists(marker) and name.count("_") == 2:
            number, attempt, base_attempt = name.split("_")
            found.append(CommittedRun(int(number), attempt, base_attempt))
    return sorted(found, key=lambda r: r.number)


def _rental_date(df: DataFrame) -> DataFrame:
    return df.withColumn("rental_date", F.to_date(parse_time("rental_start_time")))


def _month(date: str) -> Column:
    """The month of a date as a whole number, such as 202402."""
    return F.year(date) * 100 + F.month(date)


def refresh_once(
    spark: SparkSession,
    base: DataFrame,
    drops: DataFrame,
    state_root: str,
    max_deliveries: int | None = None,
) -> DataFrame | None:
    """Apply the next pending deliveries; None when nothing is pending."""
    runs = committed_runs(spark, state_root)
    previous = runs[-1] if runs else None
    rentals = drops.where(F.col("dataset") == "rental_transactions")
    deliveries = rentals.select("drop_id", "received_at").distinct()
    if runs:
        applied = spark.read.parquet(
            *[join_path(state_root, "runs", f"{r.number}_{r.attempt}_{r.base_attempt}") for r in runs]
        )
        deliveries = deliveries.join(applied, "drop_id", "left_anti")
    if max_deliveries is not None:
        deliveries = deliveries.orderBy("received_at", "drop_id").limit(max_deliveries)
    pending = deliveries.select("drop_id").checkpoint()
    if pending.isEmpty():
        return None

    attempt = uuid.uuid4().hex[:12]
    base_attempt = previous.base_attempt if previous else attempt
    base_path = join_path(state_root, "base", base_attempt)
    if previous is None:
        dated = _rental_date(base.select(*RENTAL_COLUMNS)).withColumn("rental_month", _month("rental_date"))
        dated.write.partitionBy("rental_month").parquet(base_path)
    by_date = spark.read.parquet(base_path)

    lines = rentals.join(pending, "drop_id", "left_semi")
    parsed = bind_fields(data_lines(lines), INPUT_SCHEMAS["rental_transactions"], DELIVERY_KEYS)
    parsed.write.parquet(join_path(state_root, "delivered", attempt))
    delivered = spark.read.parquet(
        *[join_path(state_root, "delivered", r.attempt) for r in runs],
        join_path(state_root, "delivered", attempt),
    )

    latest = (
        delivered.select("file_name", "drop_id", "received_at").distinct()
        .groupBy("file_name")
        .agg(F.max_by("drop_id", F.struct("received_at", "drop_id")).alias("drop_id"))
    )
    effective = delivered.join(latest, ["file_name", "drop_id"], "left_semi")
    overlay = _rental_date(
        effective.where(F.col("rental_id").isNotNull())
        .groupBy("rental_id")
        .agg(
            F.max_by(
                F.struct(*[F.col(c) for c in RENTAL_COLUMNS]),
                F.struct("received_at", "drop_id", "line_no"),
            ).alias("_w")
        )
        .select("_w.*")
    )
    overlay_path = join_path(state_root, "overlay", attempt)
    overlay.write.parquet(overlay_path)
    overlay = spark.read.parquet(overlay_path)

    if previous is None:
        old = overlay.limit(0)
        old_daily = daily_metrics(prepare_rentals(by_date.select(*RENTAL_COLUMNS)))
    else:
        old = spark.read.parquet(join_path(state_root, "overlay", previous.attempt))
        old_daily = spark.read.parquet(join_path(state_root, "daily", previous.attempt))
    daily = _refresh_dates(old_daily, by_date, old, overlay)
    daily_path = join_path(state_root, "daily", attempt)
    daily.write.parquet(daily_path)

    number = previous.number + 1 if previous else 0
    pending.write.parquet(join_path(state_root, "runs", f"{number}_{attempt}_{base_attempt}"))
    return spark.read.parquet(daily_path)


def _refresh_dates(old_daily: DataFrame, by_date: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """daily_metrics with the dates touched by changed rental ids recomputed."""
    cols = list(RENTAL_COLUMNS) + ["rental_date"]
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in cols])
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in cols])
    pair = o.join(n, o["o_rental_id"] == n["n_rental_id"], "full")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    changed = pair.where(~same).select(
        F.coalesce("o_rental_id", "n_rental_id").alias("rental_id")
    ).distinct()

    def effective_dates(side: DataFrame) -> DataFrame:
        in_overlay = side.join(changed, "rental_id", "left_semi").select("rental_id", "rental_date")
        from_base = (
            by_date.join(changed, "rental_id", "left_semi")
            .join(side.select("rental_id"), "rental_id", "left_anti")
            .select("rental_id", "rental_date")
        )
        return in_overlay.unionByName(from_base).select("rental_date")

    dates = effective_dates(old).unionByName(effective_dates(new)).distinct().checkpoint()
    months = [row[0] for row in dates.select(_month("rental_date")).distinct().collect()]
    touched = F.col("rental_month").isin([m for m in months if m is not None])
    if None in months:
        touched = touched | F.col("rental_month").isNull()
    base_rows = by_date.where(touched).drop("rental_month").join(
        dates, by_date["rental_date"].eqNullSafe(dates["rental_date"]), "left_semi"
    )
    current = base_rows.join(new.select("rental_id"), "rental_id", "left_anti").unionByName(
        new.join(dates, new["rental_date"].eqNullSafe(dates["rental_date"]), "left_semi")
    )
    recomputed = daily_metrics(prepare_rentals(current.select(*RENTAL_COLUMNS)))
    kept = old_daily.join(dates, old_daily["rental_date"].eqNullSafe(dates["rental_date"]), "left_anti")
    return kept.unionByName(recomputed)


def incremental_daily_refresh(
    spark: SparkSession,
    base: DataFrame,
    drops: DataFrame,
    state_root: str,
    deliveries_per_run: int | None = None,
) -> DataFrame:
    """Run refreshes until no delivery is pending; returns the current daily_metrics."""
    result = None
    while True:
        step = refresh_once(spark, base, drops, state_root, deliveries_per_run)
        if step is None:
            break
        result = step
    if result is None:
        runs = committed_runs(spark, state_root)
        if not runs:
            return daily_metrics(prepare_rentals(base))
        result = spark.read.parquet(join_path(state_root, "daily", runs[-1].attempt))
    return result

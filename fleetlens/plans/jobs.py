"""The KPI jobs and the scheduled refresh, as plain Spark jobs.

Each job reads its inputs with the declared schemas, logs their row
counts, computes its tables and replaces them as unpartitioned Parquet
folders under an output root. Any read or write failure raises, and the
command-line entry turns that into a nonzero exit status. Re-running a job
on the same inputs leaves identical tables.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import metrics, reports
from fleetlens.operators.prepare import prepare_rentals
from fleetlens.session import use_utc
from fleetlens.sources import landing, sinks, tables
from fleetlens.sources.audit import audit_inputs

log = logging.getLogger("fleetlens.jobs")

FLEET_TABLES = ("location_metrics", "vehicle_metrics")
CUSTOMER_TABLES = ("daily_metrics", "user_metrics")
KPI_TABLES = FLEET_TABLES + CUSTOMER_TABLES
DATABASE = "rental"


def input_paths(data_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Locations of the four inputs: ``<data_dir>/<name>.parquet`` or, for CSV,
    ``<data_dir>/<name>/`` (a folder of headered CSV files)."""
    return {name: tables.input_path(data_dir, name, fmt) for name in tables.INPUT_SCHEMAS}


def _load(spark: SparkSession, paths: dict[str, str], names, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read inputs with their declared schemas and log each row count."""
    loaded = {}
    for name in names:
        df = tables.read_input_at(spark, paths[name], name, fmt)
        log.info("loaded %s from %s: %d rows", name, paths[name], df.count())
        loaded[name] = df
    return loaded


def _summary(spark: SparkSession, written: dict[str, str], revenue_columns: dict[str, str]) -> DataFrame:
    """``(table_name, row_count, total_revenue)`` of each table as read back."""
    parts = []
    for name, path in written.items():
        back = spark.read.parquet(path)
        parts.append(
            back.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.sum(revenue_columns[name]).alias("total_revenue"),
            ).select(F.lit(name).alias("table_name"), "row_count", "total_revenue")
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return sinks.held(result)


def _write_fleet_tables(inputs: dict[str, DataFrame], out_root: str) -> dict[str, str]:
    tx = prepare_rentals(inputs["rental_transactions"])
    rollup = metrics.station_vehicle_rollup(tx).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = {
            "location_metrics": sinks.replace_table(
                metrics.location_metrics_from_rollup(rollup, inputs["locations"]),
                out_root,
                "location_metrics",
            ),
            "vehicle_metrics": sinks.replace_table(
                metrics.vehicle_metrics_from_rollup(rollup, inputs["vehicles"]),
                out_root,
                "vehicle_metrics",
            ),
        }
    finally:
        rollup.unpersist()
    for name, path in written.items():
        log.info("wrote %s to %s", name, path)
    return written


def _write_customer_tables(inputs: dict[str, DataFrame], out_root: str) -> dict[str, str]:
    tx = prepare_rentals(inputs["rental_transactions"])
    written = {
        "daily_metrics": sinks.replace_table(metrics.daily_metrics(tx), out_root, "daily_metrics"),
        "user_metrics": sinks.replace_table(
            metrics.user_metrics(tx, inputs["users"]), out_root, "user_metrics"
        ),
    }
    for name, path in written.items():
        log.info("wrote %s to %s", name, path)
    return written


def build_fleet_tables(
    spark: SparkSession, paths: dict[str, str], out_root: str, fmt: str = "parquet"
) -> dict[str, str]:
    """Job 1: location_metrics and vehicle_metrics from rentals, vehicles and stations."""
    use_utc(spark)
    inputs = _load(spark, paths, ("rental_transactions", "vehicles", "locations"), fmt)
    return _write_fleet_tables(inputs, out_root)


def build_customer_tables(
    spark: SparkSession, paths: dict[str, str], out_root: str, fmt: str = "parquet"
) -> dict[str, str]:
    """Job 2: daily_metrics and user_metrics from rentals and users."""
    use_utc(spark)
    inputs = _load(spark, paths, ("rental_transactions", "users"), fmt)
    return _write_customer_tables(inputs, out_root)


def fleet_kpi_job(
    spark: SparkSession, paths: dict[str, str], out_root: str, fmt: str = "parquet"
) -> DataFrame:
    written = build_fleet_tables(spark, paths, out_root, fmt)
    return _summary(spark, written, {"location_metrics": "total_revenue", "vehicle_metrics": "total_revenue"})


def customer_kpi_job(
    spark: SparkSession, paths: dict[str, str], out_root: str, fmt: str = "parquet"
) -> DataFrame:
    written = build_customer_tables(spark, paths, out_root, fmt)
    return _summary(spark, written, {"daily_metrics": "total_revenue", "user_metrics": "user_total_spent"})


#: The table property that tells which inputs a published table was made from.
INPUTS_PROPERTY = "fleetlens.inputs"


def _inputs_now(spark: SparkSession, paths: dict[str, str]) -> str:
    return ",".join(tables.path_version(spark, paths[name]) for name in sorted(paths))


def register_tables(spark: SparkSession, written: dict[str, str], inputs: str, database: str = DATABASE) -> None:
    """Make written tables known by name, with a note of the ``inputs`` that they were made from."""
    for name, path in written.items():
        sinks.register_table(spark, name, path, database, {INPUTS_PROPERTY: inputs})


def is_published(spark: SparkSession, paths: dict[str, str], database: str = DATABASE) -> bool:
    """Whether the catalog has all KPI tables, made from these inputs as they are now."""
    now = _inputs_now(spark, paths)

    def source(name: str) -> str | None:
        found = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {database}.{name}").collect()}
        return found.get(INPUTS_PROPERTY)

    return all(spark.catalog.tableExists(f"{database}.{name}") and source(name) == now for name in KPI_TABLES)


def publish_and_register(
    spark: SparkSession, paths: dict[str, str], out_root: str, fmt: str = "parquet", database: str = DATABASE
) -> DataFrame:
    """Write the four KPI tables, register them in ``database`` and count them by name."""
    inputs = _inputs_now(spark, paths)
    written = build_fleet_tables(spark, paths, out_root, fmt) | build_customer_tables(spark, paths, out_root, fmt)
    register_tables(spark, written, inputs, database)
    parts = [
        spark.table(f"{database}.{name}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in KPI_TABLES
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def canned_reports(spark: SparkSession, database: str = DATABASE) -> dict[str, DataFrame]:
    """The four scheduled reports over the registered KPI tables."""
    return {
        "top_locations": reports.top_locations(spark.table(f"{database}.location_metrics"), 1),
        "top_users": reports.top_users(spark.table(f"{database}.user_metrics"), 5),
        "daily_revenue_trend": reports.daily_revenue_trend(spark.table(f"{database}.daily_metrics")),
    }


def report_export(
    spark: SparkSession, paths: dict[str, str], out_root: str, fmt: str = "parquet", database: str = DATABASE
) -> DataFrame:
    """Store the four canned reports as headered CSV; count the data lines read back."""
    inputs = _inputs_now(spark, paths)
    written = build_fleet_tables(spark, paths, out_root, fmt) | build_customer_tables(spark, paths, out_root, fmt)
    register_tables(spark, written, inputs, database)
    raw, vehicles = (tables.read_input_at(spark, paths[name], name, fmt) for name in ("rental_transactions", "vehicles"))
    found = canned_reports(spark, database)
    found["most_rented_vehicle_type"] = reports.most_rented_vehicle_types(prepare_rentals(raw), vehicles, 1)
    parts = []
    for name, report in found.items():
        path = sinks.export_csv(report, sinks.join_path(out_root, "reports"), name)
        back = spark.read.option("header", True).csv(path)
        parts.append(
            back.agg(F.count(F.lit(1)).alias("data_rows")).select(
                F.lit(name).alias("report_name"), "data_rows"
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return sinks.held(result)


class InputsInvalid(RuntimeError):
    """Raised before any write when a required input is missing or unreadable."""


def refresh_and_report(
    spark: SparkSession, paths: dict[str, str], out_root: str, fmt: str = "parquet", database: str = DATABASE
) -> DataFrame:
    """Audit inputs, run both KPI jobs, register the tables, store the top station.

    Nothing is written when an input is missing or unreadable. Returns the
    stored top-location report as read back from its CSV file.
    """
    audit = audit_inputs(spark, paths, fmt)
    problems = audit.where(~F.col("readable")).collect()
    if problems:
        detail = "; ".join(f"{r['dataset']}: {r['error']}" for r in problems)
        raise InputsInvalid(f"inputs not valid, nothing written: {detail}")
    inputs = _inputs_now(spark, paths)
    written = build_fleet_tables(spark, paths, out_root, fmt) | build_customer_tables(spark, paths, out_root, fmt)
    register_tables(spark, written, inputs, database)
    top = reports.top_locations(spark.table(f"{database}.location_metrics"), 1).select(
        "location_name", "total_revenue"
    )
    path = sinks.export_csv(top, sinks.join_path(out_root, "reports"), "top_location")
    return sinks.held(spark.read.schema("location_name string, total_revenue double").option("header", True).csv(path))


def _report_rows(name: str, report: DataFrame, label: str, value: str) -> DataFrame:
    """The rows of a stored report in the shape that all reports share."""
    rows = [(name, rank, None if r[label] is None else str(r[label]), r[value]) for rank, r in enumerate(report.collect(), 1)]
    shared = [(*row[:3], None if row[3] is None else float(row[3])) for row in rows]
    return report.sparkSession.createDataFrame(shared, "report string, rank int, label string, value double")


def csv_to_reports(spark: SparkSession, drops: DataFrame, inputs: str, out_root: str, database: str = DATABASE) -> DataFrame:
    """From delivered CSV lines to the four standing reports, in one run.

    ``drops`` is the landing log and ``inputs`` names its state. Nothing is written unless
    all four datasets have files. Then the latest delivery of every file is parsed, the KPI
    tables are replaced and registered, and each report is stored as CSV. Returns the rows
    of all reports; running again on the same files gives the same.
    """
    missing = set(tables.INPUT_SCHEMAS) - {r["dataset"] for r in drops.select("dataset").distinct().collect()}
    if missing:
        raise InputsInvalid(f"no files delivered for {', '.join(sorted(missing))}, nothing written")
    parsed = {name: landing.ingest(drops, name, ()) for name in tables.INPUT_SCHEMAS}
    with sinks.staged(parsed["rental_transactions"], out_root, "rentals") as rentals:
        parsed["rental_transactions"] = rentals
        written = _write_fleet_tables(parsed, out_root) | _write_customer_tables(parsed, out_root)
        register_tables(spark, written, inputs, database)
        found = canned_reports(spark, database)
        found["most_rented_vehicle_type"] = reports.most_rented_vehicle_types(prepare_rentals(rentals), parsed["vehicles"], 1)
        stored = {name: sinks.held(report) for name, report in found.items()}
    shown = {
        "top_locations": ("location_name", "total_revenue"),
        "top_users": ("user_id", "user_total_spent"),
        "daily_revenue_trend": ("rental_date", "total_revenue"),
        "most_rented_vehicle_type": ("vehicle_type", "total_rentals"),
    }
    for name, report in stored.items():
        sinks.export_csv(report, sinks.join_path(out_root, "reports"), name)
    return reduce(DataFrame.unionByName, [_report_rows(name, stored[name], *columns) for name, columns in shown.items()])

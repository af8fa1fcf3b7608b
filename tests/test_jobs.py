"""End-to-end jobs: published tables, reruns, catalog freshness, input audit."""

from __future__ import annotations

import os

import pytest
from fleetlens.operators import metrics
from fleetlens.plans import jobs
from fleetlens.sources import tables
from fleetlens.sources.audit import audit_inputs
from tests.oracle import duck, spark_rows


def test_second_run_replaces_tables_at_their_path(spark, small_dir, odd_dir, scratch):
    first = jobs.fleet_kpi_job(spark, jobs.input_paths(small_dir), scratch)
    before = spark_rows(first)
    second = {r["table_name"]: r["row_count"] for r in jobs.fleet_kpi_job(spark, jobs.input_paths(odd_dir), scratch).collect()}
    for name, n in second.items():
        assert spark.read.parquet(os.path.join(scratch, name)).count() == n
        assert os.listdir(os.path.join(scratch, f"_{name}")) == []
    assert spark_rows(first) == before


def test_audit_reports_every_missing_input(spark, small_dir, scratch):
    paths = jobs.input_paths(small_dir)
    paths["vehicles"] = os.path.join(scratch, "absent_vehicles")
    paths["users"] = os.path.join(scratch, "absent_users")
    empty = os.path.join(scratch, "empty_locations")
    os.makedirs(empty)
    paths["locations"] = empty
    rows = {r["dataset"]: r for r in audit_inputs(spark, paths).collect()}
    assert not rows["vehicles"]["present"] and not rows["users"]["present"]
    assert rows["vehicles"]["error"] and rows["users"]["error"]
    assert rows["locations"]["present"] and rows["locations"]["readable"]
    assert rows["locations"]["row_count"] == 0
    assert rows["rental_transactions"]["row_count"] == 3244
    assert {r["valid"] for r in rows.values()} == {False}


def test_audit_flags_unreadable_input(spark, small_dir, scratch):
    paths = jobs.input_paths(small_dir)
    broken = os.path.join(scratch, "broken_users")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "wb") as handle:
        # Made-up bytes for the test: not a Parquet file.
        handle.write(b"not parquet at all")
    paths["users"] = broken
    rows = {r["dataset"]: r for r in audit_inputs(spark, paths).collect()}
    assert rows["users"]["present"] and not rows["users"]["readable"]
    assert rows["users"]["row_count"] is None and rows["users"]["error"]


def test_refresh_writes_nothing_when_an_input_is_missing(spark, small_dir, scratch):
    paths = jobs.input_paths(small_dir)
    paths["locations"] = os.path.join(scratch, "no_locations")
    out = os.path.join(scratch, "published")
    with pytest.raises(jobs.InputsInvalid):
        jobs.refresh_and_report(spark, paths, out)
    assert not os.path.exists(out)


def test_refresh_stores_the_top_location(spark, small_dir, scratch):
    result = jobs.refresh_and_report(spark, jobs.input_paths(small_dir), scratch).collect()
    expected = duck(small_dir).execute(
        f"SELECT location_name, total_revenue FROM ({metrics.LOCATION_METRICS_SQL}) "
        "ORDER BY total_revenue DESC NULLS LAST, pickup_location NULLS LAST, location_name NULLS LAST LIMIT 1"
    ).fetchall()
    assert [(r["location_name"], round(r["total_revenue"], 6)) for r in result] == [
        (e[0], round(e[1], 6)) for e in expected
    ]
    first = jobs.refresh_and_report(spark, jobs.input_paths(small_dir), scratch)
    again = jobs.refresh_and_report(spark, jobs.input_paths(small_dir), scratch)
    assert first.collect() == again.collect() == result

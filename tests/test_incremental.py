"""Incremental refresh ends at daily_metrics over the one-shot merge, even after a crash."""

from __future__ import annotations

import glob

import pytest
from fleetlens.operators.metrics import daily_metrics
from fleetlens.operators.prepare import prepare_rentals
from fleetlens.plans import incremental
from fleetlens.sources import landing, tables
from tests.oracle import assert_same_rows, spark_rows

KEYS = ("file_name", "line_no", "drop_id", "received_at")


def one_shot(spark, data_dir):
    drops = tables.read_raw_drops(spark, data_dir)
    delivered = landing.ingest(drops, "rental_transactions", KEYS)
    merged = landing.upsert_by_key(tables.read_rentals(spark, data_dir), delivered, "rental_id")
    return daily_metrics(prepare_rentals(merged))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_split_runs_match_one_shot(spark, small_dir, odd_dir, which, scratch):
    data_dir = small_dir if which == "small" else odd_dir
    base = tables.read_rentals(spark, data_dir)
    drops = tables.read_raw_drops(spark, data_dir)
    per_run = 3 if which == "small" else 8
    result = incremental.incremental_daily_refresh(spark, base, drops, scratch, per_run)
    assert_same_rows(spark_rows(result), spark_rows(one_shot(spark, data_dir)))
    runs = incremental.committed_runs(spark, scratch)
    assert len(runs) >= 2
    again = incremental.incremental_daily_refresh(spark, base, drops, scratch, per_run)
    assert len(incremental.committed_runs(spark, scratch)) == len(runs)
    assert_same_rows(spark_rows(again), spark_rows(result))


def test_stopped_run_is_redone_without_double_counting(spark, small_dir, scratch, monkeypatch):
    base = tables.read_rentals(spark, small_dir)
    drops = tables.read_raw_drops(spark, small_dir)
    incremental.refresh_once(spark, base, drops, scratch, 2)

    def stop(*_args, **_kwargs):
        raise RuntimeError("stopped mid-run")

    monkeypatch.setattr(incremental, "_refresh_dates", stop)
    with pytest.raises(RuntimeError):
        incremental.refresh_once(spark, base, drops, scratch, 2)
    monkeypatch.undo()
    assert len(incremental.committed_runs(spark, scratch)) == 1
    result = incremental.incremental_daily_refresh(spark, base, drops, scratch, deliveries_per_run=2)
    assert_same_rows(spark_rows(result), spark_rows(one_shot(spark, small_dir)))

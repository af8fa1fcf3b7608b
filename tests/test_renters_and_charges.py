"""Forecasts per renter, medians of large groups, restated revenue and the run from delivered files."""

from __future__ import annotations

import datetime as dt
import os
from random import Random

import duckdb
import pytest
from fleetlens.operators.renters import renter_activity_forecast
from fleetlens.plans.jobs import InputsInvalid, csv_to_reports
from fleetlens.sources import tables

RAW = "rental_id string, user_id string, vehicle_id string, rental_start_time string, rental_end_time string, pickup_location long, dropoff_location long, total_amount double"


def test_forecast_with_little_history(spark):
    day = dt.date(2024, 5, 1)
    shape = "user_id string, rental_date date"
    assert renter_activity_forecast(spark.createDataFrame([], shape)).count() == 0
    assert renter_activity_forecast(spark.createDataFrame([("a", day), (None, day), ("b", None)], shape)).count() == 0
    rows = [("a", day), ("a", day - dt.timedelta(100)), ("b", day - dt.timedelta(95)), ("b", day - dt.timedelta(95))]
    got = renter_activity_forecast(spark.createDataFrame(rows, shape)).collect()
    assert sorted(map(tuple, got)) == [("a", 1.5), ("b", 1.5)]


def test_nothing_is_written_when_a_dataset_has_no_files(spark, odd_dir, scratch):
    drops = tables.read_raw_drops(spark, odd_dir).where("dataset <> 'users'")
    with pytest.raises(InputsInvalid, match="users"):
        csv_to_reports(spark, drops, "now", scratch)
    assert os.listdir(scratch) == []

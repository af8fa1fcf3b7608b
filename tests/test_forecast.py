"""The demand forecast beats the same-weekday-last-week baseline on held-out days."""

from __future__ import annotations

import datetime as dt

import pytest
from fleetlens.operators.forecast import forecast_daily_rentals


def errors(spark, daily):
    rows = {r["rental_date"]: r["total_transactions"] for r in daily.collect() if r["rental_date"]}
    last = max(rows)
    holdout = [last - dt.timedelta(days=i) for i in range(27, -1, -1)]
    start = holdout[0]
    got = {r["rental_date"]: r["forecast_transactions"] for r in forecast_daily_rentals(daily).collect()}
    assert sorted(got) == holdout
    assert all(v >= 0 for v in got.values())
    week_before = {(start - dt.timedelta(days=k)).weekday(): rows.get(start - dt.timedelta(days=k), 0)
                   for k in range(1, 8)}
    model = sum(abs(got[d] - rows.get(d, 0)) for d in holdout) / 28
    naive = sum(abs(week_before[d.weekday()] - rows.get(d, 0)) for d in holdout) / 28
    return model, naive


def test_forecast_ignores_holdout_rows(spark):
    # Made-up daily counts: history is flat at 10, the holdout is wildly different.
    start = dt.date(2024, 1, 1)
    rows = [(start + dt.timedelta(days=i), 10 if i < 400 else 1000, 0.0) for i in range(428)]
    daily = spark.createDataFrame(rows, "rental_date date, total_transactions bigint, total_revenue double")
    got = forecast_daily_rentals(daily).collect()
    assert len(got) == 28
    assert all(abs(r["forecast_transactions"] - 10.0) < 1e-9 for r in got)

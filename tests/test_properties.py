"""Invariants of the KPI tables over generated rentals (Hypothesis)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.operators import metrics
from fleetlens.operators.prepare import prepare_rentals
from fleetlens.schemas import LOCATIONS, RENTALS, USERS, VEHICLES
from tests.oracle import assert_same_rows, spark_rows

STATIONS = [1, 2, 3]
VEHICLE_IDS = ["V1", "V2", "V3"]
USER_IDS = ["U1", "U2"]

times = st.sampled_from(
    ["2024-01-01 10:00:00", "2024-01-01 23:30:00", "2024-01-02T08:15:00Z", "2024-01-03", "n/a", None]
)
rental = st.tuples(
    st.sampled_from(["R1", "R2", "R3", None]),
    st.sampled_from(USER_IDS + ["U9", None]),
    st.sampled_from(VEHICLE_IDS + ["V9", None]),
    times,
    times,
    st.sampled_from(STATIONS + [99, None]),
    st.sampled_from(STATIONS + [None]),
    st.one_of(st.none(), st.integers(-5000, 50000).map(lambda c: c / 100)),
)


def dimensions(spark):
    # Made-up dimension rows with unique keys.
    vehicles = spark.createDataFrame(
        [(1, f"L{v}", None, None, None, None, None, 2020, None, None, v, None, "B", t)
         for v, t in zip(VEHICLE_IDS, ["sedan", "suv", "sedan"])],
        VEHICLES,
    )
    locations = spark.createDataFrame(
        [(s, f"S{s}", None, "C", "ST", None, 1.0, 2.0) for s in STATIONS], LOCATIONS
    )
    users = spark.createDataFrame(
        [(u, "F", "L", f"{u}@example.com", None, None, None, None, 1) for u in USER_IDS], USERS
    )
    return vehicles, locations, users


def total(rows, index):
    values = [r[index] for r in rows if r[index] is not None]
    return sum(values) if values else None


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(rental, min_size=1, max_size=25))
def test_kpi_tables_agree(spark, rows):
    vehicles, locations, users = dimensions(spark)
    tx = prepare_rentals(spark.createDataFrame(rows, RENTALS))
    by_station = spark_rows(metrics.location_metrics(tx, locations))
    by_type = spark_rows(metrics.vehicle_metrics(tx, vehicles))
    by_day = spark_rows(metrics.daily_metrics(tx))
    by_user = spark_rows(metrics.user_metrics(tx, users))
    revenue = total(by_station, 2)
    assert same(total(by_type, 2), revenue)
    assert same(total(by_day, 2), revenue)
    assert same(total(by_user, 2), revenue)
    assert sum(r[3] for r in by_station) == len(rows)
    assert sum(r[1] for r in by_day) == len(rows)
    assert sum(r[1] for r in by_user) == len(rows)
    spread = prepare_rentals(spark.createDataFrame(rows, RENTALS).repartition(5))
    assert_same_rows(spark_rows(metrics.location_metrics(spread, locations)), by_station)

"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re
from fleetlens.operators import metrics
from fleetlens.operators.prepare import prepare_rentals
from fleetlens.schemas import LOCATIONS, RENTALS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_names_of_a_station_do_not_multiply_its_vehicles(spark):
    """Files may deliver a station under many names: each is joined to its totals, not to each of its vehicles."""
    rentals = [(f"R{i}", "U1", f"V{i % 3}", None, None, 1, 1, 10.0) for i in range(4)]
    stations = [(1, name, None, None, None, None, None, None) for name in ("Old Mill", "Mill", "Mill")]
    rollup = metrics.station_vehicle_rollup(prepare_rentals(spark.createDataFrame(rentals, RENTALS)))
    built = metrics.location_metrics_from_rollup(rollup, spark.createDataFrame(stations, LOCATIONS))
    found = {r.location_name: (r.total_revenue, r.total_transactions, r.unique_vehicles) for r in built.collect()}
    assert found == {"Old Mill": (40.0, 4, 3), "Mill": (80.0, 8, 3)}
    plan = optimized_of(built)
    keys = re.search(r"Aggregate \[([^\]]*)\]", plan[plan.find("Join LeftOuter"):]).group(1)
    assert re.fullmatch(r"pickup_location#\d+L?", keys), keys

"""Tables for others to query: versions of the fleet, and names that follow the newest version."""

from __future__ import annotations

import datetime as dt
from fleetlens.operators.prepare import PREPARED_RENTALS_SQL
from fleetlens.operators.published import merged_fleet_history

LISTED = "vehicle_id string, last_update_timestamp string, vehicle_license_number string, active int, brand string, vehicle_type string"
DELIVERED = LISTED + ", received_at timestamp, drop_id long, line_no int"


def expected_history(listed, delivered):
    """Versions by one pass over each vehicle's listings in order of their time."""
    chosen = {}
    for vehicle, time, *values in listed:
        if vehicle is not None and time is not None:
            rank = (0, (values[0] is not None, values[0] or ""))
            chosen.setdefault((vehicle, time), []).append((rank, tuple(values)))
    for vehicle, time, *values, received, drop, line in delivered:
        if vehicle is not None and time is not None:
            chosen.setdefault((vehicle, time), []).append(((1, (received, drop, line)), tuple(values)))
    versions = []
    last = {}
    for (vehicle, time), options in sorted(chosen.items()):
        values = max(options, key=lambda option: option[0])[1]
        if vehicle not in last or last[vehicle] != values:
            versions.append([vehicle, *values, time])
        last[vehicle] = values
    return {
        (*row, following[-1] if following and following[0] == row[0] else None)
        for row, following in zip(versions, [*versions[1:], None], strict=True)
    }


def test_versions_open_on_real_changes_only(spark):
    """Made-up listings over several years, some delivered twice or late."""
    day = lambda n: f"{2020 + n // 300}-{1 + n % 300 // 27:02d}-{1 + n % 27:02d} 00:00:00"
    listed = [("a", day(n), f"P{n // 40}", n // 90 % 2, "Kia", None if n % 200 < 50 else "van") for n in range(0, 900, 7)]
    listed += [("b", day(5), "P1", 1, "x", "y"), ("b", day(5), None, 0, "x", "y"), ("b", day(400), "P1", 1, "x", "y"), (None, day(5), "P", 1, "", "")]
    listed += [("c", "soon", "P1", 1, "x", "y"), ("c", None, "P1", 1, "x", "y")]
    arrived = dt.datetime(2024, 1, 1)
    delivered = [("a", day(n), "NEW", 1, "Kia", "van", arrived, 1, n) for n in range(0, 900, 35)]
    delivered += [("b", day(5), "P9", 1, "x", "y", arrived, 2, 2), ("b", day(5), "P8", 1, "x", "y", arrived, 2, 3), ("d", day(9), None, None, None, None, arrived, 3, 2)]
    history = merged_fleet_history(spark.createDataFrame(listed, LISTED), spark.createDataFrame([*delivered, *delivered], DELIVERED))
    rows = history.collect()
    got = {(*r[:5], str(r.valid_from), r.valid_to and str(r.valid_to)) for r in rows}
    assert len(rows) == len(got)
    assert got == expected_history([r for r in listed if r[1] != "soon"], delivered)
    assert all(r.is_current == (r.valid_to is None) for r in rows)


QUARANTINE_SQL = f"""
SELECT rental_id, user_id, vehicle_id, pickup_location, total_amount, reason IS NOT NULL AS quarantined, reason
FROM (
  SELECT *, CASE
    WHEN rental_start_time IS NULL THEN 'bad_start'
    WHEN rental_end_time IS NULL THEN 'bad_end'
    WHEN rental_end_time < rental_start_time THEN 'negative_duration'
    WHEN total_amount IS NULL OR isnan(total_amount) THEN 'null_amount'
    WHEN total_amount < 0 THEN 'negative_amount'
    WHEN NOT coalesce(user_id IN (SELECT user_id FROM users WHERE user_id IS NOT NULL), false) THEN 'unknown_user'
    WHEN NOT coalesce(vehicle_id IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL), false) THEN 'unknown_vehicle'
    WHEN NOT coalesce(pickup_location IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL), false) THEN 'unknown_pickup'
  END AS reason
  FROM ({PREPARED_RENTALS_SQL})
)
"""

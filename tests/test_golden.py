"""Hand-computed fixture read from CSV: positional binding, bad fields, orphans, repeats."""

from __future__ import annotations

import os

import pytest

from fleetlens.operators import metrics, reports
from fleetlens.operators.prepare import prepare_rentals
from fleetlens.plans import jobs
from fleetlens.sources import tables
from tests.oracle import assert_same_rows, spark_rows

# Made-up rentals, fleet, stations and users for the test; every quirk is on purpose:
# r2 crosses midnight, r3 ends before it starts, r4 hits a vehicle listed twice,
# r5 has a bad start, r6 is an orphan on every key, r7 has NULL keys and a station
# id 'x', r8 has the amount 'oops'.
FILES = {
    "rental_transactions": """rental_id,user_id,vehicle_id,rental_start_time,rental_end_time,pickup_location,dropoff_location,total_amount
r1,u1,v1,2024-03-01 08:00:00,2024-03-01 10:30:00,1,2,100.0
r2,u1,v2,2024-03-01 23:00:00,2024-03-02 01:00:00,1,1,50.0
r3,u2,v1,2024-03-03 12:00:00,2024-03-03 11:00:00,1,1,30.0
r4,u2,v3,2024-03-03 09:00:00,2024-03-03 13:00:00,2,1,200.0
r5,u3,v1,n/a,2024-03-03 10:00:00,3,3,40.0
r6,u9,v9,2024-03-04 00:00:00,2024-03-04 06:00:00,99,1,
r7,,,2024-03-04 10:00:00,2024-03-04 10:15:00,x,1,20.0
r8,u3,v2,2024-03-04 07:00:00,2024-03-04 08:00:00,2,2,oops
""",
    "vehicles": """active,vehicle_license_number,registration_name,license_type,expiration_date,permit_license_number,certification_date,vehicle_year,base_telephone_number,base_address,vehicle_id,last_update_timestamp,brand,vehicle_type
1,L1,,,,,,2020,,,v1,,Alpha,sedan
0,L2,,,,,,2021,,,v2,,Alpha,hybrid
1,L3,,,,,,2022,,,v3,,Beta,suv
1,L3b,,,,,,2022,,,v3,,Beta,suv
1,L4,,,,,,2023,,,v4,,Beta,van
""",
    "locations": """location_id,location_name,address,city,state,zip_code,latitude,longitude
1,Harbor,1 Pier Rd,Porton,MA,02134,42.35,-71.13
2,Airport,2 Sky Way,Porton,MA,02128,42.36,-71.01
3,Harbor,3 Dock St,Bayview,CA,94124,37.73,-122.39
4,Idle,4 Elm St,Bayview,CA,94110,37.75,-122.41
""",
    "users": """user_id,first_name,last_name,email,phone_number,driver_license_number,driver_license_expiry,creation_date,is_active
u1,Ari,One,u1@example.com,,D1,2030-01-01,2023-01-01,1
u2,Bo,Two,u2@example.com,,D2,2030-01-01,2023-01-01,1
u2,Bo,Two,u2b@example.com,,D2,2030-01-01,2023-06-01,1
u3,Cy,Three,u3@example.com,,D3,2030-01-01,2023-01-01,0
u4,Di,Four,u4@example.com,,D4,2030-01-01,2023-01-01,1
""",
}


@pytest.fixture(scope="module")
def golden_dir(tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    for name, text in FILES.items():
        os.makedirs(root / name)
        (root / name / f"{name}.csv").write_text(text)
    return str(root)


def load(spark, root, name):
    return tables.read_input_at(spark, os.path.join(root, name), name, "csv")


def test_location_metrics(spark, golden_dir):
    tx = prepare_rentals(load(spark, golden_dir, "rental_transactions"))
    got = metrics.location_metrics(tx, load(spark, golden_dir, "locations"))
    assert_same_rows(
        spark_rows(got),
        [
            (1, "Harbor", 180.0, 3, 60.0, 100.0, 30.0, 2),
            (2, "Airport", 200.0, 2, 200.0, 200.0, 200.0, 2),
            (3, "Harbor", 40.0, 1, 40.0, 40.0, 40.0, 1),
            (99, None, None, 1, None, None, None, 1),
            (None, None, 20.0, 1, 20.0, 20.0, 20.0, 0),
        ],
    )
    top = reports.top_locations(got, 1).collect()
    assert [(r["location_name"], r["total_revenue"]) for r in top] == [("Airport", 200.0)]


def test_vehicle_and_daily_metrics(spark, golden_dir):
    tx = prepare_rentals(load(spark, golden_dir, "rental_transactions"))
    vehicles = metrics.vehicle_metrics(tx, load(spark, golden_dir, "vehicles"))
    assert_same_rows(
        spark_rows(vehicles),
        [("sedan", 1.5, 170.0), ("hybrid", 3.0, 50.0), ("suv", 8.0, 400.0), (None, 6.25, 20.0)],
    )
    import datetime as dt

    daily = reports.daily_revenue_trend(metrics.daily_metrics(tx)).collect()
    assert [(r["rental_date"], r["total_revenue"]) for r in daily] == [
        (dt.date(2024, 3, 1), 150.0),
        (dt.date(2024, 3, 3), 230.0),
        (dt.date(2024, 3, 4), 20.0),
        (None, 40.0),
    ]
    top = reports.most_rented_vehicle_types(tx, load(spark, golden_dir, "vehicles"), 1).collect()
    assert [(r["vehicle_type"], r["total_rentals"]) for r in top] == [("sedan", 3)]


def test_user_metrics_and_top_users(spark, golden_dir):
    tx = prepare_rentals(load(spark, golden_dir, "rental_transactions"))
    users = metrics.user_metrics(tx, load(spark, golden_dir, "users"))
    got = spark_rows(users.select(*users.columns[:7], "email"))
    assert_same_rows(
        got,
        [
            ("u1", 2, 150.0, 4.5, 100.0, 50.0, 75.0, "u1@example.com"),
            ("u2", 2, 230.0, 3.0, 200.0, 30.0, 115.0, "u2@example.com"),
            ("u2", 2, 230.0, 3.0, 200.0, 30.0, 115.0, "u2b@example.com"),
            ("u3", 2, 40.0, 1.0, 40.0, 40.0, 40.0, "u3@example.com"),
            ("u9", 1, None, 6.0, None, None, None, None),
            (None, 1, 20.0, 0.25, 20.0, 20.0, 20.0, None),
        ],
    )
    top = [r["user_id"] for r in reports.top_users(users, 5).collect()]
    assert top == ["u2", "u2", "u1", "u3", None]


def test_csv_jobs_match_parquet_jobs(spark, small_dir, tmp_path):
    csv_root = str(tmp_path / "csv")
    for name in tables.INPUT_SCHEMAS:
        tables.read_input(spark, small_dir, name).write.option("header", True).csv(f"{csv_root}/{name}")
    from_csv = jobs.fleet_kpi_job(spark, jobs.input_paths(csv_root, "csv"), str(tmp_path / "a"), "csv")
    from_parquet = jobs.fleet_kpi_job(spark, jobs.input_paths(small_dir), str(tmp_path / "b"))
    assert_same_rows(spark_rows(from_csv), spark_rows(from_parquet))

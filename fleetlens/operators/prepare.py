"""Rental preparation and the dimension joins.

``prepare_rentals`` keeps every row: bad times become NULL, negative
durations stay, nothing is de-duplicated. The joins are left outer joins,
so unknown or NULL keys keep their rental, and repeated dimension keys
multiply rentals exactly as an equi-join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.timeparse import duration_hours, parse_time

RENTAL_COLUMNS = (
    "rental_id",
    "user_id",
    "vehicle_id",
    "rental_start_time",
    "rental_end_time",
    "pickup_location",
    "dropoff_location",
    "total_amount",
)

PREPARED_COLUMNS = RENTAL_COLUMNS + ("rental_duration_hours", "rental_date")


def prepare_rentals(raw: DataFrame) -> DataFrame:
    """Typed start and end, signed duration in hours and the UTC start date."""
    start = parse_time("rental_start_time")
    end = parse_time("rental_end_time")
    return raw.select(
        "rental_id",
        "user_id",
        "vehicle_id",
        start.alias("rental_start_time"),
        end.alias("rental_end_time"),
        "pickup_location",
        "dropoff_location",
        "total_amount",
        duration_hours(start, end).alias("rental_duration_hours"),
        F.to_date(start).alias("rental_date"),
    )


def with_vehicle(tx: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Every rental with its vehicle's attributes; one ``vehicle_id`` column survives."""
    return tx.join(vehicles, on="vehicle_id", how="left")


def with_pickup_location(tx: DataFrame, locations: DataFrame) -> DataFrame:
    """Every rental with its pickup station's attributes; both station keys kept."""
    return tx.join(locations, tx["pickup_location"] == locations["location_id"], "left")


def with_user_profile(totals: DataFrame, users: DataFrame, columns=None) -> DataFrame:
    """Per-user totals with the whole profile (or the listed profile columns)."""
    if columns is not None:
        users = users.select("user_id", *columns)
    return totals.join(users, on="user_id", how="left")


# Reference SQL (DuckDB) stating what ``prepare_rentals`` returns, used by
# the tests: the same accepted time forms, UTC, whole-second durations.
TIME_PARSE_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), "
    r"'\d{{4}}-\d{{2}}-\d{{2}}(?:[ T]\d{{2}}:\d{{2}}(?::\d{{2}}(?:\.\d+)?)?(?:Z|[+-]\d{{2}}:\d{{2}})?)?')"
    r" THEN CASE WHEN regexp_matches(trim({c}), '(Z|[+-]\d{{2}}:\d{{2}})$')"
    " THEN timezone('UTC', try_cast(trim({c}) AS TIMESTAMPTZ))"
    " ELSE try_cast(trim({c}) AS TIMESTAMP) END END"
)

PREPARED_RENTALS_SQL = f"""
SELECT rental_id, user_id, vehicle_id, rental_start_time, rental_end_time,
       pickup_location, dropoff_location, total_amount,
       (floor(epoch(rental_end_time)) - floor(epoch(rental_start_time))) / 3600.0
           AS rental_duration_hours,
       CAST(rental_start_time AS DATE) AS rental_date
FROM (
  SELECT rental_id, user_id, vehicle_id,
         {TIME_PARSE_SQL.format(c="rental_start_time")} AS rental_start_time,
         {TIME_PARSE_SQL.format(c="rental_end_time")} AS rental_end_time,
         pickup_location, dropoff_location, total_amount
  FROM rental_transactions
)
"""

RENTALS_WITH_VEHICLE_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL})
SELECT p.vehicle_id, p.rental_id, p.user_id, p.rental_start_time, p.rental_end_time,
       p.pickup_location, p.dropoff_location, p.total_amount, p.rental_duration_hours,
       p.rental_date, v.active, v.vehicle_license_number, v.registration_name, v.license_type,
       v.expiration_date, v.permit_license_number, v.certification_date, v.vehicle_year,
       v.base_telephone_number, v.base_address, v.last_update_timestamp, v.brand, v.vehicle_type
FROM prep p LEFT JOIN vehicles v ON p.vehicle_id = v.vehicle_id
"""

RENTALS_WITH_PICKUP_LOCATION_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL})
SELECT p.*, l.location_id, l.location_name, l.address, l.city, l.state, l.zip_code,
       l.latitude, l.longitude
FROM prep p LEFT JOIN locations l ON p.pickup_location = l.location_id
"""

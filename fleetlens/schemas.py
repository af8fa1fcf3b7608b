"""Declared schemas of the four input tables and of the landing log.

Every column is nullable and, for CSV input, columns bind by position: the
order below is what the files must follow, whatever their header says.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RENTALS = _schema(
    ("rental_id", StringType()),
    ("user_id", StringType()),
    ("vehicle_id", StringType()),
    ("rental_start_time", StringType()),
    ("rental_end_time", StringType()),
    ("pickup_location", LongType()),
    ("dropoff_location", LongType()),
    ("total_amount", DoubleType()),
)

VEHICLES = _schema(
    ("active", IntegerType()),
    ("vehicle_license_number", StringType()),
    ("registration_name", StringType()),
    ("license_type", StringType()),
    ("expiration_date", StringType()),
    ("permit_license_number", StringType()),
    ("certification_date", StringType()),
    ("vehicle_year", IntegerType()),
    ("base_telephone_number", StringType()),
    ("base_address", StringType()),
    ("vehicle_id", StringType()),
    ("last_update_timestamp", StringType()),
    ("brand", StringType()),
    ("vehicle_type", StringType()),
)

LOCATIONS = _schema(
    ("location_id", LongType()),
    ("location_name", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("zip_code", IntegerType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

USERS = _schema(
    ("user_id", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("phone_number", StringType()),
    ("driver_license_number", StringType()),
    ("driver_license_expiry", StringType()),
    ("creation_date", StringType()),
    ("is_active", IntegerType()),
)

# One row per text line of a delivered CSV file.
RAW_DROPS = _schema(
    ("line_id", LongType()),
    ("drop_id", LongType()),
    ("dataset", StringType()),
    ("file_name", StringType()),
    ("received_at", TimestampType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

INPUT_SCHEMAS: dict[str, StructType] = {
    "rental_transactions": RENTALS,
    "vehicles": VEHICLES,
    "locations": LOCATIONS,
    "users": USERS,
}

INPUT_TABLES = tuple(INPUT_SCHEMAS)

"""Tables that are published for others to query: the rental mart and the fleet history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.timeparse import parse_time
from fleetlens.operators.dimensions import VEHICLE_CURRENT_SQL, vehicle_current
from fleetlens.operators.prepare import PREPARED_RENTALS_SQL
from fleetlens.operators.running import greatest_before

_LISTING = ("vehicle_license_number", "active", "brand", "vehicle_type")


def rental_mart(tx: DataFrame, vehicles: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per rental with its date, region and vehicle type.

    Each station and vehicle id has one row on the other side of a join, so no rental is
    dropped or multiplied. Of several stations with one id the first by name, city and
    state counts; of several listings of a vehicle the latest.
    """

    def nulls_last(name: str) -> F.Column:
        return F.struct(F.col(name).isNull(), F.col(name))

    names = ("location_name", "city", "state")
    first = F.min_by(F.struct(*names), F.struct(*map(nulls_last, names))).alias("station")
    stations = locations.where("location_id is not null").groupBy(F.col("location_id").alias("pickup_location")).agg(first)
    plain = [F.lower(F.regexp_replace(name, r"^\s+|\s+$", "")).alias(name) for name in ("vehicle_type", "brand")]
    fleet = vehicle_current(vehicles).select("vehicle_id", *plain)
    return tx.join(stations, "pickup_location", "left").join(fleet, "vehicle_id", "left").select(
        "rental_id",
        "user_id",
        "vehicle_id",
        "rental_date",
        "rental_duration_hours",
        "total_amount",
        "pickup_location",
        "station.*",
        "vehicle_type",
        "brand",
    )


def merged_fleet_history(vehicles: DataFrame, delivered: DataFrame) -> DataFrame:
    """Versions of each vehicle from its listings in the fleet table and in delivered files.

    ``delivered`` also has ``received_at``, ``drop_id`` and ``line_no``. Of listings with
    one update time the last delivered counts, and any delivered one before the
    table's. A version opens only where a listing differs from the one just before, so
    merging the same files again changes nothing.
    """
    time = parse_time("last_update_timestamp").alias("valid_from")
    arrival = "struct<received_at:timestamp,drop_id:bigint,line_no:int>"
    listed = vehicles.select("vehicle_id", time, F.lit(None).cast(arrival).alias("arrival"), *_LISTING).unionByName(
        delivered.select("vehicle_id", time, F.struct("received_at", "drop_id", "line_no").cast(arrival).alias("arrival"), *_LISTING)
    )
    counted = (
        listed.where("vehicle_id is not null and valid_from is not null")
        .groupBy("vehicle_id", "valid_from")
        .agg(F.max(F.struct("arrival", *_LISTING)).alias("listing"))
        .select("vehicle_id", "valid_from", F.struct(*[F.col(f"listing.{name}") for name in _LISTING]).alias("listing"))
    )
    month = F.year("valid_from") * 12 + F.month("valid_from")
    own = F.struct("valid_from", "listing")
    compared = greatest_before(counted, ["vehicle_id"], month, [F.col("valid_from")], own, "before")
    opened = compared.where(~F.col("before.listing").eqNullSafe(F.col("listing")) | F.col("before").isNull())
    # Seen backwards, the next version is the one before.
    versions = greatest_before(
        opened.drop("before"), ["vehicle_id"], -month, [F.desc("valid_from")], -F.unix_micros("valid_from"), "next"
    )
    valid_to = F.timestamp_micros(-F.col("next"))
    return versions.select(
        "vehicle_id", "listing.*", "valid_from", valid_to.alias("valid_to"), F.col("next").isNull().alias("is_current")
    )


RENTAL_MART_SQL = f"""
WITH stations AS (
  SELECT * FROM locations WHERE location_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY location_name NULLS LAST, city NULLS LAST, state NULLS LAST) = 1
)
SELECT r.rental_id, r.user_id, r.vehicle_id, r.rental_date, r.rental_duration_hours, r.total_amount, r.pickup_location,
       s.location_name, s.city, s.state,
       lower(regexp_replace(v.vehicle_type, '^\\s+|\\s+$', '', 'g')) AS vehicle_type,
       lower(regexp_replace(v.brand, '^\\s+|\\s+$', '', 'g')) AS brand
FROM ({PREPARED_RENTALS_SQL}) r
LEFT JOIN stations s ON r.pickup_location = s.location_id
LEFT JOIN ({VEHICLE_CURRENT_SQL}) v ON r.vehicle_id = v.vehicle_id
"""

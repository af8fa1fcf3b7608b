"""The KPI tables: per station, per vehicle type, per day and per user.

Large joins are avoided by aggregating rentals before they meet a
dimension: sums, counts and extremes per join key are combined again after
the join, which gives the same totals as joining row by row (repeated
dimension keys still multiply) while shuffling one row per key instead of
one row per rental. Spark's partial aggregation also absorbs hot keys
such as one station taking a large share of all rentals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.prepare import PREPARED_RENTALS_SQL, with_user_profile

# Money and hours are summed exactly where the values allow it: amounts that
# are finite whole cents are added as decimal cents, durations (whole
# seconds by construction) as integer seconds, the same for every
# partitioning and addition order. Only the other amounts (NaN, fractions of
# a cent) are added as doubles, and their sum joins the exact one at the end.
_CENTS_LIMIT = 1e13


def _cents(amount: Column) -> Column:
    """Whole cents when the amount is exactly the double nearest to whole cents."""
    candidate = F.rint(amount * 100)
    whole = (F.abs(amount) < F.lit(_CENTS_LIMIT)) & (candidate / F.lit(100.0) == amount)
    return F.when(whole, candidate.cast("decimal(16,0)"))


def money_parts(amount: Column, prefix: str) -> list[Column]:
    """Partial aggregates from which ``money_total`` rebuilds the sum."""
    cents = _cents(amount)
    return [
        F.sum(cents).alias(f"{prefix}_cents"),
        F.sum(F.when(cents.isNull(), amount)).alias(f"{prefix}_odd"),
    ]


def money_merge(prefix: str) -> list[Column]:
    """Re-aggregates ``money_parts`` columns (after a join, say)."""
    return [F.sum(f"{prefix}_{part}").alias(f"{prefix}_{part}") for part in ("cents", "odd")]


def money_join(cents: Column, odd: Column) -> Column:
    """The sum of summed whole cents and summed odd amounts, either of which may be null."""
    exact = cents.cast("double") / F.lit(100.0)
    return F.coalesce(exact + odd, exact, odd)


def money_total(prefix: str) -> Column:
    """The sum that ``money_parts`` columns stand for."""
    return money_join(F.col(f"{prefix}_cents"), F.col(f"{prefix}_odd"))


def money_sum(amount: Column, window=None) -> Column:
    """Sum of amounts in one aggregate (or window) expression, exact as above."""
    cents = _cents(amount)
    sums = [F.sum(cents), F.sum(F.when(cents.isNull(), amount))]
    return money_join(*(c.over(window) if window is not None else c for c in sums))


def hours_sum(hours: Column) -> Column:
    """Sum of durations built from whole seconds, added as integer seconds."""
    return F.sum(hours_seconds(hours)) / F.lit(3600.0)


def hours_seconds(hours: Column) -> Column:
    """Whole seconds of a duration in hours built from whole seconds."""
    return F.rint(hours * 3600).cast("bigint")


LOCATION_METRIC_COLUMNS = (
    "pickup_location",
    "location_name",
    "total_revenue",
    "total_transactions",
    "avg_transaction",
    "max_transaction",
    "min_transaction",
    "unique_vehicles",
)


def _station_names(locations: DataFrame) -> DataFrame:
    return locations.select(F.col("location_id"), F.col("location_name"))


def station_vehicle_rollup(tx: DataFrame) -> DataFrame:
    """Per (pickup station, vehicle): revenue parts, rentals, amounts, extremes, seconds.

    Both the station and the vehicle-type KPI tables are derived from this
    rollup, so one pass over the rentals serves both.
    """
    return tx.groupBy("pickup_location", "vehicle_id").agg(
        *money_parts(F.col("total_amount"), "rev"),
        F.count(F.lit(1)).alias("rentals"),
        F.count("total_amount").alias("amounts"),
        F.max("total_amount").alias("max_amount"),
        F.min("total_amount").alias("min_amount"),
        F.sum(hours_seconds(F.col("rental_duration_hours"))).alias("seconds"),
    )


def location_metrics_from_rollup(rollup: DataFrame, locations: DataFrame) -> DataFrame:
    # A station's vehicles are counted before its names are joined, one row per vehicle in the rollup.
    per_station = rollup.groupBy("pickup_location").agg(
        *money_merge("rev"),
        F.sum("rentals").alias("rentals"),
        F.sum("amounts").alias("amounts"),
        F.max("max_amount").alias("max_amount"),
        F.min("min_amount").alias("min_amount"),
        F.count("vehicle_id").alias("vehicles"),
    )
    names = _station_names(locations)
    joined = per_station.join(names, per_station["pickup_location"] == names["location_id"], "left")
    grouped = joined.groupBy("pickup_location", "location_name").agg(
        *money_merge("rev"),
        F.sum("rentals").alias("total_transactions"),
        F.sum("amounts").alias("_amounts"),
        F.max("max_amount").alias("max_transaction"),
        F.min("min_amount").alias("min_transaction"),
        F.max("vehicles").alias("unique_vehicles"),
    )
    revenue = money_total("rev")
    return grouped.select(
        "pickup_location",
        "location_name",
        revenue.alias("total_revenue"),
        "total_transactions",
        F.try_divide(revenue, F.col("_amounts")).alias("avg_transaction"),
        "max_transaction",
        "min_transaction",
        "unique_vehicles",
    )


def vehicle_metrics_from_rollup(rollup: DataFrame, vehicles: DataFrame) -> DataFrame:
    per_vehicle = rollup.groupBy("vehicle_id").agg(F.sum("seconds").alias("seconds"), *money_merge("rev"))
    return _vehicle_types(per_vehicle, vehicles)


def _vehicle_types(per_vehicle: DataFrame, vehicles: DataFrame) -> DataFrame:
    types = vehicles.select("vehicle_id", "vehicle_type")
    joined = per_vehicle.join(types, on="vehicle_id", how="left")
    grouped = joined.groupBy("vehicle_type").agg(F.sum("seconds").alias("seconds"), *money_merge("rev"))
    return grouped.select(
        "vehicle_type",
        (F.col("seconds") / F.lit(3600.0)).alias("total_rental_hours"),
        money_total("rev").alias("total_revenue"),
    )


def location_metrics(tx: DataFrame, locations: DataFrame) -> DataFrame:
    """Revenue, rentals, mean/max/min amount and distinct vehicles per pickup station.

    Grouped by ``(pickup_location, location_name)``: stations sharing a name
    stay apart, unknown stations keep a NULL name. The mean is over non-NULL
    amounts; a NaN amount makes sum, mean and maximum NaN.
    """
    return location_metrics_from_rollup(station_vehicle_rollup(tx), locations)


def location_metrics_exact(tx: DataFrame, locations: DataFrame) -> DataFrame:
    """``location_metrics`` with money rounded half-up to cents and summed exactly.

    Sums are exact decimals, returned as the nearest double, so totals agree
    across engines and partitionings. NaN amounts count as NULL.
    """
    cents = F.when(~F.isnan("total_amount"), F.round("total_amount", 2).cast("decimal(38,2)"))
    priced = tx.withColumn("cents", cents)
    per_vehicle = priced.groupBy("pickup_location", "vehicle_id").agg(
        F.sum("cents").alias("revenue"),
        F.count(F.lit(1)).alias("rentals"),
        F.count("cents").alias("amounts"),
        F.max("cents").alias("max_amount"),
        F.min("cents").alias("min_amount"),
    )
    per_station = per_vehicle.groupBy("pickup_location").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("rentals").alias("rentals"),
        F.sum("amounts").alias("amounts"),
        F.max("max_amount").alias("max_amount"),
        F.min("min_amount").alias("min_amount"),
        F.count("vehicle_id").alias("vehicles"),
    )
    names = _station_names(locations)
    joined = per_station.join(names, per_station["pickup_location"] == names["location_id"], "left")
    grouped = joined.groupBy("pickup_location", "location_name").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("rentals").alias("total_transactions"),
        F.sum("amounts").alias("amounts"),
        F.max("max_amount").alias("max_amount"),
        F.min("min_amount").alias("min_amount"),
        F.max("vehicles").alias("unique_vehicles"),
    )
    return grouped.select(
        "pickup_location",
        "location_name",
        F.col("revenue").cast("double").alias("total_revenue"),
        "total_transactions",
        F.try_divide(F.col("revenue").cast("double"), F.col("amounts")).alias("avg_transaction"),
        F.col("max_amount").cast("double").alias("max_transaction"),
        F.col("min_amount").cast("double").alias("min_transaction"),
        "unique_vehicles",
    )


def vehicle_metrics(tx: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rented hours and revenue per vehicle type text (exact; NULL type is one row).

    Every listed version of a vehicle multiplies its rentals, as a row-level
    join does; unknown vehicles fall into the NULL type.
    """
    per_vehicle = tx.groupBy("vehicle_id").agg(
        F.sum(hours_seconds(F.col("rental_duration_hours"))).alias("seconds"),
        *money_parts(F.col("total_amount"), "rev"),
    )
    return _vehicle_types(per_vehicle, vehicles)


def daily_metrics(tx: DataFrame) -> DataFrame:
    """Rentals and revenue per start date; a rental belongs wholly to its start date."""
    return tx.groupBy("rental_date").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        money_sum(F.col("total_amount")).alias("total_revenue"),
    )


def location_daily_revenue(tx: DataFrame) -> DataFrame:
    """Rentals and revenue per (pickup station, start date)."""
    return tx.groupBy("pickup_location", "rental_date").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        money_sum(F.col("total_amount")).alias("total_revenue"),
    )


def user_totals(tx: DataFrame) -> DataFrame:
    """Per exact user_id text: rentals, spend, hours, largest, smallest and mean amount."""
    spent = money_sum(F.col("total_amount"))
    return tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_total_transactions"),
        spent.alias("user_total_spent"),
        hours_sum(F.col("rental_duration_hours")).alias("user_total_hours"),
        F.max("total_amount").alias("user_max_transaction"),
        F.min("total_amount").alias("user_min_transaction"),
        F.try_divide(spent, F.count("total_amount")).alias("user_avg_transaction"),
    )


def user_metrics(tx: DataFrame, users: DataFrame, profile_columns=None) -> DataFrame:
    """``user_totals`` joined after aggregation to every matching profile row."""
    return with_user_profile(user_totals(tx), users, profile_columns)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``(table_name, row_count)``, all rows counted."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# Reference SQL (DuckDB) for the KPI tables, used by the tests.
# Exact money sum in SQL: integer cents when every amount is whole cents.
def money_sum_sql(x: str) -> str:
    cents = (
        f"CASE WHEN abs({x}) < 1e13 AND round({x} * 100) / 100.0 = {x} "
        f"THEN CAST(round({x} * 100) AS BIGINT) END"
    )
    return (
        f"CASE WHEN count({x}) FILTER (WHERE {cents} IS NULL) = 0 "
        f"THEN sum({cents}) / 100.0 ELSE sum({x}) END"
    )


def hours_sum_sql(h: str) -> str:
    return f"sum(CAST(round({h} * 3600) AS BIGINT)) / 3600.0"


LOCATION_METRICS_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL})
SELECT p.pickup_location, l.location_name,
       {money_sum_sql("p.total_amount")} AS total_revenue, count(*) AS total_transactions,
       {money_sum_sql("p.total_amount")} / count(p.total_amount) AS avg_transaction,
       max(p.total_amount) AS max_transaction,
       min(p.total_amount) AS min_transaction, count(DISTINCT p.vehicle_id) AS unique_vehicles
FROM prep p LEFT JOIN locations l ON p.pickup_location = l.location_id
GROUP BY p.pickup_location, l.location_name
"""

LOCATION_METRICS_EXACT_MONEY_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL}),
priced AS (
  SELECT p.pickup_location, l.location_name, p.vehicle_id,
         CASE WHEN NOT isnan(p.total_amount)
              THEN round(CAST(p.total_amount AS DECIMAL(38, 10)), 2) END AS cents
  FROM prep p LEFT JOIN locations l ON p.pickup_location = l.location_id
)
SELECT pickup_location, location_name,
       CAST(sum(cents) AS DOUBLE) AS total_revenue, count(*) AS total_transactions,
       CAST(sum(cents) AS DOUBLE) / count(cents) AS avg_transaction,
       CAST(max(cents) AS DOUBLE) AS max_transaction, CAST(min(cents) AS DOUBLE) AS min_transaction,
       count(DISTINCT vehicle_id) AS unique_vehicles
FROM priced GROUP BY pickup_location, location_name
"""

VEHICLE_METRICS_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL})
SELECT v.vehicle_type, {hours_sum_sql("p.rental_duration_hours")} AS total_rental_hours,
       {money_sum_sql("p.total_amount")} AS total_revenue
FROM prep p LEFT JOIN vehicles v ON p.vehicle_id = v.vehicle_id
GROUP BY v.vehicle_type
"""

DAILY_METRICS_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL})
SELECT rental_date, count(*) AS total_transactions, {money_sum_sql("total_amount")} AS total_revenue
FROM prep GROUP BY rental_date
"""

LOCATION_DAILY_REVENUE_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL})
SELECT pickup_location, rental_date, count(*) AS total_transactions,
       {money_sum_sql("total_amount")} AS total_revenue
FROM prep GROUP BY pickup_location, rental_date
"""

USER_TOTALS_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL})
SELECT user_id, count(*) AS user_total_transactions,
       {money_sum_sql("total_amount")} AS user_total_spent,
       {hours_sum_sql("rental_duration_hours")} AS user_total_hours,
       max(total_amount) AS user_max_transaction, min(total_amount) AS user_min_transaction,
       {money_sum_sql("total_amount")} / count(total_amount) AS user_avg_transaction
FROM prep GROUP BY user_id
"""

USER_METRICS_SQL = f"""
WITH totals AS ({USER_TOTALS_SQL})
SELECT t.*, u.first_name, u.last_name, u.email, u.phone_number, u.driver_license_number,
       u.driver_license_expiry, u.creation_date, u.is_active
FROM totals t LEFT JOIN users u ON t.user_id = u.user_id
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'rental_transactions' AS table_name, count(*) AS row_count FROM rental_transactions
UNION ALL SELECT 'vehicles', count(*) FROM vehicles
UNION ALL SELECT 'locations', count(*) FROM locations
UNION ALL SELECT 'users', count(*) FROM users
"""

"""Canned reports over the KPI tables and the business questions around them.

Orderings always state where NULLs go and end with the group key, so a
report is reproducible. Top-n reports sort and limit, which Spark plans as
a partial top-n per partition (no global sort of the input).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.metrics import (
    DAILY_METRICS_SQL,
    LOCATION_METRICS_SQL,
    USER_METRICS_SQL,
    VEHICLE_METRICS_SQL,
    money_merge,
    money_join,
    money_parts,
    money_sum,
    money_sum_sql,
    money_total,
    vehicle_metrics,
)
from fleetlens.operators.prepare import PREPARED_RENTALS_SQL


def _ranked(top: DataFrame, order: list, columns: Sequence[str]) -> DataFrame:
    """Adds a 1-based ``rank`` to an already limited (tiny) result."""
    window = Window.orderBy(*order)
    return top.select(F.row_number().over(window).alias("rank"), *columns)


def top_locations(location_metrics: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` highest-earning station groups: rank, location_name, total_revenue."""
    order = [
        F.col("total_revenue").desc_nulls_last(),
        F.col("pickup_location").asc_nulls_last(),
        F.col("location_name").asc_nulls_last(),
    ]
    top = location_metrics.orderBy(*order).limit(n)
    return _ranked(top, order, ["location_name", "total_revenue"])


def top_users(user_metrics: DataFrame, n: int = 5, names: bool = True) -> DataFrame:
    """The ``n`` biggest spenders (with first and last name unless ``names`` is false).

    A user with two profile rows can take two places.
    """
    order = [
        F.col("user_total_spent").desc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
        F.col("first_name").asc_nulls_last(),
        F.col("last_name").asc_nulls_last(),
    ]
    top = user_metrics.orderBy(*order).limit(n)
    columns = ["user_id", "first_name", "last_name", "user_total_spent"] if names else [
        "user_id",
        "user_total_spent",
    ]
    return _ranked(top, order, columns)


def daily_revenue_trend(daily: DataFrame) -> DataFrame:
    """Revenue per day, oldest first, the NULL date last; no gaps filled."""
    return daily.select("rental_date", "total_revenue").orderBy(
        F.col("rental_date").asc_nulls_last()
    )


def vehicle_type_rentals(tx: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rentals per exact vehicle type text over the vehicle join (NULL type included)."""
    per_vehicle = tx.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("rentals"))
    joined = per_vehicle.join(vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id", "left")
    return joined.groupBy("vehicle_type").agg(F.sum("rentals").alias("total_rentals"))


def most_rented_vehicle_types(tx: DataFrame, vehicles: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` vehicle types with the most rentals, ties by type ascending."""
    counts = vehicle_type_rentals(tx, vehicles)
    return counts.orderBy(
        F.col("total_rentals").desc(), F.col("vehicle_type").asc_nulls_last()
    ).limit(n)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of a result, for a quick look."""
    return df.limit(n)


def revenue_by_city(tx: DataFrame, locations: DataFrame) -> DataFrame:
    """Revenue and rentals per pickup (state, city); unknown stations group as NULL."""
    per_station = tx.groupBy("pickup_location").agg(
        *money_parts(F.col("total_amount"), "rev"), F.count(F.lit(1)).alias("rentals")
    )
    places = locations.select("location_id", "state", "city")
    joined = per_station.join(places, per_station["pickup_location"] == places["location_id"], "left")
    grouped = joined.groupBy("state", "city").agg(
        *money_merge("rev"), F.sum("rentals").alias("total_transactions")
    )
    return grouped.select(
        "state", "city", money_total("rev").alias("total_revenue"), "total_transactions"
    )


def top_region_by_quarter(
    tx: DataFrame,
    locations: DataFrame,
    year: int | None = None,
    quarter: int | None = None,
    n: int = 1,
) -> DataFrame:
    """Per calendar quarter, the ``n`` states whose pickup stations earned most.

    A state whose revenue is NULL ranks last; ties go to the smaller state.
    ``year`` and ``quarter`` restrict the result to one period.
    """
    dated = tx.where(F.col("rental_date").isNotNull())
    if year is not None:
        dated = dated.where(F.year("rental_date") == year)
    if quarter is not None:
        dated = dated.where(F.quarter("rental_date") == quarter)
    dated = dated.select(
        "pickup_location",
        F.year("rental_date").alias("year"),
        F.quarter("rental_date").alias("quarter"),
        "total_amount",
    )
    per_station = dated.groupBy("pickup_location", "year", "quarter").agg(
        *money_parts(F.col("total_amount"), "rev"), F.count(F.lit(1)).alias("rentals")
    )
    places = locations.select("location_id", "state").where(F.col("state").isNotNull())
    joined = per_station.join(places, per_station["pickup_location"] == places["location_id"])
    per_state = joined.groupBy("year", "quarter", "state").agg(
        *money_merge("rev"), F.sum("rentals").alias("total_transactions")
    ).select(
        "year", "quarter", "state", money_total("rev").alias("total_revenue"), "total_transactions"
    )
    window = Window.partitionBy("year", "quarter").orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("state").asc()
    )
    return (
        per_state.withColumn("pos", F.row_number().over(window))
        .where(F.col("pos") <= n)
        .select("year", "quarter", "state", "total_revenue", "total_transactions")
    )


def compare_vehicle_types(
    tx: DataFrame, vehicles: DataFrame, types: Sequence[str] = ("hybrid", "sedan")
) -> DataFrame:
    """Rentals for each requested type text (zero if none) and its share of them."""
    spark = tx.sparkSession
    wanted = spark.createDataFrame([(t,) for t in dict.fromkeys(types)], "vehicle_type string")
    counts = vehicle_type_rentals(tx, vehicles).where(F.col("vehicle_type").isin(list(types)))
    joined = wanted.join(counts, "vehicle_type", "left").select(
        "vehicle_type", F.coalesce("total_rentals", F.lit(0)).cast("bigint").alias("total_rentals")
    )
    # One row per requested type: a window over all of them is tiny.
    total = F.sum("total_rentals").over(Window.partitionBy(F.lit(0)))
    return joined.select(
        "vehicle_type",
        "total_rentals",
        F.when(total > 0, F.col("total_rentals") / total).alias("share"),
    )


def city_revenue_trend(
    tx: DataFrame, locations: DataFrame, cities: Sequence[str] | None = None, since=None
) -> DataFrame:
    """Daily and cumulative revenue of each (state, city) since its first rental.

    ``cities`` limits the result to those city names; ``since`` (a date)
    drops earlier days from the output while the launch date and the
    cumulative revenue still count the whole history.
    """
    per_station_day = tx.where(F.col("rental_date").isNotNull()).groupBy(
        "pickup_location", "rental_date"
    ).agg(*money_parts(F.col("total_amount"), "rev"), F.count(F.lit(1)).alias("rentals"))
    places = locations.select("location_id", "state", "city").where(F.col("city").isNotNull())
    if cities is not None:
        places = places.where(F.col("city").isin(list(cities)))
    joined = per_station_day.join(
        places, per_station_day["pickup_location"] == places["location_id"]
    )
    daily = joined.groupBy("state", "city", "rental_date").agg(
        F.sum("rentals").alias("total_transactions"), *money_merge("rev")
    )
    city = Window.partitionBy("state", "city")
    running = city.orderBy("rental_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = money_join(F.sum("rev_cents").over(running), F.sum("rev_odd").over(running))
    trend = daily.select(
        "state",
        "city",
        "rental_date",
        F.min("rental_date").over(city).alias("launch_date"),
        "total_transactions",
        money_total("rev").alias("total_revenue"),
        cumulative.alias("cumulative_revenue"),
    )
    if since is not None:
        trend = trend.where(F.col("rental_date") >= F.lit(since))
    return trend


def demand_by_period(daily: DataFrame) -> DataFrame:
    """Rentals and revenue per calendar month and per quarter, both grains together."""
    dated = daily.where(F.col("rental_date").isNotNull())
    grains = []
    for grain, unit in (("month", "month"), ("quarter", "quarter")):
        grains.append(
            dated.groupBy(F.trunc("rental_date", unit).alias("period_start")).agg(
                F.sum("total_transactions").alias("total_transactions"),
                money_sum(F.col("total_revenue")).alias("total_revenue"),
            ).select(
                F.lit(grain).alias("grain"), "period_start", "total_transactions", "total_revenue"
            )
        )
    return grains[0].unionByName(grains[1])


def vehicle_type_utilisation(tx: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Hours and revenue per fleet vehicle of each type, idle types included."""
    fleet = vehicles.groupBy(F.col("vehicle_type").alias("fleet_type")).agg(
        F.count_distinct("vehicle_id").alias("fleet_size")
    )
    usage = vehicle_metrics(tx, vehicles).withColumnRenamed("vehicle_type", "used_type")
    joined = fleet.join(usage, F.col("fleet_type").eqNullSafe(F.col("used_type")), "full")
    fleet_size = F.coalesce(F.col("fleet_size"), F.lit(0)).cast("bigint")
    hours = F.coalesce(F.col("total_rental_hours"), F.lit(0.0))
    revenue = F.coalesce(F.col("total_revenue"), F.lit(0.0))
    in_fleet = F.col("fleet_type").isNotNull() | F.col("fleet_size").isNotNull()
    return joined.select(
        F.when(in_fleet, F.col("fleet_type")).otherwise(F.col("used_type")).alias("vehicle_type"),
        fleet_size.alias("fleet_size"),
        hours.alias("total_rental_hours"),
        revenue.alias("total_revenue"),
        F.when(fleet_size > 0, hours / fleet_size).alias("hours_per_vehicle"),
        F.when(fleet_size > 0, revenue / fleet_size).alias("revenue_per_vehicle"),
    )


def location_rank_in_city(tx: DataFrame, locations: DataFrame) -> DataFrame:
    """Stations ranked by revenue within their (state, city), dense, NULL revenue last."""
    per_station = tx.where(F.col("pickup_location").isNotNull()).groupBy("pickup_location").agg(
        *money_parts(F.col("total_amount"), "rev")
    )
    stations = locations.select("location_id", "location_name", "city", "state")
    joined = per_station.join(stations, per_station["pickup_location"] == stations["location_id"])
    grouped = joined.groupBy("state", "city", "location_id", "location_name").agg(
        *money_merge("rev")
    ).select("state", "city", "location_id", "location_name", money_total("rev").alias("total_revenue"))
    window = Window.partitionBy("state", "city").orderBy(F.col("total_revenue").desc_nulls_last())
    return grouped.select(
        "state",
        "city",
        "location_id",
        "location_name",
        "total_revenue",
        F.dense_rank().over(window).cast("int").alias("city_rank"),
    )


def revenue_geo_rollup(tx: DataFrame, locations: DataFrame) -> DataFrame:
    """Revenue and rentals per station, city, state and in total, in one result."""
    per_station = tx.groupBy("pickup_location").agg(
        *money_parts(F.col("total_amount"), "rev"), F.count(F.lit(1)).alias("rentals")
    )
    places = locations.select("location_id", "state", "city")
    joined = per_station.join(
        places, per_station["pickup_location"] == places["location_id"], "left"
    )
    rolled = joined.rollup("state", "city", "location_id").agg(
        F.sum("rentals").alias("rentals"),
        *money_merge("rev"),
        F.grouping_id().alias("gid"),
    ).withColumn("total_revenue", money_total("rev"))
    level = (
        F.when(F.col("gid") == 0, "station")
        .when(F.col("gid") == 1, "city")
        .when(F.col("gid") == 3, "state")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("level"), "state", "city", "location_id", "rentals", "total_revenue"
    )


# Reference SQL (DuckDB) for the reports, used by the tests.
TOP_LOCATIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST,
         pickup_location ASC NULLS LAST, location_name ASC NULLS LAST) AS rank,
       location_name, total_revenue
FROM ({LOCATION_METRICS_SQL})
ORDER BY rank LIMIT 1
"""

TOP_USERS_SQL = f"""
SELECT row_number() OVER (ORDER BY user_total_spent DESC NULLS LAST, user_id ASC NULLS LAST,
         first_name ASC NULLS LAST, last_name ASC NULLS LAST) AS rank,
       user_id, first_name, last_name, user_total_spent
FROM ({USER_METRICS_SQL})
ORDER BY rank LIMIT 5
"""

DAILY_REVENUE_TREND_SQL = f"""
SELECT rental_date, total_revenue FROM ({DAILY_METRICS_SQL}) ORDER BY rental_date ASC NULLS LAST
"""

VEHICLE_TYPE_RENTALS_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL})
SELECT v.vehicle_type, count(*) AS total_rentals
FROM prep p LEFT JOIN vehicles v ON p.vehicle_id = v.vehicle_id
GROUP BY v.vehicle_type
"""

MOST_RENTED_VEHICLE_TYPE_SQL = f"""
SELECT * FROM ({VEHICLE_TYPE_RENTALS_SQL})
ORDER BY total_rentals DESC, vehicle_type ASC NULLS LAST LIMIT 1
"""

REVENUE_BY_CITY_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL})
SELECT l.state, l.city, {money_sum_sql("p.total_amount")} AS total_revenue,
       count(*) AS total_transactions
FROM prep p LEFT JOIN locations l ON p.pickup_location = l.location_id
GROUP BY l.state, l.city
"""

TOP_REGION_BY_QUARTER_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL}),
per_state AS (
  SELECT CAST(year(p.rental_date) AS INTEGER) AS year, CAST(quarter(p.rental_date) AS INTEGER) AS quarter,
         l.state, {money_sum_sql("p.total_amount")} AS total_revenue, count(*) AS total_transactions
  FROM prep p JOIN locations l ON p.pickup_location = l.location_id
  WHERE p.rental_date IS NOT NULL AND l.state IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT year, quarter, state, total_revenue, total_transactions FROM (
  SELECT *, row_number() OVER (PARTITION BY year, quarter
                               ORDER BY total_revenue DESC NULLS LAST, state ASC) AS pos
  FROM per_state) WHERE pos = 1
"""

VEHICLE_TYPE_COMPARISON_SQL = f"""
WITH wanted(vehicle_type) AS (VALUES ('hybrid'), ('sedan')),
counts AS (
  SELECT w.vehicle_type, coalesce(c.total_rentals, 0) AS total_rentals
  FROM wanted w LEFT JOIN ({VEHICLE_TYPE_RENTALS_SQL}) c ON w.vehicle_type = c.vehicle_type
)
SELECT vehicle_type, total_rentals,
       CASE WHEN sum(total_rentals) OVER () > 0
            THEN total_rentals / sum(total_rentals) OVER () END AS share
FROM counts
"""

CITY_REVENUE_TREND_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL}),
daily AS (
  SELECT l.state, l.city, p.rental_date, count(*) AS total_transactions,
         {money_sum_sql("p.total_amount")} AS total_revenue,
         sum(CASE WHEN abs(p.total_amount) < 1e13 AND round(p.total_amount * 100) / 100.0 = p.total_amount
                  THEN CAST(round(p.total_amount * 100) AS BIGINT) END) AS c,
         count(p.total_amount) FILTER (WHERE NOT (abs(p.total_amount) < 1e13
                  AND round(p.total_amount * 100) / 100.0 = p.total_amount)) AS odd,
         sum(p.total_amount) AS f
  FROM prep p JOIN locations l ON p.pickup_location = l.location_id
  WHERE p.rental_date IS NOT NULL AND l.city IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT state, city, rental_date,
       min(rental_date) OVER (PARTITION BY state, city) AS launch_date,
       total_transactions, total_revenue,
       CASE WHEN sum(odd) OVER w = 0 THEN sum(c) OVER w / 100.0 ELSE sum(f) OVER w END
           AS cumulative_revenue
FROM daily
WINDOW w AS (PARTITION BY state, city ORDER BY rental_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DEMAND_BY_PERIOD_SQL = f"""
WITH d AS ({DAILY_METRICS_SQL})
SELECT 'month' AS grain, CAST(date_trunc('month', rental_date) AS DATE) AS period_start,
       sum(total_transactions) AS total_transactions,
       {money_sum_sql("total_revenue")} AS total_revenue
FROM d WHERE rental_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'quarter', CAST(date_trunc('quarter', rental_date) AS DATE),
       sum(total_transactions), {money_sum_sql("total_revenue")}
FROM d WHERE rental_date IS NOT NULL GROUP BY 2
"""

VEHICLE_TYPE_UTILISATION_SQL = f"""
WITH fleet AS (
  SELECT vehicle_type, count(DISTINCT vehicle_id) AS fleet_size FROM vehicles GROUP BY 1
),
usage AS ({VEHICLE_METRICS_SQL}),
types AS (SELECT vehicle_type FROM fleet UNION SELECT vehicle_type FROM usage),
merged AS (
  SELECT t.vehicle_type, coalesce(f.fleet_size, 0) AS fleet_size,
         coalesce(u.total_rental_hours, 0.0) AS total_rental_hours,
         coalesce(u.total_revenue, 0.0) AS total_revenue
  FROM types t
  LEFT JOIN fleet f ON t.vehicle_type IS NOT DISTINCT FROM f.vehicle_type
  LEFT JOIN usage u ON t.vehicle_type IS NOT DISTINCT FROM u.vehicle_type
)
SELECT *, CASE WHEN fleet_size > 0 THEN total_rental_hours / fleet_size END AS hours_per_vehicle,
       CASE WHEN fleet_size > 0 THEN total_revenue / fleet_size END AS revenue_per_vehicle
FROM merged
"""

LOCATION_RANK_IN_CITY_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL}),
g AS (
  SELECT l.state, l.city, l.location_id, l.location_name,
         {money_sum_sql("p.total_amount")} AS total_revenue
  FROM prep p JOIN locations l ON p.pickup_location = l.location_id
  GROUP BY 1, 2, 3, 4
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY state, city
                                  ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS city_rank
FROM g
"""

REVENUE_GEO_ROLLUP_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL}),
j AS (
  SELECT l.state, l.city, l.location_id, p.total_amount
  FROM prep p LEFT JOIN locations l ON p.pickup_location = l.location_id
)
SELECT CASE grouping(state, city, location_id) WHEN 0 THEN 'station' WHEN 1 THEN 'city'
            WHEN 3 THEN 'state' ELSE 'total' END AS level,
       state, city, location_id, count(*) AS rentals, {money_sum_sql("total_amount")} AS total_revenue
FROM j GROUP BY ROLLUP (state, city, location_id)
"""

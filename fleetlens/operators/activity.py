"""Time-based activity of stations, vehicles and renters.

Windows are never keyed by a station, vehicle or user alone, because one
such key may hold a large share of all rentals. Row-level windows are
keyed by (key, day) and days are stitched together through per-day
aggregates, whose windows hold at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.dimensions import VEHICLE_CURRENT_SQL
from fleetlens.operators.metrics import money_join, money_merge, money_parts, money_sum, money_sum_sql, money_total
from fleetlens.operators.prepare import PREPARED_RENTALS_SQL
from fleetlens.session import checkpoint_root

_MICROS_PER_HOUR = 3_600_000_000.0


def _hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(_MICROS_PER_HOUR)


def weekday_hour_demand(tx: DataFrame) -> DataFrame:
    """Rentals, revenue and mean duration per start weekday (1 = Monday) and hour."""
    start = F.col("rental_start_time")
    weekday = ((F.dayofweek(start) + 5) % 7 + 1).alias("weekday")
    return (
        tx.where(start.isNotNull())
        .groupBy(weekday, F.hour(start).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("rentals"),
            money_sum(F.col("total_amount")).alias("total_revenue"),
            F.avg("rental_duration_hours").alias("avg_duration_hours"),
        )
    )


def duration_band(hours: Column) -> Column:
    """Rental length band: negative, 0-1, 1-4, 4-12, 12-24, 24-72, 72+ or unknown."""
    return (
        F.when(hours.isNull(), "unknown")
        .when(hours < 0, "negative")
        .when(hours < 1, "0-1")
        .when(hours < 4, "1-4")
        .when(hours < 12, "4-12")
        .when(hours < 24, "12-24")
        .when(hours < 72, "24-72")
        .otherwise("72+")
    )


def duration_distribution(tx: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rentals and revenue per (vehicle type, duration band) over the vehicle join."""
    per_vehicle = tx.groupBy("vehicle_id", duration_band(F.col("rental_duration_hours")).alias("band")).agg(
        F.count(F.lit(1)).alias("rentals"), *money_parts(F.col("total_amount"), "rev")
    )
    joined = per_vehicle.join(vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id", "left")
    return joined.groupBy("vehicle_type", "band").agg(
        F.sum("rentals").alias("rentals"), *money_merge("rev")
    ).select("vehicle_type", "band", "rentals", money_total("rev").alias("total_revenue"))


FLEET_TYPES = ("sedan", "suv", "hybrid", "compact", "van", "truck", "luxury", "electric")


def vehicle_type_month_pivot(tx: DataFrame, current_vehicles: DataFrame) -> DataFrame:
    """One row per month: rentals of each normalised vehicle type, ``other`` for the rest."""
    per_vehicle = (
        tx.where(F.col("rental_date").isNotNull())
        .groupBy("vehicle_id", F.trunc("rental_date", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    types = current_vehicles.select(
        "vehicle_id", F.lower(F.trim(F.col("vehicle_type"))).alias("kind")
    )
    joined = per_vehicle.join(types, "vehicle_id", "left")
    known = F.col("kind").isin(list(FLEET_TYPES))
    counts = [
        F.coalesce(F.sum(F.when(F.col("kind") == t, F.col("n"))), F.lit(0)).cast("bigint").alias(t)
        for t in FLEET_TYPES
    ]
    other = F.coalesce(
        F.sum(F.when(~known | F.col("kind").isNull(), F.col("n"))), F.lit(0)
    ).cast("bigint").alias("other")
    return joined.groupBy("month_start").agg(*counts, other)


def pickup_dropoff_flows(tx: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per (pickup, dropoff) station pair."""
    return (
        tx.where(F.col("pickup_location").isNotNull() & F.col("dropoff_location").isNotNull())
        .groupBy("pickup_location", "dropoff_location")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            money_sum(F.col("total_amount")).alias("total_revenue"),
            F.avg("rental_duration_hours").alias("avg_duration_hours"),
        )
        .withColumn("one_way", F.col("pickup_location") != F.col("dropoff_location"))
    )


def station_net_flow(tx: DataFrame) -> DataFrame:
    """Daily departures, arrivals and net flow (arrivals - departures) per station."""
    # Departure and arrival of each rental from one pass over the rentals.
    departure = F.struct(
        F.col("pickup_location").alias("location_id"),
        F.to_date("rental_start_time").alias("activity_date"),
        F.lit(1).alias("dep"),
        F.lit(0).alias("arr"),
    )
    arrival = F.struct(
        F.col("dropoff_location").alias("location_id"),
        F.to_date("rental_end_time").alias("activity_date"),
        F.lit(0).alias("dep"),
        F.lit(1).alias("arr"),
    )
    moves = tx.select(F.explode(F.array(departure, arrival)).alias("_m")).select("_m.*").where(
        F.col("location_id").isNotNull() & F.col("activity_date").isNotNull()
    )
    flows = moves.groupBy("location_id", "activity_date").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals")
    )
    return flows.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def rolling_7day_location_revenue(tx: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day rentals and revenue per pickup station and day."""
    daily = (
        tx.where(F.col("pickup_location").isNotNull() & F.col("rental_date").isNotNull())
        .groupBy("pickup_location", "rental_date")
        .agg(F.count(F.lit(1)).alias("n"), *money_parts(F.col("total_amount"), "rev"))
        .withColumn("_day", F.unix_date("rental_date"))
    )
    window = Window.partitionBy("pickup_location").orderBy("_day").rangeBetween(-6, 0)
    revenue = money_join(F.sum("rev_cents").over(window), F.sum("rev_odd").over(window))
    return daily.select(
        "pickup_location",
        "rental_date",
        F.sum("n").over(window).alias("rentals_7d"),
        revenue.alias("revenue_7d"),
    )


def user_rental_gaps(tx: DataFrame) -> DataFrame:
    """Hours since the same renter's previous rental start (NULL for the first).

    Rows are ordered per user by start, then rental_id (NULLs last). The
    previous row within the same UTC day comes from a (user, day) window;
    the first row of a day takes the latest start of the user's previous
    active day, found over per-day maxima.
    """
    rows = tx.where(
        F.col("user_id").isNotNull() & F.col("rental_start_time").isNotNull()
    ).select("user_id", "rental_id", "rental_start_time", F.to_date("rental_start_time").alias("_day"))
    in_day = Window.partitionBy("user_id", "_day").orderBy(
        "rental_start_time", F.col("rental_id").asc_nulls_last()
    )
    with_lag = rows.withColumn("_prev", F.lag("rental_start_time").over(in_day))
    days = rows.groupBy("user_id", "_day").agg(F.max("rental_start_time").alias("_last"))
    by_day = Window.partitionBy("user_id").orderBy("_day")
    days = days.select("user_id", "_day", F.lag("_last").over(by_day).alias("_prev_day_last"))
    joined = with_lag.join(days, ["user_id", "_day"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day_last"))
    return joined.select(
        "user_id",
        "rental_id",
        "rental_start_time",
        prev.alias("prev_start_time"),
        _hours_between(F.col("rental_start_time"), prev).alias("gap_hours"),
    )


def user_cohort_retention(tx: DataFrame) -> DataFrame:
    """Share of each first-rental month's renters active N months later."""
    active = (
        tx.where(F.col("user_id").isNotNull() & F.col("rental_date").isNotNull())
        .select("user_id", F.trunc("rental_date", "month").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    counts = (
        active.join(cohorts, "user_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def vehicle_daily_occupancy(tx: DataFrame) -> DataFrame:
    """Hours on hire per vehicle and UTC day, rentals split at midnight."""
    start, end = F.col("rental_start_time"), F.col("rental_end_time")
    rows = tx.where(
        F.col("vehicle_id").isNotNull() & start.isNotNull() & end.isNotNull() & (start < end)
    )
    last_day = F.to_date(F.timestamp_micros(F.unix_micros(end) - 1))
    days = rows.select(
        "vehicle_id", start.alias("s"), end.alias("e"),
        F.explode(F.sequence(F.to_date(start), last_day)).alias("usage_date"),
    )
    day_start = F.to_timestamp(F.col("usage_date"))
    day_end = F.to_timestamp(F.date_add(F.col("usage_date"), 1))
    part = _hours_between(F.least(F.col("e"), day_end), F.greatest(F.col("s"), day_start))
    return (
        days.groupBy("vehicle_id", "usage_date")
        .agg(F.sum(part).alias("rented_hours"), F.count(F.lit(1)).alias("rentals"))
        .where(F.col("rented_hours") > 0)
    )


def peak_concurrent_rentals(tx: DataFrame) -> DataFrame:
    """Most rentals open at once per pickup station, and the earliest instant of it.

    A rental is open on [start, end). Starts and ends are netted per
    (station, instant); the running open count is a per-(station, day)
    running sum plus the net change of all earlier days, so no window ever
    spans a whole station.
    """
    start, end = F.col("rental_start_time"), F.col("rental_end_time")
    rows = tx.where(
        F.col("pickup_location").isNotNull() & start.isNotNull() & end.isNotNull() & (start < end)
    )
    # Start (+1) and end (-1) events from one pass over the rentals.
    events = rows.select(
        "pickup_location",
        F.explode(
            F.array(
                F.struct(start.alias("t"), F.lit(1).alias("d")),
                F.struct(end.alias("t"), F.lit(-1).alias("d")),
            )
        ).alias("_e"),
    ).select("pickup_location", "_e.t", "_e.d")
    net = (
        events.groupBy("pickup_location", "t")
        .agg(F.sum("d").cast("bigint").alias("net"))
        .withColumn("_day", F.to_date("t"))
    )
    in_day = Window.partitionBy("pickup_location", "_day").orderBy("t").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = net.withColumn("_cum", F.sum("net").over(in_day))
    days = net.groupBy("pickup_location", "_day").agg(F.sum("net").alias("_day_net"))
    earlier = Window.partitionBy("pickup_location").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    days = days.select(
        "pickup_location", "_day", F.coalesce(F.sum("_day_net").over(earlier), F.lit(0)).alias("_base")
    )
    opened = running.join(days, ["pickup_location", "_day"]).select(
        "pickup_location", "t", (F.col("_base") + F.col("_cum")).alias("open")
    )
    best = opened.groupBy("pickup_location").agg(
        F.max(F.struct(F.col("open").alias("open"), (-F.unix_micros("t")).alias("neg_t"))).alias(
            "_best"
        )
    )
    return best.select(
        "pickup_location",
        F.col("_best.open").cast("bigint").alias("peak_open"),
        F.timestamp_micros(-F.col("_best.neg_t")).alias("peak_at"),
    )


def overlapping_vehicle_rentals(tx: DataFrame) -> DataFrame:
    """Pairs of different rentals holding the same vehicle at the same time.

    Only (vehicle, rental id, start, end) matter, so repeats are removed on
    those four columns: rows that differ elsewhere would yield the same pairs,
    and rows sharing a rental id never pair with each other.

    Two rentals overlap when the later start falls inside the earlier one.
    Each rental is listed on every UTC day it covers, and meets only the
    rentals of that vehicle starting on one of those days; a pair is thus
    compared in exactly one (vehicle, day) bucket, never across a vehicle's
    whole history.
    """
    start, end = F.col("rental_start_time"), F.col("rental_end_time")
    rows = (
        tx.where(
            F.col("rental_id").isNotNull()
            & F.col("vehicle_id").isNotNull()
            & start.isNotNull()
            & end.isNotNull()
            & (start < end)
        )
        .select("vehicle_id", "rental_id", start.alias("s"), end.alias("e"))
        .distinct()
    )
    last_day = F.to_date(F.timestamp_micros(F.unix_micros(F.col("e")) - 1))
    covering = rows.select(
        F.col("vehicle_id").alias("v"),
        F.col("rental_id").alias("id_a"),
        F.col("s").alias("s_a"),
        F.col("e").alias("e_a"),
        F.explode(F.sequence(F.to_date("s"), last_day)).alias("day"),
    )
    starting = rows.select(
        "vehicle_id",
        F.col("rental_id").alias("id_b"),
        F.col("s").alias("s_b"),
        F.col("e").alias("e_b"),
        F.to_date("s").alias("day"),
    )
    cond = (
        (covering["v"] == starting["vehicle_id"])
        & (covering["day"] == starting["day"])
        & (covering["id_a"] != starting["id_b"])
        & (covering["s_a"] <= starting["s_b"])
        & (starting["s_b"] < covering["e_a"])
    )
    pairs = covering.join(starting, cond)
    first = F.col("id_a") < F.col("id_b")
    out = pairs.select(
        "vehicle_id",
        F.when(first, F.col("id_a")).otherwise(F.col("id_b")).alias("rental_id_a"),
        F.when(first, F.col("s_a")).otherwise(F.col("s_b")).alias("start_a"),
        F.when(first, F.col("e_a")).otherwise(F.col("e_b")).alias("end_a"),
        F.when(first, F.col("id_b")).otherwise(F.col("id_a")).alias("rental_id_b"),
        F.when(first, F.col("s_b")).otherwise(F.col("s_a")).alias("start_b"),
        F.when(first, F.col("e_b")).otherwise(F.col("e_a")).alias("end_b"),
    ).distinct()
    return out.withColumn(
        "overlap_hours",
        _hours_between(F.least("end_a", "end_b"), F.greatest("start_a", "start_b")),
    )


def median_amount_by_location(raw: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of amounts per pickup station (NULL one group).

    Amounts are first counted per (station, amount). The counted amounts are then
    ranked by a running total, which can spill, so no station's amounts have to
    fit in memory. Between two ranks the value is interpolated.
    """
    amount = F.when(~F.isnan("total_amount"), F.col("total_amount"))
    amounts = raw.select("pickup_location", amount.alias("amount"))
    counted = amounts.groupBy("pickup_location", "amount").agg(F.count("amount").alias("freq"))
    station = Window.partitionBy("pickup_location").orderBy("amount")
    ranked = counted.select(
        "pickup_location",
        "amount",
        F.sum("freq").over(station.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"),
        F.sum("freq").over(station.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"),
    )

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("upto") > rank, F.col("amount")))

    def quantile(share: float) -> list[Column]:
        place = (F.col("n") - 1) * F.lit(share)
        return [at(F.floor(place)), at(F.ceil(place)), F.max(place - F.floor(place))]

    def between(low: Column, high: Column, part: Column) -> Column:
        return F.when(low == high, low).otherwise(low * (1 - part) + high * part)

    return ranked.groupBy("pickup_location").agg(
        F.max("n").alias("n"),
        between(*quantile(0.5)).alias("median_amount"),
        between(*quantile(0.9)).alias("p90_amount"),
    )


# Reference SQL (DuckDB) stating what the activity queries return, used by
# the tests. Written directly (self-joins, full windows) for clarity.
WEEKDAY_HOUR_DEMAND_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL})
SELECT CAST(isodow(rental_start_time) AS INTEGER) AS weekday,
       CAST(hour(rental_start_time) AS INTEGER) AS hour,
       count(*) AS rentals, {money_sum_sql("total_amount")} AS total_revenue,
       avg(rental_duration_hours) AS avg_duration_hours
FROM prep WHERE rental_start_time IS NOT NULL GROUP BY 1, 2
"""

DURATION_DISTRIBUTION_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL})
SELECT v.vehicle_type,
       CASE WHEN h IS NULL THEN 'unknown' WHEN h < 0 THEN 'negative' WHEN h < 1 THEN '0-1'
            WHEN h < 4 THEN '1-4' WHEN h < 12 THEN '4-12' WHEN h < 24 THEN '12-24'
            WHEN h < 72 THEN '24-72' ELSE '72+' END AS band,
       count(*) AS rentals, {money_sum_sql("p.total_amount")} AS total_revenue
FROM (SELECT *, rental_duration_hours AS h FROM prep) p
LEFT JOIN vehicles v ON p.vehicle_id = v.vehicle_id
GROUP BY 1, 2
"""

VEHICLE_TYPE_MONTH_PIVOT_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL}),
cur AS ({VEHICLE_CURRENT_SQL}),
typed AS (
  SELECT CAST(date_trunc('month', p.rental_date) AS DATE) AS month_start,
         lower(trim(c.vehicle_type)) AS kind
  FROM prep p LEFT JOIN cur c ON p.vehicle_id = c.vehicle_id
  WHERE p.rental_date IS NOT NULL
)
SELECT month_start,
  count(*) FILTER (WHERE kind = 'sedan') AS sedan, count(*) FILTER (WHERE kind = 'suv') AS suv,
  count(*) FILTER (WHERE kind = 'hybrid') AS hybrid,
  count(*) FILTER (WHERE kind = 'compact') AS compact,
  count(*) FILTER (WHERE kind = 'van') AS van, count(*) FILTER (WHERE kind = 'truck') AS truck,
  count(*) FILTER (WHERE kind = 'luxury') AS luxury,
  count(*) FILTER (WHERE kind = 'electric') AS electric,
  count(*) FILTER (WHERE kind IS NULL OR kind NOT IN
    ('sedan', 'suv', 'hybrid', 'compact', 'van', 'truck', 'luxury', 'electric')) AS other
FROM typed GROUP BY month_start
"""

PICKUP_DROPOFF_FLOWS_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL})
SELECT pickup_location, dropoff_location, count(*) AS trips,
       {money_sum_sql("total_amount")} AS total_revenue,
       avg(rental_duration_hours) AS avg_duration_hours,
       pickup_location <> dropoff_location AS one_way
FROM prep WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
GROUP BY pickup_location, dropoff_location
"""

STATION_NET_FLOW_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL}),
moves AS (
  SELECT pickup_location AS location_id, CAST(rental_start_time AS DATE) AS activity_date,
         1 AS dep, 0 AS arr
  FROM prep WHERE pickup_location IS NOT NULL AND rental_start_time IS NOT NULL
  UNION ALL
  SELECT dropoff_location, CAST(rental_end_time AS DATE), 0, 1
  FROM prep WHERE dropoff_location IS NOT NULL AND rental_end_time IS NOT NULL
)
SELECT location_id, activity_date, sum(dep) AS departures, sum(arr) AS arrivals,
       sum(arr) - sum(dep) AS net_flow
FROM moves GROUP BY 1, 2
"""

ROLLING_7DAY_LOCATION_REVENUE_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL}),
days AS (
  SELECT DISTINCT pickup_location, rental_date FROM prep
  WHERE pickup_location IS NOT NULL AND rental_date IS NOT NULL
)
SELECT d.pickup_location, d.rental_date, count(*) AS rentals_7d,
       {money_sum_sql("p.total_amount")} AS revenue_7d
FROM days d JOIN prep p ON p.pickup_location = d.pickup_location
  AND p.rental_date BETWEEN d.rental_date - 6 AND d.rental_date
GROUP BY 1, 2
"""

USER_RENTAL_GAPS_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL})
SELECT user_id, rental_id, rental_start_time,
       lag(rental_start_time) OVER w AS prev_start_time,
       (epoch_us(rental_start_time) - epoch_us(lag(rental_start_time) OVER w)) / 3600000000.0
           AS gap_hours
FROM prep WHERE user_id IS NOT NULL AND rental_start_time IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY rental_start_time, rental_id ASC NULLS LAST)
"""

USER_COHORT_RETENTION_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL}),
active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', rental_date) AS DATE) AS month FROM prep
  WHERE user_id IS NOT NULL AND rental_date IS NOT NULL
),
cohort AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active_users, count(*) / s.cohort_size AS retention
FROM active a JOIN cohort c USING (user_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2, 3
"""

VEHICLE_DAILY_OCCUPANCY_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL}),
rows AS (
  SELECT vehicle_id, rental_start_time AS s, rental_end_time AS e FROM prep
  WHERE vehicle_id IS NOT NULL AND rental_start_time IS NOT NULL AND rental_end_time IS NOT NULL
    AND rental_start_time < rental_end_time
),
days AS (
  SELECT vehicle_id, s, e, CAST(d AS DATE) AS usage_date
  FROM rows, generate_series(CAST(CAST(s AS DATE) AS TIMESTAMP),
                             CAST(CAST(e - INTERVAL 1 MICROSECOND AS DATE) AS TIMESTAMP),
                             INTERVAL 1 DAY) AS t(d)
)
SELECT vehicle_id, usage_date,
       sum((epoch_us(least(e, CAST(usage_date + 1 AS TIMESTAMP)))
            - epoch_us(greatest(s, CAST(usage_date AS TIMESTAMP)))) / 3600000000.0) AS rented_hours,
       count(*) AS rentals
FROM days GROUP BY 1, 2 HAVING rented_hours > 0
"""

PEAK_CONCURRENT_RENTALS_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL}),
rows AS (
  SELECT pickup_location, rental_start_time AS s, rental_end_time AS e FROM prep
  WHERE pickup_location IS NOT NULL AND rental_start_time IS NOT NULL
    AND rental_end_time IS NOT NULL AND rental_start_time < rental_end_time
),
net AS (
  SELECT pickup_location, t, sum(d) AS d FROM (
    SELECT pickup_location, s AS t, 1 AS d FROM rows
    UNION ALL SELECT pickup_location, e, -1 FROM rows) GROUP BY 1, 2
),
open AS (
  SELECT pickup_location, t,
         sum(d) OVER (PARTITION BY pickup_location ORDER BY t
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM net
)
SELECT pickup_location, max(n) AS peak_open, arg_min(t, (-n, t)) AS peak_at
FROM open GROUP BY pickup_location
"""

OVERLAPPING_VEHICLE_RENTALS_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL.replace("FROM rental_transactions",
                                            "FROM (SELECT DISTINCT * FROM rental_transactions)")}),
rows AS (
  SELECT vehicle_id, rental_id, rental_start_time AS s, rental_end_time AS e FROM prep
  WHERE rental_id IS NOT NULL AND vehicle_id IS NOT NULL AND rental_start_time IS NOT NULL
    AND rental_end_time IS NOT NULL AND rental_start_time < rental_end_time
)
SELECT DISTINCT a.vehicle_id, a.rental_id AS rental_id_a, a.s AS start_a, a.e AS end_a,
       b.rental_id AS rental_id_b, b.s AS start_b, b.e AS end_b,
       (epoch_us(least(a.e, b.e)) - epoch_us(greatest(a.s, b.s))) / 3600000000.0 AS overlap_hours
FROM rows a JOIN rows b ON a.vehicle_id = b.vehicle_id AND a.rental_id < b.rental_id
  AND a.s < b.e AND b.s < a.e
"""

MEDIAN_AMOUNT_BY_LOCATION_SQL = """
SELECT pickup_location, count(a) AS n, quantile_cont(a, 0.5) AS median_amount,
       quantile_cont(a, 0.9) AS p90_amount
FROM (SELECT pickup_location, CASE WHEN NOT isnan(total_amount) THEN total_amount END AS a
      FROM rental_transactions)
GROUP BY pickup_location
"""


def count_strictly_below(values: DataFrame, column: str) -> DataFrame:
    """``values`` with ``_below``: how many rows have a strictly smaller ``column``.

    A global rank without a global sort in one task: distinct values and
    their counts are range-partitioned, each partition's total becomes an
    offset (one small row per partition, broadcast), and the running count
    inside a partition comes from a window over that partition only.
    """
    spark = values.sparkSession
    checkpoint_root(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    counts = values.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    ranged = (
        counts.repartitionByRange(parts, column)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    totals = ranged.groupBy("_pid").agg(F.sum("_n").alias("_t"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_pid").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.select(
        "_pid", column, F.coalesce(F.sum("_n").over(inside), F.lit(0)).alias("_in")
    )
    below = within.join(F.broadcast(offsets), "_pid").select(
        column, (F.col("_offset") + F.col("_in")).alias("_below")
    )
    return values.join(below, column)


def user_rfm_scores(tx: DataFrame) -> DataFrame:
    """Recency, frequency and spend per renter, each scored 1..5 against all renters.

    A score is ``1 + floor(5 W / N)`` with W the renters strictly worse on
    that measure (longer since the last rental, fewer rentals, less spend)
    and N all renters; equal values share a score.
    """
    rows = tx.where(F.col("user_id").isNotNull() & F.col("rental_date").isNotNull())
    as_of = rows.agg(F.max("rental_date")).first()[0]
    per_user = rows.groupBy("user_id").agg(
        F.max("rental_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(money_sum(F.col("total_amount")), F.lit(0.0)).alias("monetary"),
    ).select(
        "user_id",
        F.datediff(F.lit(as_of), F.col("_last")).alias("recency_days"),
        "frequency",
        "monetary",
        (-F.datediff(F.lit(as_of), F.col("_last"))).alias("_fresh"),
    ).checkpoint()
    users = per_user.count()

    def score(below: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(below) / F.lit(users))).cast("int")

    scored = per_user
    for column, name in (("_fresh", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
        scored = count_strictly_below(scored, column).withColumn(name, score("_below")).drop("_below")
    return scored.select(
        "user_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


USER_RFM_SCORES_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL}),
rows AS (SELECT * FROM prep WHERE user_id IS NOT NULL AND rental_date IS NOT NULL),
per_user AS (
  SELECT user_id, CAST((SELECT max(rental_date) FROM rows) - max(rental_date) AS INTEGER) AS recency_days,
         count(*) AS frequency, coalesce({money_sum_sql("total_amount")}, 0.0) AS monetary
  FROM rows GROUP BY user_id
),
n AS (SELECT count(*) AS n FROM per_user)
SELECT user_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / (SELECT n FROM n)) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / (SELECT n FROM n)) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM per_user
"""


def station_rebalancing_need(tx: DataFrame) -> DataFrame:
    """Per station, the worst running balance of arrivals minus departures.

    Daily net flows are accumulated in date order; the lowest running
    balance is how many cars the station needs at the start of its history
    never to run dry, and ``worst_date`` is the first day it was reached.
    The running window holds one row per station and calendar day.
    """
    daily = station_net_flow(tx)
    running = Window.partitionBy("location_id").orderBy("activity_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    balances = daily.withColumn("balance", F.sum("net_flow").over(running))
    worst = F.min(F.struct(F.col("balance").alias("b"), F.col("activity_date").alias("d")))
    return balances.groupBy("location_id").agg(
        worst.alias("_w"),
        F.max_by("balance", "activity_date").alias("final_balance"),
        F.count(F.lit(1)).alias("active_days"),
    ).select(
        "location_id",
        F.least(F.col("_w.b"), F.lit(0)).cast("bigint").alias("worst_balance"),
        F.when(F.col("_w.b") < 0, F.col("_w.d")).alias("worst_date"),
        (-F.least(F.col("_w.b"), F.lit(0))).cast("bigint").alias("cars_needed"),
        F.col("final_balance").cast("bigint").alias("final_balance"),
        "active_days",
    )


def refund_summary(tx: DataFrame) -> DataFrame:
    """Per pickup station and start month: refunds (negative amounts) against revenue."""
    rows = tx.where(F.col("rental_date").isNotNull())
    amount = F.col("total_amount")
    grouped = rows.groupBy(
        "pickup_location", F.trunc("rental_date", "month").alias("month_start")
    ).agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_if(amount < 0).alias("refunds"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0.0)).alias("refunded"),
        F.sum(F.when(amount >= 0, amount)).alias("gross_revenue"),
    )
    return grouped.withColumn(
        "refund_share",
        F.when(F.col("gross_revenue") > 0, -F.col("refunded") / F.col("gross_revenue")),
    )


STATION_REBALANCING_NEED_SQL = f"""
WITH flows AS ({STATION_NET_FLOW_SQL}),
bal AS (
  SELECT location_id, activity_date,
         sum(net_flow) OVER (PARTITION BY location_id ORDER BY activity_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM flows
)
SELECT location_id, least(min(balance), 0) AS worst_balance,
       CASE WHEN min(balance) < 0 THEN arg_min(activity_date, (balance, activity_date)) END AS worst_date,
       -least(min(balance), 0) AS cars_needed,
       arg_max(balance, activity_date) AS final_balance, count(*) AS active_days
FROM bal GROUP BY location_id
"""

REFUND_SUMMARY_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL})
SELECT pickup_location, CAST(date_trunc('month', rental_date) AS DATE) AS month_start,
       count(*) AS rentals, count(*) FILTER (WHERE total_amount < 0) AS refunds,
       coalesce(sum(total_amount) FILTER (WHERE total_amount < 0), 0.0) AS refunded,
       sum(total_amount) FILTER (WHERE total_amount >= 0) AS gross_revenue,
       CASE WHEN sum(total_amount) FILTER (WHERE total_amount >= 0) > 0
            THEN -coalesce(sum(total_amount) FILTER (WHERE total_amount < 0), 0.0)
                 / sum(total_amount) FILTER (WHERE total_amount >= 0) END AS refund_share
FROM prep WHERE rental_date IS NOT NULL GROUP BY 1, 2
"""


def brand_revenue(tx: DataFrame, current_vehicles: DataFrame) -> DataFrame:
    """Rentals, rented hours and revenue per vehicle brand.

    Each rental meets only its vehicle's current listing, so listed
    versions do not multiply it; brands are compared trimmed and lower-cased
    (NULL for unknown vehicles or brands).
    """
    per_vehicle = tx.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.rint(F.col("rental_duration_hours") * 3600).cast("bigint")).alias("seconds"),
        *money_parts(F.col("total_amount"), "rev"),
    )
    brands = current_vehicles.select("vehicle_id", F.lower(F.trim("brand")).alias("brand"))
    joined = per_vehicle.join(brands, "vehicle_id", "left")
    return joined.groupBy("brand").agg(
        F.sum("n").alias("rentals"), F.sum("seconds").alias("seconds"), *money_merge("rev")
    ).select(
        "brand",
        "rentals",
        (F.col("seconds") / F.lit(3600.0)).alias("total_rental_hours"),
        money_total("rev").alias("total_revenue"),
    )


BRAND_REVENUE_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL}),
cur AS ({VEHICLE_CURRENT_SQL})
SELECT lower(trim(c.brand)) AS brand, count(*) AS rentals,
       sum(CAST(round(p.rental_duration_hours * 3600) AS BIGINT)) / 3600.0 AS total_rental_hours,
       {money_sum_sql("p.total_amount")} AS total_revenue
FROM prep p LEFT JOIN cur c ON p.vehicle_id = c.vehicle_id
GROUP BY 1
"""


def vehicle_idle_days(tx: DataFrame, current_vehicles: DataFrame) -> DataFrame:
    """Per listed vehicle and month of the rental history: days hired and days idle.

    A day counts as hired when any rental of the vehicle covers part of it
    (as in ``vehicle_daily_occupancy``). Months run from the first to the
    last month with a rental start; each vehicle's months come from a
    bounded month sequence per vehicle, so no cross join is needed.
    """
    span = tx.agg(F.min("rental_date").alias("lo"), F.max("rental_date").alias("hi")).first()
    if span["lo"] is None:
        return tx.sparkSession.createDataFrame(
            [], "vehicle_id string, month_start date, hired_days bigint, idle_days bigint"
        )
    first = span["lo"].replace(day=1)
    last = span["hi"].replace(day=1)
    months = current_vehicles.select(
        "vehicle_id",
        F.explode(
            F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
        ).alias("month_start"),
    )
    hired = (
        vehicle_daily_occupancy(tx)
        .groupBy("vehicle_id", F.trunc("usage_date", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("hired_days"))
    )
    joined = months.join(hired, ["vehicle_id", "month_start"], "left")
    hired_days = F.coalesce(F.col("hired_days"), F.lit(0)).cast("bigint")
    return joined.select(
        "vehicle_id",
        "month_start",
        hired_days.alias("hired_days"),
        (F.dayofmonth(F.last_day("month_start")) - hired_days).cast("bigint").alias("idle_days"),
    )


VEHICLE_IDLE_DAYS_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL}),
cur AS ({VEHICLE_CURRENT_SQL}),
occ AS ({VEHICLE_DAILY_OCCUPANCY_SQL}),
span AS (SELECT date_trunc('month', min(rental_date)) AS lo, date_trunc('month', max(rental_date)) AS hi FROM prep),
months AS (
  SELECT c.vehicle_id, CAST(m AS DATE) AS month_start
  FROM cur c, span, generate_series(span.lo, span.hi, INTERVAL 1 MONTH) AS t(m)
),
hired AS (
  SELECT vehicle_id, CAST(date_trunc('month', usage_date) AS DATE) AS month_start, count(*) AS hired_days
  FROM occ GROUP BY 1, 2
)
SELECT m.vehicle_id, m.month_start, coalesce(h.hired_days, 0) AS hired_days,
       day(last_day(m.month_start)) - coalesce(h.hired_days, 0) AS idle_days
FROM months m LEFT JOIN hired h USING (vehicle_id, month_start)
"""

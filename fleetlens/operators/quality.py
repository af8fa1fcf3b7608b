"""Data-quality checks on the rental table and its dimensions.

Rentals are aggregated per key before they meet a dimension, so a check
over billions of rentals shuffles one row per distinct key, and a key
holding a large share of all rentals is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.timeparse import duration_hours, parse_time
from fleetlens.operators.prepare import PREPARED_RENTALS_SQL, RENTAL_COLUMNS


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Exact repeated rows removed (NULL equals NULL); differing versions all stay."""
    return raw.distinct()


def _copies(df: DataFrame) -> DataFrame:
    """One row per distinct row of ``df`` with the number of copies in ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_rentals(raw: DataFrame) -> DataFrame:
    """Rental ids on two or more rows: copies, distinct versions, amount range."""
    versions = _copies(raw.where(F.col("rental_id").isNotNull()))
    grouped = versions.groupBy("rental_id").agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("total_amount").alias("min_amount"),
        F.max("total_amount").alias("max_amount"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "rental_id",
        "copies",
        "versions",
        (F.col("versions") > 1).alias("conflicting"),
        "min_amount",
        "max_amount",
    )


def _keys(dimension: DataFrame, column: str) -> DataFrame:
    return dimension.select(F.col(column).alias("_key")).where(F.col("_key").isNotNull()).distinct()


def orphan_references(
    raw: DataFrame, vehicles: DataFrame, locations: DataFrame, users: DataFrame
) -> DataFrame:
    """Rental references with no dimension row, with rentals and revenue affected."""
    checks = (
        ("user", "user_id", users, "user_id"),
        ("vehicle", "vehicle_id", vehicles, "vehicle_id"),
        ("pickup", "pickup_location", locations, "location_id"),
        ("dropoff", "dropoff_location", locations, "location_id"),
    )
    parts = []
    for kind, column, dimension, key in checks:
        per_ref = (
            raw.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("_key"))
            .agg(F.count(F.lit(1)).alias("rentals"), F.sum("total_amount").alias("revenue"))
        )
        missing = per_ref.join(_keys(dimension, key), "_key", "left_anti")
        parts.append(
            missing.select(
                F.lit(kind).alias("kind"),
                F.col("_key").cast("string").alias("ref_id"),
                "rentals",
                "revenue",
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def dimension_key_conflicts(
    vehicles: DataFrame, users: DataFrame, locations: DataFrame
) -> DataFrame:
    """Dimension keys on two or more rows: rows and distinct rows per key."""
    parts = []
    for name, dimension, key in (
        ("vehicles", vehicles, "vehicle_id"),
        ("users", users, "user_id"),
        ("locations", locations, "location_id"),
    ):
        copies = _copies(dimension.where(F.col(key).isNotNull()))
        grouped = copies.groupBy(F.col(key).cast("string").alias("key_value")).agg(
            F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(
            grouped.where(F.col("rows") >= 2).select(
                F.lit(name).alias("table_name"), "key_value", "rows", "distinct_rows"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _with_found(df: DataFrame, column: str, dimension: DataFrame, key: str, flag: str) -> DataFrame:
    """Adds boolean ``flag``: the non-NULL ``column`` value has a dimension row."""
    keys = _keys(dimension, key).withColumn(flag, F.lit(True))
    joined = df.join(keys, df[column] == keys["_key"], "left").drop("_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def rental_quality_summary(
    raw: DataFrame, vehicles: DataFrame, locations: DataFrame, users: DataFrame
) -> DataFrame:
    """One-row profile: bad times, negative durations and amounts, orphans, repeats."""
    start = parse_time("rental_start_time")
    end = parse_time("rental_end_time")
    hours = duration_hours(start, end)
    row_checks = raw.agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_if(start.isNull()).alias("bad_starts"),
        F.count_if(end.isNull()).alias("bad_ends"),
        F.count_if(hours < 0).alias("negative_durations"),
        F.count_if(F.col("total_amount").isNull()).alias("null_amounts"),
        F.count_if(F.col("total_amount") < 0).alias("negative_amounts"),
    )
    metrics = [
        row_checks.select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in row_checks.columns]),
            F.array(*[F.col(c) for c in row_checks.columns]),
        )).alias("metric", "value"))
    ]
    for metric, column, dimension, key in (
        ("orphan_pickups", "pickup_location", locations, "location_id"),
        ("orphan_users", "user_id", users, "user_id"),
        ("orphan_vehicles", "vehicle_id", vehicles, "vehicle_id"),
    ):
        per_ref = (
            raw.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("_key"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        missing = per_ref.join(_keys(dimension, key), "_key", "left_anti")
        metrics.append(missing.agg(F.lit(metric).alias("metric"), F.sum("n").alias("value")))
    copies = _copies(raw)
    metrics.append(
        copies.agg(
            F.lit("repeated_rows").alias("metric"),
            (F.sum("_copies") - F.count(F.lit(1))).alias("value"),
        )
    )
    per_id = (
        raw.where(F.col("rental_id").isNotNull())
        .groupBy("rental_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    metrics.append(per_id.agg(F.lit("repeated_ids").alias("metric"), F.count_if(F.col("n") > 1).alias("value")))
    long = metrics[0]
    for part in metrics[1:]:
        long = long.unionByName(part)
    names = (
        "rentals", "bad_starts", "bad_ends", "negative_durations", "null_amounts",
        "negative_amounts", "orphan_pickups", "orphan_users", "orphan_vehicles",
        "repeated_rows", "repeated_ids",
    )
    return long.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("metric") == n, F.col("value"))), F.lit(0))
            .cast("bigint")
            .alias(n)
            for n in names
        ]
    )


QUARANTINE_CHECKS = (
    "bad_start",
    "bad_end",
    "negative_duration",
    "null_amount",
    "negative_amount",
    "unknown_user",
    "unknown_vehicle",
    "unknown_pickup",
)


def quarantine_reasons(
    raw: DataFrame, vehicles: DataFrame, locations: DataFrame, users: DataFrame
) -> DataFrame:
    """Every rental row with ``quarantined`` and the first failed check as ``reason``."""
    flagged = _with_found(raw, "user_id", users, "user_id", "_user_ok")
    flagged = _with_found(flagged, "vehicle_id", vehicles, "vehicle_id", "_vehicle_ok")
    flagged = _with_found(flagged, "pickup_location", locations, "location_id", "_pickup_ok")
    start = parse_time("rental_start_time")
    end = parse_time("rental_end_time")
    amount = F.col("total_amount")
    reason = (
        F.when(start.isNull(), "bad_start")
        .when(end.isNull(), "bad_end")
        .when(end < start, "negative_duration")
        .when(amount.isNull() | F.isnan(amount), "null_amount")
        .when(amount < 0, "negative_amount")
        .when(~F.col("_user_ok"), "unknown_user")
        .when(~F.col("_vehicle_ok"), "unknown_vehicle")
        .when(~F.col("_pickup_ok"), "unknown_pickup")
    )
    return flagged.select(
        *RENTAL_COLUMNS, reason.isNotNull().alias("quarantined"), reason.alias("reason")
    )


def idle_stations(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Station rows with no pickup ever, with how many rentals were dropped there."""
    pickups = raw.select(F.col("pickup_location").alias("_key")).where(
        F.col("_key").isNotNull()
    ).distinct()
    idle = locations.join(pickups, locations["location_id"] == pickups["_key"], "left_anti")
    dropoffs = raw.where(F.col("dropoff_location").isNotNull()).groupBy(
        F.col("dropoff_location").alias("_drop")
    ).agg(F.count(F.lit(1)).alias("_n"))
    joined = idle.join(dropoffs, idle["location_id"] == dropoffs["_drop"], "left")
    return joined.select(
        "location_id",
        "location_name",
        "city",
        "state",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("dropoffs"),
    )


_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def expired_licence_rentals(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Rentals that started after the renter's latest valid licence expiry date."""
    expiry_text = F.col("driver_license_expiry")
    expiry = F.when(expiry_text.rlike(_ISO_DATE), expiry_text.try_cast("date"))
    per_user = (
        users.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max(expiry).alias("licence_expiry"))
        .where(F.col("licence_expiry").isNotNull())
    )
    dated = tx.where(F.col("rental_date").isNotNull() & F.col("user_id").isNotNull())
    joined = dated.join(per_user, "user_id")
    return joined.where(F.col("rental_date") > F.col("licence_expiry")).select(
        "rental_id",
        "user_id",
        "rental_date",
        "licence_expiry",
        F.datediff("rental_date", "licence_expiry").alias("days_expired"),
    )


# Reference SQL (DuckDB) for the checks, used by the tests.
RENTAL_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM rental_transactions"

DUPLICATE_RENTALS_SQL = """
SELECT rental_id, sum(c) AS copies, count(*) AS versions, count(*) > 1 AS conflicting,
       min(total_amount) AS min_amount, max(total_amount) AS max_amount
FROM (SELECT *, count(*) AS c FROM rental_transactions WHERE rental_id IS NOT NULL GROUP BY ALL)
GROUP BY rental_id HAVING sum(c) >= 2
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'user' AS kind, user_id AS ref_id, count(*) AS rentals, sum(total_amount) AS revenue
FROM rental_transactions WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'vehicle', vehicle_id, count(*), sum(total_amount)
FROM rental_transactions WHERE vehicle_id IS NOT NULL
  AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL) GROUP BY vehicle_id
UNION ALL
SELECT 'pickup', CAST(pickup_location AS VARCHAR), count(*), sum(total_amount)
FROM rental_transactions WHERE pickup_location IS NOT NULL
  AND pickup_location NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
GROUP BY pickup_location
UNION ALL
SELECT 'dropoff', CAST(dropoff_location AS VARCHAR), count(*), sum(total_amount)
FROM rental_transactions WHERE dropoff_location IS NOT NULL
  AND dropoff_location NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
GROUP BY dropoff_location
"""

DIMENSION_KEY_CONFLICTS_SQL = """
SELECT 'vehicles' AS table_name, vehicle_id AS key_value, sum(c) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS c FROM vehicles WHERE vehicle_id IS NOT NULL GROUP BY ALL)
GROUP BY vehicle_id HAVING sum(c) >= 2
UNION ALL
SELECT 'users', user_id, sum(c), count(*)
FROM (SELECT *, count(*) AS c FROM users WHERE user_id IS NOT NULL GROUP BY ALL)
GROUP BY user_id HAVING sum(c) >= 2
UNION ALL
SELECT 'locations', CAST(location_id AS VARCHAR), sum(c), count(*)
FROM (SELECT *, count(*) AS c FROM locations WHERE location_id IS NOT NULL GROUP BY ALL)
GROUP BY location_id HAVING sum(c) >= 2
"""

RENTAL_QUALITY_SUMMARY_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL})
SELECT
  (SELECT count(*) FROM prep) AS rentals,
  (SELECT count(*) FROM prep WHERE rental_start_time IS NULL) AS bad_starts,
  (SELECT count(*) FROM prep WHERE rental_end_time IS NULL) AS bad_ends,
  (SELECT count(*) FROM prep WHERE rental_duration_hours < 0) AS negative_durations,
  (SELECT count(*) FROM prep WHERE total_amount IS NULL) AS null_amounts,
  (SELECT count(*) FROM prep WHERE total_amount < 0) AS negative_amounts,
  (SELECT count(*) FROM prep WHERE pickup_location IS NOT NULL AND pickup_location NOT IN
     (SELECT location_id FROM locations WHERE location_id IS NOT NULL)) AS orphan_pickups,
  (SELECT count(*) FROM prep WHERE user_id IS NOT NULL AND user_id NOT IN
     (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS orphan_users,
  (SELECT count(*) FROM prep WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN
     (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)) AS orphan_vehicles,
  (SELECT count(*) FROM rental_transactions)
    - (SELECT count(*) FROM (SELECT DISTINCT * FROM rental_transactions)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT rental_id FROM rental_transactions WHERE rental_id IS NOT NULL
     GROUP BY rental_id HAVING count(*) > 1)) AS repeated_ids
"""

IDLE_STATIONS_SQL = """
SELECT l.location_id, l.location_name, l.city, l.state,
       coalesce((SELECT count(*) FROM rental_transactions r
                 WHERE r.dropoff_location = l.location_id), 0) AS dropoffs
FROM locations l
WHERE l.location_id IS NULL OR l.location_id NOT IN
  (SELECT pickup_location FROM rental_transactions WHERE pickup_location IS NOT NULL)
"""

EXPIRED_LICENCE_RENTALS_SQL = f"""
WITH prep AS ({PREPARED_RENTALS_SQL}),
exp AS (
  SELECT user_id, max(CASE WHEN regexp_full_match(driver_license_expiry, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                      THEN try_cast(driver_license_expiry AS DATE) END) AS licence_expiry
  FROM users WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT p.rental_id, p.user_id, p.rental_date, e.licence_expiry,
       CAST(p.rental_date - e.licence_expiry AS INTEGER) AS days_expired
FROM prep p JOIN exp e ON p.user_id = e.user_id
WHERE p.rental_date IS NOT NULL AND e.licence_expiry IS NOT NULL
  AND p.rental_date > e.licence_expiry
"""


def write_quarantine(checked: DataFrame, out_root: str) -> DataFrame:
    """Publish clean rentals and quarantined rentals (with reason) as two tables.

    They are ``rental.rentals_clean`` and ``rental.rentals_quarantine``. Returns both
    read back, as one result with ``quarantined`` and ``reason``.
    """
    from fleetlens.sources.sinks import publish_table, staged

    with staged(checked, out_root, "rentals_checked") as ready:
        clean = publish_table(ready.where(~F.col("quarantined")).select(*RENTAL_COLUMNS), out_root, "rentals_clean")
        held = publish_table(
            ready.where(F.col("quarantined")).select(*RENTAL_COLUMNS, "reason"), out_root, "rentals_quarantine"
        )
    columns = ("rental_id", "user_id", "vehicle_id", "pickup_location", "total_amount")
    clean = clean.select(*columns, F.lit(False).alias("quarantined"), F.lit(None).cast("string").alias("reason"))
    return clean.unionByName(held.select(*columns, F.lit(True).alias("quarantined"), "reason"))

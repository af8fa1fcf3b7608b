"""Daily demand forecast for the last four weeks, from the history before them.

The forecast for a day is the mean rental count of its weekday over the
four weeks before the holdout, scaled by how demand moved from the
matching four weeks one year (52 weeks, same weekdays) earlier to a
seven-day window around the same date last year. Weekday means smooth
the day-to-day noise of a single week; the yearly ratio carries the
seasonal trend into the holdout.

Everything after the first aggregation works on one row per calendar
day, so its size is bounded by the calendar, not by the rentals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_DAYS = 28
RECENT_DAYS = 28
YEAR_DAYS = 364
SEASON_HALF_WIDTH = 3


def _days(spark, first: dt.date, last: dt.date, name: str) -> DataFrame:
    return spark.sql(
        f"SELECT explode(sequence(DATE'{first.isoformat()}', DATE'{last.isoformat()}')) AS {name}"
    )


def forecast_daily_rentals(daily: DataFrame) -> DataFrame:
    """One row per holdout date (the last 28 dates) with ``forecast_transactions``.

    Only dates before the holdout are used; days without rentals count as 0.
    """
    spark = daily.sparkSession
    dated = daily.where(F.col("rental_date").isNotNull()).select(
        "rental_date", F.col("total_transactions").cast("double").alias("n")
    )
    bounds = dated.agg(F.min("rental_date").alias("lo"), F.max("rental_date").alias("hi")).first()
    if bounds["hi"] is None:
        return spark.createDataFrame([], "rental_date date, forecast_transactions double")
    last = bounds["hi"]
    holdout_start = last - dt.timedelta(days=HOLDOUT_DAYS - 1)
    history_end = holdout_start - dt.timedelta(days=1)
    first = min(bounds["lo"], history_end)
    calendar = _days(spark, first, history_end, "rental_date")
    history = calendar.join(dated.where(F.col("rental_date") <= F.lit(history_end)), "rental_date", "left").select(
        "rental_date", F.coalesce("n", F.lit(0.0)).alias("n")
    )

    recent_from = holdout_start - dt.timedelta(days=RECENT_DAYS)
    weekday_means = (
        history.where(F.col("rental_date") >= F.lit(recent_from))
        .groupBy(F.dayofweek("rental_date").alias("weekday"))
        .agg(F.avg("n").alias("weekday_mean"))
    )
    year_from = recent_from - dt.timedelta(days=YEAR_DAYS)
    year_to = history_end - dt.timedelta(days=YEAR_DAYS)
    base_row = history.where(
        F.col("rental_date").between(F.lit(year_from), F.lit(year_to))
    ).agg(F.avg("n").alias("m"), F.count(F.lit(1)).alias("k")).first()
    usable = first <= year_from and base_row["k"] == RECENT_DAYS and (base_row["m"] or 0) > 0

    holdout = _days(spark, holdout_start, last, "rental_date")
    offsets = F.sequence(
        F.lit(-YEAR_DAYS - SEASON_HALF_WIDTH), F.lit(-YEAR_DAYS + SEASON_HALF_WIDTH)
    )
    around = holdout.select("rental_date", F.explode(offsets).alias("_off")).select(
        "rental_date", F.date_add("rental_date", F.col("_off")).alias("_then")
    )
    season = (
        around.join(history.withColumnRenamed("rental_date", "_then"), "_then", "left")
        .groupBy("rental_date")
        .agg(F.avg("n").alias("_season"), F.count("n").alias("_seen"))
    )
    ratio = (
        F.when(F.col("_seen") == 2 * SEASON_HALF_WIDTH + 1, F.col("_season") / F.lit(base_row["m"]))
        if usable
        else F.lit(1.0)
    )
    joined = holdout.withColumn("weekday", F.dayofweek("rental_date")).join(
        weekday_means, "weekday", "left"
    ).join(season, "rental_date", "left")
    forecast = F.coalesce(F.col("weekday_mean"), F.lit(0.0)) * F.coalesce(ratio, F.lit(1.0))
    return joined.select("rental_date", F.greatest(forecast, F.lit(0.0)).alias("forecast_transactions"))

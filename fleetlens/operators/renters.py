"""How often each renter will rent next, from how often they rented before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AHEAD_DAYS = 90
#: Whole weeks, so that a year ago was the same weekday.
YEAR_DAYS = 364


def renter_activity_forecast(tx: DataFrame) -> DataFrame:
    """Rentals expected of each known renter in the last 90 days, judged by earlier ones only.

    Each renter has a rate of their own, and rates follow a gamma distribution over all
    renters. Given a renter's count of the past year, the expected rate lies between that
    count and the mean of all, the nearer to the mean the more of the spread is chance.
    It is then scaled to the season: rentals of the same 90 days a year ago, times
    growth since. With less than that much history, all seasons count as equal.
    """
    rows = tx.where(F.col("user_id").isNotNull() & F.col("rental_date").isNotNull()).select("user_id", "rental_date")
    first, last = rows.agg(F.min("rental_date"), F.max("rental_date")).first()
    if last is None:
        return rows.select("user_id", F.lit(0.0).alias("expected_rentals"))
    ahead, year = last - dt.timedelta(days=AHEAD_DAYS - 1), dt.timedelta(days=YEAR_DAYS)

    def rentals(since: dt.date, days: int) -> F.Column:
        return F.count_if(F.col("rental_date").between(F.lit(since), F.lit(since + dt.timedelta(days=days - 1))))

    before = ahead - dt.timedelta(days=AHEAD_DAYS)
    renters = rows.where(F.col("rental_date") < F.lit(ahead)).groupBy("user_id").agg(
        rentals(ahead - year, YEAR_DAYS).alias("count"),
        rentals(before, AHEAD_DAYS).alias("recent"),
        rentals(before - year, AHEAD_DAYS).alias("recent_year_ago"),
        rentals(ahead - year, AHEAD_DAYS).alias("year_ago"),
    )
    sums = [F.sum(name).alias(name) for name in ("count", "recent", "recent_year_ago", "year_ago")]
    known = renters.agg(*sums, F.avg("count").alias("mean"), F.var_pop("count").alias("spread")).first()
    if not known["count"]:
        return renters.select("user_id", F.lit(0.0).alias("expected_rentals"))
    if first <= before - year and known["recent_year_ago"]:
        season = known["year_ago"] * known["recent"] / known["recent_year_ago"] / known["count"]
    else:
        season = AHEAD_DAYS / max(AHEAD_DAYS, min(YEAR_DAYS, (ahead - first).days))
    # Counts of one rate vary by as much as their mean; what is left of the spread is between renters.
    own = max(0.0, 1 - known["mean"] / known["spread"]) if known["spread"] else 0.0
    expected = F.lit(season) * (F.lit(own) * F.col("count") + F.lit((1 - own) * known["mean"]))
    return renters.select("user_id", expected.alias("expected_rentals"))

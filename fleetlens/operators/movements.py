"""Where cars are between rentals, and how many of a station's cars are out at each hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.prepare import PREPARED_RENTALS_SQL
from fleetlens.operators.running import greatest_before

_HOUR = 3_600_000_000
_DAY = 24 * _HOUR


def unrecorded_vehicle_moves(tx: DataFrame) -> DataFrame:
    """Rentals picked up at another station than where the car was last returned.

    Starts and ends of a car's rentals are put in one order, in which each end
    leaves its station behind for the starts after it. A return at the very moment of
    a start counts; rentals still running then do not. Of returns at the same moment
    the one with the greatest rental_id, then station, counts.
    """
    columns = ["vehicle_id", "rental_id", "rental_start_time", "rental_end_time", "pickup_location", "dropoff_location"]
    known = F.col("vehicle_id").isNotNull() & F.col("pickup_location").isNotNull() & F.col("dropoff_location").isNotNull()
    rentals = tx.where(known & (F.col("rental_start_time") < F.col("rental_end_time"))).select(columns).distinct()
    returned = F.struct(F.col("rental_end_time").alias("at"), "rental_id", F.col("dropoff_location").alias("station"))
    nothing = F.lit(None).cast("struct<at:timestamp,rental_id:string,station:bigint>")
    event = F.explode(
        F.array(
            F.struct(F.col("rental_end_time").alias("at"), F.lit(False).alias("starts"), returned.alias("returned")),
            F.struct(F.col("rental_start_time").alias("at"), F.lit(True).alias("starts"), nothing.alias("returned")),
        )
    )
    events = rentals.select("vehicle_id", "rental_id", "pickup_location", event.alias("event")).select(
        "vehicle_id", "rental_id", "pickup_location", "event.*"
    )
    order = [F.col("at"), F.col("starts")]
    placed = greatest_before(events, ["vehicle_id"], F.to_date("at"), order, F.col("returned"), "previous")
    return placed.where(F.col("starts") & (F.col("previous.station") != F.col("pickup_location"))).select(
        "vehicle_id",
        "rental_id",
        F.col("previous.station").alias("returned_to"),
        F.col("previous.at").alias("returned_at"),
        "pickup_location",
        F.col("at").alias("picked_up_at"),
    )


def _day_number(micros: Column) -> Column:
    return F.call_function("div", micros - F.pmod(micros, F.lit(_DAY)), F.lit(_DAY))


def _spent_in_hour(micros: Column, hour: int) -> Column:
    """Time from the epoch up to ``micros`` that falls into one hour of the day."""
    today = F.pmod(micros, F.lit(_DAY)) - hour * _HOUR
    return _day_number(micros) * _HOUR + F.least(F.greatest(today, F.lit(0)), F.lit(_HOUR))


def station_hourly_utilisation(tx: DataFrame) -> DataFrame:
    """Mean number of each pickup station's cars on hire, per hour of the day.

    A car counts once however many rentals claim it: of each rental only the part after
    all earlier ones of that car and station have ended is added. Its share of each hour
    of the day comes from its two ends alone, so a rental of years costs as little as
    one of minutes. The days from the first to the last start are averaged over.
    """
    start, end = F.unix_micros("rental_start_time"), F.unix_micros("rental_end_time")
    rows = tx.where(
        F.col("pickup_location").isNotNull() & F.col("vehicle_id").isNotNull() & (F.col("rental_start_time") < F.col("rental_end_time"))
    ).select("pickup_location", "vehicle_id", start.alias("start"), end.alias("end"))
    first, last = rows.agg(_day_number(F.min("start")), _day_number(F.max("start"))).first()
    period = F.lit((last + 1) * _DAY if last is not None else 0)
    claims = rows.groupBy("pickup_location", "vehicle_id", "start").agg(F.least(F.max("end"), period).alias("end"))
    keys = ["pickup_location", "vehicle_id"]
    day = _day_number(F.col("start"))
    free = greatest_before(claims, keys, day, [F.col("start")], F.col("end"), "claimed_until")
    begins = F.least(F.greatest("start", "claimed_until"), "end")
    spent = [F.sum((_spent_in_hour(F.col("end"), h) - _spent_in_hour(begins, h)).cast("double")).alias(f"h{h}") for h in range(24)]
    totals = free.groupBy("pickup_location").agg(*spent)
    hours = totals.select("pickup_location", F.posexplode(F.array(*[f"h{h}" for h in range(24)])).alias("hour_of_day", "micros"))
    days = last - first + 1 if last is not None else 1
    return hours.select("pickup_location", "hour_of_day", (F.col("micros") / _HOUR / days).alias("mean_cars_on_hire"))


UNRECORDED_VEHICLE_MOVES_SQL = f"""
WITH rentals AS (
  SELECT DISTINCT vehicle_id, rental_id, rental_start_time AS s, rental_end_time AS e, pickup_location, dropoff_location
  FROM ({PREPARED_RENTALS_SQL})
  WHERE vehicle_id IS NOT NULL AND pickup_location IS NOT NULL AND dropoff_location IS NOT NULL AND rental_start_time < rental_end_time
),
matched AS (
  SELECT a.vehicle_id, a.rental_id, a.pickup_location, a.s, a.e, a.dropoff_location,
         max({{'at': b.e, 'named': b.rental_id IS NOT NULL, 'id': coalesce(b.rental_id, ''), 'station': b.dropoff_location}}) AS prev
  FROM rentals a JOIN rentals b ON a.vehicle_id = b.vehicle_id AND b.e <= a.s
  GROUP BY ALL
)
SELECT vehicle_id, rental_id, prev.station AS returned_to, prev.at AS returned_at, pickup_location, s AS picked_up_at
FROM matched WHERE prev.station <> pickup_location
"""

STATION_HOURLY_UTILISATION_SQL = f"""
WITH rentals AS (
  SELECT pickup_location, vehicle_id, rental_start_time AS s, rental_end_time AS e
  FROM ({PREPARED_RENTALS_SQL})
  WHERE pickup_location IS NOT NULL AND vehicle_id IS NOT NULL AND rental_start_time < rental_end_time
),
period AS (SELECT date_trunc('day', min(s)) AS first, date_trunc('day', max(s)) + INTERVAL 1 DAY AS stop FROM rentals),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY pickup_location, vehicle_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island
  FROM (
    SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY pickup_location, vehicle_id ORDER BY s, e
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
    FROM rentals
  )
),
islands AS (
  SELECT pickup_location, min(s) AS s, least(max(e), any_value(stop)) AS e
  FROM numbered, period GROUP BY pickup_location, vehicle_id, island
),
hours AS (SELECT *, unnest(generate_series(date_trunc('hour', s), e, INTERVAL 1 HOUR)) AS hour FROM islands),
spent AS (
  SELECT pickup_location, hour(hour) AS hour_of_day,
         sum(greatest(0, epoch_us(least(e, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(s, hour)))) / 3.6e9 AS car_hours
  FROM hours GROUP BY ALL
)
SELECT l.pickup_location, CAST(h.hour_of_day AS INTEGER) AS hour_of_day,
       coalesce(car_hours, 0) / date_diff('day', first, stop) AS mean_cars_on_hire
FROM (SELECT DISTINCT pickup_location FROM rentals) l CROSS JOIN range(24) h(hour_of_day) CROSS JOIN period
LEFT JOIN spent USING (pickup_location, hour_of_day)
"""

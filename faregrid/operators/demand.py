"""Demand over time: taxis busy at once, and forecasts of pickups per zone and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.functions import duck, timeparts
from faregrid.functions.rules import DROPOFF, PICKUP

_HOUR = 3_600_000_000
_START, _END = dt.datetime(2023, 1, 1), dt.datetime(2023, 7, 1)

# A forecast averages this many earlier days of the same weekday.
FORECAST_WEEKS = 8


def trips_in_progress(silver: DataFrame, start: dt.datetime = _START, end: dt.datetime = _END) -> DataFrame:
    """The most trips of a pickup borough in progress at one instant of each hour, and the first such instant.

    A pickup adds one trip and a dropoff takes one away; changes at one instant
    count together.  Each hour is worked out on its own from its changes.  What was
    in progress before it is the sum of the earlier hours' changes, of which a
    borough has one row per hour, so no task has to hold a borough's trips.
    """
    first = (start - dt.datetime(1970, 1, 1)) // dt.timedelta(hours=1)
    last = (end - dt.datetime(1970, 1, 1)) // dt.timedelta(hours=1)
    at = timeparts.wall_micros_sql
    changes = silver.selectExpr(
        "pickup_borough",
        f"inline(array(named_struct('t', {at(PICKUP)}, 'change', 1L), named_struct('t', {at(DROPOFF)}, 'change', -1L)))",
    )
    # Every hour has its first instant, also without a change there.
    hours = silver.select("pickup_borough").distinct().selectExpr(
        "pickup_borough", f"explode(sequence({first * _HOUR}L, {(last - 1) * _HOUR}L, {_HOUR}L)) AS t", "0L AS change"
    )
    instants = changes.where(f"t < {last * _HOUR}").union(hours).groupBy("pickup_borough", "t").agg(F.sum("change").alias("change"))
    # Trips begun before the period count in its first hour.
    instants = instants.withColumn("hour", F.greatest(F.expr(f"t DIV {_HOUR}"), F.lit(first - 1)))
    so_far = Window.partitionBy("pickup_borough", "hour").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    per_hour = (
        instants.withColumn("busy", F.sum("change").over(so_far))
        .groupBy("pickup_borough", "hour")
        .agg(F.sum("change").alias("change"), F.expr("max(named_struct('busy', busy, 'before', -t)) AS peak"))
    )
    earlier = Window.partitionBy("pickup_borough").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    peak = F.col("peak.busy") + F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return per_hour.withColumn("peak_trips", peak).where(f"peak_trips > 0 AND hour >= {first}").selectExpr(
        "pickup_borough", f"{timeparts.from_wall_micros_sql(f'(hour * {_HOUR})')} AS hour_start", "peak_trips",
        f"{timeparts.from_wall_micros_sql('(-peak.before)')} AS peak_at",
    )


def zone_demand_forecast(
    silver: DataFrame, zones: DataFrame, first: dt.date = dt.date(2023, 6, 1), last: dt.date = dt.date(2023, 6, 30),
    weeks: int = FORECAST_WEEKS,
) -> DataFrame:
    """Per zone and day: pickups, those a week earlier, and the forecast.

    The forecast is the zone's mean on the same weekday of the ``weeks`` weeks
    before, days without trips included, so it uses earlier days only.
    """
    day = f"to_date({PICKUP})"
    since = first - dt.timedelta(weeks=weeks)
    counts = silver.where(f"{day} BETWEEN DATE'{since}' AND DATE'{last}'").selectExpr("pulocationid AS location_id", f"{day} AS day")
    counts = counts.groupBy("location_id", "day").agg(F.count(F.lit(1)).alias("n"))
    calendar = zones.selectExpr("location_id", f"explode(sequence(DATE'{since}', DATE'{last}')) AS day")
    days = calendar.join(counts, ["location_id", "day"], "left").withColumn("trips", F.coalesce("n", F.lit(0)))
    weekday = Window.partitionBy("location_id", F.dayofweek("day")).orderBy("day")
    days = days.select(
        "location_id", F.col("day").cast("timestamp_ntz").alias("trip_date"), "trips", F.lag("trips").over(weekday).alias("baseline"),
        F.avg("trips").over(weekday.rowsBetween(-weeks, -1)).alias("forecast"),
    )
    return days.where(F.col("trip_date") >= F.lit(first).cast("timestamp_ntz"))


TRIPS_IN_PROGRESS_SQL = duck.over_silver(
    """, changes AS (
  SELECT pickup_borough, tpep_pickup_datetime AS t, 1 AS change FROM silver
  UNION ALL SELECT pickup_borough, tpep_dropoff_datetime, -1 FROM silver
  UNION ALL SELECT b.pickup_borough, h.t, 0 FROM (SELECT DISTINCT pickup_borough FROM silver) b,
    (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-06-30 23:00:00', INTERVAL 1 HOUR)) AS t) h),
instants AS (SELECT pickup_borough, t, sum(change) AS change FROM changes GROUP BY 1, 2),
busy AS (SELECT pickup_borough, t, sum(change) OVER (PARTITION BY pickup_borough ORDER BY t) AS n FROM instants)
SELECT pickup_borough, date_trunc('hour', t) AS hour_start, CAST(max(n) AS BIGINT) AS peak_trips, arg_max(t, (n, -epoch_us(t))) AS peak_at
FROM busy WHERE t < TIMESTAMP '2023-07-01' GROUP BY 1, 2 HAVING max(n) > 0"""
)

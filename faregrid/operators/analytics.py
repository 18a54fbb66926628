"""Trip analytics over Silver: flows, vendor and fee summaries, tipping, refunds, outliers.

All of these are single ``groupBy`` aggregations (partial aggregation absorbs
busy zones and boroughs) or row filters, written as SQL expressions so that
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid import schemas
from faregrid.functions import duck, measures
from faregrid.functions.rules import DROPOFF, PICKUP
from faregrid.operators.gold import aggregate


def zone_pair_flows(silver: DataFrame) -> DataFrame:
    """Origin-destination matrix by zone ids: trips, revenue, mean duration."""
    return aggregate(
        silver,
        # Zone names depend on the ids alone (the lookup key is unique), so
        # grouping by them too keeps the same groups.
        ["pulocationid", "dolocationid", "pickup_zone", "dropoff_zone"],
        {"rev": "total_amount", "dur": "trip_duration_min"},
        [
            "pulocationid",
            "dolocationid",
            "pickup_zone",
            "dropoff_zone",
            "trips",
            f"{measures.total_sql('rev')} AS total_revenue",
            f"{measures.mean_sql('dur')} AS avg_duration_min",
        ],
        trips="trips",
    )


def vendor_monthly_summary(silver: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per vendor, pickup year and month."""
    return aggregate(
        silver,
        ["vendorid", "pickup_year", "pickup_month"],
        {"rev": "total_amount", "dist": "trip_distance"},
        [
            "vendorid",
            "pickup_year",
            "pickup_month",
            "trips",
            f"{measures.total_sql('rev')} AS total_revenue",
            f"{measures.mean_sql('dist')} AS avg_distance_miles",
        ],
        trips="trips",
        order=["vendorid ASC NULLS FIRST", "pickup_year", "pickup_month"],
    )


def fee_breakdown_monthly(silver: DataFrame) -> DataFrame:
    """Sum of each charge component per pickup borough and month."""
    charges = schemas.CHARGE_COLUMNS
    return aggregate(
        silver,
        ["pickup_borough", "pickup_month"],
        {f"c{i}": c for i, c in enumerate(charges)},
        ["pickup_borough", "pickup_month"] + [f"{measures.total_sql(f'c{i}')} AS {c}" for i, c in enumerate(charges)],
        trips=None,
    )


def tip_rate_by_borough_hour(silver: DataFrame) -> DataFrame:
    """Share of card trips with a tip, and mean tip percentage, per borough and hour."""
    pct = (
        "CASE WHEN NOT isnan(fare_amount) AND fare_amount < double('inf') AND fare_amount > 0 "
        "THEN 100D * tip_amount / fare_amount END"
    )
    return (
        silver.filter("payment_type = 1")
        .selectExpr("pickup_borough", f"hour({PICKUP}) AS pickup_hour", "tip_amount", f"{pct} AS tip_pct")
        .groupBy("pickup_borough", "pickup_hour")
        .agg(
            F.expr("count(1) AS card_trips"),
            F.expr("count_if(tip_amount > 0) / count(1) AS tipped_share"),
            F.expr("avg(tip_pct) AS avg_tip_pct"),
        )
    )


def refund_summary(bronze: DataFrame) -> DataFrame:
    """Refund rows (negative total) per pickup year, month and payment type."""
    refunds = bronze.filter("total_amount < 0")
    return aggregate(
        refunds,
        [f"year({PICKUP}) AS pickup_year", f"month({PICKUP}) AS pickup_month", "payment_type"],
        {"tot": "total_amount"},
        ["pickup_year", "pickup_month", "payment_type", "refund_rows", f"{measures.total_sql('tot')} AS refund_total"],
        trips="refund_rows",
        order=["pickup_year ASC NULLS FIRST", "pickup_month ASC NULLS FIRST", "payment_type ASC NULLS FIRST"],
    )


def implausible_speed_trips(silver: DataFrame, max_mph: float = 100.0, max_minutes: float = 1440.0) -> DataFrame:
    """Trips whose speed exceeds ``max_mph`` (or last zero minutes), or that last over a day."""
    speed = "CASE WHEN trip_duration_min = 0 THEN NULL ELSE trip_distance / (trip_duration_min / 60D) END"
    flagged = silver.selectExpr(
        PICKUP, DROPOFF, "pulocationid", "dolocationid", "trip_distance", "trip_duration_min", f"{speed} AS speed_mph"
    ).selectExpr(
        "*",
        f"CASE WHEN speed_mph > {max_mph} OR trip_duration_min = 0 THEN 'speed' "
        f"WHEN trip_duration_min > {max_minutes} THEN 'duration' END AS reason",
    )
    return flagged.filter("reason IS NOT NULL")


# --------------------------------------------------------------------------- DuckDB statements

ZONE_PAIR_FLOWS_SQL = duck.over_silver(
    f"""SELECT pulocationid, dolocationid, any_value(pickup_zone) AS pickup_zone, any_value(dropoff_zone) AS dropoff_zone,
  count(*) AS trips, {duck.total('total_amount')} AS total_revenue, {duck.mean('trip_duration_min')} AS avg_duration_min
FROM silver GROUP BY 1, 2"""
)

VENDOR_MONTHLY_SUMMARY_SQL = duck.over_silver(
    f"""SELECT vendorid, pickup_year, pickup_month, count(*) AS trips, {duck.total('total_amount')} AS total_revenue,
  {duck.mean('trip_distance')} AS avg_distance_miles
FROM silver GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2, 3"""
)

FEE_BREAKDOWN_MONTHLY_SQL = duck.over_silver(
    "SELECT pickup_borough, pickup_month, "
    + ", ".join(f"{duck.total(c)} AS {c}" for c in schemas.CHARGE_COLUMNS)
    + " FROM silver GROUP BY 1, 2"
)

TIP_RATE_BY_BOROUGH_HOUR_SQL = duck.over_silver(
    """SELECT pickup_borough, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS card_trips,
  count(*) FILTER (WHERE tip_amount > 0) / count(*) AS tipped_share,
  avg(CASE WHEN isfinite(fare_amount) AND fare_amount > 0 THEN 100.0 * tip_amount / fare_amount END) AS avg_tip_pct
FROM silver WHERE payment_type = 1 GROUP BY 1, 2"""
)

REFUND_SUMMARY_SQL = duck.over_conformed(
    f"""SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, payment_type,
  count(*) AS refund_rows, {duck.total('total_amount')} AS refund_total
FROM bronze WHERE total_amount < 0 GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST"""
)

IMPLAUSIBLE_SPEED_TRIPS_SQL = duck.over_silver(
    """SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, trip_duration_min,
  speed_mph, CASE WHEN speed_mph > 100 OR trip_duration_min = 0 THEN 'speed' ELSE 'duration' END AS reason
FROM (SELECT *, CASE WHEN trip_duration_min = 0 THEN NULL ELSE trip_distance / (trip_duration_min / 60.0) END
  AS speed_mph FROM silver)
WHERE speed_mph > 100 OR trip_duration_min = 0 OR trip_duration_min > 1440"""
)


def zone_revenue_share(silver: DataFrame) -> DataFrame:
    """Each pickup zone's revenue per month and its share of its borough's monthly revenue.

    Revenue is the exact sum rounded half up; the share divides the exact
    sums.  The window runs over the per-zone monthly totals (one partition
    per borough-month, at most a few hundred zones), never over trips.
    """
    from pyspark.sql import Window

    per_zone = aggregate(
        silver,
        ["pickup_borough", "pickup_month", "pulocationid", "pickup_zone"],
        {"rev": "total_amount"},
        [
            "pickup_borough", "pickup_month", "pulocationid", "pickup_zone", "trips",
            f"{measures.total_sql('rev')} AS total_revenue",
            f"{measures.total_sql('rev', None)} AS __exact",
        ],
        trips="trips",
    )
    per_month = Window.partitionBy("pickup_borough", "pickup_month")
    return per_zone.select(
        "pickup_borough", "pickup_month", "pulocationid", "pickup_zone", "trips", "total_revenue",
        (F.col("__exact") / F.sum("__exact").over(per_month)).alias("revenue_share"),
    )


ZONE_REVENUE_SHARE_SQL = duck.over_silver(
    f"""SELECT pickup_borough, pickup_month, pulocationid, pickup_zone, trips, total_revenue,
  exact / sum(exact) OVER (PARTITION BY pickup_borough, pickup_month) AS revenue_share
FROM (SELECT pickup_borough, pickup_month, pulocationid, any_value(pickup_zone) AS pickup_zone, count(*) AS trips,
  {duck.total('total_amount')} AS total_revenue, {duck.total('total_amount', None)} AS exact
  FROM silver GROUP BY 1, 2, 3)"""
)

"""Gold marts over Silver and the reports over the marts.

Each mart is one ``groupBy().agg()``: Spark aggregates partially on every
map task, so a borough holding most trips costs one partial row per task, not
a skewed shuffle partition.  Measures are exact sums and means rounded half
up (:mod:`faregrid.functions.measures`).  Marts are small (days x boroughs,
zones, labels), so the global sort that gives them their stored order is
cheap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions import duck, labels, measures, timeparts
from faregrid.functions.rules import PICKUP


def _key_names(keys: list[str]) -> list[str]:
    return [k.rsplit(" AS ", 1)[-1].strip("`") for k in keys]


def partial_sums(df: DataFrame, keys: list[str], measured: dict[str, str], outputs: list[str], trips: str | None = "total_trips", order: list[str] | None = None) -> DataFrame:
    """Per group the row count and the exact sums behind each measure; sums of separate rows merge exactly."""
    rows = []
    for p, c in measured.items():
        rows.extend(measures.row_sql(c, p))
    projected = df.selectExpr(*keys, *rows)
    limbs = []
    for p in measured:
        limbs.extend(measures.limb_sql(p))
    projected = projected.selectExpr(*[f"`{k}`" for k in _key_names(keys)], *limbs)
    aggs = [f"count(1) AS {trips}"] if trips else []
    for prefix in measured:
        aggs.extend(measures.agg_sql(prefix))
    return projected.groupBy(*_key_names(keys)).agg(*[F.expr(a) for a in aggs])


def merged_sums(stored: DataFrame, keys: list[str], measured: dict[str, str], outputs: list[str], trips: str | None = "total_trips", order: list[str] | None = None) -> DataFrame:
    """The result of :func:`aggregate` from stored :func:`partial_sums` instead of rows."""
    aggs = [f"sum({trips}) AS {trips}"] if trips else []
    for prefix in measured:
        aggs.extend(measures.merge_sql(prefix))
    out = stored.groupBy(*_key_names(keys)).agg(*[F.expr(a) for a in aggs]).selectExpr(*outputs)
    return out.orderBy(*sort_columns(order)) if order else out


def aggregate(
    df: DataFrame,
    keys: list[str],
    measured: dict[str, str],
    outputs: list[str],
    trips: str | None = "total_trips",
    order: list[str] | None = None,
) -> DataFrame:
    """Group ``df`` by key expressions and compute exact measures.

    ``keys`` are SQL expressions with aliases, ``measured`` maps a measure
    prefix to the SQL of its input, and ``outputs`` are final SQL
    expressions over the keys, ``trips`` and :mod:`measures` helpers.
    """
    out = partial_sums(df, keys, measured, outputs, trips).selectExpr(*outputs)
    return out.orderBy(*sort_columns(order)) if order else out


def sort_columns(specs: list[str]) -> list:
    """Sort columns from specs such as ``"total_revenue DESC NULLS LAST"``."""
    out = []
    for spec in specs:
        words = spec.split()
        col = F.col(words[0])
        desc = len(words) > 1 and words[1].upper() == "DESC"
        nulls = " ".join(words[2:]).upper()
        if desc:
            out.append(col.desc_nulls_first() if nulls == "NULLS FIRST" else col.desc_nulls_last())
        else:
            out.append(col.asc_nulls_last() if nulls == "NULLS LAST" else col.asc_nulls_first())
    return out


# --------------------------------------------------------------------------- marts
#
# ``compute`` is :func:`aggregate`, or one of its two halves: :func:`partial_sums` over
# Silver, :func:`merged_sums` over what that stored.


def daily_revenue(silver: DataFrame, compute: Callable[..., DataFrame] = aggregate) -> DataFrame:
    """Trips, fare, revenue, mean distance and duration per pickup day and borough."""
    return compute(
        silver,
        [f"{timeparts.trip_day_sql(PICKUP)} AS trip_date", "pickup_borough"],
        {"fare": "fare_amount", "rev": "total_amount", "dist": "trip_distance", "dur": "trip_duration_min"},
        [
            "trip_date",
            "pickup_borough",
            "total_trips",
            f"{measures.total_sql('fare')} AS total_fare",
            f"{measures.total_sql('rev')} AS total_revenue",
            f"{measures.mean_sql('dist')} AS avg_distance_miles",
            f"{measures.mean_sql('dur')} AS avg_duration_min",
        ],
        order=["trip_date ASC NULLS FIRST", "pickup_borough ASC NULLS FIRST"],
    )


def hourly_demand(silver: DataFrame, compute: Callable[..., DataFrame] = aggregate) -> DataFrame:
    """Trips, mean fare and mean passengers per pickup hour, weekday and borough."""
    return compute(
        silver,
        [f"hour({PICKUP}) AS pickup_hour", f"dayofweek({PICKUP}) AS day_of_week", "pickup_borough"],
        {"fare": "fare_amount", "pax": "CAST(passenger_count AS DOUBLE)"},
        [
            "pickup_hour",
            "day_of_week",
            "pickup_borough",
            "total_trips",
            f"{measures.mean_sql('fare')} AS avg_fare",
            f"{measures.mean_sql('pax')} AS avg_passengers",
        ],
        order=["day_of_week", "pickup_hour", "pickup_borough ASC NULLS FIRST"],
    )


def zone_performance(silver: DataFrame, compute: Callable[..., DataFrame] = aggregate) -> DataFrame:
    """Trips, revenue, mean fare and distance per pickup zone name and borough.

    Grouping is by names, so ids sharing a name merge; unmatched ids form one
    group with NULL names.
    """
    return compute(
        silver,
        ["pickup_zone", "pickup_borough"],
        {"rev": "total_amount", "fare": "fare_amount", "dist": "trip_distance"},
        [
            "pickup_zone",
            "pickup_borough",
            "total_trips",
            f"{measures.total_sql('rev')} AS total_revenue",
            f"{measures.mean_sql('fare')} AS avg_fare",
            f"{measures.mean_sql('dist')} AS avg_distance_miles",
        ],
        order=["total_revenue DESC NULLS LAST", "pickup_zone ASC NULLS FIRST", "pickup_borough ASC NULLS FIRST"],
    )


def payment_analysis(silver: DataFrame, payment_labels: dict[int, str] | None = None, compute: Callable[..., DataFrame] = aggregate) -> DataFrame:
    """Trips, revenue and mean tip per pickup borough, month and payment label."""
    return compute(
        silver,
        [
            "pickup_borough",
            "CAST(pickup_month AS INT) AS pickup_month",
            f"{labels.payment_label_sql('payment_type', payment_labels)} AS payment_label",
        ],
        {"rev": "total_amount", "tip": "tip_amount"},
        [
            "pickup_borough",
            "pickup_month",
            "payment_label",
            "total_trips",
            f"{measures.total_sql('rev')} AS total_revenue",
            f"{measures.mean_sql('tip')} AS avg_tip",
        ],
        order=["pickup_borough ASC NULLS FIRST", "pickup_month ASC NULLS FIRST", "payment_label ASC NULLS FIRST"],
    )


def borough_month_totals(silver: DataFrame) -> DataFrame:
    """Sum of fares and mean distance per pickup borough and month, unrounded.

    The exact sum converted to double does not depend on file layout or task
    order, so the result is identical before and after a layout rewrite.
    """
    return aggregate(
        silver,
        ["pickup_borough", "CAST(pickup_month AS INT) AS pickup_month"],
        {"fare": "fare_amount", "dist": "trip_distance"},
        [
            "pickup_borough",
            "pickup_month",
            f"{measures.total_sql('fare', None)} AS total_fare",
            f"{measures.mean_sql('dist', None)} AS avg_distance",
        ],
        trips=None,
    )


MARTS = {
    "daily_revenue": daily_revenue,
    "hourly_demand": hourly_demand,
    "zone_performance": zone_performance,
    "payment_analysis": payment_analysis,
}

# What identifies a row of each mart; the other columns are its measures.
MART_KEYS = {
    "daily_revenue": ["trip_date", "pickup_borough"],
    "hourly_demand": ["pickup_hour", "day_of_week", "pickup_borough"],
    "zone_performance": ["pickup_zone", "pickup_borough"],
    "payment_analysis": ["pickup_borough", "pickup_month", "payment_label"],
}


# --------------------------------------------------------------------------- reports


def borough_revenue(daily: DataFrame) -> DataFrame:
    """Revenue and trips per borough from the daily mart, highest revenue first.

    Sums the already rounded daily revenue exactly, without re-rounding.
    """
    agg = daily.groupBy("pickup_borough").agg(
        *measures.parts("total_revenue", "rev"),
        F.expr("CAST(sum(total_trips) AS BIGINT) AS total_trips"),
    )
    return agg.selectExpr(
        "pickup_borough", f"{measures.total_sql('rev', None)} AS total_revenue", "total_trips"
    ).orderBy(*sort_columns(["total_revenue DESC NULLS LAST", "pickup_borough ASC NULLS FIRST"]))


def peak_hours(hourly: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pickup hours with most trips; ties go to the smaller hour."""
    return (
        hourly.groupBy("pickup_hour")
        .agg(F.expr("CAST(sum(total_trips) AS BIGINT) AS total_trips"))
        .orderBy(*sort_columns(["total_trips DESC", "pickup_hour ASC NULLS FIRST"]))
        .limit(k)
    )


def top_zones(zone_perf: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` zones with the highest revenue; ties by zone, then borough, NULL first."""
    return (
        zone_perf.select("pickup_zone", "pickup_borough", "total_revenue", "total_trips")
        .orderBy(
            *sort_columns(["total_revenue DESC NULLS LAST", "pickup_zone ASC NULLS FIRST", "pickup_borough ASC NULLS FIRST"])
        )
        .limit(k)
    )


def payment_split(payments: DataFrame) -> DataFrame:
    """Trips, revenue and the unweighted mean of group mean tips per label, most trips first."""
    agg = payments.groupBy("payment_label").agg(
        F.expr("CAST(sum(total_trips) AS BIGINT) AS total_trips"),
        *measures.parts("total_revenue", "rev"),
        *measures.parts("avg_tip", "tip"),
    )
    return agg.selectExpr(
        "payment_label",
        "total_trips",
        f"{measures.total_sql('rev')} AS total_revenue",
        f"{measures.mean_sql('tip')} AS avg_tip",
    ).orderBy(*sort_columns(["total_trips DESC", "payment_label ASC NULLS FIRST"]))


REPORTS = {
    "borough_revenue": ("daily_revenue", borough_revenue),
    "peak_hours": ("hourly_demand", peak_hours),
    "top_zones": ("zone_performance", top_zones),
    "payment_split": ("payment_analysis", payment_split),
}


# --------------------------------------------------------------------------- DuckDB statements of the same results

DAILY_REVENUE_SQL = duck.over_silver(
    f"""SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS trip_date, pickup_borough,
  count(*) AS total_trips, {duck.total('fare_amount')} AS total_fare, {duck.total('total_amount')} AS total_revenue,
  {duck.mean('trip_distance')} AS avg_distance_miles, {duck.mean('trip_duration_min')} AS avg_duration_min
FROM silver GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
)

HOURLY_DEMAND_SQL = duck.over_silver(
    f"""SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
  CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week, pickup_borough,
  count(*) AS total_trips, {duck.mean('fare_amount')} AS avg_fare,
  {duck.mean('CAST(passenger_count AS DOUBLE)')} AS avg_passengers
FROM silver GROUP BY 1, 2, 3 ORDER BY 2, 1, 3 NULLS FIRST"""
)

ZONE_PERFORMANCE_SQL = duck.over_silver(
    f"""SELECT pickup_zone, pickup_borough, count(*) AS total_trips, {duck.total('total_amount')} AS total_revenue,
  {duck.mean('fare_amount')} AS avg_fare, {duck.mean('trip_distance')} AS avg_distance_miles
FROM silver GROUP BY 1, 2 ORDER BY total_revenue DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST"""
)

PAYMENT_ANALYSIS_SQL = duck.over_silver(
    f"""SELECT pickup_borough, pickup_month, {duck.payment_label('payment_type')} AS payment_label,
  count(*) AS total_trips, {duck.total('total_amount')} AS total_revenue, {duck.mean('tip_amount')} AS avg_tip
FROM silver GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST"""
)

BOROUGH_MONTH_TOTALS_SQL = duck.over_silver(
    f"""SELECT pickup_borough, pickup_month, {duck.total('fare_amount', None)} AS total_fare,
  {duck.mean('trip_distance', None)} AS avg_distance
FROM silver GROUP BY 1, 2"""
)


BOROUGH_REVENUE_SQL = (
    f"WITH daily AS ({DAILY_REVENUE_SQL}) SELECT pickup_borough, {duck.total('total_revenue', None)} AS total_revenue, "
    "CAST(sum(total_trips) AS BIGINT) AS total_trips FROM daily GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST"
)

PEAK_HOURS_SQL = (
    f"WITH hourly AS ({HOURLY_DEMAND_SQL}) SELECT pickup_hour, CAST(sum(total_trips) AS BIGINT) AS total_trips "
    "FROM hourly GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5"
)

TOP_ZONES_SQL = (
    f"WITH zp AS ({ZONE_PERFORMANCE_SQL}) SELECT pickup_zone, pickup_borough, total_revenue, total_trips "
    "FROM zp ORDER BY total_revenue DESC NULLS LAST, pickup_zone NULLS FIRST, pickup_borough NULLS FIRST LIMIT 5"
)

PAYMENT_SPLIT_SQL = (
    f"WITH pa AS ({PAYMENT_ANALYSIS_SQL}) SELECT payment_label, CAST(sum(total_trips) AS BIGINT) AS total_trips, "
    f"{duck.total('total_revenue')} AS total_revenue, {duck.mean('avg_tip')} AS avg_tip "
    "FROM pa GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"
)

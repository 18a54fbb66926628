"""Approximate summaries with stated error bounds, and exact outlier flags.

Quantiles use Spark's Greenwald-Khanna ``percentile_approx`` (values taken
from the data, rank error at most n / accuracy), distinct counts use
HyperLogLog++ (``approx_count_distinct``).  Both are mergeable sketches built
map-side, so a group holding most rows costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions import duck
from faregrid.operators import order_stats

QUANTILE_METRICS = ["fare_amount", "trip_distance", "trip_duration_min"]
# Rank error of at most n / 10000, well inside the 1% allowance.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_fare_quantiles(silver: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """p50, p90 and p99 of fare, distance and duration per pickup borough."""
    metrics = QUANTILE_METRICS if metrics is None else metrics
    long = silver.selectExpr(
        "pickup_borough",
        "inline(array(" + ", ".join(f"named_struct('metric', '{m}', 'v', CAST({m} AS DOUBLE))" for m in metrics) + "))",
    ).filter("v IS NOT NULL AND NOT isnan(v)")
    q = long.groupBy("pickup_borough", "metric").agg(
        F.expr(f"percentile_approx(v, array(0.5D, 0.9D, 0.99D), {QUANTILE_ACCURACY}) AS q")
    )
    return q.selectExpr("pickup_borough", "metric", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")


def approx_distinct_routes(silver: DataFrame) -> DataFrame:
    """Estimated distinct (pickup, dropoff) zone pairs per pickup borough and month."""
    return silver.groupBy("pickup_borough", "pickup_month").agg(
        F.expr(
            f"approx_count_distinct(CASE WHEN pulocationid IS NOT NULL OR dolocationid IS NOT NULL "
            f"THEN named_struct('p', pulocationid, 'd', dolocationid) END, {DISTINCT_RSD}) AS distinct_routes"
        )
    )


def frequent_pickup_zones(bronze: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup ids holding at least ``share`` of the rows with a pickup id.

    Counts are exact (a map-side combined count per id), which is within any
    approximation allowance; the threshold comes from one global count.
    """
    located = bronze.filter("pulocationid IS NOT NULL")
    n = located.count()
    counts = located.groupBy("pulocationid").agg(F.count(F.lit(1)).alias("trips"))
    return counts.filter(F.col("trips") >= F.lit(share * n)).orderBy(F.desc("trips"), "pulocationid")


def fare_anomalies(silver: DataFrame, threshold: float = 10.0, final_candidates: int | None = None) -> DataFrame:
    """Trips whose fare per mile is more than ``threshold`` MADs from its borough-month median.

    Median and MAD are exact lower medians computed without gathering a group
    (:mod:`faregrid.operators.order_stats`); with a MAD of 0 every trip off the
    median is flagged.
    """
    kw = {} if final_candidates is None else {"final_candidates": final_candidates}
    keys = ["pickup_borough", "pickup_month"]
    rows = silver.filter("NOT isnan(fare_amount) AND abs(fare_amount) < double('inf')").selectExpr(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "pulocationid", "dolocationid", "pickup_borough",
        "pickup_month", "fare_amount", "trip_distance", "fare_amount / trip_distance AS fare_per_mile",
    )
    med = order_stats.lower_median(rows, keys, "fare_per_mile", **kw).withColumnRenamed("kth", "group_median")
    with_med = order_stats.join_keys(rows, med, keys)
    dev = with_med.selectExpr(*keys, "abs(fare_per_mile - group_median) AS dev")
    mad = order_stats.lower_median(dev, keys, "dev", **kw).withColumnRenamed("kth", "group_mad")
    scored = order_stats.join_keys(with_med, mad, keys)
    flagged = scored.filter(
        f"(group_mad = 0 AND fare_per_mile != group_median) "
        f"OR (group_mad > 0 AND abs(fare_per_mile - group_median) > {threshold} * group_mad)"
    )
    return flagged.select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "pulocationid", "dolocationid", "pickup_borough",
        "pickup_month", "fare_amount", "trip_distance", "fare_per_mile", "group_median", "group_mad",
    )


FREQUENT_PICKUP_ZONES_SQL = duck.over_conformed(
    """SELECT pulocationid, count(*) AS trips FROM bronze WHERE pulocationid IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM bronze WHERE pulocationid IS NOT NULL)
ORDER BY trips DESC, pulocationid"""
)

FARE_ANOMALIES_SQL = duck.over_silver(
    """, base AS (SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, pickup_borough,
    pickup_month, fare_amount, trip_distance, fare_amount / trip_distance AS fare_per_mile
  FROM silver WHERE isfinite(fare_amount)),
med AS (SELECT pickup_borough, pickup_month, quantile_disc(fare_per_mile, 0.5) AS group_median
  FROM base GROUP BY 1, 2),
dev AS (SELECT b.*, m.group_median FROM base b JOIN med m
  ON b.pickup_borough IS NOT DISTINCT FROM m.pickup_borough AND b.pickup_month = m.pickup_month),
mad AS (SELECT pickup_borough, pickup_month, quantile_disc(abs(fare_per_mile - group_median), 0.5) AS group_mad
  FROM dev GROUP BY 1, 2)
SELECT d.tpep_pickup_datetime, d.tpep_dropoff_datetime, d.pulocationid, d.dolocationid, d.pickup_borough,
  d.pickup_month, d.fare_amount, d.trip_distance, d.fare_per_mile, d.group_median, x.group_mad
FROM dev d JOIN mad x ON d.pickup_borough IS NOT DISTINCT FROM x.pickup_borough AND d.pickup_month = x.pickup_month
WHERE (x.group_mad = 0 AND d.fare_per_mile <> d.group_median)
   OR (x.group_mad > 0 AND abs(d.fare_per_mile - d.group_median) > 10 * x.group_mad)"""
)

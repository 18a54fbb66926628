"""Checks on what the meter feeds deliver: how late trips land, and whether their totals add up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions import duck, timeparts
from faregrid.functions.rules import PICKUP

# Charges that make up a trip's total.
TOTAL_PARTS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge",
    "airport_fee",
]

# Eight of these and a total add up without losing a digit.
_EXACT = "DECIMAL(29,18)"

# Rank error of at most n / 10000.
LAG_ACCURACY = 10_000


def charge_gap_sql() -> str:
    """Total minus charges, rounded half away from zero; exact where every value is below 1e11."""
    charges = [f"coalesce({c}, 0D)" for c in TOTAL_PARTS]
    any_nan = " OR ".join(f"isnan({c})" for c in ["total_amount", *TOTAL_PARTS])
    exact = " - ".join(f"try_cast({c} AS {_EXACT})" for c in ["total_amount", *charges])
    plain = " - ".join(["total_amount", *charges])
    return (
        f"CASE WHEN total_amount IS NULL THEN NULL WHEN {any_nan} THEN double('NaN')"
        f" ELSE coalesce(CAST(round({exact}, 2) AS DOUBLE), round({plain}, 2)) END"
    )


def charge_gap_profile(trips: DataFrame) -> DataFrame:
    """How often each gap between a trip's total and its charges occurs in each delivery.

    ``trips`` are conformed trips with a ``delivery`` column.
    """
    gaps = trips.selectExpr("delivery", f"{charge_gap_sql()} AS charge_gap")
    gaps = gaps.groupBy("delivery", "charge_gap").agg(F.count(F.lit(1)).alias("trips"))
    rows = gaps.groupBy("delivery").agg(F.sum("trips").alias("__rows"))
    return gaps.join(rows, "delivery").select("delivery", "charge_gap", "trips", (F.col("trips") / F.col("__rows")).alias("share"))


def vendor_feed_latency(trips: DataFrame, landings: DataFrame) -> DataFrame:
    """Hours from pickup to landing per delivery and vendor: extremes, and approximate median and 95th percentile.

    ``trips`` are conformed trips with a ``delivery`` column; of several landings
    of a delivery the last one counts.  Pickups are summarised first, so only one
    row per group meets the landings.
    """
    # The later the pickup, the shorter the lag: quantiles of the negated time are those of the lag.
    pickups = trips.selectExpr("delivery", "vendorid", f"-{timeparts.wall_micros_sql(PICKUP)} AS p")
    groups = pickups.groupBy("delivery", "vendorid").agg(
        F.expr("count(1) AS trips"), F.expr("min(p) AS low"), F.expr("max(p) AS high"),
        F.expr(f"percentile_approx(p, array(0.5D, 0.95D), {LAG_ACCURACY}) AS q"),
    )
    last = landings.groupBy("delivery").agg(F.max("landed_at").alias("landed_at"))
    hours = lambda p: f"({timeparts.wall_micros_sql('landed_at')} + {p}) / 3600000000D"
    return groups.join(last, "delivery", "left").selectExpr(
        "delivery", "vendorid", "trips", "landed_at", f"{hours('low')} AS min_lag_hours", f"{hours('q[0]')} AS p50_lag_hours",
        f"{hours('q[1]')} AS p95_lag_hours", f"{hours('high')} AS max_lag_hours",
    )


CHARGE_GAP_PROFILE_SQL = duck.over_conformed(
    f""", gaps AS (SELECT delivery, CASE WHEN total_amount IS NULL THEN NULL
    WHEN {" OR ".join(f"coalesce(isnan({c}), false)" for c in ["total_amount", *TOTAL_PARTS])} THEN CAST('NaN' AS DOUBLE)
    ELSE CAST(round({" - ".join(f"CAST(CAST(coalesce({c}, 0) AS VARCHAR) AS {_EXACT})" for c in ["total_amount", *TOTAL_PARTS])}, 2) AS DOUBLE)
    END AS charge_gap FROM bronze)
SELECT delivery, charge_gap, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY delivery) AS share
FROM gaps GROUP BY 1, 2""",
    tagged=True,
)

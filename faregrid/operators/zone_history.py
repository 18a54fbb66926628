"""The history of zone names: periods of unchanged names, and trips with the names valid at pickup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.functions.rules import PICKUP


def name_periods(versions: DataFrame) -> DataFrame:
    """One row per zone and period in which its borough and name stay the same.

    ``versions`` holds complete lookups (entry_id, effective_from, LocationID,
    Borough, Zone), each valid until the next one starts; of repeated ids the
    highest entry counts.  Text is compared exactly.  ``valid_until`` is exclusive
    and NULL for the period that still lasts.
    """
    rows = versions.selectExpr(
        "entry_id", "effective_from AS valid_from", "CAST(LocationID AS INT) AS location_id", "Borough AS borough", "Zone AS zone"
    ).where("valid_from IS NOT NULL")
    # One row per version, so these windows stay small.
    order = Window.orderBy("valid_from")
    starts = rows.select("valid_from").distinct().select(
        "valid_from", F.row_number().over(order).alias("version"), F.lead("valid_from").over(order).alias("valid_until")
    )
    rows = rows.where("location_id IS NOT NULL").groupBy("location_id", "valid_from").agg(
        F.max_by(F.struct("borough", "zone"), "entry_id").alias("names")
    )
    zone = Window.partitionBy("location_id").orderBy("version")
    unbroken = (F.lag("version").over(zone) == F.col("version") - 1) & F.lag("names").over(zone).eqNullSafe(F.col("names"))
    rows = rows.join(starts, "valid_from").withColumn("begins", F.when(unbroken, 0).otherwise(1))
    rows = rows.withColumn("period", F.sum("begins").over(zone))
    return rows.groupBy("location_id", "period").agg(
        F.first("names").alias("names"), F.min("valid_from").alias("valid_from"), F.max_by("valid_until", "version").alias("valid_until")
    ).select("location_id", "names.borough", "names.zone", "valid_from", "valid_until")


def with_names_at_pickup(silver: DataFrame, periods: DataFrame, broadcastable: bool) -> DataFrame:
    """Silver with the borough and zone names of both ends as they were when the trip began, and since when."""
    out = silver
    for side, key in (("pickup", "pulocationid"), ("dropoff", "dolocationid")):
        names = periods.select(
            F.col("location_id").alias("__id"), F.col("borough").alias("__borough"), F.col("zone").alias("__zone"),
            F.col("valid_from").alias(f"{side}_zone_since"), F.col("valid_until").alias("__until"),
        )
        names = F.broadcast(names) if broadcastable else names
        valid = F.expr(f"{key} = __id AND {PICKUP} >= {side}_zone_since AND ({PICKUP} < __until OR __until IS NULL)")
        out = out.join(names, valid, "left").withColumns({f"{side}_borough": F.col("__borough"), f"{side}_zone": F.col("__zone")})
        out = out.drop("__id", "__borough", "__zone", "__until")
    return out.select(*silver.columns, "pickup_zone_since", "dropoff_zone_since")

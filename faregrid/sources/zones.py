"""The zone lookup: reading, validating and joining it as a dimension.

The lookup is small and fixed, so trips are enriched with broadcast hash
joins, which also keeps a busy pickup zone from skewing a shuffle.  The size
is checked before broadcasting; a lookup past the bound is joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ZONE_SCHEMA = "location_id int, borough string, zone string, service_zone string"

# Lookups up to this many rows are broadcast to the executors.
BROADCAST_MAX_ROWS = 1_000_000


class ZoneLookupError(ValueError):
    """The zone lookup has a NULL or repeated id."""


def read_zones_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Zone rows from Parquet with the declared names and types."""
    raw = spark.read.parquet(path)
    cols = {c.lower(): c for c in raw.columns}
    return raw.select(
        F.col(cols["locationid"]).cast("int").alias("location_id"),
        F.col(cols["borough"]).cast("string").alias("borough"),
        F.col(cols["zone"]).cast("string").alias("zone"),
        F.col(cols["service_zone"]).cast("string").alias("service_zone"),
    )


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zone rows from the quoted CSV with a header, with every text as it is in the file.

    An empty field without quotes is NULL, one in quotes is an empty text.  Ids are
    read as text, so that one which is no whole number becomes NULL and
    :func:`dimension` refuses it, rather than being cut to a number.
    """
    raw = (
        spark.read.schema("LocationID string, Borough string, Zone string, service_zone string")
        .options(header=True, enforceSchema=False, multiLine=True, quote='"', escape='"', mode="FAILFAST")
        # No text holds this, so no text is taken for NULL, the empty one included.
        .option("nullValue", "\x01null")
        .csv(path)
    )
    number = F.when(F.col("LocationID").rlike("^[+-]?[0-9]+$"), F.expr("try_cast(LocationID AS INT)"))
    return raw.select(number.alias("location_id"), F.col("Borough").alias("borough"), F.col("Zone").alias("zone"), "service_zone")


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Zone rows from a Parquet or CSV path, chosen by extension."""
    if path.lower().rstrip("/").endswith(".csv"):
        return read_zones_csv(spark, path)
    return read_zones_parquet(spark, path)


def key_problems(zones: DataFrame) -> DataFrame:
    """Ids that are NULL or occur more than once, with their row counts."""
    return (
        zones.groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("location_id").isNull() | (F.col("rows") > 1))
    )


def check_keys(zones: DataFrame) -> tuple[int, int, int]:
    """(rows, distinct ids, NULL ids) of the lookup in one small aggregate."""
    row = zones.agg(
        F.expr("count(1) AS n"),
        F.expr("count(DISTINCT location_id) AS d"),
        F.expr("count_if(location_id IS NULL) AS z"),
    ).collect()[0]
    return row.n, row.d, row.z


def validated(zones: DataFrame) -> DataFrame:
    """The lookup unchanged, after checking every id is present and unique.

    Raises :class:`ZoneLookupError` otherwise; a repeated id would multiply the
    trips joined to it.
    """
    dimension(zones)
    return zones


def dimension(zones: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """The validated lookup and whether it is small enough to broadcast.

    One aggregate gives both the key check and the size bound that decides
    between a broadcast and a shuffled join.
    """
    rows, distinct, nulls = check_keys(zones)
    if nulls or distinct != rows:
        bad = key_problems(zones).limit(5).collect()
        shown = ", ".join(f"{r.location_id} x{r.rows}" for r in bad)
        raise ZoneLookupError(f"zone lookup ids must be non-NULL and unique; found {shown}")
    return zones, rows <= max_rows


def enrich(
    trips: DataFrame,
    zones: DataFrame,
    key: str,
    prefix: str,
    broadcastable: bool = True,
) -> DataFrame:
    """Left-join borough and zone names on ``key``; unmatched trips get NULL names."""
    side = zones.select(
        F.col("location_id").alias(f"__{prefix}_id"),
        F.col("borough").alias(f"{prefix}_borough"),
        F.col("zone").alias(f"{prefix}_zone"),
    )
    side = F.broadcast(side) if broadcastable else side
    joined = trips.join(side, trips[key] == side[f"__{prefix}_id"], "left")
    return joined.drop(f"__{prefix}_id")

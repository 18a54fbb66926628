"""Column contracts of the stored layers.

Names are lower case throughout.  The types are what every landing file is
converted to, whatever its own physical schema says.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Business columns of a trip, in stored order, with their Bronze types.
BRONZE_BUSINESS: list[tuple[str, T.DataType]] = [
    ("vendorid", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("ratecodeid", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pulocationid", T.IntegerType()),
    ("dolocationid", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
]

BUSINESS_COLUMNS: list[str] = [name for name, _ in BRONZE_BUSINESS]

# Lineage added by the batch route.
BATCH_LINEAGE: list[tuple[str, T.DataType]] = [
    ("_ingested_at", T.TimestampType()),
    ("_source_file", T.StringType()),
]

# Extra lineage and rescue columns of the streaming route.
STREAM_EXTRAS: list[tuple[str, T.DataType]] = [
    ("_file_size", T.LongType()),
    ("_file_modified", T.TimestampType()),
    ("_rescued_data", T.StringType()),
]

BRONZE: list[tuple[str, T.DataType]] = BRONZE_BUSINESS + BATCH_LINEAGE
BRONZE_STREAM: list[tuple[str, T.DataType]] = BRONZE + STREAM_EXTRAS

# Money columns that make up a trip's total charge.
CHARGE_COLUMNS: list[str] = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
]

# Bronze columns narrowed to int in Silver.
SILVER_INT_COLUMNS: list[str] = ["vendorid", "passenger_count", "ratecodeid", "payment_type"]

SILVER_DERIVED: list[tuple[str, T.DataType]] = [
    ("pickup_year", T.IntegerType()),
    ("pickup_month", T.IntegerType()),
    ("trip_duration_min", T.DoubleType()),
    ("pickup_borough", T.StringType()),
    ("pickup_zone", T.StringType()),
    ("dropoff_borough", T.StringType()),
    ("dropoff_zone", T.StringType()),
]


def _silver() -> list[tuple[str, T.DataType]]:
    cols = []
    for name, dtype in BRONZE:
        if name == "store_and_fwd_flag":
            continue
        cols.append((name, T.IntegerType() if name in SILVER_INT_COLUMNS else dtype))
    return cols + SILVER_DERIVED


SILVER: list[tuple[str, T.DataType]] = _silver()
SILVER_COLUMNS: list[str] = [name for name, _ in SILVER]
SILVER_PARTITIONS: list[str] = ["pickup_year", "pickup_month"]


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    """A nullable StructType for a column list."""
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


def type_names(columns: list[tuple[str, T.DataType]]) -> dict[str, str]:
    """Column name to Spark SQL type name, such as ``bigint``."""
    return {n: t.simpleString() for n, t in columns}

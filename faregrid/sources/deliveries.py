"""Trip deliveries stored as named Parquet tables in one folder.

Each delivery (landing file family) has its own schema; :func:`conformed`
brings them to the Bronze business contract without lineage, which is what
the audits that only look at trip values need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.operators import conform as conform_ops

# The trip delivery tables, in landing order.
DELIVERIES = ["yellow_trips_early", "yellow_trips", "yellow_trips_nofee", "yellow_trips_late"]
ZONES = "taxi_zones"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_delivery(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def conformed(
    spark: SparkSession,
    folder: str,
    deliveries: list[str] | None = None,
    tag: bool = False,
) -> DataFrame:
    """The deliveries unioned by lower-case name and cast to the Bronze types.

    With ``tag=True`` a leading ``delivery`` column names each row's table.
    """
    frames = []
    for name in DELIVERIES if deliveries is None else deliveries:
        df = conform_ops.conform(read_delivery(spark, folder, name))
        if tag:
            df = df.select(F.lit(name).alias("delivery"), *df.columns)
        frames.append(df)
    return conform_ops.union_by_name(frames)


def zones_path(folder: str) -> str:
    return table_path(folder, ZONES)

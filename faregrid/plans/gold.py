"""Gold layer build: the four marts, written, published and counted."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.operators import conform, gold, quality
from faregrid.sources import storage


@dataclass
class GoldBuild:
    paths: dict[str, str]
    tables: dict[str, str]
    counts: DataFrame


def write_mart(spark: SparkSession, mart: DataFrame, root: str, name: str, publish: bool = True) -> str:
    """Write a mart as a new snapshot in its stored order and publish it."""
    path = storage.write_snapshot(mart, f"{root.rstrip('/')}/{name}")
    if publish:
        storage.publish(spark, name, path)
    return path


def read_mart(spark: SparkSession, path: str, order: list | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.orderBy(*order) if order else df


def mart_order(name: str) -> list:
    """Stored order of a mart, as sort columns."""
    orders = {
        "daily_revenue": [F.col("trip_date").asc_nulls_first(), F.col("pickup_borough").asc_nulls_first()],
        "hourly_demand": [F.col("day_of_week"), F.col("pickup_hour"), F.col("pickup_borough").asc_nulls_first()],
        "zone_performance": [
            F.col("total_revenue").desc_nulls_last(),
            F.col("pickup_zone").asc_nulls_first(),
            F.col("pickup_borough").asc_nulls_first(),
        ],
        "payment_analysis": [
            F.col("pickup_borough").asc_nulls_first(),
            F.col("pickup_month").asc_nulls_first(),
            F.col("payment_label").asc_nulls_first(),
        ],
    }
    return orders[name]


def build_gold(spark: SparkSession, silver: DataFrame, gold_root: str, publish: bool = True) -> GoldBuild:
    """Recompute every mart from stored Silver into new snapshots and publish each.

    Each mart scans only its own columns of Silver.  Returns each mart's path
    and the rows written per mart.
    """
    paths, tables = {}, {}
    for name, build in gold.MARTS.items():
        paths[name] = write_mart(spark, build(silver), gold_root, name, publish)
        tables[name] = storage.qualified(name)
    counts = None
    for name, path in paths.items():
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return GoldBuild(paths=paths, tables=tables, counts=counts)


def rebuild_gold(spark: SparkSession, silver: DataFrame, gold_root: str) -> dict[str, str]:
    """Recompute every mart after a change of Silver; named tables that show these marts follow."""
    paths = {}
    for name, build in gold.MARTS.items():
        shown = storage.publishes(spark, name, f"{gold_root.rstrip('/')}/{name}")
        paths[name] = write_mart(spark, build(silver), gold_root, name, publish=shown)
    return paths


def reports(spark: SparkSession, mart_paths: dict[str, str]) -> dict[str, DataFrame]:
    """The four reports over stored marts."""
    out = {}
    for name, (source, report) in gold.REPORTS.items():
        out[name] = report(spark.read.parquet(mart_paths[source]))
    return out


def stale_marts(spark: SparkSession, silver: DataFrame, mart_paths: dict[str, str]) -> DataFrame:
    """One row per stored mart: the groups in which it differs from a mart built from ``silver`` now."""
    checks = [
        quality.stale_groups(name, spark.read.parquet(path), gold.MARTS[name](silver), gold.MART_KEYS[name])
        for name, path in mart_paths.items()
    ]
    return conform.union_by_name(checks)

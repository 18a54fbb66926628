"""Marts from stored sums: each delivery adds its own, so late rows never cause a scan of Silver.

Counts and exact sums per mart group are stored for every delivery.  A mart merges
them, and equals the one built from all of Silver.  The newest snapshot of a
delivery's sums counts: storing a delivery again replaces its share, and
withdrawing it leaves an empty one.  No file is changed or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.operators import gold
from faregrid.plans import gold as gold_plan
from faregrid.sources import storage


def store_sums(trips: DataFrame, root: str, delivery: str) -> None:
    """Store what one delivery's Silver rows add to each mart."""
    for name, build in gold.MARTS.items():
        storage.write_snapshot(build(trips, compute=gold.partial_sums), f"{root.rstrip('/')}/{name}/{delivery}")


def withdraw_sums(spark: SparkSession, root: str, delivery: str) -> None:
    """Take a delivery's share out of each mart; one that was never stored changes nothing."""
    for name in gold.MARTS:
        path = f"{root.rstrip('/')}/{name}/{delivery}"
        if current := storage.current_snapshot(spark, path):
            storage.write_snapshot(spark.read.parquet(current).limit(0).coalesce(1), path)


def merged_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A mart over all stored deliveries."""
    shares = [storage.current_snapshot(spark, d) for d in storage.list_dirs(spark, f"{root.rstrip('/')}/{name}")]
    paths = [path for path in shares if path]
    if not paths:
        raise FileNotFoundError(f"no stored sums of {name} under {root}")
    return gold.MARTS[name](spark.read.parquet(*paths), compute=gold.merged_sums)


def refresh_marts(spark: SparkSession, root: str, gold_root: str) -> dict[str, str]:
    """Write every mart from the stored sums; named tables that show these marts follow."""
    paths = {}
    for name in gold.MARTS:
        shown = storage.publishes(spark, name, f"{gold_root.rstrip('/')}/{name}")
        paths[name] = gold_plan.write_mart(spark, merged_mart(spark, root, name), gold_root, name, publish=shown)
    return paths

"""Silver layer build: cleaning funnel, partitioned write, publish, audit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faregrid import schemas
from faregrid.functions import rules
from faregrid.operators import silver
from faregrid.plans import reports
from faregrid.sources import storage
from faregrid.sources import zones as zone_src

#: Property of the named table that lists the late deliveries it has taken in since it was built.
APPLIED_PROPERTY = "faregrid.applied_deliveries"


@dataclass
class SilverBuild:
    path: str
    table: str
    report: DataFrame
    quarantine_path: str | None = None


def load_dimension(spark: SparkSession, zones_path: str) -> tuple[DataFrame, bool]:
    """The validated zone lookup and whether it may be broadcast."""
    return zone_src.dimension(zone_src.read_zones(spark, zones_path))


def cluster_for_write(rows: DataFrame, observed: tuple[Observation, list[Column]] | None = None) -> DataFrame:
    """Route Silver rows to write tasks by pickup day, sorted by pickup; ``observed`` counts are taken in these tasks.

    Adaptive execution splits busy days over as many tasks as their bytes need
    and joins small ones, so the number of files follows the data and every
    file covers few days, with tight min/max statistics.
    """
    parts = schemas.SILVER_PARTITIONS
    keyed = rows.withColumn("__day", F.to_date(rules.PICKUP))
    routed = keyed.hint("rebalance", *parts, "__day")
    if observed:
        routed = routed.observe(observed[0], *observed[1])
    return routed.sortWithinPartitions(*parts, rules.PICKUP).drop("__day")


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """A stored version of Silver with columns in contract order (partition columns are read last)."""
    df = storage.read_version(spark, path)
    return df.select(*silver.silver_columns(df))


def build_silver(
    spark: SparkSession,
    bronze: DataFrame,
    zones_path: str,
    silver_root: str,
    table_name: str = "silver",
    silver_rules: rules.SilverRules | None = None,
    quarantine: bool = True,
) -> SilverBuild:
    """Validate, type, derive and enrich Bronze into a new partitioned Silver snapshot.

    The rows before and after each cleaning step and those of each partition are
    counted while they are written, and stored with the snapshot.  Without any valid trip the
    snapshot is an empty table.  With ``quarantine`` the rejected
    rows, labelled with their first failing rule, are written beside Silver.
    """
    silver_rules = rules.SilverRules() if silver_rules is None else silver_rules
    zones, small = load_dimension(spark, zones_path)
    steps, parts = reports.cleaning_counts(silver_rules), reports.partition_counts(silver_rules)
    read, written = Observation(), Observation()
    rows = silver.build_silver(bronze.observe(read, *reports.columns(steps)), zones, silver_rules, small)
    rows = cluster_for_write(rows, (written, reports.columns(parts)))
    path = storage.write_snapshot(rows, silver_root, partition_by=schemas.SILVER_PARTITIONS)
    empty = not any(storage.partitions(spark, path))
    if empty:
        # No partition was written, so the columns need a file of their own.
        none = silver.build_silver(bronze.limit(0), zones, silver_rules, small)
        path = storage.write_snapshot(none.coalesce(1), silver_root)
    # Spark drops steps that no row reaches, and what they would have counted.
    found = {} if empty else reports.lines(steps, read.get)
    if empty or found["before_null_drop", None, None] != bronze.count():
        # Tasks that ran again after a lost executor have counted their rows twice.
        found = reports.lines(steps, bronze.agg(*reports.columns(steps)).first().asDict())
    removed = found["before_null_drop", None, None] - found["after_null_drop", None, None]
    months = {} if empty else reports.lines(parts, written.get)
    reports.store(spark, path, "silver", found | {("null_rows_removed", None, None): removed} | months)
    full = storage.publish(spark, table_name, path, partitioned=True)
    spark.sql(f"ALTER TABLE {full} UNSET TBLPROPERTIES IF EXISTS ('{APPLIED_PROPERTY}')")
    quarantine_path = None
    if quarantine:
        rejected = silver.rejected_trips(bronze, silver_rules)
        quarantine_path = storage.write_snapshot(rejected, f"{silver_root.rstrip('/')}_quarantine")
    return SilverBuild(path=path, table=full, report=reports.read(spark, path), quarantine_path=quarantine_path)

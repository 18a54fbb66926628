"""Counts that layer builds take while writing agree with counts of what they stored."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faregrid import jobs
from faregrid.operators import quality, silver
from faregrid.plans import silver as silver_plan
from faregrid.sources import deliveries, storage


def test_reports_agree_with_separate_counts(spark, sf0001):
    found = {(r.layer, r.measure, r.pickup_year, r.pickup_month): r.row_count for r in jobs.build_reports(spark, sf0001).collect()}
    bronze, silver = jobs.bronze_rows(spark, sf0001), jobs.silver_rows(spark, sf0001)
    expected = {("bronze", "rows", None, None): bronze.count()}
    months = bronze.groupBy(F.month("tpep_pickup_datetime").alias("m")).count().collect()
    expected |= {("bronze", "month_rows", None, r.m): r["count"] for r in months}
    expected |= {("silver", name, None, None): n for name, n in quality.cleaning_funnel(bronze).first().asDict().items()}
    parts = silver.groupBy("pickup_year", "pickup_month").count().collect()
    expected |= {("silver", "partition_rows", r.pickup_year, r.pickup_month): r["count"] for r in parts}
    assert found == expected and len(parts) > 3


@pytest.mark.parametrize("rows", [0, 3])
def test_silver_without_valid_trips_is_an_empty_table(spark, sf0001, workdir, rows):
    """Nothing landed, or only trips of 2008: the build ends, with its counts and every column."""
    bronze = jobs.bronze_rows(spark, sf0001).limit(rows).withColumns(
        {"tpep_pickup_datetime": F.expr("TIMESTAMP_NTZ'2008-12-31 10:00:00'"), "pulocationid": F.lit(1), "dolocationid": F.lit(1)}
    )
    stored = storage.write_snapshot(bronze, f"{workdir}/bronze")
    build = silver_plan.build_silver(spark, spark.read.parquet(stored), deliveries.zones_path(sf0001), f"{workdir}/silver", "silver_none")
    found = silver_plan.read_silver(spark, build.path)
    assert found.count() == 0 == spark.table(build.table).count()
    assert found.columns == silver.silver_columns(jobs.silver_rows(spark, sf0001))
    counts = {r.measure: r.row_count for r in build.report.collect()}
    assert counts == {"before_null_drop": rows, "after_null_drop": rows, "null_rows_removed": 0, "after_validation": 0}

"""Physical plans stay JVM-side with pushed filters and broadcast lookups; the lookup CSV reads as declared."""

from __future__ import annotations

import os

import pytest

from faregrid import jobs
from faregrid.operators import gold, silver
from faregrid.plans import bronze as bronze_plan
from faregrid.sources import deliveries
from faregrid.sources import zones as zone_src


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_silver_plan_pushes_filters_and_broadcasts(spark, sf0001, workdir):
    build = bronze_plan.ingest_full_refresh(spark, sf0001, os.path.join(workdir, "b"), "bronze_plan_t", jobs.TRIP_FILES)
    zones, small = zone_src.dimension(zone_src.read_zones(spark, deliveries.zones_path(sf0001)))
    rows = silver.build_silver(spark.read.parquet(build.path), zones, broadcastable=small)
    plan = _plan(gold.daily_revenue(rows))
    assert plan.count("BroadcastHashJoin") >= 1
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "snapshot-" in line][0]
    for f in ("IsNotNull(pulocationid)", "IsNotNull(dolocationid)", "GreaterThan(fare_amount,0.0)",
              "GreaterThanOrEqual(tpep_pickup_datetime,2023-01-01T00:00)", "LessThan(tpep_pickup_datetime,2023-07-01T00:00)"):
        assert f in pushed, (f, pushed)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    full = _plan(rows)
    assert full.count("BroadcastHashJoin") == 2


def test_mart_scan_is_pruned(spark, sf0001, workdir):
    build = bronze_plan.ingest_full_refresh(spark, sf0001, os.path.join(workdir, "b"), "bronze_plan_t2", jobs.TRIP_FILES)
    plan = _plan(gold.borough_month_totals(silver.build_silver(
        spark.read.parquet(build.path), zone_src.read_zones(spark, deliveries.zones_path(sf0001)))))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line and "snapshot-" in line]
    assert read_schema and all("store_and_fwd_flag" not in line and "tip_amount" not in line for line in read_schema)


def test_lookup_csv_with_quotes_and_crlf(spark, workdir):
    path = os.path.join(workdir, "zones.csv")
    # Made-up lookup rows: a quoted name with a comma, a placeholder and an empty service zone.
    with open(path, "w", newline="") as fh:
        fh.write('"LocationID","Borough","Zone","service_zone"\r\n')
        fh.write('1,"North","Pier, East","Yellow"\r\n')
        fh.write('2,"Unknown","N/A",\r\n')
    rows = zone_src.read_zones(spark, path).collect()
    assert [(r.location_id, r.borough, r.zone, r.service_zone) for r in rows] == [
        (1, "North", "Pier, East", "Yellow"),
        (2, "Unknown", "N/A", None),
    ]


@pytest.mark.parametrize("bad", ["1.5", "", "seven", "1"])
def test_lookup_csv_refuses_bad_ids(spark, workdir, bad):
    path = os.path.join(workdir, "zones.csv")
    with open(path, "w") as fh:
        fh.write(f'LocationID,Borough,Zone,service_zone\n1,"North","Pier","Yellow"\n{bad},"South","Hill",\n')
    with pytest.raises(zone_src.ZoneLookupError):
        zone_src.dimension(zone_src.read_zones(spark, path))


def test_lookup_with_repeated_id_fails(spark):
    dup = spark.createDataFrame([(1, "A", "x", None), (1, "B", "y", None)],
                                "location_id int, borough string, zone string, service_zone string")
    with pytest.raises(zone_src.ZoneLookupError):
        zone_src.dimension(dup)
    nulls = spark.createDataFrame([(None, "A", "x", None)],
                                  "location_id int, borough string, zone string, service_zone string")
    with pytest.raises(zone_src.ZoneLookupError):
        zone_src.dimension(nulls)

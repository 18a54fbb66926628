"""Landing inventory, schema drift, conformance with rescue, and both ingestion routes."""

from __future__ import annotations

import os
import shutil

import pytest
from landing_files import landing_dir

from faregrid import schemas
from faregrid.operators import conform, quality
from faregrid.plans import bronze as bronze_plan
from faregrid.sources import landing


def test_inventory_skips_other_files(spark, workdir):
    land = landing_dir(os.path.join(workdir, "landing"))
    inv = {r.file_name: r for r in landing.file_inventory(spark, land).collect()}
    assert set(inv) == {"trips_2023-02.parquet", "trips_2023-01.parquet", "vendor6_2023.parquet"}
    size = os.path.getsize(os.path.join(land, "trips_2023-02.parquet"))
    assert inv["trips_2023-02.parquet"].size_bytes == size
    assert inv["trips_2023-02.parquet"].size_mb == round(size / 1048576, 2)


def test_empty_landing(spark, workdir):
    os.makedirs(os.path.join(workdir, "empty"))
    assert landing.file_inventory(spark, os.path.join(workdir, "empty")).count() == 0
    df = bronze_plan.read_landing(spark, os.path.join(workdir, "empty"))
    assert df.count() == 0 and [f.name for f in df.schema.fields] == [n for n, _ in schemas.BRONZE]


def test_schema_drift_flags(spark, workdir):
    land = landing_dir(os.path.join(workdir, "landing"))
    rows = {(r.file_name, r.column_name): r for r in landing.schema_drift(spark, land).collect()}
    assert rows[("trips_2023-01.parquet", "PULocationID")].data_type == "bigint"
    assert rows[("trips_2023-01.parquet", "PULocationID")].drifted
    assert rows[("trips_2023-02.parquet", "Airport_fee")].drifted  # spelling differs, absent in one file
    assert not rows[("trips_2023-02.parquet", "fare_amount")].drifted
    assert rows[("trips_2023-02.parquet", "tpep_pickup_datetime")].data_type == "timestamp_ntz"


def test_full_refresh_conforms_and_keeps_rows(spark, workdir):
    land = landing_dir(os.path.join(workdir, "landing"))
    build = bronze_plan.ingest_full_refresh(spark, land, os.path.join(workdir, "bronze"), "bronze_t1")
    df = spark.read.parquet(build.path)
    assert build.rows == 12
    assert [(f.name, f.dataType) for f in df.schema.fields] == schemas.BRONZE
    check = quality.schema_check(df, schemas.BRONZE).collect()
    assert all(r.status == "ok" for r in check) and len(check) == 22
    early = df.filter("_source_file LIKE '%2023-01%'").collect()
    assert sorted(r.pulocationid for r in early if r.pulocationid is not None) == [11, 11, 11]
    assert sum(r.pulocationid is None for r in early) == 1
    nofee = df.filter("vendorid = 6").collect()
    assert {r.airport_fee for r in nofee} == {None} and {r.cbd_congestion_fee for r in nofee} == {0.75}
    assert sorted(r.passenger_count for r in nofee if r.passenger_count is not None) == [1.0, 3.0]
    lineage = quality.lineage_null_check(df).first()
    assert (lineage.null_ingested_at, lineage.null_source_file) == (0, 0)
    # A rerun supersedes the first snapshot and yields the same business rows.
    again = bronze_plan.ingest_full_refresh(spark, land, os.path.join(workdir, "bronze"), "bronze_t1")
    parity = quality.route_parity(df, spark.read.parquet(again.path)).first()
    assert parity.equal


def test_rescued_values_and_collisions(spark, workdir):
    land = landing_dir(os.path.join(workdir, "landing"))
    raw = conform.normalize_names(spark.read.parquet(os.path.join(land, "trips_2023-01.parquet")))
    lost = conform.rescued_values(raw).collect()
    assert [(r.column_name, r.original_value) for r in lost] == [("pulocationid", "4294967314")]
    clash = spark.createDataFrame([(1, 2)], "Airport_fee int, airport_fee int")
    with pytest.raises(conform.ColumnCollisionError):
        conform.normalize_names(clash)

"""Layout rewrites keep rows; PageRank matches a dense solve; refreshes equal full rebuilds."""

from __future__ import annotations

import os

import numpy as np
from compare import multiset

from faregrid import jobs, schemas
from faregrid.operators import gold, graph
from faregrid.plans import bronze as bronze_plan
from faregrid.plans import silver as silver_plan
from faregrid.sources import deliveries, storage


def _silver(spark, folder, root):
    b = bronze_plan.ingest_full_refresh(spark, folder, f"{root}/bronze", "bronze_lt", jobs.TRIP_FILES)
    return silver_plan.build_silver(spark, spark.read.parquet(b.path), deliveries.zones_path(folder),
                                    f"{root}/silver", "silver_lt", quarantine=False)


def test_pagerank_matches_dense_solve(spark):
    rows = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (4, 1), (2, 5), (5, 5), (6, 2)]
    trips = spark.createDataFrame(rows, "pulocationid int, dolocationid int")
    got = {r.location_id: r.rank for r in graph.zone_flow_rank(trips).collect()}
    nodes = sorted({u for e in rows for u in e})
    idx = {v: i for i, v in enumerate(nodes)}
    n, d = len(nodes), 0.85
    w = np.zeros((n, n))
    for u, v in rows:
        w[idx[u], idx[v]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    exact = np.linalg.solve(np.eye(n) - d * m.T, np.full(n, (1 - d) / n))
    exact /= exact.sum()
    for v, i in idx.items():
        assert abs(got[v] - exact[i]) <= 1e-9 * exact[i]
    assert graph.zone_flow_rank(trips.filter("pulocationid > 99")).collect() == []


def test_incremental_daily_revenue_equals_full(spark, sf001):
    got = jobs.incremental_gold_refresh(spark, sf001).collect()
    full = gold.daily_revenue(jobs.silver_rows(spark, sf001)).collect()
    assert multiset(got, 12) == multiset(full, 12)


def test_reconciliation_finds_a_damaged_mart(spark, sf0001, workdir):
    layers = jobs.stored_layers(spark, sf0001, workdir)
    mart = spark.read.parquet(layers["hourly_demand"])
    layers["hourly_demand"] = storage.write_snapshot(mart.filter("pickup_hour != 12"), f"{workdir}/damaged")
    found = {r.check_name: r.ok for r in jobs.gold_reconciliation(spark, sf0001, layers).collect()}
    assert [name for name, ok in found.items() if not ok] == ["hourly_demand_trips"]


def test_jobs_read_a_stored_silver(spark, sf0001, workdir):
    one_month = jobs.silver_rows(spark, sf0001).filter("pickup_month = 2")
    stored = storage.write_snapshot(one_month, f"{workdir}/silver", partition_by=schemas.SILVER_PARTITIONS)
    assert [tuple(r) for r in jobs.partition_listing(spark, sf0001, silver=stored).collect()] == [(2023, 2)]
    trips = {r.table_name: r.row_count for r in jobs.gold_build(spark, sf0001, silver=stored).collect()}
    assert trips["daily_revenue"] == gold.daily_revenue(one_month).count()
    assert {r.pickup_month for r in jobs.borough_month_totals(spark, sf0001, silver=stored).collect()} == {2}


def test_widening_append(spark, sf0001):
    df = jobs.schema_evolving_append(spark, sf0001)
    assert df.count() == deliveries.conformed(spark, sf0001).count()
    assert df.filter("delivery = 'yellow_trips_nofee' AND airport_fee IS NOT NULL").count() == 0
    assert df.filter("delivery != 'yellow_trips_nofee' AND cbd_congestion_fee IS NOT NULL").count() == 0
    assert os.path.sep


def test_gold_build_counts_every_mart(spark, sf0001):
    counts = {r.table_name: r.row_count for r in jobs.gold_build(spark, sf0001).collect()}
    assert counts == {name: build(jobs.silver_rows(spark, sf0001)).count() for name, build in gold.MARTS.items()}

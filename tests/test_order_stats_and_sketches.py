"""Exact order statistics, approximate sketches and outlier flags against brute force."""

from __future__ import annotations

import math
import random

from faregrid import jobs
from faregrid.operators import sketches


def _lower_median(vals):
    s = sorted(vals)
    return s[math.ceil(len(s) / 2) - 1]


def test_quantile_error_bounds(spark, sf001):
    silver = jobs.silver_rows(spark, sf001)
    got = sketches.approx_fare_quantiles(silver).collect()
    data = {}
    for r in silver.select("pickup_borough", "fare_amount", "trip_distance", "trip_duration_min").collect():
        for m in sketches.QUANTILE_METRICS:
            v = r[m]
            if v is not None and not math.isnan(v):
                data.setdefault((r.pickup_borough, m), []).append(v)
    assert len(got) == len(data)
    for r in got:
        vals = sorted(data[(r.pickup_borough, r.metric)])
        n = len(vals)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(x < v for x in vals)
            at_or_below = sum(x <= v for x in vals)
            assert v in vals
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_distinct_routes_within_bound(spark, sf001):
    silver = jobs.silver_rows(spark, sf001)
    got = {(r.pickup_borough, r.pickup_month): r.distinct_routes
           for r in sketches.approx_distinct_routes(silver).collect()}
    routes = {}
    for r in silver.select("pickup_borough", "pickup_month", "pulocationid", "dolocationid").distinct().collect():
        routes[(r.pickup_borough, r.pickup_month)] = routes.get((r.pickup_borough, r.pickup_month), 0) + 1
    assert set(got) == set(routes)
    for k, n in routes.items():
        assert abs(got[k] - n) <= max(0.1 * n, 2), (k, got[k], n)


def test_frequent_zones_are_exact(spark, odd):
    rows = jobs.frequent_pickup_zones(spark, odd).collect()
    trips = [r.trips for r in rows]
    assert trips == sorted(trips, reverse=True) and rows

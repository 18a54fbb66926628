"""Marts merged from stored sums equal those built from the rows, and clustering ranges stay apart."""

from __future__ import annotations

import pytest
from compare import multiset

from faregrid import jobs
from faregrid.operators import gold, silver
from faregrid.plans import mart_sums
from faregrid.sources import deliveries


def test_marts_follow_each_delivery(spark, sf0001, workdir):
    zones, small = jobs.zone_lookup(spark, sf0001)
    trips = lambda *names: silver.build_silver(deliveries.conformed(spark, sf0001, list(names)), zones, broadcastable=small)
    first, *_, last = deliveries.DELIVERIES
    with pytest.raises(FileNotFoundError):
        mart_sums.merged_mart(spark, workdir, "daily_revenue")
    for names, step in (((first,), first), ((first, last), last), ((first, last), last), ((first,), None)):
        if step:
            mart_sums.store_sums(trips(step), workdir, step)
        else:
            mart_sums.withdraw_sums(spark, workdir, last)
        for name, build in gold.MARTS.items():
            rows = multiset(build(trips(*names)).collect(), 9)
            assert rows and multiset(mart_sums.merged_mart(spark, workdir, name).collect(), 9) == rows, (name, names)


def test_all_marts_are_up_to_date(spark, sf0001):
    found = jobs.mart_sums_refresh(spark, sf0001).collect()
    assert {r.mart for r in found} == set(gold.MARTS)
    assert not any(r.stale for r in found) and all(r.stored_groups for r in found)

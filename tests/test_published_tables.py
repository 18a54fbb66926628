"""Stored tables are the same by path and by name, whatever changes them, and the change feed tells what did."""

from __future__ import annotations

import pytest
from compare import multiset

from faregrid import jobs
from faregrid.operators import gold, silver
from faregrid.sources import deliveries, storage


def test_path_and_name_agree_after_every_change(spark, sf0001):
    found = {(r.phase, r.table_name): r for r in jobs.published_table_check(spark, sf0001).collect()}
    assert len(found) == 24 and all(r.same_rows and r.rows_by_path == r.rows_by_name for r in found.values())
    zones, small = jobs.zone_lookup(spark, sf0001)
    for phases, names in ((("build", "withdrawal"), deliveries.DELIVERIES[:3]), (("late_delivery", "rewrite"), deliveries.DELIVERIES)):
        bronze = deliveries.conformed(spark, sf0001, names)
        trips = silver.build_silver(bronze, zones, broadcastable=small)
        expected = {"bronze": bronze, "silver": trips} | {name: build(trips) for name, build in gold.MARTS.items()}
        for name, df in expected.items():
            rows = df.count()
            assert [found[phase, name].rows_by_path for phase in phases] == [rows, rows], name
    # The marts that the withdrawal left behind are those of the other deliveries.
    for name, build in gold.MARTS.items():
        trips = silver.build_silver(deliveries.conformed(spark, sf0001, deliveries.DELIVERIES[:3]), zones, broadcastable=small)
        assert multiset(spark.table(storage.qualified(name)).collect(), 9) == multiset(build(trips).collect(), 9)


def test_a_reader_never_finds_a_name_missing(spark, workdir, monkeypatch):
    versions = [storage.write_snapshot(spark.range(n).selectExpr("id", "id % 2 AS part"), f"{workdir}/t", ["part"]) for n in (4, 6, 1)]
    storage.publish(spark, "kept_name", versions[0], partitioned=True)
    run, seen = spark.sql, []
    monkeypatch.setattr(spark, "sql", lambda text: (run(text), seen.append((run("SELECT count(*) FROM lake.kept_name").first()[0])))[0])
    for version in versions[1:]:
        storage.publish(spark, "kept_name", version, partitioned=True)
    assert len(seen) > 6 and seen[-1] == 1
    with pytest.raises(FileNotFoundError):
        storage.read_current(spark, f"{workdir}/none")

"""Feed checks, demand over time, the history of zone names, and marts that follow stored Silver."""

from __future__ import annotations

import datetime as dt

from compare import multiset
from rows import bronze, trip, zones

from faregrid import jobs, schemas
from faregrid.operators import demand, feeds, gold, silver, zone_history
from faregrid.sources import deliveries

DAY = dt.datetime(2023, 3, 1)


def _trips(spark, spans, **more):
    rows = [trip(tpep_pickup_datetime=a, tpep_dropoff_datetime=b, **more) for a, b in spans]
    return silver.build_silver(bronze(spark, rows), zones(spark))


def test_trips_in_progress_across_hours(spark):
    at = lambda **x: DAY + dt.timedelta(**x)
    spans = [
        (at(hours=1), at(hours=1, minutes=30)),
        (at(hours=1, minutes=30), at(hours=1, minutes=40)),  # begins as the first ends
        (at(hours=1, minutes=35, microseconds=5), at(hours=4, minutes=10)),
        (at(hours=3), at(hours=3, minutes=1)),
    ]
    got = {r.hour_start: (r.peak_trips, r.peak_at) for r in demand.trips_in_progress(_trips(spark, spans)).collect()}
    assert got == {
        at(hours=1): (2, at(hours=1, minutes=35, microseconds=5)),
        at(hours=2): (1, at(hours=2)),
        at(hours=3): (2, at(hours=3)),
        at(hours=4): (1, at(hours=4)),
    }


def test_charge_gaps(spark):
    parts = dict.fromkeys(feeds.TOTAL_PARTS, 0.0)
    totals = [parts | {"fare_amount": 0.1, "extra": 0.2, "total_amount": 0.3}, parts | {"total_amount": 0.005}, parts | {"total_amount": -0.005},
              parts | {"total_amount": None, "extra": float("nan")}, parts | {"total_amount": 5.0, "extra": float("nan")},
              parts | {"total_amount": 2.5, "airport_fee": None}]
    rows = bronze(spark, [trip(**t) for t in totals]).selectExpr("'made up' AS delivery", "*")
    got = feeds.charge_gap_profile(rows).collect()
    assert {str(r.charge_gap) for r in got} == {"0.0", "0.01", "-0.01", "None", "nan", "2.5"}
    assert all(r.trips == 1 and abs(r.share - 1 / 6) < 1e-12 for r in got)


def test_feed_latency_uses_last_landing(spark):
    rows = bronze(spark, [trip(tpep_pickup_datetime=DAY + dt.timedelta(hours=h)) for h in range(100)])
    rows = rows.selectExpr("'a' AS delivery", "*").union(rows.selectExpr("'A' AS delivery", "*"))
    landed = DAY + dt.timedelta(hours=50, microseconds=1_800_000)
    log = spark.createDataFrame([("a", DAY), ("a", landed)], "delivery string, landed_at timestamp_ntz")
    got = {r.delivery: r for r in feeds.vendor_feed_latency(rows, log).collect()}
    assert got["A"].trips == 100 and got["A"].landed_at is None and got["A"].p50_lag_hours is None
    a = got["a"]
    assert (a.landed_at, a.min_lag_hours, a.max_lag_hours) == (landed, -49 + 0.0005, 50.0005)
    assert abs(a.p50_lag_hours - 0.5) <= 1.5 and abs(a.p95_lag_hours - 45) <= 1.5


def test_names_valid_at_pickup(spark):
    v = [DAY + dt.timedelta(days=d) for d in range(4)]
    # Made-up versions: zone 10 keeps its name, loses a letter's case and is left out once; zone 20 appears late.
    entries = [(1, v[0], 10, "N", "Old"), (2, v[0], 10, "N", "Pier"), (3, v[1], 10, "N", "Pier"), (4, v[2], 20, "S", "Hill"),
               (5, v[3], 10, "N", "pier"), (6, v[3], 20, "S", "Hill")]
    versions = spark.createDataFrame(entries, "entry_id long, effective_from timestamp_ntz, LocationID int, Borough string, Zone string")
    periods = zone_history.name_periods(versions)
    assert {tuple(r) for r in periods.collect()} == {
        (10, "N", "Pier", v[0], v[2]), (10, "N", "pier", v[3], None), (20, "S", "Hill", v[2], None)}
    minute = dt.timedelta(minutes=1)
    trips = _trips(spark, [(t, t + 9 * minute) for t in (v[0] - minute, v[1], v[2], v[3])])
    for small in (True, False):
        got = zone_history.with_names_at_pickup(trips, periods, small).orderBy("tpep_pickup_datetime").collect()
        assert [(r.pickup_zone, r.pickup_zone_since, r.dropoff_zone, r.dropoff_zone_since) for r in got] == [
            (None, None, None, None), ("Pier", v[0], None, None), (None, None, "Hill", v[2]), ("pier", v[3], "Hill", v[2])]


def test_history_job_keeps_silver_rows(spark, sf0001):
    got = jobs.zone_dimension_history(spark, sf0001)
    assert got.columns == [c for c in schemas.SILVER_COLUMNS if not c.startswith("_")] + ["pickup_zone_since", "dropoff_zone_since"]
    assert got.count() == jobs.silver_rows(spark, sf0001).count()


def test_forecasts_beat_last_week_and_ignore_later_trips(spark, sf001):
    rows = [r.asDict() for r in jobs.zone_demand_forecast(spark, sf001).collect()]
    assert len(rows) == 265 * 30
    error = lambda c: sum((r[c] - r["trips"]) ** 2 for r in rows)
    assert error("forecast") <= 0.75 * error("baseline")
    cut = jobs.silver_rows(spark, sf001).where("tpep_pickup_datetime < TIMESTAMP_NTZ'2023-06-10 00:00:00'")
    early = demand.zone_demand_forecast(cut, jobs.zone_lookup(spark, sf001)[0]).where("trip_date <= TIMESTAMP_NTZ'2023-06-10 00:00:00'")
    known = {(r["location_id"], r["trip_date"]): r["forecast"] for r in rows}
    assert all(known[r.location_id, r.trip_date] == r.forecast for r in early.collect())


def test_marts_are_stale_after_a_late_delivery(spark, sf0001):
    got = {r.mart: r for r in jobs.stale_mart_check(spark, sf0001).collect()}
    assert set(got) == set(gold.MARTS)
    assert all(r.stale and r.current_groups == r.stored_groups + r.missing - r.obsolete for r in got.values())
    now = jobs.silver_rows(spark, sf0001)
    assert got["daily_revenue"].current_groups == gold.daily_revenue(now).count()


def test_withdrawn_delivery_leaves_no_trace(spark, sf0001):
    got = jobs.delivery_withdrawal(spark, sf0001)
    zone_rows, small = jobs.zone_lookup(spark, sf0001)
    rest = deliveries.conformed(spark, sf0001, deliveries.DELIVERIES[:3])
    assert multiset(got.collect()) == multiset(gold.daily_revenue(silver.build_silver(rest, zone_rows, broadcastable=small)).collect())
    stored = spark.table("lake.silver_withdrawn")
    assert stored.where("_source_file LIKE '%yellow_trips_late%'").isEmpty() and not stored.isEmpty()

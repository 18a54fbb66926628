"""Silver cleaning, typing and enrichment on hand-built edge rows."""

from __future__ import annotations

import datetime as dt
import math

from rows import bronze, trip, zones

from faregrid.functions import rules
from faregrid.operators import gold, quality, silver

NAN = float("nan")


def _silver(spark, rows):
    return silver.build_silver(bronze(spark, rows), zones(spark))


def test_keep_and_drop_cases(spark):
    cases = {
        "ok": (trip(), True),
        "null_pu": (trip(pulocationid=None), False),
        "null_do": (trip(dolocationid=None), False),
        "zero_fare": (trip(fare_amount=0.0), False),
        "neg_total": (trip(total_amount=-1.0), False),
        "null_distance": (trip(trip_distance=None), False),
        "nan_fare": (trip(fare_amount=NAN), True),
        "null_pax": (trip(passenger_count=None), True),
        "six_pax": (trip(passenger_count=6.0), True),
        "zero_pax": (trip(passenger_count=0.0), False),
        "pax_6_5": (trip(passenger_count=6.5), False),
        "pax_2_7": (trip(passenger_count=2.7), True),
        "same_time": (trip(tpep_dropoff_datetime=dt.datetime(2023, 3, 1, 10, 0, 0)), False),
        "start": (trip(tpep_pickup_datetime=dt.datetime(2023, 1, 1, 0, 0, 0),
                       tpep_dropoff_datetime=dt.datetime(2023, 1, 1, 0, 5, 0)), True),
        "into_july": (trip(tpep_pickup_datetime=dt.datetime(2023, 6, 30, 23, 59, 59),
                           tpep_dropoff_datetime=dt.datetime(2023, 7, 1, 0, 10, 0)), True),
        "july": (trip(tpep_pickup_datetime=dt.datetime(2023, 7, 1, 0, 0, 0),
                      tpep_dropoff_datetime=dt.datetime(2023, 7, 1, 0, 10, 0)), False),
        "2008": (trip(tpep_pickup_datetime=dt.datetime(2008, 12, 31, 23, 0, 0),
                      tpep_dropoff_datetime=dt.datetime(2009, 1, 1, 0, 10, 0)), False),
        "null_vendor": (trip(vendorid=None, ratecodeid=None, airport_fee=None), True),
        "id_999": (trip(pulocationid=999), True),
    }
    for name, (row, kept) in cases.items():
        got = _silver(spark, [row]).count()
        assert got == (1 if kept else 0), name


def test_types_duration_and_names(spark):
    rows = [
        trip(passenger_count=2.7),
        trip(tpep_pickup_datetime=dt.datetime(2023, 3, 12, 1, 50, 0),
             tpep_dropoff_datetime=dt.datetime(2023, 3, 12, 3, 10, 0)),
        trip(tpep_pickup_datetime=dt.datetime(2023, 3, 1, 10, 0, 0, 900000),
             tpep_dropoff_datetime=dt.datetime(2023, 3, 1, 10, 0, 1, 100000)),
        trip(pulocationid=999, dolocationid=29),
    ]
    out = _silver(spark, rows).collect()
    assert out[0].passenger_count == 2
    assert out[1].trip_duration_min == 80.0
    assert out[2].trip_duration_min == 1 / 60
    assert (out[3].pickup_borough, out[3].pickup_zone) == (None, None)
    assert (out[3].dropoff_borough, out[3].dropoff_zone) == ("Unknown", "N/A")
    assert "store_and_fwd_flag" not in _silver(spark, rows).columns
    assert len(_silver(spark, rows).columns) == 28


def test_rejected_reasons_partition_bronze(spark):
    rows = [
        trip(),
        trip(pulocationid=None, fare_amount=0.0),
        trip(fare_amount=None),
        trip(total_amount=0.0),
        trip(trip_distance=-1.0),
        trip(passenger_count=9.0),
        trip(tpep_dropoff_datetime=dt.datetime(2023, 2, 1, 0, 0, 0)),
        trip(tpep_pickup_datetime=dt.datetime(2022, 12, 31, 23, 0, 0),
             tpep_dropoff_datetime=dt.datetime(2023, 1, 1, 0, 0, 0)),
    ]
    df = bronze(spark, rows)
    reasons = sorted(r.reject_reason for r in silver.rejected_trips(df).collect())
    assert reasons == sorted(["null_location", "fare", "total", "distance", "passengers", "time_order", "period"])
    assert silver.valid_trips(df).count() + len(reasons) == len(rows)


def test_funnels(spark):
    rows = [trip(), trip(pulocationid=None), trip(vendorid=None), trip(passenger_count=None),
            trip(tpep_pickup_datetime=dt.datetime(2022, 12, 31, 23, 0, 0),
                 tpep_dropoff_datetime=dt.datetime(2023, 1, 1, 0, 0, 0))]
    df = bronze(spark, rows)
    f = quality.cleaning_funnel(df).first()
    assert (f.before_null_drop, f.after_null_drop, f.null_rows_removed, f.after_validation) == (5, 4, 1, 3)
    s = quality.strict_funnel(df).first()
    # vendor NULL and passengers NULL fail presence; the 2022 pickup passes (no period filter).
    assert (s.bronze_total, s.after_nulls, s.after_rules, s.null_removed, s.rule_removed) == (5, 2, 2, 3, 0)


def test_marts_on_edge_rows(spark):
    rows = [
        trip(tpep_pickup_datetime=dt.datetime(2023, 1, 1, 9, 0, 0),
             tpep_dropoff_datetime=dt.datetime(2023, 1, 1, 9, 30, 0), passenger_count=None),
        trip(pulocationid=11, payment_type=0),
        trip(pulocationid=12, payment_type=5),
        trip(payment_type=7),
        trip(payment_type=None),
        trip(fare_amount=NAN),
    ]
    s = _silver(spark, rows)
    hourly = {(r.pickup_hour, r.day_of_week): r for r in gold.hourly_demand(s).collect()}
    assert hourly[(9, 1)].avg_passengers is None
    zp = {(r.pickup_zone, r.pickup_borough): r.total_trips for r in gold.zone_performance(s).collect()}
    assert zp[("Zone 11", "North")] == 2
    labels = sorted((r.payment_label or "<null>") for r in gold.payment_analysis(s).collect())
    assert "Unknown" in labels and "7" in labels and "<null>" in labels
    daily = gold.daily_revenue(s).collect()
    assert any(math.isnan(r.total_fare) for r in daily)
    assert sum(r.total_trips for r in daily) == s.count()


def test_payment_split_means_group_means(spark):
    payments = spark.createDataFrame(
        [("Credit Card", 1, "A", 1, 10.0, 10.0), ("Credit Card", 2, "A", 3, 6.0, 2.0)],
        "payment_label string, pickup_month int, pickup_borough string, total_trips bigint, "
        "total_revenue double, avg_tip double",
    )
    r = gold.payment_split(payments).first()
    assert (r.total_trips, r.total_revenue, r.avg_tip) == (4, 16.0, 6.0)


def test_rules_period_is_half_open():
    p = rules.Period()
    assert "2023-07-01" in p.contains_sql()

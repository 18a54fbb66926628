"""Streams end equal to their batch counterparts; models beat their baselines on held-out June."""

from __future__ import annotations

import os

from compare import multiset
from pyspark.ml import PipelineModel

from faregrid import jobs, schemas
from faregrid.operators import models, silver
from faregrid.sources import deliveries


def test_stream_silver_and_marts_equal_batch(spark, sf0001):
    stream_silver = jobs.stream_silver_incremental(spark, sf0001)
    batch_silver = jobs.silver_build(spark, sf0001)
    cols = [c for c in schemas.SILVER_COLUMNS if c != "_ingested_at"]
    assert multiset(stream_silver.select(*cols).collect()) == multiset(batch_silver.select(*cols).collect())
    daily = jobs.stream_daily_revenue(spark, sf0001).collect()
    assert multiset(daily, 12) == multiset(jobs.daily_revenue(spark, sf0001).collect(), 12)
    keys = [(r.trip_date, r.pickup_borough) for r in daily]
    assert len(keys) == len(set(keys))


def test_stream_quality_and_dedup(spark, sf0001):
    quality_rows = {r._source_file.rsplit("/", 1)[-1]: r for r in jobs.stream_delivery_quality(spark, sf0001).collect()}
    bronze = deliveries.conformed(spark, sf0001, tag=True)
    counts = {f"{r.delivery}.parquet": r["count"] for r in bronze.groupBy("delivery").count().collect()}
    assert {k: v.rows for k, v in quality_rows.items()} == counts
    rejected = silver.rejected_trips(deliveries.conformed(spark, sf0001)).count()
    assert sum(v.rejected for v in quality_rows.values()) == rejected
    dedup = jobs.stream_dedup_trips(spark, sf0001)
    distinct = deliveries.conformed(spark, sf0001).distinct().count()
    assert dedup.count() == distinct
    assert dedup.select(*schemas.BUSINESS_COLUMNS).distinct().count() == distinct


def test_late_arrivals_flag_only_old_rows(spark, sf0001):
    late = jobs.stream_late_arrivals(spark, sf0001).collect()
    assert all(r.tpep_pickup_datetime < r.watermark for r in late)
    assert all(r.minutes_behind >= 0 for r in late)


def test_models_beat_baselines(spark, sf001, workdir):
    silver_rows = jobs.silver_rows(spark, sf001)
    fare = models.fare_model(silver_rows, os.path.join(workdir, "fare")).first()
    assert fare.train_rows > 0 and fare.test_rows > 0 and fare.mae <= 0.5 * fare.baseline_mae
    tip = models.tip_model(silver_rows, os.path.join(workdir, "tip")).first()
    assert tip.log_loss < tip.baseline_log_loss
    # The stored models score new trips by themselves.
    for name, features in (("fare", models.fare_features), ("tip", models.tip_features)):
        new = features(silver_rows).drop("label").limit(5)
        assert PipelineModel.load(os.path.join(workdir, name)).transform(new).filter("prediction IS NOT NULL").count() == 5
    clusters = jobs.zone_demand_clusters(spark, sf001).collect()
    assert len({r.pulocationid for r in clusters}) == len(clusters) and clusters


def test_stream_hourly_pickups_equal_batch(spark, sf0001):
    from pyspark.sql import functions as F

    got = jobs.stream_hourly_pickups(spark, sf0001).collect()
    s = jobs.silver_rows(spark, sf0001)
    from faregrid.functions import measures

    exp = (
        s.select(F.window("tpep_pickup_datetime", "1 hour").alias("w"), "pickup_borough", "total_amount")
        .groupBy("w", "pickup_borough")
        .agg(F.count(F.lit(1)).alias("trips"), *measures.parts("total_amount", "rev"))
        .selectExpr("CAST(w.start AS TIMESTAMP_NTZ) AS window_start", "CAST(w.end AS TIMESTAMP_NTZ) AS window_end",
                    "pickup_borough", "trips", f"{measures.total_sql('rev')} AS total_revenue")
        .collect()
    )
    assert multiset(got, 12) == multiset(exp, 12)

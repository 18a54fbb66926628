"""Learned models over Silver: fare regression, tip classification, demand-shape clusters.

Training and scoring use Spark MLlib, so data stays partitioned on the
executors; models are saved to storage and scored by loading them back, the
way a scoring job would.  Splits are by pickup month (January to May train,
June test), never random, so no future trip informs the past.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.rules import PICKUP
from faregrid.operators import order_stats

TRAIN_MONTHS = (1, 2, 3, 4, 5)
TEST_MONTHS = (6,)
# Most rows that the fare model learns from.
MAX_TRAINING_ROWS = 5_000_000

FARE_FEATURES = [
    "trip_distance",
    "trip_duration_min",
    "pickup_hour",
    "pickup_dow",
    "pulocationid",
    "dolocationid",
    "ratecode",
    "passengers",
]


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    months = F.col("pickup_month")
    return df.filter(months.isin(*TRAIN_MONTHS)), df.filter(months.isin(*TEST_MONTHS))


def fare_features(silver: DataFrame) -> DataFrame:
    """Rows with a finite fare, the label and numeric features (NULL codes as -1)."""
    return silver.filter("NOT isnan(fare_amount) AND abs(fare_amount) < double('inf')").selectExpr(
        "pickup_month",
        "ratecodeid",
        "fare_amount AS label",
        "CAST(trip_distance AS DOUBLE) AS trip_distance",
        "CAST(trip_duration_min AS DOUBLE) AS trip_duration_min",
        f"CAST(hour({PICKUP}) AS DOUBLE) AS pickup_hour",
        f"CAST(dayofweek({PICKUP}) AS DOUBLE) AS pickup_dow",
        "CAST(coalesce(pulocationid, -1) AS DOUBLE) AS pulocationid",
        "CAST(coalesce(dolocationid, -1) AS DOUBLE) AS dolocationid",
        "CAST(coalesce(ratecodeid, -1) AS DOUBLE) AS ratecode",
        "CAST(coalesce(passenger_count, -1) AS DOUBLE) AS passengers",
    )


def fare_model(
    silver: DataFrame, model_path: str, max_iter: int = 40, max_depth: int = 6, seed: int = 7, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Train a gradient-boosted fare model on January-May, score June from the stored model.

    The baseline predicts each test fare as the lower median training fare of
    its rate code (of all training rows for an unseen or NULL rate code);
    both medians are exact and computed without gathering a group.  The model
    learns from about ``max_rows`` training rows, chosen by their hash, if there
    are more; medians and errors cover all rows.
    """
    rows = fare_features(silver)
    train, test = _split(rows)
    train_rows = train.count()
    share = min(1.0, max_rows / max(1, train_rows))
    sample = train.where(F.pmod(F.xxhash64(*train.columns), F.lit(1 << 30)) < share * (1 << 30))
    assembler = VectorAssembler(inputCols=FARE_FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                       lossType="absolute", seed=seed, maxBins=64)
    Pipeline(stages=[assembler, gbt]).fit(sample).save(model_path)
    scored = PipelineModel.load(model_path).transform(test).select("ratecodeid", "label", "prediction")

    by_code = order_stats.lower_median(train.select("ratecodeid", "label"), ["ratecodeid"], "label")
    overall_rows = order_stats.lower_median(train.select("label"), [], "label").collect()
    overall = overall_rows[0].kth if overall_rows else None
    known = by_code.filter(F.col("ratecodeid").isNotNull()).withColumnRenamed("kth", "code_median")
    # Most trips share one rate code, so the medians go to the trips while there are few.
    known = F.broadcast(known) if known.count() <= order_stats.BROADCAST_GROUPS else known
    base = scored.join(known, "ratecodeid", "left").select(
        "label", "prediction", F.coalesce(F.col("code_median"), F.lit(overall).cast("double")).alias("baseline")
    )
    return base.agg(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae"),
        F.avg(F.abs(F.col("label") - F.col("baseline"))).alias("baseline_mae"),
    )


TIP_NUMERIC = ["pickup_hour", "pickup_dow", "fare", "distance", "duration", "passengers"]


def tip_features(silver: DataFrame) -> DataFrame:
    """Card trips with the tipped label and features (non-finite numbers as 0)."""

    def finite(c: str) -> str:
        return f"CASE WHEN isnan({c}) OR abs({c}) = double('inf') OR {c} IS NULL THEN 0D ELSE CAST({c} AS DOUBLE) END"

    return silver.filter("payment_type = 1").selectExpr(
        "pickup_month",
        "CAST(coalesce(tip_amount > 0, false) AS DOUBLE) AS label",
        "coalesce(pickup_borough, '(none)') AS borough",
        f"CAST(hour({PICKUP}) AS DOUBLE) AS pickup_hour",
        f"CAST(dayofweek({PICKUP}) AS DOUBLE) AS pickup_dow",
        f"{finite('fare_amount')} AS fare",
        f"{finite('trip_distance')} AS distance",
        f"{finite('trip_duration_min')} AS duration",
        "CAST(coalesce(passenger_count, 0) AS DOUBLE) AS passengers",
    )


def tip_model(silver: DataFrame, model_path: str, seed: int = 7) -> DataFrame:
    """Logistic model of the chance a card trip is tipped; held-out log loss vs the base rate."""
    rows = tip_features(silver)
    train, test = _split(rows)
    stages = [
        StringIndexer(inputCol="borough", outputCol="borough_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["borough_ix"], outputCols=["borough_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["borough_vec", *TIP_NUMERIC], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=1e-4),
    ]
    Pipeline(stages=stages).fit(train).save(model_path)
    scored = PipelineModel.load(model_path).transform(test)
    eps = 1e-15
    from pyspark.ml.functions import vector_to_array

    p = F.least(F.greatest(vector_to_array(F.col("probability"))[1], F.lit(eps)), F.lit(1 - eps))
    base_rate = train.agg(F.avg("label").alias("r")).collect()[0].r or 0.5
    base = min(max(base_rate, eps), 1 - eps)
    return scored.select("label", p.alias("p")).agg(
        F.lit(train.count()).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(-(F.col("label") * F.log("p") + (1 - F.col("label")) * F.log(1 - F.col("p")))).alias("log_loss"),
        F.avg(-(F.col("label") * F.lit(math.log(base)) + (1 - F.col("label")) * F.lit(math.log(1 - base)))).alias(
            "baseline_log_loss"
        ),
    )


# --------------------------------------------------------------------------- demand-shape clusters

def demand_profiles(silver: DataFrame) -> DataFrame:
    """Per pickup zone id: trips and ``shares``, its trip share in each of the 168 hours of the week.

    Counts are aggregated per (zone, hour of week) first, so each zone then
    carries at most 168 small entries, whatever its trip volume.
    """
    how = f"(dayofweek({PICKUP}) - 1) * 24 + hour({PICKUP})"
    counts = (
        silver.filter("pulocationid IS NOT NULL")
        .selectExpr("pulocationid", f"{how} AS how")
        .groupBy("pulocationid", "how")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    per_zone = counts.groupBy("pulocationid").agg(
        F.sum("c").alias("trips"), F.map_from_entries(F.collect_list(F.struct("how", "c"))).alias("m")
    )
    return per_zone.selectExpr(
        "pulocationid",
        "trips",
        "transform(sequence(0, 167), i -> CAST(coalesce(m[i], 0) AS DOUBLE) / trips) AS shares",
    )


def zone_demand_clusters(silver: DataFrame, zones: DataFrame, k: int = 6, seed: int = 7,
                         min_trips: int = 1) -> DataFrame:
    """Cluster pickup zones by the shape of their weekly demand (k-means on hour-of-week shares).

    Returns one row per pickup zone id with its names, trips, cluster, peak
    hour of the week (0 = Sunday 00:00) and weekend share.
    """
    from pyspark.ml.functions import array_to_vector

    profiles = demand_profiles(silver).filter(F.col("trips") >= min_trips)
    vec = profiles.withColumn("features", array_to_vector("shares"))
    n = profiles.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    assigned = model.transform(vec)
    out = assigned.selectExpr(
        "pulocationid",
        "trips",
        "cluster",
        "array_position(shares, array_max(shares)) - 1 AS peak_hour_of_week",
        "aggregate(slice(shares, 1, 24), 0D, (a, x) -> a + x) + aggregate(slice(shares, 145, 24), 0D, (a, x) -> a + x)"
        " AS weekend_share",
    )
    names = zones.select(F.col("location_id").alias("pulocationid"), "borough", "zone")
    return out.join(F.broadcast(names), "pulocationid", "left").select(
        F.col("pulocationid").cast("int").alias("pulocationid"),
        F.col("zone").alias("pickup_zone"),
        F.col("borough").alias("pickup_borough"),
        F.col("trips").cast("bigint").alias("trips"),
        F.col("cluster").cast("int").alias("cluster"),
        F.col("peak_hour_of_week").cast("int").alias("peak_hour_of_week"),
        "weekend_share",
    )


def save_path(spark: SparkSession, root: str, name: str) -> str:
    return f"{root.rstrip('/')}/models/{name}"

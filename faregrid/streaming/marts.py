"""Streams over Bronze and Silver: incremental Silver, upserted marts, dedup, late-arrival flags.

Every query is a Structured Streaming query with a checkpoint and an
``availableNow`` (drain, then stop) or continuous trigger:

* Silver is appended through the native Parquet file sink, whose commit log
  makes the output exactly-once across restarts.
* Marts are streaming aggregations in ``update`` mode; the state store keeps
  the running exact sums per group (no watermark, so late rows still update
  their group), and each micro-batch replaces the changed groups in the
  stored mart.  A replayed batch carries the same state values, so it writes
  the same rows.
* Deduplication keeps the first arrival of each trip in the state store.

The Bronze stream reads the batch directories of the incremental ingestion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid import schemas
from faregrid.functions import measures, rules, timeparts
from faregrid.operators import gold, silver
from faregrid.sources import storage
from faregrid.sources import zones as zone_src

PICKUP = rules.PICKUP

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# --------------------------------------------------------------------------- sources


def bronze_stream(spark: SparkSession, epoch: str, max_files: int = 256) -> DataFrame:
    """The rows of a Bronze ingestion epoch as a stream.

    Ingestion may go on meanwhile: its batches appear in the epoch only once
    they are complete, each one time.
    """
    return (
        spark.readStream.format("parquet")
        .schema(schemas.struct_of(schemas.BRONZE_STREAM))
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files)
        .load(epoch)
    )


def silver_from_bronze_stream(bronze: DataFrame, zones: DataFrame, broadcastable: bool = True) -> DataFrame:
    """The Silver rules, types, derived columns and zone names applied to a Bronze stream."""
    return silver.build_silver(bronze, zones, broadcastable=broadcastable)


# --------------------------------------------------------------------------- Silver


def stream_silver(
    spark: SparkSession,
    epoch: str,
    zones_path: str,
    silver_path: str,
    checkpoint: str,
) -> None:
    """Append newly ingested Bronze rows to partitioned Silver, drain, then stop."""
    zones, small = zone_src.dimension(zone_src.read_zones(spark, zones_path))
    rows = silver_from_bronze_stream(bronze_stream(spark, epoch), zones, small).select(*schemas.SILVER_COLUMNS)
    query = (
        rows.writeStream.format("parquet")
        .partitionBy(*schemas.SILVER_PARTITIONS)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(silver_path)
    )
    query.awaitTermination()


def read_stream_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Silver written by the stream (the sink's commit log decides which files count)."""
    df = spark.read.parquet(silver_path)
    return df.select(*silver.silver_columns(df))


# --------------------------------------------------------------------------- upserted aggregates


def upsert_aggregate(
    stream: DataFrame,
    keys: list[str],
    aggs: list[str],
    finalize: list[str],
    table_root: str,
    checkpoint: str,
    order: list[str] | None = None,
) -> None:
    """Keep a stored table of per-group results current as the stream advances.

    ``aggs`` are SQL aggregate expressions kept in the state store,
    ``finalize`` the SQL expressions of the stored columns over keys and
    aggregates.  Each micro-batch replaces the changed groups in a new
    snapshot of the table; groups not in the batch keep their stored rows.
    """
    grouped = stream.groupBy(*keys).agg(*[F.expr(a) for a in aggs])

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.selectExpr(*finalize)
        current = storage.current_snapshot(spark, table_root)
        if current is None:
            merged = changed
        else:
            stored = spark.read.parquet(current)
            cond = None
            for k in keys:
                eq = stored[k].eqNullSafe(changed[k])
                cond = eq if cond is None else cond & eq
            merged = stored.join(changed.select(*keys), cond, "left_anti").unionByName(changed)
        if order:
            merged = merged.orderBy(*gold.sort_columns(order))
        storage.write_snapshot(merged, table_root)

    query = (
        grouped.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _parts(measured: dict[str, str]) -> list[str]:
    out = []
    for prefix, col in measured.items():
        out.extend(measures.parts_sql(col, prefix))
    return out


def stream_daily_revenue(silver_stream: DataFrame, table_root: str, checkpoint: str) -> None:
    """The daily revenue mart kept current from a Silver stream."""
    keyed = silver_stream.selectExpr(
        f"{timeparts.trip_day_sql(PICKUP)} AS trip_date", "pickup_borough", "fare_amount", "total_amount",
        "trip_distance", "trip_duration_min",
    )
    upsert_aggregate(
        keyed,
        ["trip_date", "pickup_borough"],
        ["count(1) AS total_trips"]
        + _parts({"fare": "fare_amount", "rev": "total_amount", "dist": "trip_distance", "dur": "trip_duration_min"}),
        [
            "trip_date",
            "pickup_borough",
            "total_trips",
            f"{measures.total_sql('fare')} AS total_fare",
            f"{measures.total_sql('rev')} AS total_revenue",
            f"{measures.mean_sql('dist')} AS avg_distance_miles",
            f"{measures.mean_sql('dur')} AS avg_duration_min",
        ],
        table_root,
        checkpoint,
        order=["trip_date ASC NULLS FIRST", "pickup_borough ASC NULLS FIRST"],
    )


def stream_hourly_pickups(silver_stream: DataFrame, table_root: str, checkpoint: str) -> None:
    """Trips and revenue per tumbling pickup hour and borough, kept current from a Silver stream."""
    keyed = silver_stream.select(
        F.window(PICKUP, "1 hour").alias("w"), "pickup_borough", "total_amount"
    ).selectExpr("w.start AS window_start", "w.end AS window_end", "pickup_borough", "total_amount")
    upsert_aggregate(
        keyed,
        ["window_start", "window_end", "pickup_borough"],
        ["count(1) AS trips"] + _parts({"rev": "total_amount"}),
        [
            "CAST(window_start AS TIMESTAMP_NTZ) AS window_start",
            "CAST(window_end AS TIMESTAMP_NTZ) AS window_end",
            "pickup_borough",
            "trips",
            f"{measures.total_sql('rev')} AS total_revenue",
        ],
        table_root,
        checkpoint,
    )


def stream_delivery_quality(bronze: DataFrame, table_root: str, checkpoint: str) -> None:
    """Per landing file: rows, rejected rows, NULL location ids, rescued rows, pickup range."""
    reject = rules.SilverRules().first_failure_sql()
    upsert_aggregate(
        bronze,
        ["_source_file"],
        [
            "count(1) AS rows",
            f"count_if(({reject}) IS NOT NULL) AS rejected",
            f"count_if(NOT {rules.present_sql()}) AS null_location",
            "count_if(_rescued_data IS NOT NULL) AS rescued",
            f"min({PICKUP}) AS first_pickup",
            f"max({PICKUP}) AS last_pickup",
        ],
        ["_source_file", "rows", "rejected", "null_location", "rescued", "first_pickup", "last_pickup"],
        table_root,
        checkpoint,
    )


# --------------------------------------------------------------------------- dedup and late arrivals


def _normalized_keys(cols: list[str]) -> list[str]:
    """Key expressions under which NaN equals NaN and -0.0 equals 0.0."""
    doubles = {n for n, t in schemas.BRONZE_BUSINESS if t.simpleString() == "double"}
    out = []
    for c in cols:
        if c in doubles:
            out.append(f"CASE WHEN isnan({c}) THEN double('NaN') ELSE {c} + 0D END AS __k_{c}")
        else:
            out.append(f"{c} AS __k_{c}")
    return out


def stream_dedup(bronze: DataFrame, out_path: str, checkpoint: str, cols: list[str] | None = None) -> None:
    """Pass on the first arrival of each distinct trip.

    State covers the whole stream, so it is kept in RocksDB on the executors'
    disks and in the checkpoint, not in their memory.
    """
    cols = schemas.BUSINESS_COLUMNS if cols is None else cols
    keyed = bronze.selectExpr(*cols, "_source_file", *_normalized_keys(cols))
    firsts = keyed.dropDuplicates([f"__k_{c}" for c in cols]).select(*cols, "_source_file")
    conf = bronze.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (
            firsts.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start(out_path)
        )
        query.awaitTermination()
    finally:
        conf.unset(STATE_STORE) if before is None else conf.set(STATE_STORE, before)


def stream_late_arrivals(
    bronze: DataFrame, out_root: str, checkpoint: str, delay: str = "INTERVAL 1 DAY"
) -> None:
    """Flag rows whose pickup is older than the watermark when they arrive.

    The watermark is the newest pickup seen in earlier micro-batches minus
    ``delay``, the way Structured Streaming advances event-time watermarks
    between batches.  Each batch writes one committed directory, named by the
    batch id, with its late rows and one marker row carrying the newest
    pickup seen so far; a replayed batch finds it and writes nothing.
    """

    def flag(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prefix = f"batch-{batch_id:012d}-"
        dirs = [d for d in storage.list_dirs(spark, out_root) if storage.committed(spark, d)]
        if any(d.rsplit("/", 1)[-1].startswith(prefix) for d in dirs):
            return
        # The marker of the last batch covers all before it.
        earlier = [d for d in dirs if int(d.rsplit("/", 1)[-1].split("-")[1]) < batch_id][-1:]
        newest = None
        if earlier:
            newest = spark.read.parquet(*earlier).filter("NOT late").agg(F.max("max_pickup_seen").alias("m")).collect()[0].m
        batch_max = batch.agg(F.max(PICKUP).alias("m")).collect()[0].m
        top = max([t for t in (newest, batch_max) if t is not None], default=None)
        wm = "CAST(NULL AS TIMESTAMP_NTZ)" if newest is None else f"TIMESTAMP_NTZ'{newest}' - {delay}"
        top_sql = "CAST(NULL AS TIMESTAMP_NTZ)" if top is None else f"TIMESTAMP_NTZ'{top}'"
        late = batch.selectExpr(
            *schemas.BUSINESS_COLUMNS, "_source_file", f"{wm} AS watermark", f"{top_sql} AS max_pickup_seen"
        ).filter(f"{PICKUP} < watermark").selectExpr("*", "true AS late")
        marker = spark.range(1).selectExpr(f"{top_sql} AS max_pickup_seen", "false AS late")
        out = late.unionByName(marker, allowMissingColumns=True)
        out.write.mode("errorifexists").parquet(f"{out_root.rstrip('/')}/{prefix}{storage.stamp()}")

    query = (
        bronze.writeStream.foreachBatch(flag)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_late_arrivals(spark: SparkSession, out_root: str) -> DataFrame:
    """The flagged rows, with the watermark in force when each arrived and how far behind it was."""
    dirs = [d for d in storage.list_dirs(spark, out_root) if storage.committed(spark, d)]
    if not dirs:
        return spark.createDataFrame([], "tpep_pickup_datetime timestamp_ntz, watermark timestamp_ntz")
    rows = spark.read.parquet(*dirs).filter("late")
    return rows.select(
        *schemas.BUSINESS_COLUMNS,
        "_source_file",
        "watermark",
        F.expr(
            f"({timeparts.wall_seconds_sql('watermark')} - {timeparts.wall_seconds_sql(PICKUP)}) / 60D"
        ).alias("minutes_behind"),
    )

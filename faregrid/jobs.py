"""Ready-to-run jobs, one per report or layer build, over a folder of tables.

Every job takes a Spark session and a folder holding the trip deliveries and
the zone lookup as Parquet tables (``yellow_trips*.parquet`` and
``taxi_zones.parquet``).  The folder doubles as the landing directory: the
trip files are the files matching :data:`TRIP_FILES`.  Jobs that write
(layers, marts, layout rewrites, streams) write under a fresh run folder of
the session's shared working folder (``spark.checkpoint.dir``) and return
what they read back, so each run is independent and nothing is overwritten.

Jobs over a layer take the path of a stored one (``bronze``, ``silver``, ``mart``)
and build it from the folder only if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid import schemas
from faregrid.operators import conform, gold, quality, silver
from faregrid.plans import bronze as bronze_plan
from faregrid.plans import gold as gold_plan
from faregrid.plans import silver as silver_plan
from faregrid.sources import deliveries, landing, storage
from faregrid.sources import zones as zone_src

# Landing files of the trip deliveries inside a folder of tables.
TRIP_FILES = "yellow_trips*.parquet"


# --------------------------------------------------------------------------- shared inputs


def bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The four deliveries conformed to Bronze types, without lineage."""
    return deliveries.conformed(spark, folder)


def zone_lookup(spark: SparkSession, folder: str) -> tuple[DataFrame, bool]:
    return zone_src.dimension(zone_src.read_zones(spark, deliveries.zones_path(folder)))


def silver_rows(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """The Silver stored at a path, or else Silver over the conformed deliveries as a lazy plan (lineage columns absent)."""
    if stored:
        return silver_plan.read_silver(spark, stored)
    zones, small = zone_lookup(spark, folder)
    return silver.build_silver(bronze_rows(spark, folder), zones, broadcastable=small)


def _write_silver(spark: SparkSession, folder: str, root: str) -> str:
    rows = silver_plan.cluster_for_write(silver_rows(spark, folder))
    return storage.write_snapshot(rows, f"{root}/silver", partition_by=schemas.SILVER_PARTITIONS)


def _mart_job(spark: SparkSession, folder: str, name: str, silver: str | None) -> DataFrame:
    root = storage.run_root(spark, name)
    path = gold_plan.write_mart(spark, gold.MARTS[name](silver_rows(spark, folder, silver)), root, name, publish=False)
    return gold_plan.read_mart(spark, path, gold_plan.mart_order(name))


# --------------------------------------------------------------------------- Bronze


def conformed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """All deliveries unioned by lower-case name and cast to the Bronze types."""
    return bronze_rows(spark, folder)


def landing_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip landing file with its size in bytes and MiB."""
    return landing.file_inventory(spark, folder, TRIP_FILES)


def landing_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip landing file's stored columns, flagged where the files disagree."""
    return landing.schema_drift(spark, folder, TRIP_FILES)


def rescued_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw trip value that cannot take its Bronze type, with its table and times."""
    frames = []
    for name in deliveries.DELIVERIES:
        raw = conform.normalize_names(deliveries.read_delivery(spark, folder, name))
        lost = conform.rescued_values(raw)
        frames.append(lost.select(F.lit(name).alias("source_table"), *lost.columns))
    return conform.union_by_name(frames)


def bronze_full_reingest(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild Bronze from every trip landing file, publish it, return it read back."""
    root = storage.run_root(spark, "bronze_full_reingest")
    build = bronze_plan.ingest_full_refresh(spark, folder, f"{root}/bronze", pattern=TRIP_FILES)
    return spark.read.parquet(build.path)


def _stored_bronze(spark: SparkSession, folder: str, name: str, bronze: str | None) -> DataFrame:
    if bronze is None:
        root = storage.run_root(spark, name)
        bronze = bronze_plan.ingest_full_refresh(spark, folder, f"{root}/bronze", pattern=TRIP_FILES).path
    return spark.read.parquet(bronze)


def bronze_schema_check(spark: SparkSession, folder: str, bronze: str | None = None) -> DataFrame:
    """Stored Bronze against its 22-column contract; fails if any column is off."""
    return quality.require_schema(_stored_bronze(spark, folder, "bronze_schema_check", bronze), schemas.BRONZE)


def lineage_null_check(spark: SparkSession, folder: str, bronze: str | None = None) -> DataFrame:
    return quality.lineage_null_check(_stored_bronze(spark, folder, "lineage_null_check", bronze))


def source_files(spark: SparkSession, folder: str, bronze: str | None = None) -> DataFrame:
    return quality.source_files(_stored_bronze(spark, folder, "source_files", bronze))


def duplicate_check(spark: SparkSession, folder: str, bronze: str | None = None) -> DataFrame:
    """Whole-row duplicates of stored Bronze, lineage included."""
    return quality.duplicate_check(_stored_bronze(spark, folder, "duplicate_check", bronze))


def bronze_audit(spark: SparkSession, folder: str, bronze: str | None = None) -> DataFrame:
    """NULLs per column, key statistics and whole-row duplicates of stored Bronze."""
    return quality.bronze_audit(_stored_bronze(spark, folder, "bronze_audit", bronze))


# --------------------------------------------------------------------------- audits over conformed rows


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(bronze_rows(spark, folder))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.numeric_summary(bronze_rows(spark, folder))


def rows_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rows_per_month(bronze_rows(spark, folder))


def attribute_nulls_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return quality.attribute_nulls_by_month(bronze_rows(spark, folder))


def key_nulls_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_nulls_by_month(bronze_rows(spark, folder))


def silver_drift_diagnostic(spark: SparkSession, folder: str) -> DataFrame:
    return quality.drift_by_delivery(deliveries.conformed(spark, folder, tag=True))


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cleaning_funnel(bronze_rows(spark, folder))


def strict_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return quality.strict_funnel(bronze_rows(spark, folder))


def out_of_period_trips(spark: SparkSession, folder: str) -> DataFrame:
    return quality.out_of_period(bronze_rows(spark, folder))


def delivery_month_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return quality.delivery_month_matrix(deliveries.conformed(spark, folder, tag=True))


def unmatched_location_ids(spark: SparkSession, folder: str) -> DataFrame:
    zones, _ = zone_lookup(spark, folder)
    return quality.unmatched_location_ids(bronze_rows(spark, folder), zones)


# --------------------------------------------------------------------------- Silver


def zone_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The zone lookup with declared types; fails on a NULL or repeated id."""
    zones, _ = zone_lookup(spark, folder)
    return zones


def trips_with_location(spark: SparkSession, folder: str) -> DataFrame:
    return silver.drop_null_keys(bronze_rows(spark, folder))


def valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    return silver.valid_trips(bronze_rows(spark, folder))


def rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every dropped row with its first failing rule, written to a quarantine table."""
    root = storage.run_root(spark, "rejected_trips")
    path = storage.write_snapshot(silver.rejected_trips(bronze_rows(spark, folder)), f"{root}/silver_quarantine")
    return spark.read.parquet(path)


def _built_silver(spark: SparkSession, folder: str, name: str) -> silver_plan.SilverBuild:
    root = storage.run_root(spark, name)
    build = bronze_plan.ingest_full_refresh(spark, folder, f"{root}/bronze", pattern=TRIP_FILES)
    return silver_plan.build_silver(
        spark, spark.read.parquet(build.path), deliveries.zones_path(folder), f"{root}/silver"
    )


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze to partitioned, published Silver; returns Silver read back."""
    build = _built_silver(spark, folder, "silver_build")
    return silver_plan.read_silver(spark, build.path)


def build_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build Bronze and Silver, and return the reports that both builds stored with their tables."""
    from faregrid.plans import reports

    root = storage.run_root(spark, "build_reports")
    bronze = bronze_plan.ingest_full_refresh(spark, folder, f"{root}/bronze", pattern=TRIP_FILES)
    build = silver_plan.build_silver(spark, spark.read.parquet(bronze.path), deliveries.zones_path(folder), f"{root}/silver")
    return reports.read(spark, bronze.path, build.path)


def partition_listing(spark: SparkSession, folder: str, silver: str | None = None) -> DataFrame:
    silver = silver or _built_silver(spark, folder, "partition_listing").path
    return quality.partition_listing(silver_plan.read_silver(spark, silver))


def silver_audit(spark: SparkSession, folder: str, silver: str | None = None) -> DataFrame:
    silver = silver or _built_silver(spark, folder, "silver_audit").path
    return quality.silver_audit(silver_plan.read_silver(spark, silver), bronze_rows(spark, folder))


# --------------------------------------------------------------------------- Gold


def daily_revenue(spark: SparkSession, folder: str, silver: str | None = None) -> DataFrame:
    return _mart_job(spark, folder, "daily_revenue", silver)


def hourly_demand(spark: SparkSession, folder: str, silver: str | None = None) -> DataFrame:
    return _mart_job(spark, folder, "hourly_demand", silver)


def zone_performance(spark: SparkSession, folder: str, silver: str | None = None) -> DataFrame:
    return _mart_job(spark, folder, "zone_performance", silver)


def payment_analysis(spark: SparkSession, folder: str, silver: str | None = None) -> DataFrame:
    return _mart_job(spark, folder, "payment_analysis", silver)


def borough_month_totals(spark: SparkSession, folder: str, silver: str | None = None) -> DataFrame:
    return gold.borough_month_totals(silver_rows(spark, folder, silver))


def _report(spark: SparkSession, folder: str, name: str, mart: str | None) -> DataFrame:
    source, report = gold.REPORTS[name]
    return report(spark.read.parquet(mart) if mart else gold.MARTS[source](silver_rows(spark, folder)))


def borough_revenue(spark: SparkSession, folder: str, mart: str | None = None) -> DataFrame:
    return _report(spark, folder, "borough_revenue", mart)


def peak_hours(spark: SparkSession, folder: str, mart: str | None = None) -> DataFrame:
    return _report(spark, folder, "peak_hours", mart)


def top_zones(spark: SparkSession, folder: str, mart: str | None = None) -> DataFrame:
    return _report(spark, folder, "top_zones", mart)


def payment_split(spark: SparkSession, folder: str, mart: str | None = None) -> DataFrame:
    return _report(spark, folder, "payment_split", mart)


def gold_build(spark: SparkSession, folder: str, silver: str | None = None) -> DataFrame:
    """Build, write and publish the four marts; one row per mart with its row count."""
    root = storage.run_root(spark, "gold_build")
    stored = silver_rows(spark, folder, silver or _write_silver(spark, folder, root))
    return gold_plan.build_gold(spark, stored, f"{root}/gold").counts


def gold_sanity_reports(spark: SparkSession, folder: str, marts: dict[str, str] | None = None) -> DataFrame:
    """The four reports over stored marts (paths by name), as one long table of JSON rows."""
    if marts is None:
        root = storage.run_root(spark, "gold_sanity_reports")
        stored = silver_rows(spark, folder, _write_silver(spark, folder, root))
        marts = gold_plan.build_gold(spark, stored, f"{root}/gold", publish=False).paths
    frames = []
    for name, report in gold_plan.reports(spark, marts).items():
        frames.append(
            report.select(
                F.lit(name).alias("report"),
                F.to_json(F.struct(*report.columns)).alias("row"),
            )
        )
    return conform.union_by_name(frames)


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and source files of every stored layer table."""
    root = storage.run_root(spark, "table_summary")
    bronze_build = bronze_plan.ingest_full_refresh(spark, folder, f"{root}/bronze", pattern=TRIP_FILES)
    bronze = spark.read.parquet(bronze_build.path)
    sb = silver_plan.build_silver(spark, bronze, deliveries.zones_path(folder), f"{root}/silver", quarantine=False)
    stored_silver = silver_plan.read_silver(spark, sb.path)
    gb = gold_plan.build_gold(spark, stored_silver, f"{root}/gold")
    frames = [quality.table_summary(bronze, "bronze"), quality.table_summary(stored_silver, "silver")]
    for name, path in gb.paths.items():
        frames.append(quality.table_summary(spark.read.parquet(path), name))
    return conform.union_by_name(frames)


def stored_layers(spark: SparkSession, folder: str, root: str) -> dict[str, str]:
    """Write every layer below ``root``; the paths of bronze, silver, rejected and each mart."""
    bronze = storage.write_snapshot(bronze_rows(spark, folder), f"{root}/bronze")
    rejected = storage.write_snapshot(silver.rejected_trips(spark.read.parquet(bronze)), f"{root}/rejected")
    path = _write_silver(spark, folder, root)
    marts = gold_plan.build_gold(spark, silver_rows(spark, folder, path), f"{root}/gold", publish=False).paths
    return {"bronze": bronze, "silver": path, "rejected": rejected, **marts}


def gold_reconciliation(spark: SparkSession, folder: str, layers: dict[str, str] | None = None) -> DataFrame:
    """Row counts of the stored layers against each other; ``layers`` as :func:`stored_layers` returns them."""
    layers = layers or stored_layers(spark, folder, storage.run_root(spark, "gold_reconciliation"))
    stored = {name: spark.read.parquet(path) for name, path in layers.items()}
    marts = {name: stored[name] for name in gold.MARTS}
    return quality.gold_reconciliation(stored["bronze"], stored["silver"], stored["rejected"], marts)


# --------------------------------------------------------------------------- ingestion routes


def bronze_incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every trip landing file into Bronze; a second run adds nothing."""
    from faregrid.streaming import ingest

    root = storage.run_root(spark, "bronze_incremental_ingest")
    ingest.ingest_incremental(spark, folder, f"{root}/bronze", pattern=TRIP_FILES)
    ingest.ingest_incremental(spark, folder, f"{root}/bronze", pattern=TRIP_FILES)
    return ingest.read_stream_bronze(spark, f"{root}/bronze")


def ingestion_route_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Both ingestion routes over the same landing files, compared on business rows."""
    from faregrid.streaming import ingest

    root = storage.run_root(spark, "ingestion_route_parity")
    batch = bronze_plan.ingest_full_refresh(spark, folder, f"{root}/batch", pattern=TRIP_FILES)
    ingest.ingest_incremental(spark, folder, f"{root}/stream", pattern=TRIP_FILES)
    return quality.route_parity(spark.read.parquet(batch.path), ingest.read_stream_bronze(spark, f"{root}/stream"))


# --------------------------------------------------------------------------- analytics


def zone_pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    from faregrid.operators import analytics

    return analytics.zone_pair_flows(silver_rows(spark, folder))


def vendor_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    from faregrid.operators import analytics

    return analytics.vendor_monthly_summary(silver_rows(spark, folder))


def fee_breakdown_monthly(spark: SparkSession, folder: str) -> DataFrame:
    from faregrid.operators import analytics

    return analytics.fee_breakdown_monthly(silver_rows(spark, folder))


def tip_rate_by_borough_hour(spark: SparkSession, folder: str) -> DataFrame:
    from faregrid.operators import analytics

    return analytics.tip_rate_by_borough_hour(silver_rows(spark, folder))


def refund_summary(spark: SparkSession, folder: str) -> DataFrame:
    from faregrid.operators import analytics

    return analytics.refund_summary(bronze_rows(spark, folder))


def implausible_speed_trips(spark: SparkSession, folder: str) -> DataFrame:
    from faregrid.operators import analytics

    return analytics.implausible_speed_trips(silver_rows(spark, folder))


def trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """The most taxis busy at once per pickup borough and hour."""
    from faregrid.operators import demand

    return demand.trips_in_progress(silver_rows(spark, folder))


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day forecasts of each zone's pickups over June, beside what happened."""
    from faregrid.operators import demand

    return demand.zone_demand_forecast(silver_rows(spark, folder), zone_lookup(spark, folder)[0])


def charge_gap_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery, the gaps between trips' totals and the sums of their charges."""
    from faregrid.operators import feeds

    return feeds.charge_gap_profile(deliveries.conformed(spark, folder, tag=True))


def vendor_feed_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery and vendor, the hours from pickup to landing."""
    from faregrid.operators import feeds

    landings = spark.read.parquet(deliveries.table_path(folder, "trip_landings"))
    return feeds.vendor_feed_latency(deliveries.conformed(spark, folder, tag=True), landings)


def zone_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the periods of unchanged zone names, and give Silver the names valid at pickup."""
    from faregrid.operators import zone_history

    root = storage.run_root(spark, "zone_dimension_history")
    versions = spark.read.parquet(deliveries.table_path(folder, "zone_lookup_versions"))
    periods = spark.read.parquet(storage.write_snapshot(zone_history.name_periods(versions), f"{root}/zone_history"))
    return zone_history.with_names_at_pickup(silver_rows(spark, folder), periods, periods.count() <= zone_src.BROADCAST_MAX_ROWS)


# --------------------------------------------------------------------------- layout


def table_detail(spark: SparkSession, folder: str, silver: str | None = None) -> DataFrame:
    """Data files and bytes of stored Silver."""
    from faregrid.operators import layout

    return layout.table_detail(spark, silver or _built_silver(spark, folder, "table_detail").path)


def compact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Silver compacted to the default 128 MiB target, read back."""
    from faregrid.plans import layout as layout_plan

    build = _built_silver(spark, folder, "compact_table")
    path = layout_plan.compact_table(spark, build.path, table_name="silver")
    return silver_plan.read_silver(spark, path)


def zorder_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Silver clustered on pickup time and borough, read back."""
    from faregrid.plans import layout as layout_plan

    build = _built_silver(spark, folder, "zorder_cluster")
    path = layout_plan.zorder_cluster(spark, build.path, table_name="silver")
    return silver_plan.read_silver(spark, path)


def silver_layout_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark query timed before and after compacting and clustering Silver."""
    from faregrid.plans import layout as layout_plan

    build = _built_silver(spark, folder, "silver_layout_rewrite")
    study = layout_plan.silver_layout_rewrite(spark, build.path)
    return study.report.select("phase", "data_files", "total_bytes", "query_ms", "result_matches")


def clustering_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Files a one-week, one-borough filter reads before and after clustering Silver."""
    from faregrid.plans import layout as layout_plan

    build = _built_silver(spark, folder, "clustering_effectiveness")
    before = layout_plan.compact_table(spark, build.path)
    after = layout_plan.zorder_cluster(spark, build.path)
    return layout_plan.clustering_effectiveness(spark, before, after)


# --------------------------------------------------------------------------- deliveries and sketches


def cross_delivery_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    from faregrid.operators import deliveries as delivery_ops

    return delivery_ops.cross_delivery_duplicates(deliveries.conformed(spark, folder, tag=True))


def silver_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    from faregrid.operators import deliveries as delivery_ops

    return delivery_ops.silver_exact_dedup(silver_rows(spark, folder))


def approx_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from faregrid.operators import sketches

    return sketches.approx_fare_quantiles(silver_rows(spark, folder))


def approx_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    from faregrid.operators import sketches

    return sketches.approx_distinct_routes(silver_rows(spark, folder))


def frequent_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    from faregrid.operators import sketches

    return sketches.frequent_pickup_zones(bronze_rows(spark, folder))


def fare_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    from faregrid.operators import sketches

    return sketches.fare_anomalies(silver_rows(spark, folder))


# --------------------------------------------------------------------------- graph and models


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of zones over pickup-to-dropoff trips in Silver."""
    from faregrid.operators import graph

    return graph.zone_flow_rank(silver_rows(spark, folder))


def zone_demand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup zones grouped by the shape of their weekly demand."""
    from faregrid.operators import models

    zones, _ = zone_lookup(spark, folder)
    return models.zone_demand_clusters(silver_rows(spark, folder), zones)


def fare_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of a stored fare model against the rate-code median baseline."""
    from faregrid.operators import models

    root = storage.run_root(spark, "fare_model")
    return models.fare_model(silver_rows(spark, folder), models.save_path(spark, root, "fare_gbt"))


def tip_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out log loss of a stored tip model against the base rate."""
    from faregrid.operators import models

    root = storage.run_root(spark, "tip_model")
    return models.tip_model(silver_rows(spark, folder), models.save_path(spark, root, "tip_logistic"))


# --------------------------------------------------------------------------- refreshes

EARLY_FILES = "yellow_trips{,_early,_nofee}.parquet"
LATE_FILES = "yellow_trips_late.parquet"


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files to Bronze, Silver and Gold in one run; rows written per table."""
    from faregrid.plans import refresh

    root = storage.run_root(spark, "end_to_end_refresh")
    return refresh.end_to_end_refresh(spark, folder, deliveries.zones_path(folder), root, TRIP_FILES)


def late_delivery_partition_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Silver from the first three deliveries, then the late one folded in partition by partition."""
    from faregrid.plans import refresh

    root = storage.run_root(spark, "late_delivery_partition_refresh")
    zones = deliveries.zones_path(folder)
    first = bronze_plan.ingest_full_refresh(spark, folder, f"{root}/bronze", "bronze_first", EARLY_FILES)
    silver_plan.build_silver(spark, spark.read.parquet(first.path), zones, f"{root}/silver", "silver_refreshed",
                             quarantine=False)
    late = bronze_plan.read_landing(spark, folder, LATE_FILES)
    refresh.late_delivery_partition_refresh(spark, "silver_refreshed", f"{root}/silver", late, zones,
                                            "yellow_trips_late")
    refresh.late_delivery_partition_refresh(spark, "silver_refreshed", f"{root}/silver", late, zones,
                                            "yellow_trips_late")
    table = spark.table(storage.qualified("silver_refreshed"))
    return table.select(*silver.silver_columns(table))


def stale_mart_check(spark: SparkSession, folder: str) -> DataFrame:
    """Marts built before a late delivery reached Silver, compared with what Silver holds since."""
    from faregrid.plans import refresh

    root = storage.run_root(spark, "stale_mart_check")
    zones = deliveries.zones_path(folder)
    first = bronze_plan.ingest_full_refresh(spark, folder, f"{root}/bronze", "bronze_first", EARLY_FILES)
    build = silver_plan.build_silver(spark, spark.read.parquet(first.path), zones, f"{root}/silver", "silver_checked",
                                     quarantine=False)
    marts = gold_plan.build_gold(spark, silver_plan.read_silver(spark, build.path), f"{root}/gold", publish=False).paths
    late = bronze_plan.read_landing(spark, folder, LATE_FILES)
    refresh.late_delivery_partition_refresh(spark, "silver_checked", f"{root}/silver", late, zones, "yellow_trips_late")
    return gold_plan.stale_marts(spark, spark.table(storage.qualified("silver_checked")), marts)


def mart_sums_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Marts kept up to date from each delivery's own sums, compared with marts built from all of Silver.

    The deliveries arrive one after the other, the last one twice; one is then withdrawn and delivered again.
    """
    from faregrid.plans import mart_sums

    root = storage.run_root(spark, "mart_sums_refresh")
    zones, small = zone_lookup(spark, folder)
    trips = lambda *names: silver.build_silver(deliveries.conformed(spark, folder, list(names)), zones, broadcastable=small)
    last = deliveries.DELIVERIES[-1]
    for name in (*deliveries.DELIVERIES, last):
        mart_sums.store_sums(trips(name), f"{root}/sums", name)
    mart_sums.withdraw_sums(spark, f"{root}/sums", last)
    mart_sums.store_sums(trips(last), f"{root}/sums", last)
    return gold_plan.stale_marts(spark, trips(*deliveries.DELIVERIES), mart_sums.refresh_marts(spark, f"{root}/sums", f"{root}/gold"))


def delivery_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    """All layers from every delivery, then the late one taken back out; the daily revenue that is left."""
    from faregrid.plans import refresh

    root = storage.run_root(spark, "delivery_withdrawal")
    bronze = bronze_plan.ingest_full_refresh(spark, folder, f"{root}/bronze", "bronze_withdrawn", TRIP_FILES)
    build = silver_plan.build_silver(spark, spark.read.parquet(bronze.path), deliveries.zones_path(folder), f"{root}/silver",
                                     "silver_withdrawn", quarantine=False)
    gold_plan.build_gold(spark, silver_plan.read_silver(spark, build.path), f"{root}/gold")
    for _ in range(2):
        refresh.withdraw_delivery(spark, f"{root}/bronze", "silver_withdrawn", f"{root}/silver", f"{root}/gold", LATE_FILES, "bronze_withdrawn")
    return storage.read_current(spark, f"{root}/gold/daily_revenue").orderBy(*gold_plan.mart_order("daily_revenue"))


def published_table_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored table read by path and by name after a build, a late delivery, a rewrite and a withdrawal."""
    from faregrid.plans import layout as layout_plan
    from faregrid.plans import refresh

    root, zones = storage.run_root(spark, "published_table_check"), deliveries.zones_path(folder)
    layers = {"bronze": ("bronze_shown", f"{root}/bronze"), "silver": ("silver_shown", f"{root}/silver")}
    layers |= {name: (name, f"{root}/gold/{name}") for name in gold.MARTS}
    found = []

    def compare(phase: str) -> None:
        for table, (name, path) in layers.items():
            by_path, by_name = storage.read_current(spark, path), spark.table(storage.qualified(name))
            found.append((phase, table, by_path.count(), by_name.count(), quality.same_rows(by_path, by_name)))

    first = bronze_plan.ingest_full_refresh(spark, folder, f"{root}/bronze", "bronze_shown", EARLY_FILES)
    build = silver_plan.build_silver(spark, spark.read.parquet(first.path), zones, f"{root}/silver", "silver_shown", quarantine=False)
    gold_plan.build_gold(spark, silver_plan.read_silver(spark, build.path), f"{root}/gold")
    compare("build")
    bronze_plan.ingest_full_refresh(spark, folder, f"{root}/bronze", "bronze_shown", TRIP_FILES)
    late = bronze_plan.read_landing(spark, folder, LATE_FILES)
    refresh.late_delivery_partition_refresh(spark, "silver_shown", f"{root}/silver", late, zones, "yellow_trips_late")
    gold_plan.rebuild_gold(spark, storage.read_current(spark, f"{root}/silver"), f"{root}/gold")
    compare("late_delivery")
    layout_plan.silver_layout_rewrite(spark, build.path, "silver_shown", repeat=1)
    compare("rewrite")
    refresh.withdraw_delivery(spark, f"{root}/bronze", "silver_shown", f"{root}/silver", f"{root}/gold", LATE_FILES, "bronze_shown")
    compare("withdrawal")
    return spark.createDataFrame(found, "phase string, table_name string, rows_by_path long, rows_by_name long, same_rows boolean")


def silver_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The trips that a late delivery, a rewrite and a withdrawal each added to stored Silver or removed from it."""
    from faregrid.plans import changes, refresh
    from faregrid.plans import layout as layout_plan

    root, zones = storage.run_root(spark, "silver_change_feed"), deliveries.zones_path(folder)
    first = bronze_plan.ingest_full_refresh(spark, folder, f"{root}/bronze", "bronze_followed", EARLY_FILES)
    build = silver_plan.build_silver(spark, spark.read.parquet(first.path), zones, f"{root}/silver", "silver_followed", quarantine=False)
    late = bronze_plan.read_landing(spark, folder, LATE_FILES)
    steps = [
        lambda: refresh.late_delivery_partition_refresh(spark, "silver_followed", f"{root}/silver", late, zones, "yellow_trips_late"),
        lambda: layout_plan.silver_layout_rewrite(spark, build.path, "silver_followed", repeat=1),
        lambda: refresh.withdraw_delivery(spark, f"{root}/bronze", "silver_followed", f"{root}/silver", f"{root}/gold", "yellow_trips_nofee.parquet", "bronze_followed"),
    ]
    for version, change in enumerate(steps, 2):
        before = storage.current_snapshot(spark, f"{root}/silver")
        change()
        changes.store_changes(spark, f"{root}/silver_changes", version, before, storage.current_snapshot(spark, f"{root}/silver"))
    return changes.read_changes(spark, f"{root}/silver_changes")


def incremental_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue from the first three deliveries, then only the days the late one touches recomputed."""
    from faregrid.plans import refresh

    root = storage.run_root(spark, "incremental_gold_refresh")
    zones, small = zone_lookup(spark, folder)
    early = deliveries.conformed(spark, folder, deliveries.DELIVERIES[:3])
    late = deliveries.conformed(spark, folder, deliveries.DELIVERIES[3:])
    early_silver = silver.build_silver(early, zones, broadcastable=small)
    late_silver = silver.build_silver(late, zones, broadcastable=small)
    first = gold_plan.write_mart(spark, gold.daily_revenue(early_silver), f"{root}/gold", "daily_revenue", False)
    all_silver = early_silver.unionByName(late_silver)
    path = first
    for _ in range(2):
        stored = spark.read.parquet(path)
        path = gold_plan.write_mart(
            spark, refresh.incremental_daily_revenue(stored, all_silver, late_silver), f"{root}/gold", "daily_revenue",
            False,
        )
    return gold_plan.read_mart(spark, path, gold_plan.mart_order("daily_revenue"))


def schema_evolving_append(spark: SparkSession, folder: str) -> DataFrame:
    """The deliveries appended one by one into a widening table; a retried append is not stored twice."""
    from faregrid.plans import refresh

    root = storage.run_root(spark, "schema_evolving_append")
    for seq, name in enumerate(deliveries.DELIVERIES):
        refresh.append_delivery(spark, f"{root}/trips", name, deliveries.read_delivery(spark, folder, name), seq)
    # Retrying the last append finds it committed and writes nothing.
    last = deliveries.DELIVERIES[-1]
    refresh.append_delivery(spark, f"{root}/trips", last, deliveries.read_delivery(spark, folder, last), 99)
    return refresh.read_appended(spark, f"{root}/trips")


# --------------------------------------------------------------------------- streams


def _ingested_epoch(spark: SparkSession, folder: str, root: str, max_files: int = 64) -> str:
    from faregrid.streaming import ingest

    return ingest.ingest_incremental(spark, folder, f"{root}/bronze", pattern=TRIP_FILES,
                                     max_files_per_batch=max_files).epoch


def _silver_stream_output(spark: SparkSession, folder: str, root: str) -> str:
    from faregrid.streaming import marts

    epoch = _ingested_epoch(spark, folder, root)
    silver_path = f"{root}/silver"
    for _ in range(2):
        marts.stream_silver(spark, epoch, deliveries.zones_path(folder), silver_path, f"{root}/_checkpoints/silver")
    return silver_path


def _silver_as_stream(spark: SparkSession, silver_path: str) -> DataFrame:
    return (
        spark.readStream.format("parquet")
        .schema(schemas.struct_of(schemas.SILVER))
        .load(silver_path)
    )


def stream_silver_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze streamed into partitioned Silver; a second run adds nothing."""
    from faregrid.streaming import marts

    root = storage.run_root(spark, "stream_silver_incremental")
    return marts.read_stream_silver(spark, _silver_stream_output(spark, folder, root))


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The daily revenue mart kept current from the Silver stream."""
    from faregrid.streaming import marts

    root = storage.run_root(spark, "stream_daily_revenue")
    silver_path = _silver_stream_output(spark, folder, root)
    for _ in range(2):
        marts.stream_daily_revenue(_silver_as_stream(spark, silver_path), f"{root}/daily_revenue",
                                   f"{root}/_checkpoints/daily_revenue")
    return storage.read_current(spark, f"{root}/daily_revenue").orderBy(*gold_plan.mart_order("daily_revenue"))


def stream_hourly_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups and revenue per event-time hour and borough from the Silver stream."""
    from faregrid.streaming import marts

    root = storage.run_root(spark, "stream_hourly_pickups")
    silver_path = _silver_stream_output(spark, folder, root)
    for _ in range(2):
        marts.stream_hourly_pickups(_silver_as_stream(spark, silver_path), f"{root}/hourly",
                                    f"{root}/_checkpoints/hourly")
    return storage.read_current(spark, f"{root}/hourly")


def stream_delivery_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingested landing file: rows, rejected rows, NULL location ids, rescued rows, pickup range."""
    from faregrid.streaming import marts

    root = storage.run_root(spark, "stream_delivery_quality")
    epoch = _ingested_epoch(spark, folder, root)
    for _ in range(2):
        marts.stream_delivery_quality(marts.bronze_stream(spark, epoch), f"{root}/quality",
                                      f"{root}/_checkpoints/quality")
    return storage.read_current(spark, f"{root}/quality")


def stream_dedup_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The Bronze stream with exact re-sends dropped, first arrival kept."""
    from faregrid.streaming import marts

    root = storage.run_root(spark, "stream_dedup_trips")
    epoch = _ingested_epoch(spark, folder, root, max_files=1)
    for _ in range(2):
        marts.stream_dedup(marts.bronze_stream(spark, epoch, max_files=1), f"{root}/trips",
                           f"{root}/_checkpoints/dedup")
    return spark.read.parquet(f"{root}/trips")


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Trips arriving behind the event-time watermark, one landing file per micro-batch."""
    from faregrid.streaming import marts

    root = storage.run_root(spark, "stream_late_arrivals")
    epoch = _ingested_epoch(spark, folder, root, max_files=1)
    marts.stream_late_arrivals(marts.bronze_stream(spark, epoch, max_files=1), f"{root}/late",
                               f"{root}/_checkpoints/late")
    return marts.read_late_arrivals(spark, f"{root}/late")


def bronze_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per delivery, month and first failing rule, with their share of the month."""
    return quality.quarantine_summary(deliveries.conformed(spark, folder, tag=True))


def zone_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each pickup zone's share of its borough's monthly revenue."""
    from faregrid.operators import analytics

    return analytics.zone_revenue_share(silver_rows(spark, folder))

"""Bronze layer builds: the full refresh from every landing file.

A Bronze root holds the outputs of both ingestion routes side by side:

* ``snapshot-<stamp>/``  a complete Bronze written by :func:`ingest_full_refresh`;
* ``stream-<stamp>/``    an epoch of the incremental route, with its checkpoint
  and one directory per committed micro-batch
  (:mod:`faregrid.streaming.ingest`).

The newest committed entry is the current Bronze.  A full refresh therefore
discards earlier contents and the stream's progress by superseding them: the
next incremental run sees a snapshot on top and starts a fresh epoch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from faregrid import schemas
from faregrid.operators import conform
from faregrid.plans import reports
from faregrid.sources import landing as landing_src
from faregrid.sources import storage

STREAM_PREFIX = "stream-"
BATCH_PREFIX = "batch-"


@dataclass
class BronzeBuild:
    path: str
    table: str
    report: DataFrame

    @property
    def rows(self) -> int:
        """Rows written."""
        return self.report.where("measure = 'rows'").first().row_count

    def rows_per_month(self) -> DataFrame:
        return self.report.where("measure = 'month_rows'").selectExpr("pickup_month", "row_count AS total_rows")


def read_landing(
    spark: SparkSession,
    landing: str,
    pattern: str = landing_src.PARQUET_GLOB,
    lineage: str = "batch",
) -> DataFrame:
    """Every file of the matching deliveries conformed to Bronze, each read with its own schema."""
    files = landing_src.delivery_files(spark, landing, pattern)
    groups = landing_src.schema_groups(spark, files)
    frames = [conform.conform_file_group(df, lineage) for df in landing_src.read_grouped(spark, groups)]
    contract = schemas.BRONZE if lineage == "batch" else schemas.BRONZE_STREAM
    if lineage == "none":
        contract = schemas.BRONZE_BUSINESS
    return conform.union_by_name(frames, schemas.struct_of(contract), spark)


def ingest_full_refresh(
    spark: SparkSession,
    landing: str,
    bronze_root: str,
    table_name: str = "bronze",
    pattern: str = landing_src.PARQUET_GLOB,
    stream_table: str = "bronze_stream",
) -> BronzeBuild:
    """Rebuild Bronze from every landing file and publish it.

    The rows go to a new snapshot, which supersedes earlier snapshots and stream epochs;
    the named table then shows it, and that of the incremental route is dropped.  No row is
    filtered; repeats are kept.  The number of rows and the rows per month are
    stored with the snapshot.
    """
    landing_src.list_files(spark, landing, pattern)
    storage.drop_published(spark, stream_table)
    counts, seen = reports.bronze_counts(), Observation()
    bronze = read_landing(spark, landing, pattern, lineage="batch").observe(seen, *reports.columns(counts))
    path = storage.write_snapshot(bronze, bronze_root)
    reports.store(spark, path, "bronze", reports.lines(counts, seen.get))
    full = storage.publish(spark, table_name, path)
    return BronzeBuild(path=path, table=full, report=reports.read(spark, path))


# --------------------------------------------------------------------------- reading


def _entries(spark: SparkSession, bronze_root: str) -> list[str]:
    out = []
    for d in storage.list_dirs(spark, bronze_root):
        base = d.rstrip("/").rsplit("/", 1)[-1]
        if base.startswith(storage.SNAPSHOT_PREFIX) and storage.committed(spark, d):
            out.append((base[len(storage.SNAPSHOT_PREFIX):], d))
        elif base.startswith(STREAM_PREFIX):
            out.append((base[len(STREAM_PREFIX):], d))
    return [d for _, d in sorted(out)]


def current_entry(spark: SparkSession, bronze_root: str) -> str | None:
    entries = _entries(spark, bronze_root)
    return entries[-1] if entries else None


def committed_batches(spark: SparkSession, epoch: str) -> list[str]:
    """The directories of a stream epoch's micro-batches in order, one for each."""
    return [d for d in storage.list_dirs(spark, epoch) if d.rstrip("/").rsplit("/", 1)[-1].startswith(BATCH_PREFIX)]


def read_epoch(spark: SparkSession, epoch: str) -> DataFrame:
    """Rows of a stream epoch, its batch schemas merged (later columns read NULL)."""
    dirs = committed_batches(spark, epoch)
    if not dirs:
        return spark.createDataFrame([], schemas.struct_of(schemas.BRONZE_STREAM))
    df = spark.read.option("mergeSchema", "true").parquet(*dirs)
    ordered = [n for n, _ in schemas.BRONZE_STREAM if n in df.columns]
    return df.select(*ordered, *[c for c in df.columns if c not in ordered])


def read_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    """The current Bronze: the newest snapshot or stream epoch."""
    entry = current_entry(spark, bronze_root)
    if entry is None:
        raise FileNotFoundError(f"no Bronze under {bronze_root}")
    if entry.rstrip("/").rsplit("/", 1)[-1].startswith(STREAM_PREFIX):
        return read_epoch(spark, entry)
    return spark.read.parquet(entry)

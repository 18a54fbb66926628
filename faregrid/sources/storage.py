"""Stored tables as immutable snapshot directories, plus catalog publishing.

Plain Parquet has no transaction log, and an overwrite deletes the old files
before the new ones exist.  So every write of a layer goes to a fresh
``snapshot-<stamp>`` directory beside the earlier ones, and the newest
snapshot holding Spark's ``_SUCCESS`` marker is the current table.  A reader
therefore never sees a half-written table, the previous snapshot stays
readable until the swap, and nothing written earlier is ever deleted.

A change of a few partitions does not copy the others: it writes only the new ones
and then a ``manifest-<stamp>``, which lists where every partition of the table lies.
Snapshots and manifests are both versions of a table, the newest one counts, and
:func:`read_version` reads either.

Named tables are external catalog tables.  :func:`publish` points an existing one at a
version in place, so its name is never missing; table and partition locations come
from the same version that readers by path get.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

SNAPSHOT_PREFIX = "snapshot-"
MANIFEST_PREFIX = "manifest-"
SUCCESS = "_SUCCESS"


# --------------------------------------------------------------------------- paths


def stamp() -> str:
    """A sortable, unique token: UTC time to the microsecond plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared working folder named by ``spark.checkpoint.dir``.

    In local mode an unset checkpoint folder is created under the system
    temporary directory and set on the session; on a cluster it must be set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _looks_like_spark_subdir(current) else current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="faregrid-")
    sc.setCheckpointDir(local)
    return local


def _looks_like_spark_subdir(path: str) -> bool:
    # setCheckpointDir appends a random UUID folder to the configured one.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared working folder."""
    return f"{shared_dir(spark).rstrip('/')}/faregrid/{name}/run-{stamp()}"


# --------------------------------------------------------------------------- file system


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path, as Spark reports file paths."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Full paths of the sub-directories of ``path`` whose name matches ``pattern``; empty if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = spark.sparkContext._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p, names) if s.isDirectory())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory to a path that does not exist yet."""
    fs, p = _fs(spark, source)
    if not fs.rename(p, _fs(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


# --------------------------------------------------------------------------- snapshots


def committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def _stamp_of(path: str) -> str | None:
    base = path.rstrip("/").rsplit("/", 1)[-1]
    return next((base.removeprefix(p) for p in (SNAPSHOT_PREFIX, MANIFEST_PREFIX) if base.startswith(p)), None)


def snapshots(spark: SparkSession, table_root: str) -> list[str]:
    """Committed versions of a table, snapshots and manifests alike, oldest first."""
    out = [(stamp, d) for d in list_dirs(spark, table_root) if (stamp := _stamp_of(d)) and committed(spark, d)]
    return [d for _, d in sorted(out)]


def current_snapshot(spark: SparkSession, table_root: str) -> str | None:
    snaps = snapshots(spark, table_root)
    return snaps[-1] if snaps else None


def newest(spark: SparkSession, version: str) -> str:
    """The newest version of the table of which ``version`` is one."""
    return current_snapshot(spark, version.rstrip("/").rsplit("/", 1)[0]) or version


def partitions(spark: SparkSession, version: str) -> dict[str, str]:
    """Where each partition of a version lies, by its name such as ``pickup_year=2023/pickup_month=1``.

    The only entry of a table without partitions has an empty name.
    """
    if version.rstrip("/").rsplit("/", 1)[-1].startswith(MANIFEST_PREFIX):
        return {r.name: r.location for r in spark.read.schema("name string, location string").json(version).collect()}
    found, level = {}, {"": version.rstrip("/")}
    while level:
        below = {}
        for name, path in level.items():
            inner = [d for d in list_dirs(spark, path) if "=" in d.rsplit("/", 1)[-1]]
            below |= {f"{name}/{d.rsplit('/', 1)[-1]}".lstrip("/"): d for d in inner}
            if not inner:
                found[name] = path
        level = below
    return found


def write_manifest(spark: SparkSession, table_root: str, locations: dict[str, str]) -> str:
    """Make the partitions at these locations the new version of a table."""
    path = f"{table_root.rstrip('/')}/{MANIFEST_PREFIX}{stamp()}"
    spark.createDataFrame(sorted(locations.items()), "name string, location string").coalesce(1).write.json(path)
    return path


def write_snapshot(
    df: DataFrame,
    table_root: str,
    partition_by: list[str] | None = None,
    max_records_per_file: int | None = None,
) -> str:
    """Write ``df`` as a new snapshot of the table and return its path.

    The write targets a directory that does not exist yet, so it never
    replaces or deletes files; the snapshot becomes current when Spark commits
    the job and writes ``_SUCCESS``.
    """
    path = f"{table_root.rstrip('/')}/{SNAPSHOT_PREFIX}{stamp()}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.save(path)
    return path


def _parquet(spark: SparkSession) -> DataFrameReader:
    return spark.read.format("parquet")


def read_version(spark: SparkSession, version: str, reader: Callable[[SparkSession], DataFrameReader] = _parquet) -> DataFrame:
    """The rows of a snapshot or of the partitions that a manifest lists."""
    if not version.rstrip("/").rsplit("/", 1)[-1].startswith(MANIFEST_PREFIX):
        return reader(spark).load(version)
    folders: dict[str, list[str]] = {}
    for name, location in partitions(spark, version).items():
        folders.setdefault(location.removesuffix(name).rstrip("/"), []).append(location)
    frames = [reader(spark).option("basePath", base).load(paths) for base, paths in sorted(folders.items())]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def read_current(spark: SparkSession, table_root: str, columns: list[str] | None = None) -> DataFrame:
    snap = current_snapshot(spark, table_root)
    if snap is None:
        raise FileNotFoundError(f"no committed version under {table_root}")
    df = read_version(spark, snap)
    return df.select(*columns) if columns else df


# --------------------------------------------------------------------------- catalog


def qualified(name: str, database: str = "lake") -> str:
    return name if "." in name else f"{database}.{name}"


def _spec(partition: str) -> str:
    """A partition's name as SQL names it."""
    return ", ".join(f"{k} = '{v}'" for k, v in (part.split("=", 1) for part in partition.split("/")))


def publish(spark: SparkSession, name: str, version: str, partitioned: bool = False) -> str:
    """Point the named table at a version.

    A table that exists with the same columns is changed in place and keeps its properties: each
    partition switches to its new files at once, and the name is never missing.  One with other
    columns or partitions by other columns is replaced.  Tables are external, so no data is deleted.
    """
    full = qualified(name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {full.split('.')[0]}")
    columns = [(f.name, f.dataType.simpleString()) for f in read_version(spark, version).schema.fields]
    places = {k: v for k, v in partitions(spark, version).items() if k} if partitioned else {}
    keys = [part.split("=", 1)[0] for part in next(iter(places)).split("/")] if places else []
    if spark.catalog.tableExists(full):
        known = spark.catalog.listColumns(full)
        if [(c.name, c.dataType) for c in known] != columns or [c.name for c in known if c.isPartition] != keys:
            spark.sql(f"DROP TABLE {full}")
    if not spark.catalog.tableExists(full):
        by = f" PARTITIONED BY ({', '.join(keys)})" if keys else ""
        spark.sql(f"CREATE TABLE {full} ({', '.join(f'`{n}` {t}' for n, t in columns)}) USING parquet{by} LOCATION '{version}'")
    if keys:
        shown = {r.partition for r in spark.sql(f"SHOW PARTITIONS {full}").collect()}
        for partition, location in places.items():
            change = f"PARTITION ({_spec(partition)}) SET" if partition in shown else f"ADD PARTITION ({_spec(partition)})"
            spark.sql(f"ALTER TABLE {full} {change} LOCATION '{location}'")
        for partition in shown - set(places):
            spark.sql(f"ALTER TABLE {full} DROP PARTITION ({_spec(partition)})")
    spark.sql(f"ALTER TABLE {full} SET LOCATION '{version}'")
    spark.catalog.refreshTable(full)
    return full


def publishes(spark: SparkSession, name: str, table_root: str) -> bool:
    """Whether a named table shows a version of the table under ``table_root``."""
    if not spark.catalog.tableExists(qualified(name)):
        return False
    return qualify(spark, table_location(spark, name)).startswith(qualify(spark, table_root).rstrip("/") + "/")


def publish_if_absent(
    spark: SparkSession, name: str, path: str, partitioned: bool = False, options: dict[str, str] | None = None
) -> bool:
    """Create the named table only if no table of that name exists; True if created."""
    full = qualified(name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {full.split('.')[0]}")
    if spark.catalog.tableExists(full):
        return False
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE {full} USING parquet{opts} LOCATION '{path}'")
    if partitioned:
        spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
    return True


def drop_published(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {qualified(name)}")


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(name)}").filter("col_name = 'Location'").collect()
    return rows[0].data_type

"""The landing directory: file inventory, per-file schemas and drift-tolerant reads.

Landing files of one dataset drift: a column changes case or width, a fee
column appears or vanishes.  Spark's Parquet reader cannot read a ``bigint``
file column as ``double`` or ``int``, and ``mergeSchema`` refuses mixed types,
so files are grouped by their own footer schema and each group is read with
that schema.  Footers are read on the executors; only paths and schemas come
back to the driver.

A delivery lands as one file or, the way Spark writes a table, as a folder of
Parquet files.  :func:`list_files` shows what lies directly in the landing
directory, :func:`delivery_files` every file that the deliveries consist of.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.sources import storage

PARQUET_GLOB = "*.parquet"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def list_files(spark: SparkSession, landing: str, pattern: str = PARQUET_GLOB) -> DataFrame:
    """Files directly in ``landing`` whose base name matches ``pattern``.

    Uses the ``binaryFile`` source and selects only metadata, so file
    contents are never read.  Sub-directories are not descended.  A directory
    without files gives no rows; one that doesn't exist is an error.
    Columns: ``path``, ``file_name``, ``size_bytes``, ``modified``.
    """
    if not storage.exists(spark, landing):
        raise FileNotFoundError(f"there is no landing directory {landing}")
    files = (
        spark.read.format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("pathGlobFilter", pattern)
        .load(landing)
    )
    parent = storage.qualify(spark, landing).rstrip("/")
    files = files.filter(F.regexp_replace(F.col("path"), "/[^/]*$", "") == F.lit(parent))
    return files.select(
        F.col("path"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified"),
    )


def _visible(spark: SparkSession, landing: str) -> Column:
    """Whether a path belongs to a delivery not hidden by a leading underscore or dot, as unfinished ones are."""
    parent = storage.qualify(spark, landing).rstrip("/")
    return ~(F.col("path").startswith(f"{parent}/_") | F.col("path").startswith(f"{parent}/."))


def delivery_files(spark: SparkSession, landing: str, pattern: str = PARQUET_GLOB) -> DataFrame:
    """The ``path`` of every file of the deliveries in ``landing`` whose name matches ``pattern``.

    These are the matching files and the Parquet files of the matching folders.
    """
    files = list_files(spark, landing, pattern).select("path")
    folders = storage.list_dirs(spark, landing, pattern)
    if folders:
        inside = spark.read.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", "true")
        files = files.union(inside.option("pathGlobFilter", PARQUET_GLOB).load(folders).select("path"))
    return files.filter(_visible(spark, landing))


def delivery_stream(spark: SparkSession, landing: str, pattern: str, max_files: int) -> DataFrame:
    """A stream of the paths that :func:`delivery_files` lists, those not yet seen by its checkpoint."""
    if not storage.exists(spark, landing):
        raise FileNotFoundError(f"there is no landing directory {landing}")
    return (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        # The source applies this to single files and to those inside folders.
        .option("pathGlobFilter", f"{{{pattern},{PARQUET_GLOB}}}")
        .option("maxFilesPerTrigger", max_files)
        .load(f"{landing.rstrip('/')}/{pattern}")
        .select("path")
        .filter(_visible(spark, landing))
    )


def file_inventory(spark: SparkSession, landing: str, pattern: str = PARQUET_GLOB) -> DataFrame:
    """Name and size of each landing file; MiB rounded half up to 2 places."""
    files = list_files(spark, landing, pattern)
    # Whole hundredths, so that the size is rounded only once.
    mb = F.expr("(size_bytes * 100 + 524288) DIV 1048576 / 100D")
    return files.select("file_name", "size_bytes", mb.alias("size_mb"))


# --------------------------------------------------------------------------- footers

_ARROW_TO_SPARK = {
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "uint8": "smallint",
    "uint16": "int",
    "uint32": "bigint",
    "float": "float",
    "halffloat": "float",
    "double": "double",
    "string": "string",
    "large_string": "string",
    "bool": "boolean",
    "date32[day]": "date",
    "binary": "binary",
    "large_binary": "binary",
}


def spark_type_name(arrow_type) -> str:
    """Spark SQL type name of a Parquet column as Spark reads it."""
    import pyarrow as pa

    if pa.types.is_timestamp(arrow_type):
        return "timestamp" if arrow_type.tz is not None else "timestamp_ntz"
    if pa.types.is_decimal(arrow_type):
        return f"decimal({arrow_type.precision},{arrow_type.scale})"
    name = str(arrow_type)
    return _ARROW_TO_SPARK.get(name, name)


def _hadoop_to_arrow_path(path: str):
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        rest = path[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return pafs.LocalFileSystem(), rest
    return pafs.FileSystem.from_uri(path)


def _footer_columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq

    for batch in batches:
        rows = []
        for path in batch["path"]:
            fs, inner = _hadoop_to_arrow_path(path)
            schema = pq.read_schema(inner, filesystem=fs)
            for pos, fld in enumerate(schema):
                rows.append((path, pos, fld.name, spark_type_name(fld.type)))
        yield pd.DataFrame(rows, columns=["path", "position", "column_name", "data_type"])


def file_columns(files: DataFrame) -> DataFrame:
    """One row per file and stored column: ``path, position, column_name, data_type``.

    ``files`` needs a ``path`` column; footers are read on the executors.
    """
    from faregrid.session import ensure_importable

    ensure_importable(files.sparkSession)
    schema = "path string, position int, column_name string, data_type string"
    return files.select("path").repartition(F.col("path")).mapInPandas(_footer_columns, schema)


def schema_groups(spark: SparkSession, files: DataFrame) -> list[tuple[str, list[str]]]:
    """Distinct file schemas as (DDL, paths) pairs; only metadata reaches the driver."""
    cols = file_columns(files)
    ddl = cols.groupBy("path").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("position", "column_name", "data_type"))),
                lambda c: F.concat(F.lit("`"), c["column_name"], F.lit("` "), c["data_type"]),
            ),
            ", ",
        ).alias("ddl")
    )
    grouped = ddl.groupBy("ddl").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()
    return sorted((r.ddl, list(r.paths)) for r in grouped)


def read_grouped(spark: SparkSession, groups: list[tuple[str, list[str]]]) -> list[DataFrame]:
    """One DataFrame per schema group, each read with its own stored schema.

    Each keeps the hidden ``_metadata`` column for lineage.
    """
    return [spark.read.schema(ddl).parquet(*paths) for ddl, paths in groups]


def schema_drift(spark: SparkSession, landing: str, pattern: str = PARQUET_GLOB) -> DataFrame:
    """Each landing file's columns with spelling and type, flagging disagreement.

    A normalized (lower-case) name is drifted when it occurs with more than
    one spelling or type across the files, or is missing from some file.
    """
    files = list_files(spark, landing, pattern)
    cols = file_columns(files).join(files.select("path", "file_name"), "path")
    cols = cols.withColumn("normalized_name", F.lower("column_name"))
    n_files = files.count()
    per_name = cols.groupBy("normalized_name").agg(
        F.count_distinct("column_name").alias("spellings"),
        F.count_distinct("data_type").alias("types"),
        F.count_distinct("path").alias("files_with"),
    )
    flagged = per_name.select(
        "normalized_name",
        ((F.col("spellings") > 1) | (F.col("types") > 1) | (F.col("files_with") < F.lit(n_files))).alias("drifted"),
    )
    return cols.join(flagged, "normalized_name").select(
        "file_name", "column_name", "normalized_name", "data_type", "drifted"
    )


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)

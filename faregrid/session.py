"""Spark session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock times in UTC, ANSI semantics,
# adaptive execution to size shuffles and split skewed partitions at run time.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime-settable recommended settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.ui."):
            continue
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "faregrid") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    return builder.getOrCreate()


_SHIPPED_FLAG = "faregrid.python.shipped"


def ensure_importable(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per session.

    Steps that run Python on executors (footer reads, grouped pandas
    functions) need the package there.  If it is not already installed on the
    workers, a zip of it is added with ``addPyFile``, Spark's own way of
    shipping Python code with a job.
    """
    import os
    import tempfile
    import zipfile

    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="faregrid-pyfiles-")
    archive = os.path.join(out_dir, "faregrid.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("faregrid", os.path.relpath(full, pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")

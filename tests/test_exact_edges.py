"""Hand-computed cases at the edges of exact arithmetic, landing sizes, rescue and clustering."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from faregrid.functions import measures
from faregrid.operators import conform
from faregrid.sources import landing


@pytest.mark.parametrize(
    ("values", "total"),
    [([2000000000.125, 1.004], 2000000001.13), ([1e13, 0.004, 0.001], 1e13 + 0.01), ([-123456789012.345, -0.5], -123456789012.85), ([1e16, 1.0], 1e16)],
)
def test_large_values_are_rounded_with_their_group(spark, values, total):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert df.agg(*measures.parts("x", "m")).select(measures.total("m").alias("t")).first().t == total


def test_sizes_are_rounded_once(spark, workdir):
    for name, size in (("a.parquet", 26_214), ("b.parquet", 26_215), ("c.parquet", 1_048_576)):
        with open(f"{workdir}/{name}", "wb") as file:
            file.write(b"x" * size)
    assert [r.size_mb for r in landing.file_inventory(spark, workdir).orderBy("file_name").collect()] == [0.02, 0.03, 1.0]
    with pytest.raises(FileNotFoundError):
        landing.list_files(spark, f"{workdir}/missing")


def test_numbers_too_large_for_a_decimal_keep_their_text(spark):
    df = spark.createDataFrame([(1e30,), (120.0,), (2.5,), (0.0,)], "x double")
    assert [r[0] for r in df.selectExpr(conform.plain_text_sql("x", T.DoubleType())).collect()] == ["1.0E30", "120", "2.5", "0"]

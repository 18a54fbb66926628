"""Reports of the layer builds: rows written, rows per month, cleaning steps and partitions.

The counts are observed while the rows are written, so no build reads its table a second
time.  A report lies in the folder of the version it describes, which readers of
the table skip; a new build brings its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions import rules
from faregrid.operators import conform

FOLDER = "_report"
SCHEMA = "layer string, measure string, pickup_year int, pickup_month int, row_count long"
Line = tuple[str, int | None, int | None]


def _months(period: rules.Period) -> list[tuple[int, int]]:
    """The calendar months that a period touches."""
    day, end = (dt.datetime.fromisoformat(x) for x in (period.start, period.end))
    months = []
    while day < end:
        months.append((day.year, day.month))
        day = (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    return months


def bronze_counts() -> dict[Line, Column]:
    """All rows, and rows per pickup month with years taken together."""
    month = F.month(rules.PICKUP)
    counts: dict[Line, Column] = {("rows", None, None): F.count(F.lit(1))}
    counts[("month_rows", None, None)] = F.count_if(month.isNull())
    return counts | {("month_rows", None, m): F.count_if(month == m) for m in range(1, 13)}


def cleaning_counts(silver_rules: rules.SilverRules) -> dict[Line, Column]:
    """Bronze rows before and after the null drop and after validation."""
    holds = lambda sql: F.count_if(F.coalesce(F.expr(sql), F.lit(False)))
    return {
        ("before_null_drop", None, None): F.count(F.lit(1)),
        ("after_null_drop", None, None): holds(rules.present_sql()),
        ("after_validation", None, None): holds(silver_rules.keep_sql()),
    }


def partition_counts(silver_rules: rules.SilverRules) -> dict[Line, Column]:
    """Rows of each year and month that valid trips can have."""
    own = lambda y, m: (F.col("pickup_year") == y) & (F.col("pickup_month") == m)
    return {("partition_rows", y, m): F.count_if(own(y, m)) for y, m in _months(silver_rules.period)}


def columns(counts: dict[Line, Column]) -> list[Column]:
    """The counts as columns to observe, named by their place."""
    return [column.alias(f"n{i}") for i, column in enumerate(counts.values())]


def lines(counts: dict[Line, Column], seen: dict[str, int]) -> dict[Line, int]:
    """What was observed for each count."""
    return {line: seen[f"n{i}"] for i, line in enumerate(counts)}


def store(spark: SparkSession, version: str, layer: str, found: dict[Line, int]) -> None:
    """Store the report of a layer's version with it.  Months and partitions without rows have no line."""
    kept = [(layer, *line, n) for line, n in found.items() if n or not line[0].endswith(("month_rows", "partition_rows"))]
    spark.createDataFrame(kept, SCHEMA).coalesce(1).write.json(f"{version}/{FOLDER}")


def read(spark: SparkSession, *versions: str) -> DataFrame:
    """The reports stored with these versions."""
    return conform.union_by_name([spark.read.schema(SCHEMA).json(f"{v}/{FOLDER}") for v in versions])

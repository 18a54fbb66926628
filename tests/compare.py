"""Helpers comparing Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["yellow_trips", "yellow_trips_early", "yellow_trips_nofee", "yellow_trips_late", "taxi_zones"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, folder: str, sql: str, digits: int = 6, ordered: bool = False) -> None:
    """Same columns, and the same rows as multisets (floats to ``digits`` places)."""
    cols, expected = duck_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        assert [tuple(_norm(v, digits) for v in r) for r in got] == [
            tuple(_norm(v, digits) for v in r) for r in expected
        ]
    a, b = multiset(got, digits), multiset(expected, digits)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; spark only {only_spark}; duckdb only {only_duck}")

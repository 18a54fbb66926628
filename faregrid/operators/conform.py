"""Conforming drifted trip files to the Bronze contract.

Each input is one group of files sharing a physical schema.  Names are
lower-cased, columns are converted to the contract types, missing columns
become typed NULLs, and the groups are unioned by name.  A conversion keeps
every value that fits exactly (a ``bigint`` id 7 becomes ``int`` 7) and turns
one that does not (an id beyond 32 bits, a fractional count bound for an
integer) into NULL, remembering the original value for ``_rescued_data``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid import schemas


class ColumnCollisionError(ValueError):
    """Two columns of one input differ only in case."""


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name; refuse names that would collide."""
    lowered = [c.lower() for c in df.columns]
    dupes = sorted({c for c in lowered if lowered.count(c) > 1})
    if dupes:
        raise ColumnCollisionError(f"columns differ only in case: {dupes}")
    return df.toDF(*lowered)


def q(name: str) -> str:
    """A backquoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def exact_cast_sql(x: str, source: T.DataType, target: T.DataType) -> str:
    """SQL converting ``x`` to ``target`` when the value survives the round trip, else NULL."""
    if source == target:
        return x
    t, s = target.simpleString(), source.simpleString()
    converted = f"try_cast({x} AS {t})"
    if isinstance(target, T.StringType) or isinstance(source, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return converted
    return f"CASE WHEN try_cast({converted} AS {s}) = {x} THEN {converted} END"


def exact_cast(col: str, source: T.DataType, target: T.DataType) -> Column:
    """:func:`exact_cast_sql` as a Column; ``col`` is a column name."""
    return F.expr(exact_cast_sql(q(col), source, target))


def plain_text_sql(x: str, dtype: T.DataType) -> str:
    """Decimal text without exponent or grouping; doubles of 1e28 and more keep their exponent."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return (
            f"CASE WHEN isnan({x}) OR abs({x}) = double('inf') THEN CAST({x} AS STRING)"
            f" ELSE coalesce(regexp_replace(CAST(try_cast({x} AS DECIMAL(38,10)) AS STRING), '\\\\.0+$|(\\\\.[0-9]*[1-9])0+$', '$1'), CAST({x} AS STRING)) END"
        )
    return f"CAST({x} AS STRING)"


def _typed(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def conform_sql(
    have: dict[str, T.DataType],
    contract: list[tuple[str, T.DataType]] | None = None,
    keep_extra: bool = True,
) -> tuple[list[str], str]:
    """SQL converting a name-normalized frame with columns ``have`` to the contract.

    Returns the projected expressions (contract order, then any extra columns
    unchanged) and a ``_rescued_data`` expression: a JSON object of the
    original text of every value that did not fit, NULL when all fit.
    """
    contract = schemas.BRONZE_BUSINESS if contract is None else contract
    cols: list[str] = []
    rescued: list[str] = []
    for name, target in contract:
        if name not in have:
            cols.append(f"CAST(NULL AS {target.simpleString()}) AS {q(name)}")
            continue
        src = have[name]
        converted = exact_cast_sql(q(name), src, target)
        cols.append(f"{converted} AS {q(name)}")
        if src != target:
            rescued.append(
                f"CASE WHEN {q(name)} IS NOT NULL AND ({converted}) IS NULL"
                f" THEN named_struct('k', '{name}', 'v', {plain_text_sql(q(name), src)}) END"
            )
    names = {n for n, _ in contract}
    if keep_extra:
        cols.extend(q(c) for c in have if c not in names and not c.startswith("_"))
    if rescued:
        entries = f"filter(array({', '.join(rescued)}), e -> e IS NOT NULL)"
        text = f"CASE WHEN size({entries}) > 0 THEN to_json(map_from_entries({entries})) END"
    else:
        text = "CAST(NULL AS STRING)"
    return cols, text


def conform(df: DataFrame, contract: list[tuple[str, T.DataType]] | None = None) -> DataFrame:
    """Lower-case names and convert to the Bronze business types (no lineage)."""
    named = normalize_names(df)
    cols, _ = conform_sql(_typed(named), contract)
    return named.selectExpr(*cols)


def union_by_name(frames: list[DataFrame], empty_schema: T.StructType | None = None, spark=None) -> DataFrame:
    """Bag union aligned on names, absent columns filled with NULL.

    An empty list gives an empty frame of ``empty_schema``.
    """
    if not frames:
        if empty_schema is None or spark is None:
            raise ValueError("an empty union needs a schema and a session")
        return spark.createDataFrame([], empty_schema)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


BATCH_LINEAGE_SQL = ["current_timestamp() AS _ingested_at", "_metadata.file_path AS _source_file"]
FILE_LINEAGE_SQL = BATCH_LINEAGE_SQL + [
    "_metadata.file_size AS _file_size",
    "_metadata.file_modification_time AS _file_modified",
]


def conform_file_group(
    df: DataFrame,
    lineage: str = "batch",
    contract: list[tuple[str, T.DataType]] | None = None,
) -> DataFrame:
    """Conform one same-schema file group read from storage, adding lineage.

    ``lineage`` is ``"none"``, ``"batch"`` (ingest time, source file) or
    ``"stream"`` (also file size, modification time and ``_rescued_data``).
    Lineage is taken before the union, as ``_metadata`` does not survive one.
    """
    lowered = [c.lower() for c in df.columns]
    dupes = sorted({c for c in lowered if lowered.count(c) > 1})
    if dupes:
        raise ColumnCollisionError(f"columns differ only in case: {dupes}")
    meta = {"batch": BATCH_LINEAGE_SQL, "stream": FILE_LINEAGE_SQL}.get(lineage, [])
    named = df.selectExpr(*[f"{q(c)} AS {q(c.lower())}" for c in df.columns], *meta)
    have = {f.name: f.dataType for f in named.schema.fields}
    cols, rescued = conform_sql(have, contract)
    lineage_cols = [c for c in ("_ingested_at", "_source_file", "_file_size", "_file_modified") if c in have]
    extra = [f"{rescued} AS _rescued_data"] if lineage == "stream" else []
    return named.selectExpr(*cols, *lineage_cols, *extra)


def rescued_values(df: DataFrame, contract: list[tuple[str, T.DataType]] | None = None) -> DataFrame:
    """One row per non-NULL value of a name-normalized frame that cannot take its type.

    Columns: ``column_name``, ``original_value`` (decimal text) and the
    row's pickup and dropoff times.
    """
    contract = schemas.BRONZE_BUSINESS if contract is None else contract
    have = _typed(df)
    lost = []
    for name, target in contract:
        if name not in have or have[name] == target:
            continue
        converted = exact_cast_sql(q(name), have[name], target)
        lost.append(
            f"CASE WHEN {q(name)} IS NOT NULL AND ({converted}) IS NULL THEN named_struct("
            f"'column_name', '{name}', 'original_value', {plain_text_sql(q(name), have[name])}) END"
        )
    times = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]
    if not lost:
        return df.selectExpr(
            "CAST(NULL AS STRING) AS column_name", "CAST(NULL AS STRING) AS original_value", *times
        ).filter(F.lit(False))
    exploded = df.selectExpr(f"explode(filter(array({', '.join(lost)}), e -> e IS NOT NULL)) AS v", *times)
    return exploded.selectExpr("v.column_name", "v.original_value", *times)

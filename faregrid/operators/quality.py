"""Data-quality audits that return DataFrames instead of printing.

Audits that need several counts over one table compute them in a single
aggregate (``count_if`` per rule) rather than one action per count, so a
funnel over Bronze is one scan with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid import schemas
from faregrid.functions import duck, rules
from faregrid.functions.rules import PICKUP


def _count_if(cond: str) -> Column:
    """Rows where the SQL condition holds (NULL counts as false)."""
    return F.expr(f"count_if({rules.holds_sql(cond)})")


# --------------------------------------------------------------------------- shape and lineage


def table_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, columns and distinct ``_source_file`` values (a NULL counts as one)."""
    if "_source_file" in df.columns:
        has_null = F.coalesce(F.max(F.col("_source_file").isNull().cast("int")), F.lit(0))
        files = (F.count_distinct(F.col("_source_file")) + has_null).cast("bigint")
    else:
        files = F.lit(None).cast("bigint")
    return df.agg(F.count(F.lit(1)).alias("row_count"), files.alias("source_files")).select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        "source_files",
    )


def lineage_null_check(bronze: DataFrame) -> DataFrame:
    return bronze.agg(
        _count_if("_ingested_at IS NULL").alias("null_ingested_at"),
        _count_if("_source_file IS NULL").alias("null_source_file"),
    )


def source_files(bronze: DataFrame) -> DataFrame:
    return bronze.select("_source_file").distinct()


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count of every column in one pass, one row per column in table order."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[_count_if(f"`{c}` IS NULL").alias(f"__n{i}") for i, c in enumerate(df.columns)],
    )
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(F.inline(entries), F.col("__rows").alias("total_rows")).select(
        "column_name", "null_count", "total_rows"
    )


NUMERIC_COLUMNS = ["fare_amount", "trip_distance", "passenger_count", "total_amount"]


def numeric_summary(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Typed min, max, mean and non-NULL count per column; NaN is largest and poisons the mean."""
    cols = NUMERIC_COLUMNS if cols is None else cols
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.min(x).alias(f"__min{i}"),
            F.max(x).alias(f"__max{i}"),
            F.avg(x).alias(f"__avg{i}"),
            F.count(x).alias(f"__cnt{i}"),
        ]
    row = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__min{i}").alias("min_value"),
                F.col(f"__max{i}").alias("max_value"),
                F.col(f"__avg{i}").alias("mean_value"),
                F.col(f"__cnt{i}").alias("non_null_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return row.select(F.inline(entries))


def _null_safe_key(df: DataFrame, cols: list[str]) -> list[Column]:
    """Grouping keys under which NULL equals NULL and NaN equals NaN (Spark groups both so)."""
    return [F.col(f"`{c}`") for c in cols]


def duplicate_check(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Total rows, distinct rows over ``cols`` (all by default) and their difference.

    One shuffle: a ``groupBy`` on the chosen columns with partial counts,
    then a global sum.  Nothing is removed.
    """
    cols = df.columns if cols is None else cols
    groups = df.groupBy(*_null_safe_key(df, cols)).agg(F.count(F.lit(1)).alias("__copies"))
    return groups.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select("total_rows", "distinct_rows", (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"))


# --------------------------------------------------------------------------- per month


def rows_per_month(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(F.month(PICKUP).alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("total_rows"))
        .orderBy(F.col("pickup_month").asc_nulls_first())
    )


def nulls_by_month(df: DataFrame, columns: dict[str, str], by: list[Column] | None = None) -> DataFrame:
    """Rows and NULL counts of chosen columns per pickup month (year ignored).

    ``columns`` maps output names to input columns; ``by`` adds leading keys.
    """
    keys = list(by or []) + [F.month(PICKUP).alias("pickup_month")]
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[_count_if(f"{src} IS NULL").alias(name) for name, src in columns.items()],
    )
    order = [F.col(k).asc_nulls_first() for k in out.columns[: len(keys)]]
    return out.orderBy(*order)


ATTRIBUTE_NULLS = {
    "null_airport_fee": "airport_fee",
    "null_vendor_id": "vendorid",
    "null_passenger_count": "passenger_count",
}
KEY_NULLS = {"null_pulocationid": "pulocationid", "null_dolocationid": "dolocationid"}


def attribute_nulls_by_month(df: DataFrame) -> DataFrame:
    return nulls_by_month(df, ATTRIBUTE_NULLS)


def key_nulls_by_month(df: DataFrame) -> DataFrame:
    return nulls_by_month(df, KEY_NULLS)


def drift_by_delivery(tagged: DataFrame) -> DataFrame:
    """Rows and key or attribute NULLs per delivery and pickup month."""
    return nulls_by_month(tagged, {**ATTRIBUTE_NULLS, **KEY_NULLS}, by=[F.col("delivery")])


def out_of_period(df: DataFrame, period: rules.Period | None = None) -> DataFrame:
    """Trips with a pickup outside the period, per pickup year and month."""
    period = rules.DEFAULT_PERIOD if period is None else period
    outside = df.filter(f"{PICKUP} IS NOT NULL AND NOT {period.contains_sql(PICKUP)}")
    return (
        outside.groupBy(F.year(PICKUP).alias("pickup_year"), F.month(PICKUP).alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("trips"), _count_if(rules.present_sql()).alias("located_trips"))
        .orderBy("pickup_year", "pickup_month")
    )


def delivery_month_matrix(tagged: DataFrame) -> DataFrame:
    """Each delivery's rows per pickup year and month, and their share of the delivery."""
    from pyspark.sql import Window

    counts = tagged.groupBy(
        "delivery", F.year(PICKUP).alias("pickup_year"), F.month(PICKUP).alias("pickup_month")
    ).agg(F.count(F.lit(1)).alias("trips"))
    # The window runs over the small per-month counts, one partition per delivery.
    per_delivery = Window.partitionBy("delivery")
    return counts.select(
        "delivery",
        "pickup_year",
        "pickup_month",
        "trips",
        (F.col("trips") / F.sum("trips").over(per_delivery)).alias("share"),
    )


# --------------------------------------------------------------------------- funnels


def cleaning_funnel(bronze: DataFrame, silver_rules: rules.SilverRules | None = None) -> DataFrame:
    """Rows before and after the null drop, rows removed, rows after validation."""
    silver_rules = rules.SilverRules() if silver_rules is None else silver_rules
    return bronze.agg(
        F.count(F.lit(1)).alias("before_null_drop"),
        _count_if(rules.present_sql()).alias("after_null_drop"),
        _count_if(silver_rules.keep_sql()).alias("after_validation"),
    ).select(
        "before_null_drop",
        "after_null_drop",
        (F.col("before_null_drop") - F.col("after_null_drop")).alias("null_rows_removed"),
        "after_validation",
    )


def strict_funnel(bronze: DataFrame) -> DataFrame:
    """Rows surviving the closing audit's stricter presence and value rules."""
    present = rules.strict_present_sql()
    return bronze.agg(
        F.count(F.lit(1)).alias("bronze_total"),
        _count_if(present).alias("after_nulls"),
        _count_if(f"{present} AND {rules.strict_rules_sql()}").alias("after_rules"),
    ).select(
        "bronze_total",
        "after_nulls",
        "after_rules",
        (F.col("bronze_total") - F.col("after_nulls")).alias("null_removed"),
        (F.col("after_nulls") - F.col("after_rules")).alias("rule_removed"),
    )


def partition_listing(silver: DataFrame) -> DataFrame:
    return (
        silver.select(F.col("pickup_year").cast("int"), F.col("pickup_month").cast("int"))
        .distinct()
        .orderBy("pickup_year", "pickup_month")
    )


def silver_audit(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Silver rows, columns and partitions, and the strict funnel over Bronze, one row per metric."""
    s = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_distinct(F.struct("pickup_year", "pickup_month")).alias("partitions"),
    )
    f = strict_funnel(bronze)
    metrics = ["silver_rows", "silver_columns", "partitions", "bronze_total", "after_nulls", "after_rules",
               "null_removed", "rule_removed"]
    both = s.withColumn("silver_columns", F.lit(len(silver.columns)).cast("bigint")).unionByName(
        f.select(*[F.lit(None).cast("bigint").alias(c) for c in ("silver_rows", "partitions", "silver_columns")],
                 *f.columns),
        allowMissingColumns=True,
    )
    summed = both.agg(*[F.sum(c).cast("bigint").alias(c) for c in metrics])
    return summed.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics]))
    )


# --------------------------------------------------------------------------- schema and keys


def schema_check(df: DataFrame, contract: list[tuple[str, T.DataType]] | None = None) -> DataFrame:
    """Stored columns against a contract: ok, missing, unexpected or type_mismatch."""
    contract = schemas.BRONZE if contract is None else contract
    spark = df.sparkSession
    expected = {n.lower(): t.simpleString() for n, t in contract}
    actual = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for name in list(expected) + [n for n in actual if n not in expected]:
        e, a = expected.get(name), actual.get(name)
        status = "ok" if e == a else "missing" if a is None else "unexpected" if e is None else "type_mismatch"
        rows.append((name, e, a, status))
    return spark.createDataFrame(rows, "column_name string, expected_type string, actual_type string, status string")


class SchemaCheckError(ValueError):
    """A stored layer does not match its contract."""


def require_schema(df: DataFrame, contract: list[tuple[str, T.DataType]] | None = None) -> DataFrame:
    """The check rows, after failing if any column is not ok."""
    check = schema_check(df, contract)
    bad = [r for r in check.collect() if r.status != "ok"]
    if bad:
        raise SchemaCheckError("; ".join(f"{r.column_name}: {r.status}" for r in bad))
    return check


def unmatched_location_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Non-NULL pickup or dropoff ids matching no zone, with the trips using each.

    Counts are aggregated per id first, so the anti-join sees at most one row
    per distinct id and role however skewed the trips are.
    """
    ids = trips.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pulocationid").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dolocationid").alias("location_id")),
            )
        ).alias("r")
    ).select("r.role", "r.location_id")
    counted = ids.filter(F.col("location_id").isNotNull()).groupBy("role", "location_id").agg(
        F.count(F.lit(1)).alias("trips")
    )
    known = zones.select(F.col("location_id").cast("int").alias("location_id")).distinct()
    return counted.join(known, "location_id", "left_anti").select(
        "role", F.col("location_id").cast("int").alias("location_id"), "trips"
    )


def gold_reconciliation(
    bronze_rows: DataFrame, silver: DataFrame, rejected: DataFrame, marts: dict[str, DataFrame]
) -> DataFrame:
    """Cross-layer checks: each mart's trips sum to Silver; Silver plus rejects equal Bronze."""
    counts = [
        bronze_rows.agg(F.count(F.lit(1)).alias("v")).select(F.lit("bronze").alias("k"), "v"),
        silver.agg(F.count(F.lit(1)).alias("v")).select(F.lit("silver").alias("k"), "v"),
        rejected.agg(F.count(F.lit(1)).alias("v")).select(F.lit("rejected").alias("k"), "v"),
    ]
    for name, mart in marts.items():
        counts.append(
            mart.agg(F.coalesce(F.sum("total_trips"), F.lit(0)).cast("bigint").alias("v")).select(
                F.lit(name).alias("k"), "v"
            )
        )
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    wide = union.groupBy().pivot("k", ["bronze", "silver", "rejected", *marts]).agg(F.first("v"))
    checks = [
        F.struct(F.lit(f"{m}_trips").alias("check_name"), F.col("silver").alias("expected"), F.col(m).alias("actual"))
        for m in marts
    ] + [
        F.struct(
            F.lit("funnel").alias("check_name"),
            F.col("bronze").alias("expected"),
            (F.col("silver") + F.col("rejected")).alias("actual"),
        )
    ]
    return wide.select(F.inline(F.array(*checks))).select(
        "check_name",
        F.col("expected").cast("bigint"),
        F.col("actual").cast("bigint"),
        (F.col("expected") == F.col("actual")).alias("ok"),
    )


def bronze_audit(bronze: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NULL counts, key-measure statistics and whole-row duplicates as (check, column_name, value)."""
    nulls = null_profile(bronze).select(
        F.lit("null_count").alias("check"), "column_name", F.col("null_count").cast("double").alias("value")
    )
    stats = numeric_summary(bronze, cols)
    stat_rows = stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(k).alias("check"), F.col("column_name"), F.col(v).cast("double").alias("value"))
                    for k, v in (("min", "min_value"), ("max", "max_value"), ("mean", "mean_value"),
                                 ("count", "non_null_count"))
                ]
            )
        )
    )
    dup = duplicate_check(bronze).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(k).alias("check"), F.lit("*").alias("column_name"), F.col(v).cast("double").alias("value"))
                    for k, v in (("rows", "total_rows"), ("distinct_rows", "distinct_rows"), ("duplicates", "duplicate_rows"))
                ]
            )
        )
    )
    return nulls.unionByName(stat_rows).unionByName(dup)


def route_parity(batch: DataFrame, stream: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Multiset comparison of two loads on the business columns.

    Both sides are unioned with a side marker and grouped once on the
    business columns (NULL equal to NULL, NaN equal to NaN), so a heavily
    repeated row is combined map-side instead of joined pairwise.
    """
    cols = schemas.BUSINESS_COLUMNS if cols is None else cols
    both = batch.selectExpr(*cols, "1 AS __b", "0 AS __s").unionByName(stream.selectExpr(*cols, "0 AS __b", "1 AS __s"))
    per_row = both.groupBy(*cols).agg(F.expr("sum(__b) AS b"), F.expr("sum(__s) AS s"))
    return per_row.agg(
        F.expr("CAST(coalesce(sum(b), 0) AS BIGINT) AS batch_rows"),
        F.expr("CAST(coalesce(sum(s), 0) AS BIGINT) AS stream_rows"),
        F.expr("CAST(coalesce(sum(greatest(b - s, 0)), 0) AS BIGINT) AS only_in_batch"),
        F.expr("CAST(coalesce(sum(greatest(s - b, 0)), 0) AS BIGINT) AS only_in_stream"),
    ).selectExpr("*", "only_in_batch = 0 AND only_in_stream = 0 AS equal")


def stale_groups(name: str, stored: DataFrame, current: DataFrame, keys: list[str]) -> DataFrame:
    """How a stored mart differs from the one that Silver would give now, in groups; NULL equals NULL, NaN equals NaN."""
    measures_ = [c for c in current.columns if c not in keys]
    side = lambda df, old: df.select(*keys, F.lit(old).alias("old"), F.struct(*measures_).alias("measures"))
    groups = side(stored, True).union(side(current, False)).groupBy(*keys).agg(
        F.max(F.when(F.col("old"), F.col("measures"))).alias("was"), F.max(F.when(~F.col("old"), F.col("measures"))).alias("now")
    )
    counts = groups.selectExpr(
        "count(was) AS stored_groups", "count(now) AS current_groups", "count_if(was IS NULL) AS missing",
        "count_if(now IS NULL) AS obsolete", "count_if(was IS NOT NULL AND now IS NOT NULL AND NOT was <=> now) AS changed",
    )
    return counts.selectExpr(f"'{name}' AS mart", "*", "missing + obsolete + changed > 0 AS stale")


# --------------------------------------------------------------------------- DuckDB statements

_BRONZE = duck.CONFORMED_TRIPS

NULL_PROFILE_SQL = duck.over_conformed(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS total_rows "
        "FROM bronze"
        for c in schemas.BUSINESS_COLUMNS
    )
)

NUMERIC_SUMMARY_SQL = duck.over_conformed(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, min(CAST({c} AS DOUBLE)) AS min_value, max(CAST({c} AS DOUBLE)) AS max_value, "
        f"avg(CAST({c} AS DOUBLE)) AS mean_value, count({c}) AS non_null_count FROM bronze"
        for c in NUMERIC_COLUMNS
    )
)

ROWS_PER_MONTH_SQL = duck.over_conformed(
    "SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS total_rows "
    "FROM bronze GROUP BY 1 ORDER BY 1 NULLS FIRST"
)


def _nulls_sql(columns: dict[str, str], lead: str = "") -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE {src} IS NULL) AS {name}" for name, src in columns.items())
    keys = f"{lead}CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month"
    n = 2 if lead else 1
    group = ", ".join(str(i) for i in range(1, n + 1))
    return f"SELECT {keys}, count(*) AS total_rows, {counts} FROM bronze GROUP BY {group} ORDER BY {group}"


ATTRIBUTE_NULLS_BY_MONTH_SQL = duck.over_conformed(_nulls_sql(ATTRIBUTE_NULLS))
KEY_NULLS_BY_MONTH_SQL = duck.over_conformed(_nulls_sql(KEY_NULLS))
SILVER_DRIFT_DIAGNOSTIC_SQL = duck.over_conformed(
    _nulls_sql({**ATTRIBUTE_NULLS, **KEY_NULLS}, lead="delivery, "), tagged=True
)

CLEANING_FUNNEL_SQL = duck.over_conformed(
    f"""SELECT count(*) AS before_null_drop,
  count(*) FILTER (WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL) AS after_null_drop,
  count(*) - count(*) FILTER (WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL) AS null_rows_removed,
  count(*) FILTER (WHERE {duck.SILVER_KEEP}) AS after_validation
FROM bronze"""
)

_STRICT_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in rules.STRICT_REQUIRED)
_STRICT_RULES = (
    "fare_amount > 0 AND total_amount > 0 AND trip_distance > 0 AND passenger_count >= 1 AND passenger_count <= 6 "
    "AND tpep_pickup_datetime < tpep_dropoff_datetime"
)

STRICT_FUNNEL_SQL = duck.over_conformed(
    f"""SELECT bronze_total, after_nulls, after_rules, bronze_total - after_nulls AS null_removed,
  after_nulls - after_rules AS rule_removed
FROM (SELECT count(*) AS bronze_total, count(*) FILTER (WHERE {_STRICT_PRESENT}) AS after_nulls,
  count(*) FILTER (WHERE {_STRICT_PRESENT} AND {_STRICT_RULES}) AS after_rules FROM bronze)"""
)

OUT_OF_PERIOD_TRIPS_SQL = duck.over_conformed(
    """SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS trips,
  count(*) FILTER (WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL) AS located_trips
FROM bronze WHERE tpep_pickup_datetime < TIMESTAMP '2023-01-01 00:00:00'
  OR tpep_pickup_datetime >= TIMESTAMP '2023-07-01 00:00:00'
GROUP BY 1, 2 ORDER BY 1, 2"""
)

DELIVERY_MONTH_MATRIX_SQL = duck.over_conformed(
    """SELECT delivery, pickup_year, pickup_month, trips, trips / sum(trips) OVER (PARTITION BY delivery) AS share
FROM (SELECT delivery, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS trips FROM bronze GROUP BY 1, 2, 3)""",
    tagged=True,
)

UNMATCHED_LOCATION_IDS_SQL = duck.over_conformed(
    """SELECT role, location_id, count(*) AS trips FROM (
  SELECT 'pickup' AS role, pulocationid AS location_id FROM bronze
  UNION ALL SELECT 'dropoff' AS role, dolocationid AS location_id FROM bronze) r
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1, 2"""
)

CONFORMED_TRIPS_SQL = _BRONZE
TRIPS_WITH_LOCATION_SQL = f"SELECT * FROM ({_BRONZE}) WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL"
VALID_TRIPS_SQL = duck.VALID_TRIPS

_REASON = (
    "CASE WHEN pulocationid IS NULL OR dolocationid IS NULL THEN 'null_location' "
    "WHEN NOT coalesce(fare_amount > 0, false) THEN 'fare' "
    "WHEN NOT coalesce(total_amount > 0, false) THEN 'total' "
    "WHEN NOT coalesce(trip_distance > 0, false) THEN 'distance' "
    "WHEN passenger_count IS NOT NULL AND NOT (passenger_count >= 1 AND passenger_count <= 6) THEN 'passengers' "
    "WHEN NOT coalesce(tpep_pickup_datetime < tpep_dropoff_datetime, false) THEN 'time_order' "
    "WHEN NOT coalesce(tpep_pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00' "
    "AND tpep_pickup_datetime < TIMESTAMP '2023-07-01 00:00:00', false) THEN 'period' END"
)
REJECTED_TRIPS_SQL = f"SELECT * FROM (SELECT *, {_REASON} AS reject_reason FROM ({_BRONZE})) WHERE reject_reason IS NOT NULL"

ZONE_DIMENSION_SQL = (
    "SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones"
)

PARTITION_LISTING_SQL = duck.over_silver(
    "SELECT DISTINCT pickup_year, pickup_month FROM silver ORDER BY 1, 2"
)


def quarantine_summary(tagged: DataFrame, silver_rules: rules.SilverRules | None = None) -> DataFrame:
    """Rejected rows per delivery, pickup year and month, and first failing rule, with their share.

    One labelled aggregate over the tagged deliveries; ``share`` is the
    fraction of that delivery-month's rows rejected for that reason.
    """
    silver_rules = rules.SilverRules() if silver_rules is None else silver_rules
    from pyspark.sql import Window

    labelled = tagged.selectExpr(
        "delivery", f"year({PICKUP}) AS pickup_year", f"month({PICKUP}) AS pickup_month",
        f"{silver_rules.first_failure_sql()} AS reject_reason",
    )
    counts = labelled.groupBy("delivery", "pickup_year", "pickup_month", "reject_reason").agg(
        F.count(F.lit(1)).alias("rows")
    )
    # The window runs over the small per-month counts, one partition per delivery-month.
    per_month = Window.partitionBy("delivery", "pickup_year", "pickup_month")
    return counts.select(
        "delivery", "pickup_year", "pickup_month", "reject_reason", "rows",
        (F.col("rows") / F.sum("rows").over(per_month)).alias("share"),
    ).filter(F.col("reject_reason").isNotNull())


QUARANTINE_SUMMARY_SQL = duck.over_conformed(
    f"""SELECT delivery, pickup_year, pickup_month, reject_reason, rows, share FROM (
  SELECT delivery, pickup_year, pickup_month, reject_reason, count(*) AS rows,
    count(*) / sum(count(*)) OVER (PARTITION BY delivery, pickup_year, pickup_month) AS share
  FROM (SELECT delivery, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
    CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, {_REASON} AS reject_reason FROM bronze)
  GROUP BY 1, 2, 3, 4) WHERE reject_reason IS NOT NULL""",
    tagged=True,
)


# --------------------------------------------------------------------------- two tables against each other


def surplus(a: DataFrame, b: DataFrame) -> DataFrame:
    """Each different row of two tables with ``surplus``: how many more copies ``a`` has than ``b``.

    Both need the same columns.  NULL equals NULL and NaN equals NaN.
    """
    columns = [F.col(f"`{c}`") for c in a.columns]
    both = a.select(*columns, F.lit(1).alias("__n")).unionByName(b.select(*columns, F.lit(-1).alias("__n")))
    return both.groupBy(*columns).agg(F.sum("__n").alias("surplus"))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often."""
    return a.columns == b.columns and surplus(a, b).where("surplus != 0").isEmpty()

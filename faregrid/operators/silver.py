"""Bronze to Silver: validate, type, derive and zone-enrich trips.

The steps are separate functions so that audits can count each one, but a
Silver build chains them into one plan: the two filters merge and reach the
Parquet scan, the casts and derived columns fuse into one projection, and the
two lookups are broadcast hash joins inside the same stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid import schemas
from faregrid.functions import rules, timeparts
from faregrid.sources import zones as zone_src


def drop_null_keys(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Trips with every location key present; ids without a zone are kept."""
    return df.filter(rules.present_sql(keys))


def apply_business_rules(df: DataFrame, silver_rules: rules.SilverRules | None = None) -> DataFrame:
    """Positive fare, total and distance; passengers NULL or 1-6; time order; period."""
    silver_rules = rules.SilverRules() if silver_rules is None else silver_rules
    return df.filter(silver_rules.business_sql())


def valid_trips(df: DataFrame, silver_rules: rules.SilverRules | None = None) -> DataFrame:
    """Both cleaning steps: location keys present, then the business rules."""
    silver_rules = rules.SilverRules() if silver_rules is None else silver_rules
    return df.filter(silver_rules.keep_sql())


def rejected_trips(df: DataFrame, silver_rules: rules.SilverRules | None = None) -> DataFrame:
    """Rows the cleaning drops, with ``reject_reason``, the first failing check."""
    silver_rules = rules.SilverRules() if silver_rules is None else silver_rules
    reason = silver_rules.first_failure_sql()
    return df.selectExpr("*", f"{reason} AS reject_reason").filter("reject_reason IS NOT NULL")


def typed_and_derived(df: DataFrame) -> DataFrame:
    """Narrow codes to int by truncation, add calendar parts and duration, drop the flag."""
    cols = []
    for name in df.columns:
        if name in ("store_and_fwd_flag", "_rescued_data"):
            continue
        if name in schemas.SILVER_INT_COLUMNS:
            cols.append(f"try_cast({name} AS INT) AS {name}")
        else:
            cols.append(f"`{name}`")
    return df.selectExpr(
        *cols,
        f"year({rules.PICKUP}) AS pickup_year",
        f"month({rules.PICKUP}) AS pickup_month",
        f"{timeparts.duration_minutes_sql(rules.PICKUP, rules.DROPOFF)} AS trip_duration_min",
    )


def enrich_zones(df: DataFrame, zones: DataFrame, broadcastable: bool = True) -> DataFrame:
    """Pickup and dropoff borough and zone names; NULL where no zone matches."""
    out = zone_src.enrich(df, zones, "pulocationid", "pickup", broadcastable)
    return zone_src.enrich(out, zones, "dolocationid", "dropoff", broadcastable)


def silver_columns(df: DataFrame) -> list[str]:
    """Silver contract columns first, then any extra columns carried from Bronze."""
    extra = [c for c in df.columns if c not in schemas.SILVER_COLUMNS]
    return [c for c in schemas.SILVER_COLUMNS if c in df.columns] + extra


def build_silver(
    bronze: DataFrame,
    zones: DataFrame,
    silver_rules: rules.SilverRules | None = None,
    broadcastable: bool = True,
) -> DataFrame:
    """Silver rows from Bronze rows: no deduplication, repeats kept.

    ``zones`` is the validated lookup (``location_id, borough, zone, ...``).
    Missing optional columns (such as lineage) are simply absent.
    """
    typed = typed_and_derived(valid_trips(bronze, silver_rules))
    enriched = enrich_zones(typed, zones, broadcastable)
    have = set(enriched.columns)
    cols = []
    for name, dtype in schemas.SILVER:
        if name in have:
            cols.append(f"`{name}`")
        elif name not in ("_ingested_at", "_source_file"):
            cols.append(f"CAST(NULL AS {dtype.simpleString()}) AS {name}")
    cols += [f"`{c}`" for c in enriched.columns if c not in schemas.SILVER_COLUMNS]
    return enriched.selectExpr(*cols)

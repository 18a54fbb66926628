"""Cross-delivery views of the trips: duplicates between deliveries and exact copies in Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid import schemas
from faregrid.functions import duck


def cross_delivery_duplicates(tagged: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct trips present in both of each pair of deliveries.

    One grouping on the business columns collects the set of deliveries
    holding each trip; the set is combined map-side, so a trip repeated many
    times costs one short set per task, never its copies.  Only pairs of the
    deliveries in a trip's set are emitted.
    """
    cols = schemas.BUSINESS_COLUMNS if cols is None else cols
    per_trip = (
        tagged.groupBy(*cols)
        .agg(F.array_sort(F.collect_set("delivery")).alias("ds"))
        .filter(F.size("ds") > 1)
    )
    pairs = per_trip.selectExpr(
        "explode(flatten(transform(ds, (a, i) -> "
        "transform(slice(ds, i + 2, size(ds)), b -> named_struct('delivery_a', a, 'delivery_b', b))))) AS p"
    )
    return pairs.groupBy("p.delivery_a", "p.delivery_b").agg(F.count(F.lit(1)).alias("shared_trips"))


SILVER_TRIP_COLUMNS = [c for c in schemas.SILVER_COLUMNS if c not in ("_ingested_at", "_source_file")]


def silver_exact_dedup(silver: DataFrame) -> DataFrame:
    """One row per distinct Silver trip (lineage ignored) with its number of copies."""
    cols = [c for c in SILVER_TRIP_COLUMNS if c in silver.columns]
    return silver.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


CROSS_DELIVERY_DUPLICATES_SQL = duck.over_conformed(
    f"""SELECT a.delivery AS delivery_a, b.delivery AS delivery_b, count(*) AS shared_trips
FROM (SELECT DISTINCT delivery, {duck.BUSINESS} FROM bronze) a
JOIN (SELECT DISTINCT delivery, {duck.BUSINESS} FROM bronze) b
  ON a.delivery < b.delivery AND """
    + " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in schemas.BUSINESS_COLUMNS)
    + " GROUP BY 1, 2",
    tagged=True,
)

SILVER_EXACT_DEDUP_SQL = duck.over_silver(
    f"SELECT {', '.join(SILVER_TRIP_COLUMNS)}, count(*) AS copies FROM silver GROUP BY ALL"
)

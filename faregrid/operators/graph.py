"""PageRank of zones over the trip flow graph.

Trips are first aggregated into weighted edges (pickup zone -> dropoff zone),
a map-side combined ``groupBy`` whatever the trip volume.  Ranks come from power
iteration, each step one join and one aggregation over the stored edges.

Ranks solve r(v) = (1 - d)/N + d * (sum over u with W(u) > 0 of r(u) w(u,v)/W(u)
+ sum over dangling u of r(u)/N), summing to 1.  What links don't pass on goes to
all zones alike, so a step needs only the sum of what they do pass on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.sources import storage

DAMPING = 0.85
TOLERANCE = 1e-13
MAX_ITERATIONS = 300


def flow_edges(trips: DataFrame, src: str = "pulocationid", dst: str = "dolocationid") -> DataFrame:
    """Weighted edges ``u, v, w`` from trips with both ends known."""
    return (
        trips.filter(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .groupBy(F.col(src).alias("u"), F.col(dst).alias("v"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = TOLERANCE,
             max_iter: int = MAX_ITERATIONS) -> DataFrame:
    """``location_id, rank`` of every node of weighted edges ``u, v, w``.

    Every step is written to the shared working folder, so the plan stays
    short and a lost executor costs at most one step.
    """
    spark = edges.sparkSession
    root = storage.run_root(spark, "pagerank")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(storage.write_snapshot(df, f"{root}/{name}"))

    edges = stored(edges, "edges")
    weights = edges.groupBy("u").agg(F.sum("w").alias("out_weight"))
    shares = edges.join(weights, "u").select("u", "v", (F.col("w") / F.col("out_weight")).alias("share"))
    nodes = edges.select("u").union(edges.select("v")).distinct()
    # A link of each node to itself that passes nothing on keeps nodes without incoming trips.
    own = nodes.select("u", F.col("u").alias("v"), F.lit(0.0).alias("share"), F.lit(True).alias("own"))
    links = stored(shares.withColumn("own", F.lit(False)).union(own), "links")
    flows = links.filter("own").select(F.col("u").alias("id"), F.lit(0.0).alias("flow"))
    n, total = flows.count(), 0.0
    for _ in range(max_iter if n else 0):
        ranks = flows.select(F.col("id").alias("u"), "flow", (F.col("flow") + (1.0 - total) / n).alias("rank"))
        flows = stored(
            links.join(ranks, "u").groupBy(F.col("v").alias("id")).agg(
                (damping * F.sum(F.col("rank") * F.col("share"))).alias("flow"),
                F.max(F.when(F.col("own"), F.col("flow"))).alias("before"),
            ),
            "flows",
        )
        step = flows.agg(F.sum("flow").alias("total"), F.sum(F.abs(F.col("flow") - F.col("before"))).alias("change")).first()
        total = step.total
        if step.change < tol:
            break
    return flows.select(F.col("id").cast("int").alias("location_id"), (F.col("flow") + (1.0 - total) / max(n, 1)).alias("rank"))


def zone_flow_rank(silver: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of every zone id occurring as pickup or dropoff."""
    return pagerank(flow_edges(silver), damping)

"""Mixing sources to target weights, in DataFrame operations only.

Each source gets a share of all words by its weight, limited to a multiple of
its own size.  The shares become whole blocks of equal numbers of words by the
Sainte-Laguë method: blocks go one by one to the source with the highest quotient
share / (2 * blocks so far + 1).  That is the same as rounding share / block for
all sources at once and then settling the few blocks that are left over or
missing by their quotients, so no list of blocks is made.

A source's documents are dealt by a seeded hash to shards of bounded size, and its
blocks are split among these in whole numbers.  Each shard then takes its quota
from its documents in seeded order, again from the start once all are used.
A very large source has many shards and needs no single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregrid.llm.common import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block, the unit of quotas.
BLOCK_WORDS = 64
#: Words of a source's shard, about.
SHARD_WORDS = 2_000_000
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Per source: source_size and target in words.

    Sources in the order of their names, null last, have the weights in turn.
    Where a share exceeds ``most`` times the source, the excess goes to the others
    by weight.  With sources in the order of how soon they reach their limit, one
    pass tells which do.
    """
    every = Window.partitionBy()
    before = Window.orderBy("ratio", "place").rowsBetween(Window.unboundedPreceding, -1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
    sources = sources.withColumn("limit", most * F.col("source_size")).withColumn("ratio", F.col("limit") / F.col("weight"))
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    level = rest / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    sources = sources.withColumn("level", level)
    final = F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(every)
    return sources.withColumn("target", F.coalesce(F.least("limit", F.col("weight") * final), "limit").cast("double")).select("source", "source_size", "target")


def block_quotas(targets: DataFrame, block: int) -> DataFrame:
    """``targets`` with the whole number of blocks that the highest quotients give each source."""
    every = Window.partitionBy()
    share = F.col("target") / block
    rounded = targets.withColumn("blocks", F.floor(share + 0.5))
    rounded = rounded.withColumns({"all": F.round(F.sum(share).over(every)), "sources": F.count("*").over(every), "open": F.round(F.sum(share).over(every)) - F.sum("blocks").over(every)})
    # No source gains or loses more of the open blocks than this.
    most = F.ceil(share * (F.abs("open") + F.col("sources")) / F.greatest("all", F.lit(1))) + 1
    turn = rounded.where("open != 0").withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), most)))
    gains = F.col("open") > 0
    turn = turn.where(gains | (F.col("blocks") > F.col("k")))
    quotient = F.when(gains, -F.col("target") / (2 * (F.col("blocks") + F.col("k")) + 1)).otherwise(F.col("target") / (2 * (F.col("blocks") - F.col("k")) - 1))
    turn = turn.withColumn("rank", F.row_number().over(Window.orderBy(quotient, F.col("source").asc_nulls_last(), "k"))).where(F.col("rank") <= F.abs("open"))
    settled = turn.groupBy("source").agg(F.sum(F.signum("open")).cast("long").alias("more"))
    found = rounded.alias("r").join(settled.alias("s"), F.expr("r.source <=> s.source"), "left")
    return found.select("r.source", "r.source_size", "r.target", (F.col("r.blocks") + F.coalesce("s.more", F.lit(0))).alias("blocks"))


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "source", "text")


def mixed_words(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 17, block: int = BLOCK_WORDS, shard: int = SHARD_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source): doc_id, draw, size, source_size, target and taken.

    ``size`` counts the words of the text, 0 for null or empty; ``target`` is the
    source's share in words; ``taken`` is how many words of the document the mix
    takes, repeats counted, at most ``most`` times its size.  A null source is a
    source of its own; ``draw`` is the seeded hash that
    puts documents in order.  The result depends on the rows and the seed alone.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", words.alias("size"), _draw(seed).alias("draw")), "document-sizes")
    quotas = stored(block_quotas(source_targets(sizes, weights, most), block), "source-quotas")
    placed = sizes.alias("d").join(quotas.alias("q"), F.expr("d.source <=> q.source")).select("d.*", "source_size", "target", "blocks")
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("draw"), F.ceil(F.greatest("source_size", F.lit(1)) / shard)))
    so_far = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    shards = placed.groupBy("source", "shard", "source_size", "blocks").agg(F.sum("size").alias("words")).withColumn("until", F.sum("words").over(so_far))
    # Whole blocks for each shard, which add up to those of the source.
    upto = lambda words: F.floor(F.col("blocks") * words / F.greatest("source_size", F.lit(1)) + 0.5)
    shards = shards.withColumn("quota", F.least((upto(F.col("until")) - upto(F.col("until") - F.col("words"))) * block, most * F.col("words")))
    drawn = placed.alias("d").join(shards.select("source", "shard", "words", "quota").alias("s"), F.expr("d.source <=> s.source and d.shard = s.shard")).select("d.*", "words", "quota")
    order = Window.partitionBy("source", "shard").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rounds = F.floor(F.col("quota") / F.greatest("words", F.lit(1)))
    before = F.sum("size").over(order) - F.col("size")
    once_more = F.greatest(F.lit(0), F.least("size", F.col("quota") - rounds * F.col("words") - before))
    return drawn.select("doc_id", "draw", "size", "source_size", "target", (rounds * F.col("size") + once_more).cast("long").alias("taken"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with sources weighted 5, 2, 1 in turn takes."""
    return mixed_words(documents(spark, folder)).drop("draw")


def mixed_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` (doc_id, text, source and any other columns) as the mix has them: each row as often as it is taken.

    A document of which the mix takes a part, at most one for each shard, comes
    whole if that is half of it or more.  Documents without words stay once.
    """
    times = F.when(F.col("size") == 0, 1).otherwise(F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + 0.5))
    copies = mixed_words(docs, seed=seed).groupBy(F.col("draw").alias("_draw")).agg(F.max(times).cast("int").alias("_times"))
    placed = docs.withColumn("_draw", _draw(seed)).join(copies.where("_times > 0"), "_draw")
    return placed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*(F.col(f"`{c}`") for c in docs.columns))

"""Helpers shared by the corpus operators: hashed words, grouped batches, stored tables, components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.session import ensure_importable
from faregrid.sources import storage

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xD6E8FEB86659FD93)
_32 = np.uint64(32)
_29 = np.uint64(29)

#: Texts that a task takes apart at once.
FEW_ROWS = 500

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps no longer depend on lost executors, and the shuffle files behind
    the table are removed at once.
    """
    spark = df.sparkSession
    path = storage.run_root(spark, name)
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package available on the executors."""
    ensure_importable(df.sparkSession)
    return df.mapInArrow(function, schema)


def few_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for functions that make much more of a text than its bytes."""
    for batch in batches:
        for start in range(0, batch.num_rows, FEW_ROWS):
            yield batch.slice(start, FEW_ROWS)


def utf8(column: pa.Array) -> list[bytes]:
    """The strings of an Arrow column as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and minima of them behave like random ones."""
    x = (x ^ (x >> _32)) * _ODD2
    return (x ^ (x >> _29)) * _ODD


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every n consecutive items; with fewer than n items, one of the whole sequence; without items, none."""
    if not len(hashes):
        return hashes
    size = min(n, len(hashes))
    last = len(hashes) - size + 1
    out = np.full(last, size, np.uint64)
    for j in range(size):
        out = mix(out * _ODD + hashes[j : last + j])
    return out


def signed(x: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as the signed ones that Spark has."""
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of equal ``key`` in sorted batches, each as one table."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def components(edges: DataFrame, name: str) -> DataFrame:
    """Connected components of undirected edges (a, b): (node, component), the component being its smallest node.

    Alternates two steps until the edges stay the same: every node hands its
    smallest neighbour first to its larger, then to its smaller neighbours.
    Paths shorten to stars in a number of steps logarithmic in their length.
    The minima are combined map-side and joined back, so a node with very many
    neighbours is split like any skewed join key.
    """

    def least(both: DataFrame) -> DataFrame:
        return both.join(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "a")

    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), name)
    state = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = least(large)
        small = small.select("a", F.col("m").alias("b")).union(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
        now = stored(small.where("a > b").distinct(), name)
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    covered = 1
    while 2 * covered <= width:
        x = np.minimum(x[: max(0, len(x) - covered)], x[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(x[: max(0, len(x) - rest)], x[rest:]) if rest else x


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the half-open spans."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps)[:size] > 0


#: Documents without an id count as later than all others.
LAST_ID = 2**63 - 1


def with_order_id(docs: DataFrame, *more) -> DataFrame:
    """doc_id, text and the id that orders documents: their own, or the last one where it is null."""
    return docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), *more)

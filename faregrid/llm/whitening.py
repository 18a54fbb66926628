"""Whitening of embeddings: their principal components, and vectors whose components are uncorrelated with variance one.

The covariance is gathered in parallel, over every different vector once, so that
copies don't count.  What is left for one machine depends on the number of
dimensions alone:

* a pivoted Cholesky factorisation turns the centred scatter into a triangular
  factor, and stops at dimensions that depend on others;
* one-sided Jacobi rotations make the columns of this factor orthogonal.  Their
  squared norms are then the eigenvalues and the normalised columns the components.

Working on the factor instead of the scatter keeps small eigenvalues accurate.

Vectors are scaled and rounded down to whole numbers first, so equal vectors stay
equal and sums are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.common import map_batches, stored

#: Whole steps in one unit of an embedding's entries.
STEPS = 256
#: Larger whole numbers don't fit a double exactly.
LARGEST = 2.0**53
SWEEPS = 60


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor G with G G' = scatter and as many columns as the scatter has rank.

    Each step takes the dimension with the most variance left, and the last one comes
    where only rounding errors remain.  In the order of these pivots G is triangular.
    """
    rest, columns = scatter.copy(), []
    least = 8 * len(rest) * np.finfo(float).eps * np.diag(rest).max(initial=0.0)
    while len(columns) < len(rest) and rest.diagonal().max() > least:
        pivot = int(rest.diagonal().argmax())
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).T.reshape(len(rest), len(columns))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor with its columns rotated in pairs until all are orthogonal, by falling norm.

    Pairs that share no column are rotated together.  After a sweep every column has
    met every other one.
    """
    columns = factor.copy()
    size = columns.shape[1]
    ring = np.array([*range(size), *[-1] * (size % 2)])
    for _ in range(SWEEPS):
        turned = False
        for _ in range(len(ring) - 1):
            p, q = ring[: len(ring) // 2], ring[: len(ring) // 2 - 1 : -1]
            p, q = p[(p >= 0) & (q >= 0)], q[(p >= 0) & (q >= 0)]
            a, b = columns[:, p], columns[:, q]
            across, long, other = (a * b).sum(0), (a * a).sum(0), (b * b).sum(0)
            far = np.abs(across) > 4 * np.finfo(float).eps * np.sqrt(long * other)
            if far.any():
                turned, a, b = True, a[:, far], b[:, far]
                slope = (other - long)[far] / (2 * across[far])
                tangent = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope))
                cosine = 1 / np.hypot(1.0, tangent)
                columns[:, p[far]], columns[:, q[far]] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            ring = np.array([ring[0], ring[-1], *ring[1:-1]])
        if not turned:
            break
    return columns[:, np.argsort(-(columns**2).sum(0), kind="stable")]


def whole(column: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of a column as whole numbers, and which rows they are.

    Usable ones have ``size`` entries (by default as many as the longest one here), all finite.
    """
    lengths = np.asarray(column.value_lengths().fill_null(0))
    size = size or int(lengths.max(initial=0))
    rows = np.flatnonzero((lengths == size) & (size > 0))
    entries = np.asarray(column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)).reshape(len(rows), size)
    with np.errstate(over="ignore", invalid="ignore"):
        entries = np.floor(STEPS * entries)
        usable = (np.abs(entries) <= LARGEST).all(axis=1)
    return entries[usable].astype(np.int64), rows[usable]


def packed(vectors: np.ndarray) -> pa.Array:
    """Each vector as bytes, those of equal weight side by side, which compresses well."""
    planes = np.ascontiguousarray(vectors.astype("<i8").view(np.uint8).reshape(*vectors.shape, 8).transpose(0, 2, 1))
    return pa.array([x.tobytes() for x in planes], pa.binary())


def unpacked(column: pa.Array, size: int | None = None) -> np.ndarray:
    """The vectors of :func:`packed` that have ``size`` entries, by default as many as the longest."""
    rows = column.to_pylist()
    width = 8 * size if size else max(map(len, rows), default=0)
    planes = np.frombuffer(b"".join(x for x in rows if len(x) == width), np.uint8).reshape(-1, 8, width // 8)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[:, :, 0]


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("embedding")
        lengths = np.asarray(column.value_lengths().fill_null(0))
        for size in np.unique(lengths[lengths > 0]):
            yield pa.RecordBatch.from_arrays([packed(whole(column, int(size))[0])], ["x"])


def summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str, size: int | None = None) -> dict[int, np.ndarray]:
    """By vector length, the sum of ``of``(vectors) over all vectors.

    Tasks add up their own rows for the longest vectors that they have, and Spark adds up the tasks, cell by cell.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            x = unpacked(batch.column("x"), size)
            if len(x) and x.shape[1] >= max(sums, default=0):
                sums = {x.shape[1]: of(x) + sums.get(x.shape[1], 0)}
        for length, cells in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(cells.size, length)), pa.array(np.arange(cells.size)), pa.array(cells.ravel())], ["length", "cell", "value"])

    cells = map_batches(vectors, run, f"length long, cell long, value {kind}").groupBy("length", "cell").agg(F.sum("value").alias("value")).collect()
    out: dict[int, dict[int, float]] = {}
    for length, cell, value in cells:
        out.setdefault(length, {})[cell] = value
    return {length: np.array([x[i] for i in range(len(x))]) for length, x in out.items()}


@dataclass
class Whitening:
    """Turns vectors x of whole numbers into components: (x - sums / n) @ directions."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, exactly: in Python's integers where 64 bits may not do."""
        if (np.abs(x).max(initial=0) + np.abs(self.sums).max() / self.n) * self.n >= 2.0**62:
            x = x.astype(object)
        return x * self.n - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(x).astype(float) / self.n


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """The whitening of different vectors (column ``x``), or None without any two of the greatest length.

    Its means and products take three passes over them; only sums reach the caller, as many as pairs of dimensions.
    """
    first = summed(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not first or first[max(first)][-1] < 2:
        return None
    size = max(first)
    *_, n = found = first[size]
    model = Whitening(int(n), found[:-1], np.empty((size, 0)), np.empty(0), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        x = model.centred(x)
        return x.T @ x

    covariance = summed(vectors, products, "double", size)[size].reshape(size, size) / n
    columns = orthogonal_columns(pivoted_cholesky((covariance + covariance.T) / 2))[:, :components]
    values = (columns**2).sum(axis=0)
    units = columns / np.sqrt(values)
    units *= np.sign(units[np.abs(units).argmax(axis=0), np.arange(units.shape[1])])
    model.directions, model.explained = units / np.sqrt(values), values / np.trace(covariance)

    def white(x: np.ndarray) -> np.ndarray:
        x = model.centred(x) @ model.directions
        return np.append(x.sum(axis=0), x.T @ x)

    count = len(values)
    if count:
        check = summed(vectors, white, "double", size)[size] / n
        spread = check[count:].reshape(count, count) - np.outer(check[:count], check[:count])
        model.identity_error = float(np.abs(spread - np.eye(count)).max())
    return model


SCHEMA = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _apply(model: Whitening) -> Callable:
    count, size = len(model.explained), len(model.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = whole(batch.column("embedding"), size)
            far = model.scaled(x)
            if float(np.abs(far).max(initial=0)) ** 2 * size >= 2.0**62:
                far = far.astype(object)
            deviation = [Decimal(int(d)) for d in (far * far).sum(axis=1)]
            same = lambda value: pa.array(np.full(len(x) * count, value))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(rows, count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    same(model.n),
                    pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(len(x)), count))),
                    pa.array((model.centred(x) @ model.directions).ravel()),
                    pa.array(np.tile(model.explained, len(x))),
                    same(model.identity_error),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return run


def whitened(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """The first principal components of each row of ``embeddings`` (vec_id, embedding), scaled to variance one.

    Entries become whole numbers, 256 to a unit.  One row per vector and component,
    numbered from 1 by falling variance; fewer than ``components`` where the vectors
    span fewer dimensions, and so none if all are equal.  ``n`` is the number of
    different vectors, on which everything is fitted; ``deviation`` the squared
    distance from their mean times n squared; ``explained`` the component's share of
    all variance.  ``identity_error`` measures how far the covariance of the result is
    from the identity.

    Vectors that are null or empty or have entries that are null, not finite or over 2^45 are
    left out, as are those shorter than the longest one.  Repeated rows give the same
    result each, an empty table none.  Other columns are ignored.
    """
    vectors = map_batches(embeddings.select("embedding"), _vectors, "x binary").distinct()
    model = fit(stored(vectors, "different-vectors"), components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], SCHEMA)
    return map_batches(embeddings.select("vec_id", "embedding"), _apply(model), SCHEMA)


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of all embeddings."""
    found = whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))

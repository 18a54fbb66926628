"""Whitened embeddings against plain numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from faregrid.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", 7) for i, v in vectors], SCHEMA).repartition(3)


def test_components_agree_with_a_plain_version(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 9)) @ rng.normal(size=(9, 9)) + 3).astype(np.float32)
    vectors[:, 8] = vectors[:, 7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[4].tolist()) for i in range(200)]
    odd = [(-1, None), (-2, []), (-3, [math.nan] * 9), (-4, [None] + [1.0] * 8), (-5, [math.inf] + [1.0] * 8), (-6, [1.0, 2.0])]
    found = whitening.whitened(table(spark, rows + odd)).toPandas().sort_values(["component", "vec_id"])
    x = np.floor(256 * vectors.astype(float))
    n, centred = len(x), x - x.mean(axis=0)
    values, units = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * len(rows) and set(found.n) == {n}
    for k in range(1, 5):
        part = found[found.component == k]
        expected = np.array([centred[i if i < 1000 else 4] @ units[:, -k] / math.sqrt(values[-k]) for i in part.vec_id])
        own = part.whitened.to_numpy()
        assert np.abs(own - expected * np.sign(own @ expected)).max() < 1e-9
        assert part.explained.iloc[0] == pytest.approx(values[-k] / values.sum(), rel=1e-12)
    sums = [int(s) for s in x.sum(axis=0)]
    exact = {i: sum((n * int(c) - s) ** 2 for c, s in zip(x[i], sums)) for i in range(n)}
    assert all(int(d) == exact[i if i < 1000 else 4] for i, d in zip(found.vec_id, found.deviation))
    assert found.identity_error.max() < 1e-12


def test_fewer_dimensions_and_no_vectors(spark):
    line = whitening.whitened(table(spark, [(i, [float(i), 2.0 * i, 5.0]) for i in (0, 1, 1, 3)])).collect()
    assert len(line) == 4 and {r.component for r in line} == {1} and line[0].explained == pytest.approx(1)
    assert whitening.whitened(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whitening.whitened(table(spark, [(1, None)])).count() == 0
    assert whitening.whitened(table(spark, [(1, None)]).where("vec_id > 1")).count() == 0


def test_large_numbers_stay_exact(spark):
    found = whitening.whitened(table(spark, [(1, [2.0**43, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 2.0])])).collect()
    x = [(2**51, 0), (0, 256), (0, 512)]
    sums = [sum(v) for v in zip(*x)]
    assert {r.vec_id: int(r.deviation) for r in found} == {i + 1: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}


def test_small_eigenvalues_are_accurate():
    rng = np.random.default_rng(1)
    units, _ = np.linalg.qr(rng.normal(size=(8, 8)))
    values = 10.0 ** -np.arange(8)
    columns = whitening.orthogonal_columns(whitening.pivoted_cholesky((units * values) @ units.T))
    assert (columns**2).sum(axis=0) == pytest.approx(values, rel=1e-7)
    assert np.abs(columns @ columns.T - (units * values) @ units.T).max() < 1e-14

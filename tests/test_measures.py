"""Exact sums and means against Python's exact rational arithmetic."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from faregrid.functions import measures


def _half_up(q: Fraction, scale: int = 2) -> float:
    d = Decimal(q.numerator) / Decimal(q.denominator)
    return float(d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP))


def _exact(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None, None
    if any(math.isnan(v) or math.isinf(v) for v in vals):
        s = sum(vals)
        return s, s / len(vals)
    total = sum(Fraction(Decimal(repr(v))) for v in vals)
    return _half_up(total), _half_up(total / len(vals))


def _run(spark, groups):
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, x double")
    out = df.groupBy("g").agg(*measures.parts("x", "m")).select(
        "g", measures.total("m").alias("total"), measures.mean("m").alias("mean")
    )
    return {r.g: (r.total, r.mean) for r in out.collect()}


def _same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_ties_round_half_up(spark):
    groups = {
        "a": [1.005],
        "b": [12.35, 12.36],
        "c": [-2.345, -2.345],
        "d": [0.125],
        "e": [7 / 60, 8 / 60],
        "f": [None, 3.0],
        "g": [None],
        "h": [float("nan"), 1.0],
        "i": [0.1] * 10,
    }
    got = _run(spark, groups)
    for g, vals in groups.items():
        exp_total, exp_mean = _exact(vals)
        assert _same(got[g][0], exp_total), (g, got[g], exp_total)
        assert _same(got[g][1], exp_mean), (g, got[g], exp_mean)


def test_random_money_and_fractions(spark):
    rnd = random.Random(5)
    groups = {}
    for i in range(40):
        n = rnd.randint(1, 60)
        if i % 3 == 0:
            vals = [rnd.randint(-5000, 50000) / 100 for _ in range(n)]
        else:
            vals = [rnd.randint(1, 7200) / 60 for _ in range(n)]
        groups[f"g{i}"] = vals
    got = _run(spark, groups)
    for g, vals in groups.items():
        exp_total, exp_mean = _exact(vals)
        assert _same(got[g][0], exp_total), (g, got[g], exp_total)
        assert _same(got[g][1], exp_mean), (g, got[g], exp_mean)


def test_unrounded_sum_is_order_free(spark):
    vals = [rnd / 100 for rnd in range(1, 2000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    a = df.repartition(7).agg(*measures.parts("x", "m")).select(measures.total("m", None)).first()[0]
    b = df.coalesce(1).agg(*measures.parts("x", "m")).select(measures.total("m", None)).first()[0]
    assert a == b == float(sum(Fraction(Decimal(repr(v))) for v in vals))


def test_round_half_up_single_values(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(measures.round_half_up("x")).collect()]
    assert got[:3] == [1.01, 2.68, -1.01]
    assert math.isnan(got[3])
    assert F is not None

"""Exact sums and means of double columns, rounded half up.

A plain ``round(avg(x), 2)`` depends on summation order and on how the engine
rounds a binary double such as 1.005.  The marts instead sum the decimal
values the doubles stand for: a value with at most two decimals (all money and
distances in practice) is summed as a whole number of hundredths, any other
finite value as its ``decimal(38,18)`` value split into nine-digit limbs.  All
buffers are ``bigint`` sums, so Spark keeps its fast map-side hash aggregation.
A group holding NaN or an infinity takes the double sum, which propagates them
the IEEE way, and so does one with a value of 1e15 or more, where doubles no
longer tell two decimals apart.

Usage is two-phase: add :func:`parts` to an ``agg`` and read the result with
:func:`total` or :func:`mean` in a following ``select``.  The helpers build
SQL text, so a whole projection crosses to the JVM in one call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-decimal values below this magnitude are summed as bigint hundredths.
CENTS_LIMIT = "1e7"
# Other finite values below this magnitude are summed exactly as four bigint limbs.
REST_LIMIT = "1e15"
DEC = "decimal(38,18)"
# Limb base: each value's decimal(38,18) form is h * 10^9 + i + f1 / 10^9 + f0 / 10^18.
_BASE = "1000000000"


def _names(prefix: str) -> dict[str, str]:
    return {k: f"__{prefix}_{k}" for k in ("n", "dbl", "bad", "cents", "r3", "r2", "r1", "r0")}


def _two_dp(x: str) -> str:
    return f"(NOT isnan({x}) AND abs({x}) < {CENTS_LIMIT} AND rint({x} * 100D) / 100D = {x})"


def _rest(x: str) -> str:
    return f"(NOT isnan({x}) AND abs({x}) < {REST_LIMIT} AND NOT {_two_dp(x)})"


def _limbs(d: str) -> tuple[str, str, str, str]:
    """Two limbs of the integer part and two of the fraction of ``d``, a ``decimal(38,18)`` below 1e15.

    Every intermediate decimal type is narrow enough that Spark keeps all 18
    fraction digits, so the split is exact.
    """
    whole = f"CAST({d} AS BIGINT)"
    frac = f"CAST({d} % CAST(1 AS DECIMAL(1,0)) AS DECIMAL(18,18))"
    t = f"({frac} * CAST({_BASE} AS DECIMAL(10,0)))"
    f1 = f"CAST({t} AS BIGINT)"
    rem = f"CAST({t} - CAST({f1} AS DECIMAL(29,18)) AS DECIMAL(9,9))"
    f0 = f"CAST({rem} * CAST({_BASE} AS DECIMAL(10,0)) AS BIGINT)"
    return f"({whole} DIV {_BASE})", f"({whole} % {_BASE})", f1, f0


def row_sql(x: str, prefix: str) -> list[str]:
    """Per-row columns (SQL text) feeding the exact sum of ``x``; see :func:`limb_sql`.

    A two-decimal value becomes whole hundredths; any other finite value
    below ``REST_LIMIT`` becomes its ``decimal(38,18)`` value.
    """
    p = f"__{prefix}"
    return [
        f"{x} AS {p}_x",
        f"CASE WHEN {_two_dp(x)} THEN CAST(rint({x} * 100D) AS BIGINT) END AS {p}_c",
        f"CASE WHEN {_rest(x)} THEN CAST({x} AS {DEC}) END AS {p}_d",
        f"CASE WHEN {x} IS NOT NULL THEN NOT ({_two_dp(x)} OR {_rest(x)}) END AS {p}_b",
    ]


def limb_sql(prefix: str) -> list[str]:
    """Second projection: the decimal column of :func:`row_sql` split into ``bigint`` limbs.

    Every aggregation buffer is then a primitive ``bigint`` sum, which keeps
    Spark's fast hash aggregation; only non-two-decimal values pay for the
    decimal conversion.
    """
    p = f"__{prefix}"
    high, whole, f1, f0 = _limbs(f"{p}_d")
    return [f"{p}_x", f"{p}_c", f"{p}_b", f"{high} AS {p}_h", f"{whole} AS {p}_i", f"{f1} AS {p}_f1", f"{f0} AS {p}_f0"]


def agg_sql(prefix: str) -> list[str]:
    """Aggregates over the limb columns of :func:`limb_sql`."""
    p = f"__{prefix}"
    n = _names(prefix)
    return [
        f"count({p}_x) AS {n['n']}",
        f"sum({p}_x) AS {n['dbl']}",
        f"max({p}_b) AS {n['bad']}",
        f"sum({p}_c) AS {n['cents']}",
        f"sum({p}_h) AS {n['r3']}",
        f"sum({p}_i) AS {n['r2']}",
        f"sum({p}_f1) AS {n['r1']}",
        f"sum({p}_f0) AS {n['r0']}",
    ]


def merge_sql(prefix: str) -> list[str]:
    """Aggregates that merge stored results of :func:`agg_sql` into those of all their rows."""
    return [f"{'max' if part == 'bad' else 'sum'}({name}) AS {name}" for part, name in _names(prefix).items()]


def parts_sql(x: str, prefix: str) -> list[str]:
    """Single-level aggregate expressions for the exact sum of ``x``.

    Convenient over small inputs such as marts; large inputs go through
    :func:`row_sql`, :func:`limb_sql` and :func:`agg_sql`, which convert each
    value once.
    """
    n = _names(prefix)
    high, whole, f1, f0 = _limbs(f"CAST({x} AS {DEC})")
    rest = _rest(x)
    return [
        f"count({x}) AS {n['n']}",
        f"sum({x}) AS {n['dbl']}",
        f"max(CASE WHEN {x} IS NOT NULL THEN NOT ({_two_dp(x)} OR {rest}) END) AS {n['bad']}",
        f"sum(CASE WHEN {_two_dp(x)} THEN CAST(rint({x} * 100D) AS BIGINT) END) AS {n['cents']}",
        f"sum(CASE WHEN {rest} THEN {high} END) AS {n['r3']}",
        f"sum(CASE WHEN {rest} THEN {whole} END) AS {n['r2']}",
        f"sum(CASE WHEN {rest} THEN {f1} END) AS {n['r1']}",
        f"sum(CASE WHEN {rest} THEN {f0} END) AS {n['r0']}",
    ]


def parts(x: str, prefix: str) -> list[Column]:
    """:func:`parts_sql` as Columns for ``agg``; ``x`` is SQL text such as a column name."""
    return [F.expr(e) for e in parts_sql(x, prefix)]


def _exact_decimal(prefix: str) -> str:
    """The exact sum as ``decimal(38,18)``, each term cast to a type that holds it exactly; NULL from 1e19 on."""
    n = _names(prefix)
    cents = f"CAST(CAST(coalesce({n['cents']}, 0L) AS DECIMAL(20,0)) / 100 AS DECIMAL(19,2))"
    high = f"CAST(coalesce({n['r3']}, 0L) AS DECIMAL(19,0)) * {_BASE}"
    whole = f"try_cast({high} + coalesce({n['r2']}, 0L) AS DECIMAL(19,0))"
    f1 = f"CAST(CAST(coalesce({n['r1']}, 0L) AS DECIMAL(20,0)) / {_BASE} AS DECIMAL(19,9))"
    f0 = f"CAST(CAST(coalesce({n['r0']}, 0L) AS DECIMAL(20,0)) / 1000000000000000000 AS DECIMAL(20,18))"
    return f"CAST({cents} + {whole} + {f1} + {f0} AS {DEC})"


def total_sql(prefix: str, scale: int | None = 2) -> str:
    """Sum of the non-NULL values, rounded half up to ``scale`` places.

    ``scale=None`` returns the exact sum converted to the nearest double.
    NULL when the group has no non-NULL value.
    """
    n = _names(prefix)
    exact = _exact_decimal(prefix)
    value = f"CAST(round({exact}, {scale}) AS DOUBLE)" if scale is not None else f"CAST({exact} AS DOUBLE)"
    return (
        f"CASE WHEN {n['n']} = 0 THEN CAST(NULL AS DOUBLE)"
        f" WHEN coalesce({n['bad']}, false) THEN {n['dbl']} ELSE coalesce({value}, {n['dbl']}) END"
    )


def mean_sql(prefix: str, scale: int | None = 2) -> str:
    """Mean of the non-NULL values, rounded half up to ``scale`` places.

    ``scale=None`` divides the exact sum, as a double, by the count.
    NULL when the group has no non-NULL value.
    """
    n = _names(prefix)
    exact = _exact_decimal(prefix)
    if scale is None:
        value = f"CAST({exact} AS DOUBLE) / {n['n']}"
    else:
        value = f"CAST(round({exact} / CAST({n['n']} AS DECIMAL(20,0)), {scale}) AS DOUBLE)"
    return (
        f"CASE WHEN {n['n']} = 0 THEN CAST(NULL AS DOUBLE)"
        f" WHEN coalesce({n['bad']}, false) THEN {n['dbl']} / {n['n']} ELSE coalesce({value}, {n['dbl']} / {n['n']}) END"
    )


def total(prefix: str, scale: int | None = 2) -> Column:
    return F.expr(total_sql(prefix, scale))


def mean(prefix: str, scale: int | None = 2) -> Column:
    return F.expr(mean_sql(prefix, scale))


def round_half_up_sql(x: str, scale: int = 2) -> str:
    """Round one double half up at ``scale`` places through its decimal value.

    NaN, infinities and values too large for ``decimal(38,18)`` are returned unchanged.
    """
    return (
        f"CASE WHEN NOT isnan({x}) AND abs({x}) < 1e18"
        f" THEN CAST(round(CAST({x} AS {DEC}), {scale}) AS DOUBLE) ELSE {x} END"
    )


def round_half_up(x: str, scale: int = 2) -> Column:
    return F.expr(round_half_up_sql(x, scale))

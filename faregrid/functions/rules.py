"""Row predicates of the Silver cleaning steps and the audits.

Each rule is a named SQL predicate so that a filter, a funnel count and the
quarantine labelling all use one definition.  Spark orders NaN above every
number, so a NaN amount passes a ``> 0`` test, while NULL fails it.  Rules are
plain comparisons on raw columns (NULL when an input is NULL) so that a filter
reaches the Parquet scan as pushed filters; :func:`holds` reads NULL as false
where a count or a label needs it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from faregrid.functions.timeparts import ntz_sql

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
LOCATION_KEYS = ["pulocationid", "dolocationid"]


def expr(sql: str) -> Column:
    return F.expr(sql)


@dataclass(frozen=True)
class Period:
    """Half-open pickup period ``[start, end)`` in wall-clock time."""

    start: str = "2023-01-01 00:00:00"
    end: str = "2023-07-01 00:00:00"

    def contains_sql(self, ts: str = PICKUP) -> str:
        return f"({ts} >= {ntz_sql(self.start)} AND {ts} < {ntz_sql(self.end)})"

    def contains(self, ts: str = PICKUP) -> Column:
        return expr(self.contains_sql(ts))


DEFAULT_PERIOD = Period()


def positive_sql(name: str) -> str:
    """``name > 0``; NULL fails and NaN passes."""
    return f"({name} > 0)"


def passengers_sql(nullable: bool = True) -> str:
    """Passenger count from 1 to 6 inclusive, tested as a double."""
    p = "CAST(passenger_count AS DOUBLE)"
    inside = f"({p} >= 1 AND {p} <= 6)"
    return f"({p} IS NULL OR {inside})" if nullable else inside


def time_ordered_sql() -> str:
    """Pickup strictly before dropoff; a NULL time fails."""
    return f"({PICKUP} < {DROPOFF})"


def holds_sql(cond: str) -> str:
    """``cond`` with NULL read as false."""
    return f"coalesce({cond}, false)"


def holds(cond: str) -> Column:
    return expr(holds_sql(cond))


def present_sql(keys: list[str] | None = None) -> str:
    keys = LOCATION_KEYS if keys is None else keys
    return "(" + " AND ".join(f"{k} IS NOT NULL" for k in keys) + ")"


def has_locations(keys: list[str] | None = None) -> Column:
    return expr(present_sql(keys))


@dataclass(frozen=True)
class SilverRules:
    """The production cleaning rules, in the order a rejected row is labelled."""

    period: Period = field(default_factory=Period)

    def checks(self) -> list[tuple[str, str]]:
        return [
            ("null_location", present_sql()),
            ("fare", positive_sql("fare_amount")),
            ("total", positive_sql("total_amount")),
            ("distance", positive_sql("trip_distance")),
            ("passengers", passengers_sql(nullable=True)),
            ("time_order", time_ordered_sql()),
            ("period", self.period.contains_sql(PICKUP)),
        ]

    def business_sql(self) -> str:
        """Everything except the location check."""
        return " AND ".join(sql for name, sql in self.checks() if name != "null_location")

    def keep_sql(self) -> str:
        return " AND ".join(sql for _, sql in self.checks())

    def business(self) -> Column:
        return expr(self.business_sql())

    def keep(self) -> Column:
        return expr(self.keep_sql())

    def first_failure_sql(self) -> str:
        """Name of the first failing check, NULL for a kept row."""
        arms = " ".join(f"WHEN NOT {holds_sql(sql)} THEN '{name}'" for name, sql in self.checks())
        return f"CASE {arms} END"

    def first_failure(self) -> Column:
        return expr(self.first_failure_sql())


# Columns the closing audit requires to be present.
STRICT_REQUIRED = ["vendorid", "pulocationid", "dolocationid", "passenger_count", "ratecodeid", "airport_fee"]


def strict_present_sql() -> str:
    return present_sql(STRICT_REQUIRED)


def strict_rules_sql() -> str:
    """The closing audit's value rules: no period filter, passengers required."""
    return " AND ".join(
        [
            positive_sql("fare_amount"),
            positive_sql("total_amount"),
            positive_sql("trip_distance"),
            passengers_sql(nullable=False),
            time_ordered_sql(),
        ]
    )

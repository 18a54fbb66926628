"""Calendar parts and durations of zone-less (wall-clock) timestamps.

Everything here works on ``timestamp_ntz`` fields, so results never depend on
the session time zone or a daylight-saving change.  Helpers return SQL text
(``*_sql``) or a Column built from it in one call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_seconds_sql(ts: str) -> str:
    """Whole seconds since 1970-01-01 00:00:00 of the wall-clock time.

    The sub-second fraction is dropped first, so a trip from 00.9 s to
    01.1 s lasts one second.
    """
    return (
        f"(CAST(unix_date(to_date({ts})) AS BIGINT) * 86400"
        f" + hour({ts}) * 3600 + minute({ts}) * 60 + second({ts}))"
    )


def wall_micros_sql(ts: str) -> str:
    """Microseconds since 1970-01-01 00:00:00 of the wall-clock time."""
    return f"({wall_seconds_sql(ts)} * 1000000 + CAST(extract(SECOND FROM {ts}) % 1 * 1000000 AS BIGINT))"


def from_wall_micros_sql(micros: str) -> str:
    """The ``timestamp_ntz`` that :func:`wall_micros_sql` turns into ``micros``."""
    seconds = f"CAST({micros} % 86400000000 / 1000000BD AS DECIMAL(18,6))"
    days = f"CAST({micros} DIV 86400000000 AS INT)"
    return f"(TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval({days}, 0, 0, {seconds}))"


def duration_minutes_sql(start: str, end: str) -> str:
    """Minutes between two timestamps, from whole seconds, as a double."""
    return f"(({wall_seconds_sql(end)} - {wall_seconds_sql(start)}) / 60D)"


def trip_day_sql(ts: str) -> str:
    """Midnight of the timestamp's calendar day, as ``timestamp_ntz``."""
    return f"CAST(to_date({ts}) AS TIMESTAMP_NTZ)"


def duration_minutes(start: str, end: str) -> Column:
    return F.expr(duration_minutes_sql(start, end))


def trip_day(ts: str) -> Column:
    return F.expr(trip_day_sql(ts))


def hour_of_day(ts: str) -> Column:
    """Hour 0-23."""
    return F.expr(f"hour({ts})")


def day_of_week(ts: str) -> Column:
    """Weekday 1 (Sunday) to 7 (Saturday)."""
    return F.expr(f"dayofweek({ts})")


def ntz_sql(text: str) -> str:
    """A ``timestamp_ntz`` literal, such as ``ntz_sql("2023-01-01 00:00:00")``."""
    return f"TIMESTAMP_NTZ'{text}'"


def ntz(text: str) -> Column:
    return F.expr(ntz_sql(text))

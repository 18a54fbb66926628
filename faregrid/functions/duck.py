"""DuckDB SQL that states independently what the Spark jobs compute.

Each query that can be written as plain SQL over the stored tables (as views
``yellow_trips``, ``yellow_trips_early``, ``yellow_trips_nofee``,
``yellow_trips_late`` and ``taxi_zones``) has a DuckDB statement beside its
Spark code; the tests run both and compare.  This module holds the shared
pieces: the conformed trips, Silver, and the exact measures in DuckDB's
dialect.
"""

from __future__ import annotations

from faregrid.functions.labels import PAYMENT_LABELS

# ----------------------------------------------------------------------------- exact measures


def _finite(x: str) -> str:
    return f"(NOT isnan({x}) AND abs({x}) < 1e18)"


def _two_dp(x: str) -> str:
    return f"({_finite(x)} AND abs({x}) < 1e13 AND round({x} * 100) / 100 = {x})"


def _cents(x: str) -> str:
    return f"coalesce(sum(CASE WHEN {_two_dp(x)} THEN CAST(round({x} * 100) AS BIGINT) END), 0)"


def _rest(x: str) -> str:
    return (
        f"coalesce(sum(CASE WHEN {_finite(x)} AND NOT {_two_dp(x)} "
        f"THEN CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)) END), CAST(0 AS DECIMAL(38,18)))"
    )


def _bad(x: str) -> str:
    return f"coalesce(bool_or({x} IS NOT NULL AND NOT {_finite(x)}), false)"


def _exact(x: str) -> str:
    return f"(CAST({_cents(x)} AS DECIMAL(38,0)) * 0.01 + {_rest(x)})"


def total(x: str, scale: int | None = 2) -> str:
    """Exact sum of ``x`` rounded half up (``scale=None``: nearest double)."""
    if scale is None:
        value = (
            f"CASE WHEN {_rest(x)} = 0 THEN CAST({_cents(x)} AS DOUBLE) / 100 "
            f"ELSE CAST({_exact(x)} AS DOUBLE) END"
        )
    else:
        value = f"CAST(round({_exact(x)}, {scale}) AS DOUBLE)"
    return f"(CASE WHEN count({x}) = 0 THEN NULL WHEN {_bad(x)} THEN sum({x}) ELSE {value} END)"


def mean(x: str, scale: int | None = 2) -> str:
    """Exact mean of ``x`` rounded half up at ``scale`` places (``None``: sum / n as doubles)."""
    n = f"count({x})"
    if scale is None:
        value = (
            f"(CASE WHEN {_rest(x)} = 0 THEN CAST({_cents(x)} AS DOUBLE) / 100 "
            f"ELSE CAST({_exact(x)} AS DOUBLE) END) / {n}"
        )
    else:
        unit = 10 ** (18 - scale)
        units = (
            f"(CAST({_cents(x)} AS HUGEINT) * {10 ** 16} + "
            f"CAST(replace(CAST({_rest(x)} AS VARCHAR), '.', '') AS HUGEINT))"
        )
        rounded = (
            f"(CASE WHEN {units} < 0 THEN -1 ELSE 1 END) * "
            f"((2 * abs({units}) + CAST({n} AS HUGEINT) * {unit}) // (2 * CAST({n} AS HUGEINT) * {unit}))"
        )
        value = f"CAST({rounded} AS DOUBLE) / {10 ** scale}"
    return f"(CASE WHEN {n} = 0 THEN NULL WHEN {_bad(x)} THEN sum({x}) / {n} ELSE {value} END)"


def payment_label(code: str) -> str:
    arms = " ".join(f"WHEN {code} = {k} THEN '{v}'" for k, v in PAYMENT_LABELS.items())
    return f"(CASE {arms} ELSE CAST({code} AS VARCHAR) END)"


# ----------------------------------------------------------------------------- layers

_MONEY = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]


def _conformed_select(table: str, fee: str | None, cbd: bool) -> str:
    cols = [
        "TRY_CAST(VendorID AS INTEGER) AS vendorid",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "CAST(passenger_count AS DOUBLE) AS passenger_count",
        "CAST(trip_distance AS DOUBLE) AS trip_distance",
        "CAST(RatecodeID AS DOUBLE) AS ratecodeid",
        "store_and_fwd_flag",
        "TRY_CAST(PULocationID AS INTEGER) AS pulocationid",
        "TRY_CAST(DOLocationID AS INTEGER) AS dolocationid",
        "CAST(payment_type AS BIGINT) AS payment_type",
    ]
    cols += [f"CAST({m} AS DOUBLE) AS {m}" for m in _MONEY]
    cols.append(f"CAST({fee} AS DOUBLE) AS airport_fee" if fee else "CAST(NULL AS DOUBLE) AS airport_fee")
    cols.append("CAST(cbd_congestion_fee AS DOUBLE) AS cbd_congestion_fee" if cbd else
                "CAST(NULL AS DOUBLE) AS cbd_congestion_fee")
    return f"SELECT '{table}' AS delivery, {', '.join(cols)} FROM {table}"


# The four deliveries conformed to the Bronze business types, tagged with their table.
CONFORMED_TRIPS_TAGGED = " UNION ALL ".join(
    [
        _conformed_select("yellow_trips_early", "airport_fee", False),
        _conformed_select("yellow_trips", "Airport_fee", False),
        _conformed_select("yellow_trips_nofee", None, True),
        _conformed_select("yellow_trips_late", "Airport_fee", False),
    ]
)

BUSINESS = (
    "vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, "
    "store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee"
)

CONFORMED_TRIPS = f"SELECT {BUSINESS} FROM ({CONFORMED_TRIPS_TAGGED})"

_PERIOD = (
    "tpep_pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00' "
    "AND tpep_pickup_datetime < TIMESTAMP '2023-07-01 00:00:00'"
)

# The Silver business rules and period.
SILVER_KEEP = (
    "pulocationid IS NOT NULL AND dolocationid IS NOT NULL "
    "AND fare_amount > 0 AND total_amount > 0 AND trip_distance > 0 "
    "AND (passenger_count IS NULL OR (passenger_count >= 1 AND passenger_count <= 6)) "
    f"AND tpep_pickup_datetime < tpep_dropoff_datetime AND {_PERIOD}"
)

VALID_TRIPS = f"SELECT * FROM ({CONFORMED_TRIPS}) WHERE {SILVER_KEEP}"

# Silver without lineage columns.
SILVER_TRIPS = f"""
SELECT
  CAST(trunc(t.vendorid) AS INTEGER) AS vendorid, t.tpep_pickup_datetime, t.tpep_dropoff_datetime,
  CAST(trunc(t.passenger_count) AS INTEGER) AS passenger_count, t.trip_distance,
  CAST(trunc(t.ratecodeid) AS INTEGER) AS ratecodeid, t.pulocationid, t.dolocationid,
  CAST(t.payment_type AS INTEGER) AS payment_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
  t.tolls_amount, t.improvement_surcharge, t.total_amount, t.congestion_surcharge, t.airport_fee,
  t.cbd_congestion_fee,
  CAST(year(t.tpep_pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(t.tpep_pickup_datetime) AS INTEGER) AS pickup_month,
  (epoch(date_trunc('second', t.tpep_dropoff_datetime)) - epoch(date_trunc('second', t.tpep_pickup_datetime)))
    / 60.0 AS trip_duration_min,
  pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone
FROM ({VALID_TRIPS}) t
LEFT JOIN taxi_zones pz ON pz.LocationID = t.pulocationid
LEFT JOIN taxi_zones dz ON dz.LocationID = t.dolocationid
"""


def over_silver(select: str) -> str:
    """A statement over Silver, available as ``silver``."""
    return f"WITH silver AS ({SILVER_TRIPS}) {select}"


def over_conformed(select: str, tagged: bool = False) -> str:
    """A statement over the conformed deliveries, available as ``bronze``."""
    return f"WITH bronze AS ({CONFORMED_TRIPS_TAGGED if tagged else CONFORMED_TRIPS}) {select}"

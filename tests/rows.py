"""Hand-built Bronze trips for edge-case tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from faregrid import schemas

BASE = {
    "vendorid": 1,
    "tpep_pickup_datetime": dt.datetime(2023, 3, 1, 10, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2023, 3, 1, 10, 20, 0),
    "passenger_count": 1.0,
    "trip_distance": 3.0,
    "ratecodeid": 1.0,
    "store_and_fwd_flag": "N",
    "pulocationid": 10,
    "dolocationid": 20,
    "payment_type": 1,
    "fare_amount": 15.0,
    "extra": 1.0,
    "mta_tax": 0.5,
    "tip_amount": 3.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 20.5,
    "congestion_surcharge": 2.5,
    "airport_fee": 0.0,
    "cbd_congestion_fee": None,
    "_ingested_at": dt.datetime(2024, 1, 1, 0, 0, 0),
    "_source_file": "file:/landing/a.parquet",
}


def trip(**changes) -> tuple:
    row = dict(BASE)
    row.update(changes)
    return tuple(row[n] for n, _ in schemas.BRONZE)


def bronze(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, schemas.struct_of(schemas.BRONZE))


def zones(spark):
    """A small made-up lookup: ids 1-30, with 11 and 12 sharing a name and placeholders 29, 30."""
    rows = []
    for i in range(1, 31):
        borough = "North" if i % 2 else "South"
        name = f"Zone {i}"
        if i == 12:
            name = "Zone 11"
            borough = "North"
        if i == 29:
            borough, name = "Unknown", "N/A"
        if i == 30:
            borough, name = "N/A", "Outside"
        rows.append((i, borough, name, None if i == 29 else "Yellow"))
    return spark.createDataFrame(rows, "location_id int, borough string, zone string, service_zone string")

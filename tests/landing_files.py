"""Small landing directories with drifting schemas, written with pyarrow (made-up trips)."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

T0 = dt.datetime(2023, 2, 1, 8, 0, 0)


def _base(n: int, start: int = 0) -> dict:
    return {
        "tpep_pickup_datetime": [T0 + dt.timedelta(hours=i + start) for i in range(n)],
        "tpep_dropoff_datetime": [T0 + dt.timedelta(hours=i + start, minutes=15) for i in range(n)],
        "trip_distance": [1.5 + i for i in range(n)],
        "RatecodeID": [1.0] * n,
        "store_and_fwd_flag": ["N"] * n,
        "payment_type": pa.array([1] * n, pa.int64()),
        "fare_amount": [10.0 + i for i in range(n)],
        "extra": [0.5] * n,
        "mta_tax": [0.5] * n,
        "tip_amount": [2.0] * n,
        "tolls_amount": [0.0] * n,
        "improvement_surcharge": [1.0] * n,
        "total_amount": [14.0 + i for i in range(n)],
        "congestion_surcharge": [2.5] * n,
    }


def write_main(path: str, n: int = 5, start: int = 0) -> None:
    """Current schema: int32 ids and vendor, double passengers, ``Airport_fee``."""
    cols = _base(n, start)
    cols["VendorID"] = pa.array([1 + i % 2 for i in range(n)], pa.int32())
    cols["passenger_count"] = [1.0] * n
    cols["PULocationID"] = pa.array([10 + i for i in range(n)], pa.int32())
    cols["DOLocationID"] = pa.array([20] * n, pa.int32())
    cols["Airport_fee"] = [0.0] * n
    pq.write_table(pa.table(cols), path)


def write_early(path: str, n: int = 4) -> None:
    """Older schema: bigint ids, ``airport_fee``, one id beyond 32 bits."""
    cols = _base(n)
    cols["tpep_pickup_datetime"] = [dt.datetime(2023, 1, 5, 8) + dt.timedelta(hours=i) for i in range(n)]
    cols["tpep_dropoff_datetime"] = [dt.datetime(2023, 1, 5, 8, 20) + dt.timedelta(hours=i) for i in range(n)]
    cols["VendorID"] = pa.array([2] * n, pa.int64())
    cols["passenger_count"] = [2.0] * n
    cols["PULocationID"] = pa.array([4294967314] + [11] * (n - 1), pa.int64())
    cols["DOLocationID"] = pa.array([21] * n, pa.int64())
    cols["airport_fee"] = [1.25] * n
    pq.write_table(pa.table(cols), path)


def write_nofee(path: str, n: int = 3) -> None:
    """Third vendor: no airport fee, bigint passengers, an extra column."""
    cols = _base(n, 100)
    cols["VendorID"] = pa.array([6] * n, pa.int32())
    cols["passenger_count"] = pa.array([1, 3, None][:n], pa.int64())
    cols["PULocationID"] = pa.array([12] * n, pa.int32())
    cols["DOLocationID"] = pa.array([22] * n, pa.int32())
    cols["cbd_congestion_fee"] = [0.75] * n
    pq.write_table(pa.table(cols), path)


def landing_dir(root: str) -> str:
    """A landing folder with three drifting Parquet files, a stray CSV and a sub-directory."""
    os.makedirs(root, exist_ok=True)
    write_main(os.path.join(root, "trips_2023-02.parquet"))
    write_early(os.path.join(root, "trips_2023-01.parquet"))
    write_nofee(os.path.join(root, "vendor6_2023.parquet"))
    with open(os.path.join(root, "notes.csv"), "w") as fh:
        fh.write("a,b\n1,2\n")
    os.makedirs(os.path.join(root, "archive"), exist_ok=True)
    write_main(os.path.join(root, "archive", "old.parquet"), n=2)
    return root

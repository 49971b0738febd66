"""Hand-made trip files covering the edge cases of the layered pipeline.

All rows are made up for the tests.  Each row is (file month, pickup,
passengers, total amount); other columns hold constants.
"""

from __future__ import annotations

import datetime as dt

T = dt.datetime

EDGE_ROWS = [
    ("2023-01", T(2023, 1, 1, 0, 0, 0), 1, 10.00),     # first instant kept
    ("2023-01", T(2023, 1, 31, 23, 59, 59), 2, 20.50),  # end of a month
    ("2023-02", T(2023, 2, 10, 8, 0, 0), 1, -5.00),     # negative amount counts
    ("2023-02", T(2023, 2, 11, 9, 0, 0), 1, None),      # NULL amount ignored
    ("2023-03", T(2023, 3, 12, 2, 30, 0), 1, 1.00),     # in New York's DST gap; hour stays 2
    ("2023-03", T(2023, 3, 13, 10, 0, 0), 1, 1.01),     # March mean is a tie, 1.005
    ("2023-05", T(2023, 5, 1, 0, 10, 0), 1, 30.00),     # ordinary trip
    ("2023-05", T(2023, 5, 1, 0, 10, 0), 1, 30.00),     # duplicate is kept
    ("2023-05", T(2023, 5, 1, 0, 59, 59), 0, 12.00),    # zero passengers count
    ("2023-05", T(2023, 5, 1, 1, 0, 0), None, 8.00),    # all-NULL group
    ("2023-05", T(2023, 5, 2, 0, 30, 0), 4, 20.00),     # hour-of-day mean differs from mean of means
    ("2023-07", T(2023, 5, 31, 23, 59, 59), 2, 50.00),  # late arrival counts towards May
    ("2023-05", T(2023, 6, 1, 0, 0, 0), 3, 99.00),      # first instant after May dropped
    ("2023-01", T(2022, 12, 31, 23, 59, 59), 1, 99.00), # earlier stray dropped
    ("2023-01", None, 1, 99.00),                        # NULL pickup dropped
]

EXPECTED_MONTHLY = [("2023-01", 15.25), ("2023-02", -5.0), ("2023-03", 1.01), ("2023-05", 25.0)]
EXPECTED_DATE_HOUR = [("2023-05-01", 0, 0.67), ("2023-05-01", 1, None), ("2023-05-02", 0, 4.0),
                      ("2023-05-31", 23, 2.0)]
EXPECTED_HOUR_OF_DAY = [(0, 1.5), (1, None), (23, 2.0)]

OLD_LAYOUT = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, Airport_fee double, file_id bigint"
)
MANIFEST = "file_id bigint, period string, uri string, published_at timestamp_ntz, byte_size bigint"


def file_id_of(month: str) -> int:
    y, m = month.split("-")
    return int(y) * 100_000 + int(m) * 1000 + 1


def edge_layout(spark):
    rows = []
    for month, pickup, pax, amount in EDGE_ROWS:
        drop = pickup + dt.timedelta(minutes=12) if pickup else None
        rows.append((1, pickup, drop, pax, 1.5, 1, "N", 132, 48, 1, 9.0, 0.0, 0.5, 1.0, 0.0, 1.0,
                     amount, 2.5, 0.0, file_id_of(month)))
    return spark.createDataFrame(rows, OLD_LAYOUT)


def edge_manifest(spark):
    months = sorted({r[0] for r in EDGE_ROWS})
    rows = [(file_id_of(m), m, f"file:/made-up/{m}.parquet", T(2023, 9, 1), 1000) for m in months]
    # April and June are announced but never published.
    rows += [(202304001, "2023-04", "file:/made-up/2023-04.parquet", None, None),
             (202306001, "2023-06", "file:/made-up/2023-06.parquet", None, None)]
    return spark.createDataFrame(rows, MANIFEST)

"""Streaming jobs on made-up arriving files: restart without loss or double counting."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

SCHEMA = pa.schema([
    ("VendorID", pa.int32()), ("tpep_pickup_datetime", pa.timestamp("us")),
    ("tpep_dropoff_datetime", pa.timestamp("us")), ("passenger_count", pa.int64()),
    ("PULocationID", pa.int32()), ("total_amount", pa.float64()),
])
MANIFEST = "file_id bigint, period string, uri string, published_at timestamp_ntz, byte_size bigint"
T = dt.datetime


def _file(folder, name, rows, n):
    cols = list(zip(*rows))
    table = pa.table({f.name: pa.array(c, f.type) for f, c in zip(SCHEMA, cols)}, schema=SCHEMA)
    path = os.path.join(folder, name)
    pq.write_table(table, path + ".tmp")
    os.replace(path + ".tmp", path)
    os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))


def _row(pickup, zone=1, amount=10.0):
    return (1, pickup, pickup + dt.timedelta(minutes=5) if pickup else None, 1, zone, amount)


FILES = [  # (file_id, period, name, published, rows); all rows made up
    (1, "2023-01", "a_2023-01.parquet", T(2023, 2, 1),
     [_row(T(2023, 1, 5, 8, 10)), _row(T(2023, 1, 5, 8, 40), 2), _row(None)]),
    (2, "2023-02", "a_2023-02.parquet", T(2023, 3, 1),
     [_row(T(2023, 2, 1, 9, 0)), _row(T(2023, 1, 31, 23, 0), amount=1.005)]),
    (3, "2023-02", "a_2023-02_r2.parquet", T(2023, 4, 1),
     [_row(T(2023, 2, 1, 9, 0)), _row(T(2023, 2, 2, 9, 0), 3)]),
]


def _setup(spark, tmp_path):
    folder = str(tmp_path / "incoming")
    os.makedirs(folder)
    manifest = spark.createDataFrame(
        [(fid, p, f"https://example.invalid/{name}", pub, 100) for fid, p, name, pub, _ in FILES], MANIFEST)
    schema = spark.createDataFrame([], "VendorID int, tpep_pickup_datetime timestamp_ntz, "
                                   "tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, "
                                   "PULocationID int, total_amount double").schema
    return folder, manifest, schema


def _deliver(folder, upto):
    for i, (fid, p, name, pub, rows) in enumerate(FILES[:upto]):
        if not os.path.exists(os.path.join(folder, name)):
            _file(folder, name, rows, i)


def test_hour_keys_ignore_session_zone(spark):
    from tierlake.functions.timekeys import hour_start, utc_instant

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(T(2023, 3, 12, 2, 30, 15),)], "p timestamp_ntz")
        out = df.select(hour_start("p").alias("h"), F.window(utc_instant("p"), "1 hour").alias("w"))
        assert out.dtypes[0][1] == "timestamp_ntz"
        row = out.select("h", F.unix_micros("w.start").alias("s")).first()
        assert row.h == T(2023, 3, 12, 2, 0)
        assert row.s == int((T(2023, 3, 12, 2, 0) - T(1970, 1, 1)).total_seconds()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)

"""Tables whose columns and types come from the files themselves."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tierlake.sources.layouts import ConflictingTypes, column_report, file_columns, read_any_layout


def written(folder, **columns):
    path = str(folder / f"{len(list(folder.iterdir()))}.parquet")
    pq.write_table(pa.table(columns), path)
    return path


def test_columns_and_types_come_from_the_files(spark, tmp_path):
    time = pa.array([dt.datetime(2023, 3, 12, 2, 30)], pa.timestamp("us"))
    paths = [
        written(tmp_path, VendorID=pa.array([1, None], pa.int32()), Fee=pa.array([1, 2], pa.int32())),
        written(tmp_path, vendorid=pa.array([5], pa.int64()), FEE=pa.array([0.75]), t=time, tags=pa.array([["a", None]])),
        written(tmp_path, VendorID=pa.array([7, None], pa.int32()), Fee=pa.array([3, None], pa.int32())),
    ]
    rows = read_any_layout(spark, paths)
    assert dict(rows.dtypes) == {"vendor_id": "bigint", "fee": "double", "t": "timestamp_ntz", "tags": "array<string>"}
    found = {(r.vendor_id, r.fee, r.t) for r in rows.collect()}
    assert found == {(1, 1.0, None), (None, 2.0, None), (5, 0.75, dt.datetime(2023, 3, 12, 2, 30)), (7, 3.0, None), (None, None, None)}
    report = {tuple(r) for r in column_report(rows, file_columns(spark, paths)).collect()}
    assert report == {("vendor_id", "bigint", 3, 3), ("fee", "double", 3, 4), ("t", "timestamp_ntz", 1, 1), ("tags", "array<string>", 1, 1)}


def test_conflicts_are_refused(spark, tmp_path):
    paths = [written(tmp_path, x=pa.array([1])), written(tmp_path, X=pa.array(["1"]))]
    with pytest.raises(ConflictingTypes, match="column x.*bigint, string"):
        read_any_layout(spark, paths)
    with pytest.raises(ValueError, match="several columns of one name"):
        read_any_layout(spark, [written(tmp_path, VendorID=pa.array([1]), vendor_id=pa.array([1]))])

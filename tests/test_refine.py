"""Month keys, filters, projection, and the plans they produce."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from tierlake.operators.refine import (
    derive_month,
    filter_in,
    keep_months,
    month_ranges,
    project_exprs,
)
from tierlake.sources.trips import analysed_trips


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_argument_checks(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        filter_in(df, "a", [])
    with pytest.raises(ValueError):
        filter_in(df, "", [1])
    with pytest.raises(ValueError):
        project_exprs(df, [])


def test_existing_key_is_trusted(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 5), "2023-02")], "ts timestamp_ntz, year_month string")
    out = derive_month(df, "ts", "year_month")
    assert out.columns == ["ts", "year_month"]
    assert out.first().year_month == "2023-02"
    kept = keep_months(df, "ts", "year_month", ["2023-02"])
    assert kept.count() == 1


def test_month_ranges_merge_consecutive_months():
    r = month_ranges(["2023-03", "2023-01", "2023-02", "2023-12", "2024-01", "2023-06"])
    assert r == [
        (dt.datetime(2023, 1, 1), dt.datetime(2023, 4, 1)),
        (dt.datetime(2023, 6, 1), dt.datetime(2023, 7, 1)),
        (dt.datetime(2023, 12, 1), dt.datetime(2024, 2, 1)),
    ]


def test_null_pickup_and_boundaries(spark):
    rows = [(dt.datetime(2023, 1, 1, 0, 0, 0),), (dt.datetime(2022, 12, 31, 23, 59, 59),),
            (dt.datetime(2023, 5, 31, 23, 59, 59),), (dt.datetime(2023, 6, 1),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    kept = keep_months(df, "ts", "ym", ["2023-01", "2023-02", "2023-03", "2023-04", "2023-05"])
    assert sorted(r.ym for r in kept.collect()) == ["2023-01", "2023-05"]


def test_scan_pushes_filters_and_prunes_columns(spark, sf_dir):
    plan = plan_text(analysed_trips(spark, sf_dir).select("year_month", "total_amount"))
    assert "PushedFilters" in plan
    assert "In(file_id" in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,total_amount:double,file_id:bigint>" in plan
    assert "Exchange" not in plan


def test_bronze_rows_need_no_shuffle(spark, sf_dir):
    from tierlake.sources.manifest import current_file_map
    from tierlake.sources.trips import bronze_of_files, read_layouts, read_manifest

    files = current_file_map(read_manifest(spark, sf_dir), "2023-01", "2023-07")
    plan = plan_text(bronze_of_files(read_layouts(spark, sf_dir), files))
    assert "Exchange" not in plan
    assert plan.count("In(file_id") == 2

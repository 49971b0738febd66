"""Schema contract: renames, casts, alignment and their failure modes."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierlake.operators.conform import BRONZE_TYPES, TRIP_RENAMES, align, cast_columns, conform, rename_columns


def test_renames_ignore_case_and_keep_others(spark):
    df = spark.createDataFrame([(1, 2, "x")], "VENDORID int, pulocationid int, extra_col string")
    out = conform(df)
    assert out.columns == ["vendor_id", "pu_location_id", "extra_col"]
    assert dict(out.dtypes)["vendor_id"] == "bigint"


def test_colliding_names_are_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "VendorID int, vendor_id bigint")
    with pytest.raises(ValueError):
        conform(df)


def test_missing_columns_are_not_added(spark):
    df = spark.createDataFrame([(1.5,)], "total_amount double")
    assert conform(df).columns == ["total_amount"]


def test_strict_cast_fails_and_lenient_gives_null(spark):
    # A malformed vendor code, made up for the test.
    df = spark.createDataFrame([("x",), ("2",)], "VendorID string")
    with pytest.raises(Exception):
        conform(df).collect()
    rows = conform(df, strict=False).orderBy(F.col("vendor_id").asc_nulls_first()).collect()
    assert [r.vendor_id for r in rows] == [None, 2]


def test_align_fills_absent_columns_with_typed_nulls(spark):
    df = spark.createDataFrame([(1, 3.0)], "vendor_id bigint, fare_amount double")
    out = align(df, BRONZE_TYPES)
    assert out.columns[: len(BRONZE_TYPES)] == list(BRONZE_TYPES)
    assert dict(out.dtypes)["tags"] == "array<string>"
    assert out.first().congestion_surcharge is None


def test_rename_and_cast_separately_match_conform(spark):
    df = spark.createDataFrame([(1, 2, 3.0)], "VendorID int, RatecodeID bigint, Airport_fee double")
    two_step = cast_columns(rename_columns(df))
    assert two_step.dtypes == conform(df).dtypes
    assert two_step.collect() == conform(df).collect()


names = st.sampled_from(sorted(TRIP_RENAMES))
case = st.sampled_from(["lower", "upper", "same"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(names, case), min_size=1, max_size=4, unique_by=lambda t: t[0]))
def test_conform_is_idempotent(spark, cols):
    spelled = [getattr(n, c)() if c != "same" else n for n, c in cols]
    df = spark.createDataFrame([tuple(range(len(spelled)))], ", ".join(f"`{n}` int" for n in spelled))
    once = conform(df)
    twice = conform(once)
    assert once.dtypes == twice.dtypes
    assert once.collect() == twice.collect()

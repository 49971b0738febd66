"""Every report with a SQL statement returns the rows DuckDB computes over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import compare_with_sql
from tierlake.plans import (
    quality_reports,
    trip_reports,
)


def test_mean_by_hour_of_day(spark, sf_dir, duck):
    compare_with_sql(trip_reports.mean_passengers_by_hour_of_day(spark, sf_dir), duck,
                     trip_reports.MEAN_BY_HOUR_OF_DAY_SQL)


def test_hourly_gold_is_sorted(spark, sf_dir):
    rows = trip_reports.passengers_by_date_hour(spark, sf_dir).collect()
    keys = [(r.date, r.hours) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) <= 31 * 24


def test_column_profile_counts(spark, sf_dir, duck):
    got = {(r.table_name, r.column_name): r for r in quality_reports.column_profile(spark, sf_dir).collect()}
    for table in ("taxi_trips", "taxi_trips_v2"):
        cols = [c[0] for c in duck.execute(f"DESCRIBE {table}").fetchall() if c[0] != "tags"]
        n = duck.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        for c in cols:
            nulls, distinct = duck.execute(
                f'SELECT count(*) - count("{c}"), count(DISTINCT "{c}") FROM {table}').fetchone()
            r = got[(table, c)]
            assert (r.row_count, r.null_count, r.distinct_count) == (n, nulls, distinct), (table, c)
        assert len([k for k in got if k[0] == table]) == len(cols)


def test_schema_drift_report(spark, sf_dir):
    rows = {(r.table_name, r.column_name): r for r in quality_reports.schema_drift_report(spark, sf_dir).collect()}
    assert len(rows) == 40
    assert rows[("taxi_trips", "vendor_id")].action == "rename_cast"
    assert rows[("taxi_trips_v2", "vendor_id")].action == "rename"
    assert rows[("taxi_trips", "airport_fee")].source_name == "Airport_fee"
    assert rows[("taxi_trips_v2", "airport_fee")].action == "keep"
    assert rows[("taxi_trips_v2", "congestion_surcharge")].action == "absent"
    assert rows[("taxi_trips", "tags")].action == "absent"
    assert rows[("taxi_trips", "passenger_count")].action == "cast"
    assert rows[("taxi_trips_v2", "tags")].source_type == "array<string>"

"""The append-only trip history, silver tables from expressions, and trips underway."""

import pytest

from tierlake.plans import history as H
from tierlake.plans.lake import Lake
from tierlake.plans.pipeline import TripSource


@pytest.mark.parametrize("query, sql", [
    (H.append_trip_history, H.APPEND_TRIP_HISTORY_SQL),
    (H.silver_from_expressions, H.SILVER_FROM_EXPRESSIONS_SQL),
    (H.peak_trips_underway, H.PEAK_TRIPS_UNDERWAY_SQL),
])
def test_rows_equal_sql(spark, sf_dir, duck, query, sql):
    got = sorted(map(repr, map(tuple, query(spark, sf_dir).collect())))
    assert got and got == sorted(map(repr, duck.execute(sql).fetchall()))


def test_history_grows_by_new_files_only(spark, sf_dir):
    lake, source = Lake.fresh(spark, "history_test"), TripSource.from_dir(spark, sf_dir)
    newest = source.layouts[-1].agg({"file_id": "max"}).first()[0]
    early = TripSource(source.manifest.filter(source.manifest["file_id"] != newest), source.layouts)
    H.append_history(lake, early)
    before = set(lake.read(*H.HISTORY).inputFiles())
    report = H.append_history(lake, source).collect()
    after = set(lake.read(*H.HISTORY).inputFiles())
    assert before < after
    assert lake.read(*H.HISTORY).count() == report[-1].rows_total
    H.append_history(lake, source)
    assert set(lake.read(*H.HISTORY).inputFiles()) == after


def test_empty_lists_are_refused(spark, sf_dir):
    lake = Lake.fresh(spark, "expressions_test")
    H.load_bronze(lake, TripSource.from_dir(spark, sf_dir), "2023-06", "2023-06")
    for months, expressions in (([], ["vendor_id"]), (["2023-06"], [])):
        with pytest.raises(ValueError):
            H.refine_expressions(lake, "refused", months, expressions)

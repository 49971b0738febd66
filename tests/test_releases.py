"""Releases that are whole or not made, merged files, replayed publications and pooled trips."""

from __future__ import annotations

import datetime as dt
import random
import shutil
import uuid

import pytest

from tests.conftest import compare_with_sql, duck_for, spark_rows
from tierlake.plans import pooling, releases, revisions
from tierlake.plans.compaction import compact_partitions, partition_files
from tierlake.plans.lake import Lake
from tierlake.plans.pipeline import GOLD_HOURLY, GOLD_MONTHLY, SILVER, open_lake

SILVER_SCHEMA = "total_amount double, passenger_count double, tpep_pickup_datetime timestamp_ntz, year_month string"


def fresh(spark, tmp_path):
    return Lake(spark, str(tmp_path / f"lake-{uuid.uuid4().hex[:6]}"), name=f"r{uuid.uuid4().hex[:8]}")


def silver(spark, months, hours, amount):
    """A made-up silver table with one trip for each month and each hour of a May."""
    start = dt.datetime(2023, 5, 1)
    rows = [(amount, 1.0, dt.datetime(2023, m, 2), f"2023-{m:02d}") for m in months]
    rows += [(amount, 2.0, start + dt.timedelta(hours=h), "2023-05") for h in range(hours)]
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def gold(lake):
    return [sorted(spark_rows(lake.read(*t))) for t in (GOLD_MONTHLY, GOLD_HOURLY)]


def test_only_complete_gold_is_released(spark, tmp_path):
    lake = fresh(spark, tmp_path)
    publish = lambda rows: {(r.check_name, r.failures, r.released) for r in (lake.overwrite(rows, *SILVER, "year_month"), releases.publish_gold(lake))[1].collect()}
    assert publish(silver(spark, [1, 2], 743, 5.0)) == {("months_complete", 2, False), ("hours_complete", 1, False), ("means_present", 0, False)}
    assert not spark.catalog.tableExists(lake.table_name(*GOLD_MONTHLY))
    assert publish(silver(spark, [1, 2, 3, 4], 744, 5.0)) == {("months_complete", 0, True), ("hours_complete", 0, True), ("means_present", 0, True)}
    first = gold(lake)
    assert len(first[0]) == 5 and len(first[1]) == 744
    assert publish(silver(spark, [1, 2, 3, 4], 744, None)) == {("months_complete", 0, False), ("hours_complete", 0, False), ("means_present", 5, False)}
    assert gold(lake) == first
    publish(silver(spark, [1, 2, 3, 4], 744, 6.0))
    assert {r[1] for r in gold(lake)[0]} == {6.0}


def test_a_release_stopped_between_two_names_is_completed(spark, tmp_path, monkeypatch):
    lake = fresh(spark, tmp_path)
    tables = {t: lake.write_aside(spark.range(n), *t) for t, n in ((GOLD_MONTHLY, 2), (GOLD_HOURLY, 3))}
    lake.release(tables)
    newer = {t: lake.write_aside(spark.range(n), *t) for t, n in ((GOLD_MONTHLY, 4), (GOLD_HOURLY, 5))}

    def stop(name, path):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(lake, "_point", stop)
        with pytest.raises(KeyboardInterrupt):
            lake.release(newer)
    assert [lake.read(*t).count() for t in tables] == [2, 3]
    again = open_lake(spark, lake.root, lake.name)
    assert [again.read(*t).count() for t in tables] == [4, 5]


def many_files(lake):
    spark = lake.spark
    for load in range(4):
        rows = [(load * 10 + k, None if k == 3 else f"é{k}", f"2023-{k % 3 + 1:02d}") for k in range(9)]
        lake.append(spark.createDataFrame(rows + rows[:1], "x int, y string, year_month string").coalesce(1), *SILVER, "year_month")


def test_files_are_merged_and_rows_stay(spark, tmp_path):
    lake = fresh(spark, tmp_path)
    many_files(lake)
    before = sorted(map(str, spark_rows(lake.read(*SILVER))))
    size = partition_files(lake, *SILVER, "year_month").first()["bytes"]
    for target, files_before, files_after in ((size // 2 + 1, 4, 2), (128 << 20, 2, 1), (128 << 20, 1, 1)):
        found = {tuple(r) for r in compact_partitions(lake, *SILVER, "year_month", target).collect()}
        assert found == {("2023-01", 16, files_before, files_after), ("2023-02", 12, files_before, files_after), ("2023-03", 12, files_before, files_after)}
        assert sorted(map(str, spark_rows(lake.read(*SILVER)))) == before


def test_a_stopped_merge_loses_and_doubles_nothing(spark, tmp_path, monkeypatch):
    lake = fresh(spark, tmp_path)
    many_files(lake)
    before = sorted(map(str, spark_rows(lake.read(*SILVER))))

    def stop_halfway(rows, layer, table, partition_col):
        shutil.rmtree(f"{lake.path(layer, table)}/year_month=2023-01")  # as a stop between removal and renaming leaves it
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(lake, "write_partitions", stop_halfway)
        with pytest.raises(KeyboardInterrupt):
            compact_partitions(lake, *SILVER, "year_month")
    assert sorted(map(str, spark_rows(lake.read(*SILVER)))) == before
    spark.sql(f"DROP TABLE {lake.table_name(*SILVER)}")  # a new application has an empty catalog
    again = open_lake(spark, lake.root, lake.name)
    assert sorted(map(str, spark_rows(again.read(*SILVER)))) == before
    assert {r.files_after for r in compact_partitions(again, *SILVER, "year_month").collect()} == {1}
    assert sorted(map(str, spark_rows(again.read(*SILVER)))) == before


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (revisions.monthly_mean_revisions, revisions.MONTHLY_MEAN_REVISIONS_SQL),
    (releases.publish_checked_gold, releases.PUBLISH_CHECKED_GOLD_SQL),
    (pooling.shareable_trip_pairs, pooling.SHAREABLE_TRIP_PAIRS_SQL),
], ids=["revisions", "releases", "pooling"])
def test_matches_sql(spark, sf_dir, folder, query, sql):
    data = sf_dir.replace("sf0.01", folder)
    compare_with_sql(query(spark, data), duck_for(data), sql)


def most_pairs(minutes):
    """The most pairs by trying every partner of the first trip."""
    if len(minutes) < 2:
        return 0
    rest = minutes[1:]
    return max([most_pairs(rest)] + [1 + most_pairs(rest[:k] + rest[k + 1:]) for k, m in enumerate(rest) if abs(m - minutes[0]) <= 5])


def test_pairs_equal_exhaustive_matching(spark):
    rng = random.Random(6)
    routes = {(k, k + 1): [rng.randint(0, 40) for _ in range(rng.randint(1, 9))] for k in range(40)}
    rows = [(a, b, dt.datetime(2023, 1, 31, 23, 40) + dt.timedelta(minutes=m)) for (a, b), times in routes.items() for m in times]
    found = pooling.shareable_pairs(spark.createDataFrame(rows, "pu_location_id bigint, do_location_id bigint, tpep_pickup_datetime timestamp_ntz"))
    assert {(r[0], r[1]): (r.trips, r.shared_pairs) for r in found.collect()} == {k: (len(t), most_pairs(t)) for k, t in routes.items()}

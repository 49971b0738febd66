"""Storage behaviour of the lake: append, partition replace and clear, re-registration."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import SparkSession

from tierlake.plans.lake import Lake

SCHEMA = "x int, m string"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), name=f"t{uuid.uuid4().hex[:8]}")


def rows(lake, table="t"):
    return sorted(tuple(r) for r in lake.read("silver", table).collect())


def test_append_twice_doubles(spark, lake):
    df = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    lake.append(df, "silver", "t", "m")
    lake.append(df, "silver", "t", "m")
    assert len(rows(lake)) == 4


def test_append_keeps_unregistered_files(spark, lake):
    df = spark.createDataFrame([(1, "a")], SCHEMA)
    lake.append(df, "silver", "t", "m")
    spark.sql(f"DROP TABLE {lake.table_name('silver', 't')}")
    lake.append(spark.createDataFrame([(2, "b")], SCHEMA), "silver", "t", "m")
    assert rows(lake) == [(1, "a"), (2, "b")]


def test_replace_partition_keeps_others(spark, lake):
    lake.replace_partitions(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], SCHEMA), "silver", "t", "m")
    lake.replace_partitions(spark.createDataFrame([(20, "b"), (21, "b")], SCHEMA), "silver", "t", "m")
    assert rows(lake) == [(1, "a"), (3, "c"), (20, "b"), (21, "b")]


def test_clear_partition(spark, lake):
    lake.replace_partitions(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), "silver", "t", "m")
    lake.clear_partitions("silver", "t", "m", ["b"])
    assert rows(lake) == [(1, "a")]


def test_overwrite_replaces_all(spark, lake):
    lake.overwrite(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), "silver", "t")
    lake.overwrite(spark.createDataFrame([(3, "c")], SCHEMA), "silver", "t")
    assert rows(lake) == [(3, "c")]


def test_tables_found_from_new_session(spark, lake):
    lake.replace_partitions(spark.createDataFrame([(1, "a")], SCHEMA), "silver", "t", "m")
    other: SparkSession = spark.newSession()
    assert other.sql(f"SELECT count(*) AS n FROM {lake.table_name('silver', 't')}").first().n == 1


def test_register_all_after_catalog_loss(spark, lake):
    lake.replace_partitions(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), "silver", "t", "m")
    spark.sql(f"DROP TABLE {lake.table_name('silver', 't')}")
    lake.register_all({("silver", "t"): True, ("gold", "none"): False})
    assert len(rows(lake)) == 2


def test_load_log_keeps_latest(spark, lake):
    lake.log_loads("bronze", "trips", [("2023-01", 1, 10), ("2023-02", 2, 20)])
    lake.log_loads("bronze", "trips", [("2023-01", 3, 12)])
    assert lake.loaded_files("bronze", "trips") == {"2023-01": 3, "2023-02": 2}

"""Layer jobs over the test tables: statuses, reloads, resume, quarantine and formats."""

from __future__ import annotations

import datetime as dt
import io
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import compare_with_sql
from tests.edge_rows import edge_layout, edge_manifest, file_id_of
from tierlake.plans import pipeline
from tierlake.plans.lake import Lake
from tierlake.plans.pipeline import (
    BRONZE,
    SILVER,
    TripSource,
    load_bronze,
    refine_silver,
    reload_period,
    split_quarantine,
)
from tierlake.sources.trips import current_bronze, read_table


def fresh(spark, tmp_path):
    return Lake(spark, str(tmp_path / f"lake-{uuid.uuid4().hex[:6]}"), name=f"p{uuid.uuid4().hex[:8]}")


def test_backfill_reports_missing_and_empty(spark, sf_dir, tmp_path):
    lake = fresh(spark, tmp_path)
    report = {r.period: r for r in load_bronze(lake, TripSource.from_dir(spark, sf_dir), "2022-11", "2023-09").collect()}
    assert len(report) == 11
    assert report["2022-11"].status == "missing"
    assert report["2023-08"].status == "empty"
    assert report["2023-09"].status == "missing"
    assert report["2023-03"].status == "ok" and report["2023-03"].file_id == 202303002
    loaded = {r.source_period: r.n for r in lake.read(*BRONZE).groupBy("source_period").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert {p: r.rows_loaded for p, r in report.items() if r.status == "ok"} == loaded


def test_rerun_and_resume_do_not_duplicate(spark, sf_dir, tmp_path):
    lake = fresh(spark, tmp_path)
    source = TripSource.from_dir(spark, sf_dir)
    load_bronze(lake, source, "2023-01", "2023-03")
    first = lake.read(*BRONZE).count()
    load_bronze(lake, source)
    load_bronze(lake, source)
    load_bronze(lake, source, resume=False)
    total = lake.read(*BRONZE).count()
    assert total == current_bronze(spark, sf_dir).count() > first
    log = spark.read.parquet(lake.log_path(*BRONZE))
    assert log.filter("period = '2023-01'").count() == 2  # first load and the forced reload


def test_emptied_month_is_cleared(spark, tmp_path):
    lake = fresh(spark, tmp_path)
    layout, manifest = edge_layout(spark), edge_manifest(spark)
    load_bronze(lake, TripSource(manifest, [layout]))
    refine_silver(lake)
    assert lake.read(*SILVER).filter("year_month = '2023-02'").count() == 2
    # A made-up republication of February whose only trip was picked up in January.
    fix = layout.filter(F.col("file_id") == file_id_of("2023-01")).limit(1).withColumn(
        "file_id", F.lit(202302002).cast("bigint"))
    newer = spark.createDataFrame(
        [(202302002, "2023-02", "file:/made-up/2023-02_r2.parquet", dt.datetime(2023, 10, 1), 10)],
        manifest.schema)
    source = TripSource(manifest.unionByName(newer), [layout.unionByName(fix)])
    rebuilt = reload_period(lake, source, "2023-02")
    assert rebuilt == ["2023-01", "2023-02"]
    silver = lake.read(*SILVER)
    assert silver.filter("year_month = '2023-02'").count() == 0
    assert silver.filter("year_month = '2023-01'").count() == 3


def republished_empty(manifest, source):
    """The source after a made-up republication of January without any row."""
    newer = manifest.sparkSession.createDataFrame(
        [(202301009, "2023-01", "file:/made-up/2023-01_r9.parquet", dt.datetime(2023, 11, 1), 10)], manifest.schema)
    return TripSource(manifest.unionByName(newer), source.layouts)


def test_rows_of_a_superseded_file_leave_bronze(spark, tmp_path):
    lake, source = fresh(spark, tmp_path), TripSource(edge_manifest(spark), [edge_layout(spark)])
    load_bronze(lake, source)
    assert lake.read(*BRONZE).filter("source_period = '2023-01'").count() > 0
    report = {r.period: r for r in load_bronze(lake, republished_empty(source.manifest, source)).collect()}
    assert (report["2023-01"].status, report["2023-01"].rows_loaded) == ("empty", 0)
    assert lake.read(*BRONZE).filter("source_period = '2023-01'").count() == 0


def test_logged_month_without_its_rows_is_loaded_again(spark, tmp_path):
    lake, source = fresh(spark, tmp_path), TripSource(edge_manifest(spark), [edge_layout(spark)])
    load_bronze(lake, source)
    rows = lake.read(*BRONZE).count()
    lake.clear_partitions(*BRONZE, "source_period", ["2023-01"])
    load_bronze(lake, source)
    assert lake.read(*BRONZE).count() == rows


def test_column_of_a_later_commit_is_kept(spark, tmp_path):
    lake = fresh(spark, tmp_path)
    lake.replace_partitions(spark.createDataFrame([(1, "a")], "x int, p string"), "bronze", "grown", "p")
    lake.replace_partitions(spark.createDataFrame([(2, "new", "b")], "x int, note string, p string"), "bronze", "grown", "p")
    assert {(r.x, r.note, r.p) for r in lake.read("bronze", "grown").collect()} == {(1, None, "a"), (2, "new", "b")}


def test_quarantine_without_rejected_rows(spark, sf_dir, tmp_path):
    lake = fresh(spark, tmp_path)
    rows = TripSource.from_dir(spark, sf_dir)
    load_bronze(lake, rows, "2023-01", "2023-01")
    clean, _ = split_quarantine(lake, lake.read(*BRONZE))
    kept = spark.table(clean).drop("reason").checkpoint()
    again, quarantine = split_quarantine(lake, kept)
    assert spark.table(again).count() == kept.count() > 0
    assert spark.table(quarantine).columns == [*kept.columns, "reason"] and spark.table(quarantine).isEmpty()


TABLES = [BRONZE, SILVER, pipeline.GOLD_MONTHLY, pipeline.GOLD_HOURLY]


def published_months(spark, data_dir, folder):
    """A made-up manifest of three months, each file cut out of the older trip table."""
    rows = []
    for file_id, period in ((202301001, "2023-01"), (202302001, "2023-02"), (202304001, "2023-04")):
        path = f"{folder}/{period}"
        read_table(spark, data_dir, "taxi_trips").filter(F.col("file_id") == file_id).drop("file_id").coalesce(1).write.parquet(path)
        part = next(name for name in os.listdir(path) if name.endswith(".parquet"))
        rows.append((file_id, period, f"{path}/{part}", dt.datetime(2023, 9, 1), 1))
    return spark.createDataFrame(rows, "file_id bigint, period string, uri string, published_at timestamp_ntz, byte_size bigint")


def test_table_counts_and_hourly_table(spark, sf_dir, duck, tmp_path):
    lake = fresh(spark, tmp_path)
    pipeline.run_layers(lake, TripSource.from_dir(spark, sf_dir))
    compare_with_sql(pipeline.table_counts(lake), duck, pipeline.END_TO_END_RUN_SQL)
    hours = [(r.date, r.hours) for r in pipeline.serve_hourly(spark, lake).collect()]
    assert hours == sorted(hours) and len(hours) == lake.read(*pipeline.GOLD_HOURLY).count()

"""Golden edge rows through bronze, silver and gold, in UTC and in New York time."""

from __future__ import annotations

import pytest

from tests.edge_rows import (
    edge_layout,
    edge_manifest,
)
from tierlake.plans.lake import Lake
from tierlake.plans.pipeline import (
    BRONZE,
    GOLD_HOURLY,
    GOLD_MONTHLY,
    SILVER,
    TripSource,
    load_bronze,
    refine_silver,
    refresh_gold,
)


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", old)


def test_open_lake_after_catalog_loss(spark, tmp_path):
    from tierlake.plans.pipeline import open_lake

    lake = Lake(spark, str(tmp_path / "lake"), name="edge_reopen")
    load_bronze(lake, TripSource(edge_manifest(spark), [edge_layout(spark)]))
    refine_silver(lake)
    refresh_gold(lake)
    for t in (BRONZE, SILVER, GOLD_MONTHLY, GOLD_HOURLY):
        spark.sql(f"DROP TABLE {lake.table_name(*t)}")
    reopened = open_lake(spark, lake.root, "edge_reopen")
    assert reopened.read(*SILVER).count() == 12
    assert spark.sql("SELECT count(*) AS n FROM edge_reopen_gold.monthly_mean_amount").first().n == 4


def test_rerun_changes_nothing(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), name="edge_rerun")
    source = TripSource(edge_manifest(spark), [edge_layout(spark)])
    for _ in range(2):
        load_bronze(lake, source, resume=False)
        refine_silver(lake)
        refresh_gold(lake)
    assert lake.read(*BRONZE).count() == 15
    assert lake.read(*SILVER).count() == 12
    assert lake.read(*GOLD_MONTHLY).count() == 4

"""Gold tables that readers see only once they are complete."""

from __future__ import annotations

import calendar
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.plans.common_sql import ANALYSED_TRIPS_CTE
from tierlake.plans.lake import Lake
from tierlake.plans.pipeline import HOURLY_MONTH, TripSource, gold_candidates, load_bronze, refine_silver
from tierlake.sources.trips import ANALYSED_MONTHS


def gold_failures(monthly: DataFrame, hourly: DataFrame, months: Sequence[str], hourly_month: str) -> list[tuple[str, int]]:
    """What the candidates lack: months, hours of ``hourly_month``, and means."""
    year, month = map(int, hourly_month.split("-"))
    hours = 24 * calendar.monthrange(year, month)[1]
    found = monthly.filter(F.col("year_month").isin(list(months))).agg(F.count_distinct("year_month")).first()[0]
    in_month = hourly.filter(F.col("date").startswith(hourly_month)).select("date", "hours").distinct().count()
    empty = monthly.filter("avg_total_amount is null").count() + hourly.filter("avg_passenger_count is null").count()
    return [("months_complete", len(set(months)) - found), ("hours_complete", hours - in_month), ("means_present", empty)]


def publish_gold(lake: Lake, months: Sequence[str] = ANALYSED_MONTHS, hourly_month: str = HOURLY_MONTH) -> DataFrame:
    """Compute both gold tables aside, check them, and release both or neither.

    Readers of the table names see the previous release until every check has
    passed.  Returns ``check_name, failures, released``.
    """
    candidates = gold_candidates(lake, hourly_month)
    stored = [lake.spark.read.format(lake.fmt).load(path) for path in candidates.values()]
    failures = gold_failures(*stored, months, hourly_month)
    released = not any(n for _, n in failures)
    if released:
        lake.release(candidates)
    return lake.spark.createDataFrame([(name, n, released) for name, n in failures], "check_name string, failures bigint, released boolean")


def publish_checked_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the gold tables and release them only if no month, hour or mean is missing."""
    lake = Lake.fresh(spark, "publish_checked_gold")
    load_bronze(lake, TripSource.from_dir(spark, data_dir))
    refine_silver(lake)
    return publish_gold(lake)


PUBLISH_CHECKED_GOLD_SQL = ANALYSED_TRIPS_CTE + """
, monthly AS (SELECT year_month, count(total_amount) AS n FROM analysed GROUP BY year_month),
hourly AS (SELECT date_trunc('hour', tpep_pickup_datetime) AS h, count(passenger_count) AS n
           FROM analysed WHERE year_month = '2023-05' GROUP BY h),
checks AS (
  SELECT 'months_complete' AS check_name, 5 - (SELECT count(*) FROM monthly) AS failures
  UNION ALL SELECT 'hours_complete', 744 - (SELECT count(*) FROM hourly)
  UNION ALL SELECT 'means_present', (SELECT count(*) FROM monthly WHERE n = 0) + (SELECT count(*) FROM hourly WHERE n = 0))
SELECT check_name, failures, (SELECT max(failures) FROM checks) = 0 AS released FROM checks
"""

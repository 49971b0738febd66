"""Tables that callers grow or shape themselves, and the trips underway at a time.

* The trip history keeps every published file, superseded ones included, so
  figures published from an older file can be computed again.
* Silver tables from SQL expressions hold the months and columns a caller needs.
* Peak trips underway: the fewest vehicles that could have served a day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions.timekeys import wall_clock_date
from tierlake.operators.refine import keep_months, project_exprs
from tierlake.plans.common_sql import ANALYSED_TRIPS_CTE
from tierlake.plans.lake import Lake, shared_dir
from tierlake.plans.pipeline import TripSource, bronze_rows, load_bronze
from tierlake.sources.trips import analysed_trips, bronze_of_files

HISTORY = ("bronze", "trip_history")
PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def stored_files(lake: Lake) -> dict[int, int]:
    """Rows of each file in the trip history."""
    if not lake.exists(*HISTORY):
        return {}
    lake.register(*HISTORY, partitioned=True)
    return {r.file_id: r["count"] for r in lake.read(*HISTORY).groupBy("file_id").count().collect()}


def append_history(lake: Lake, source: TripSource) -> DataFrame:
    """Append every published file with rows that the history lacks, in order of publication.

    Stored files are left alone; only a file that a stopped run left
    incomplete is written again, whole.  Returns a row per file of the history:
    load_order, file_id, period, rows_appended and rows_total after it.
    """
    published = source.manifest.filter(F.col("published_at").isNotNull()).select("file_id", "period", "published_at")
    files = sorted(published.distinct().collect(), key=lambda r: (r.published_at, r.file_id))
    counts = {r.file_id: r.row_count for r in source.file_row_counts([r.file_id for r in files]).collect()}
    stored = stored_files(lake)
    report, total = [], 0
    for r in files:
        n = counts.get(r.file_id, 0)
        if n == 0:
            continue
        if stored.get(r.file_id) != n:
            rows = bronze_of_files(source.layouts, {r.file_id: r.period})
            rows = rows.withColumn("file_id", F.lit(r.file_id).cast("bigint")).withColumn("source_file", F.lit(f"file-{r.file_id}"))
            write = lake.replace_partitions if r.file_id in stored else lake.append
            write(rows, *HISTORY, "source_file")
        total += n
        report.append((len(report) + 1, r.file_id, r.period, n, total))
    return lake.spark.createDataFrame(
        report, "load_order int, file_id bigint, period string, rows_appended bigint, rows_total bigint")


def append_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published version of the trips in one append-only table; one row per file."""
    return append_history(Lake.fresh(spark, "append_trip_history"), TripSource.from_dir(spark, data_dir))


APPEND_TRIP_HISTORY_SQL = """
WITH n AS (SELECT file_id, count(*) AS n
           FROM (SELECT file_id FROM taxi_trips UNION ALL SELECT file_id FROM taxi_trips_v2) GROUP BY file_id)
SELECT (row_number() OVER w)::INT AS load_order, file_id, period, n AS rows_appended,
       (sum(n) OVER w)::BIGINT AS rows_total
FROM (SELECT DISTINCT file_id, period, published_at FROM source_files WHERE published_at IS NOT NULL)
JOIN n USING (file_id)
WINDOW w AS (ORDER BY published_at, file_id)
"""


def refine_expressions(lake: Lake, table: str, months: Sequence[str], expressions: Sequence[str]) -> DataFrame:
    """Write silver table ``table``: SQL ``expressions`` over the bronze trips picked up in ``months``.

    ``year_month`` may be used like any bronze column.  An empty list is an error.
    """
    if not months:
        raise ValueError("months must not be empty")
    rows = keep_months(bronze_rows(lake), PICKUP, "year_month", months)
    lake.overwrite(project_exprs(rows, expressions), "silver", table)
    return lake.read("silver", table)


def silver_from_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summer trips with the amount before the tip and flags for airport fees and dispatch tags."""
    lake = Lake.fresh(spark, "silver_from_expressions")
    load_bronze(lake, TripSource.from_dir(spark, data_dir))
    return refine_expressions(lake, "summer_trips", ["2023-06", "2023-07"], [
        "vendor_id",
        "year_month",
        "total_amount - tip_amount AS amount_before_tip",
        "airport_fee > 0 AS airport_fee_paid",
        "tags IS NOT NULL AS tagged",
    ])


SILVER_FROM_EXPRESSIONS_SQL = ANALYSED_TRIPS_CTE + """
SELECT vendor_id, strftime(tpep_pickup_datetime, '%Y-%m') AS year_month,
       total_amount - tip_amount AS amount_before_tip, airport_fee > 0 AS airport_fee_paid,
       tags IS NOT NULL AS tagged
FROM bronze WHERE strftime(tpep_pickup_datetime, '%Y-%m') IN ('2023-06', '2023-07')
"""


def peak_trips_underway_of(trips: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per date of ``first..last``: the most trips underway at once and the first moment of that number.

    A trip counts from its pickup up to, not including, its drop-off.  Starts
    and ends are summed per second before any ordering, so the sorted rows of a
    date never exceed its seconds.
    """
    shared_dir(trips.sparkSession)  # a local session may have no checkpoint folder yet
    changes = F.explode(F.array(
        F.struct(F.col(PICKUP).alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col(DROPOFF).alias("moment"), F.lit(-1).alias("change"))))
    changes = trips.filter(F.col(DROPOFF) > F.col(PICKUP)).select(changes.alias("c")).select("c.*")
    days = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day")).cast("array<timestamp_ntz>")
    midnights = trips.sparkSession.range(1).select(F.explode(days).alias("moment"), F.lit(0).alias("change"))
    seconds = changes.unionByName(midnights).groupBy("moment").agg(F.sum("change").alias("change"))
    seconds = seconds.withColumn("trip_date", wall_clock_date("moment")).checkpoint()

    earlier = Window.orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = seconds.groupBy("trip_date").agg(F.sum("change").alias("net")).select(
        "trip_date", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("trip_date").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    underway = seconds.withColumn("own", F.sum("change").over(so_far)).join(carried, "trip_date").select(
        "trip_date", "moment", (F.col("own") + F.col("carried")).alias("trips"))
    peak = underway.filter(F.col("trip_date").between(F.lit(first), F.lit(last))).groupBy("trip_date").agg(
        F.min(F.struct((-F.col("trips")).alias("fewer"), "moment")).alias("peak"))
    return peak.select("trip_date", (-F.col("peak.fewer")).alias("peak_trips"),
                       F.when(F.col("peak.fewer") < 0, F.col("peak.moment")).alias("peak_start"))


def peak_trips_underway(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest number of analysed trips underway at the same moment of each date."""
    return peak_trips_underway_of(analysed_trips(spark, data_dir), dt.date(2023, 1, 1), dt.date(2023, 5, 31))


PEAK_TRIPS_UNDERWAY_SQL = ANALYSED_TRIPS_CTE + """
, k AS (SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM analysed
        WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
c AS (SELECT p AS t, 1 AS x FROM k UNION ALL SELECT d, -1 FROM k
      UNION ALL SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-05-31', INTERVAL 1 DAY)), 0),
s AS (SELECT t, sum(sum(x)) OVER (ORDER BY t) AS n FROM c GROUP BY t)
SELECT t::DATE AS trip_date, n::BIGINT AS peak_trips, CASE WHEN n > 0 THEN t END AS peak_start
FROM s WHERE t < TIMESTAMP '2023-06-01'
QUALIFY row_number() OVER (PARTITION BY t::DATE ORDER BY n DESC, t) = 1
"""

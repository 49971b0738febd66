"""How published means change with every further publication of source files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions.money import cents, mean_of_cents
from tierlake.operators.refine import keep_months
from tierlake.plans.common_sql import ALL_TRIP_ROWS_CTE
from tierlake.sources.manifest import published
from tierlake.sources.trips import ANALYSED_MONTHS, LOAD_FIRST, LOAD_LAST, all_trip_rows, read_manifest


def replay_publications(trips: DataFrame, manifest: DataFrame, first: str, last: str, months: Sequence[str]) -> DataFrame:
    """The mean amount of each pickup month after every publication of the periods ``first..last``.

    The trips are read once, into exact sums for each file and month.  A
    publication adds its file's sums and takes away those of the file that it
    replaces, so running totals over the publications give every state.
    """
    rows = keep_months(trips, "tpep_pickup_datetime", "year_month", months)
    amount = F.col("total_amount")
    sums = rows.groupBy("file_id", "year_month").agg(F.count("*").alias("trips"), F.count(amount).alias("amounts"), F.sum(cents(amount)).alias("cents"))

    # One row a published file from here on.
    files = published(manifest).filter(F.col("period").between(first, last)).select("file_id", "period", "published_at")
    files = files.withColumn("step", F.row_number().over(Window.orderBy("published_at", "file_id")))
    files = files.withColumn("replaced_at", F.lead("step").over(Window.partitionBy("period").orderBy("step")))
    known = files.join(sums, "file_id")
    values = ("trips", "amounts", "cents")
    added = known.select("step", "year_month", *values)
    removed = known.filter("replaced_at is not null").select(F.col("replaced_at").alias("step"), "year_month", *[(-F.col(v)).alias(v) for v in values])
    changes = added.unionByName(removed).groupBy("step", "year_month").agg(*[F.sum(v).alias(v) for v in values])

    steps = files.select("step", "file_id", "published_at")
    grid = steps.select(F.explode(F.array(*map(F.lit, months))).alias("year_month"), "step", "file_id", "published_at")
    by_month = Window.partitionBy("year_month").orderBy("step")
    totals = grid.join(changes, ["step", "year_month"], "left").select(
        "step", "file_id", "published_at", "year_month", *[F.coalesce(F.sum(v).over(by_month), F.lit(0)).alias(v) for v in values])
    means = totals.withColumn("avg_total_amount", mean_of_cents("cents", "amounts"))
    change = F.round(F.col("avg_total_amount") - F.lag("avg_total_amount").over(by_month), 2)
    return means.withColumn("change", change).filter("trips > 0").select("file_id", "published_at", "year_month", "trips", "avg_total_amount", "change")


def monthly_mean_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean amount of each analysed month after every publication, and its change, to see when a figure is final."""
    trips = all_trip_rows(spark, data_dir, ["file_id", "tpep_pickup_datetime", "total_amount"])
    return replay_publications(trips, read_manifest(spark, data_dir), LOAD_FIRST, LOAD_LAST, ANALYSED_MONTHS)


MONTHLY_MEAN_REVISIONS_SQL = ALL_TRIP_ROWS_CTE + """
, files AS (
  SELECT file_id, period, published_at, row_number() OVER (ORDER BY published_at, file_id) AS step
  FROM source_files
  WHERE published_at IS NOT NULL AND byte_size IS DISTINCT FROM 0 AND period BETWEEN '2023-01' AND '2023-07'),
states AS (
  SELECT p.step, p.file_id, p.published_at, arg_max(f.file_id, f.step) AS current_file
  FROM files p JOIN files f ON f.step <= p.step GROUP BY p.step, p.file_id, p.published_at, f.period),
means AS (
  SELECT s.step, s.file_id, s.published_at, strftime(t.tpep_pickup_datetime, '%Y-%m') AS year_month, count(*) AS trips,
         sum(CAST(CAST(total_amount AS DECIMAL(18,2)) * 100 AS BIGINT)) AS cents, count(total_amount) AS n
  FROM states s JOIN all_rows t ON t.file_id = s.current_file
  WHERE strftime(t.tpep_pickup_datetime, '%Y-%m') BETWEEN '2023-01' AND '2023-05'
  GROUP BY ALL),
rounded AS (
  SELECT *, CASE WHEN n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DOUBLE) / 100 END AS avg_total_amount
  FROM means)
SELECT r.file_id, r.published_at, r.year_month, r.trips, r.avg_total_amount,
       round(r.avg_total_amount - b.avg_total_amount, 2) AS change
FROM rounded r LEFT JOIN rounded b ON b.year_month = r.year_month AND b.step = r.step - 1
"""

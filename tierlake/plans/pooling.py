"""Trips that could have shared a vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.operators.joins import bounded_broadcast
from tierlake.plans.common_sql import ANALYSED_TRIPS_CTE
from tierlake.sources.trips import analysed_trips, read_zones

ROUTE = ("pu_location_id", "do_location_id")


def _joined_runs(runs: DataFrame, within: tuple[str, ...], minutes: int) -> DataFrame:
    """Runs of trips, joined where one begins at most ``minutes`` after the one before it ends."""
    order = Window.partitionBy(*within).orderBy("first")
    apart = F.coalesce(F.col("first") > F.lag("last").over(order) + F.make_dt_interval(mins=F.lit(minutes)), F.lit(True))
    numbered = runs.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(order))
    return numbered.groupBy(*within, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips")).drop("run")


def shareable_pairs(trips: DataFrame, minutes: int = 5) -> DataFrame:
    """For each route, its trips and the most pairs that started at most ``minutes`` apart, each trip in one pair.

    Trips of a route that follow each other within the wait form a run, and
    neighbours in a run pair up: a run of ``n`` trips gives ``n / 2`` pairs,
    rounded down.  Runs are found day by day and then joined across midnight,
    so a busy route is spread over many tasks; a day has few runs.
    """
    starts = trips.groupBy(*ROUTE, F.col("tpep_pickup_datetime").alias("first")).agg(F.count("*").alias("trips"))
    starts = starts.withColumn("last", F.col("first")).withColumn("day", F.to_date("first"))
    runs = _joined_runs(_joined_runs(starts, (*ROUTE, "day"), minutes), ROUTE, minutes)
    return runs.groupBy(*ROUTE).agg(F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("shared_pairs"))


def shareable_trip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trips between the same two known zones started within 5 minutes of each other and could have been pooled.

    Equal records count as one trip, since a repeated record can't share a ride with itself.
    """
    known = read_zones(spark, data_dir).filter("lower(trim(borough)) != 'unknown'").select("location_id").distinct()
    known = bounded_broadcast(known)
    trips = analysed_trips(spark, data_dir)
    for side in ROUTE:
        trips = trips.join(known, trips[side] == known["location_id"], "left_semi")
    return shareable_pairs(trips.dropDuplicates())


SHAREABLE_TRIP_PAIRS_SQL = ANALYSED_TRIPS_CTE + """
, known AS (SELECT location_id FROM taxi_zones WHERE lower(trim(borough)) <> 'unknown'),
trips AS (
  SELECT DISTINCT * FROM analysed
  WHERE pu_location_id IN (FROM known) AND do_location_id IN (FROM known)),
marked AS (
  SELECT pu_location_id, do_location_id, tpep_pickup_datetime AS t,
         CASE WHEN t <= lag(t) OVER route + INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS apart
  FROM trips WINDOW route AS (PARTITION BY pu_location_id, do_location_id ORDER BY tpep_pickup_datetime)),
runs AS (
  SELECT *, sum(apart) OVER (PARTITION BY pu_location_id, do_location_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS run
  FROM marked),
sizes AS (SELECT pu_location_id, do_location_id, run, count(*) AS n FROM runs GROUP BY ALL)
SELECT pu_location_id, do_location_id, sum(n) AS trips, sum(n // 2) AS shared_pairs FROM sizes GROUP BY ALL
"""

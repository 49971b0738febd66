"""Where vehicles must stand in the morning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions.timekeys import hour_of_day
from tierlake.plans.common_sql import ANALYSED_TRIPS_CTE
from tierlake.sources.trips import analysed_trips

ZONE_DAY = ("trip_date", "pu_location_id")


def vehicles_needed(trips: DataFrame) -> DataFrame:
    """For each date and pickup zone, its trips and the fewest vehicles that must stand there at midnight.

    A vehicle that ends a trip in a zone can take the zone's next one.  So a
    zone needs as many as its departures ever lead its arrivals.  The lead is
    worked out hour by hour and then over the day's hours, so a busy zone is
    spread over many tasks.  Trips without both zones or that don't end after
    their start are left out.
    """
    start, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    whole = trips.filter((end > start) & F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    leaves = F.struct(F.col("pu_location_id"), start.alias("moment"), F.lit(1).alias("lead"), F.lit(1).alias("trips"))
    arrives = F.struct(F.col("do_location_id").alias("pu_location_id"), end.alias("moment"), F.lit(-1).alias("lead"), F.lit(0).alias("trips"))
    events = whole.select(F.to_date(start).alias("trip_date"), F.inline(F.array(leaves, arrives)))
    # Whoever arrives after midnight comes too late for the date's trips.
    events = events.filter(F.to_date("moment") == F.col("trip_date"))
    moments = events.groupBy(*ZONE_DAY, "moment").agg(F.sum("lead").alias("lead"), F.sum("trips").alias("trips"))
    moments = moments.withColumn("hour", hour_of_day("moment"))
    lead = F.sum("lead").over(Window.partitionBy(*ZONE_DAY, "hour").orderBy("moment"))
    hours = moments.withColumn("highest", lead).groupBy(*ZONE_DAY, "hour").agg(
        F.max("highest").alias("highest"), F.sum("lead").alias("lead"), F.sum("trips").alias("trips"))
    before = F.sum("lead").over(Window.partitionBy(*ZONE_DAY).orderBy("hour")) - F.col("lead")
    days = hours.withColumn("highest", before + F.col("highest")).groupBy(*ZONE_DAY).agg(
        F.sum("trips").alias("trips"), F.greatest(F.max("highest"), F.lit(0)).alias("vehicles_needed"))
    return days.filter("trips > 0")


def morning_vehicle_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vehicles each zone needs at the start of a day so that no vehicle has to drive there empty."""
    return vehicles_needed(analysed_trips(spark, data_dir))


MORNING_VEHICLE_PLACEMENT_SQL = ANALYSED_TRIPS_CTE + """
, trips AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS d, * FROM analysed
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL),
events AS (
  SELECT d, pu_location_id AS zone, tpep_pickup_datetime AS t, 1 AS lead FROM trips
  UNION ALL SELECT d, do_location_id, tpep_dropoff_datetime, -1 FROM trips),
leads AS (
  SELECT d, zone, lead, sum(lead) OVER (PARTITION BY d, zone ORDER BY t RANGE UNBOUNDED PRECEDING) AS ahead FROM events)
SELECT d AS trip_date, zone AS pu_location_id, count(*) FILTER (WHERE lead = 1) AS trips,
       greatest(max(ahead), 0) AS vehicles_needed
FROM leads GROUP BY 1, 2 HAVING count(*) FILTER (WHERE lead = 1) > 0
"""

"""When and where trips started, published so that no small group of trips shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions.timekeys import hour_start
from tierlake.operators.joins import bounded_broadcast
from tierlake.plans.common_sql import ANALYSED_TRIPS_CTE
from tierlake.sources.trips import analysed_trips, read_zones

SMALLEST_GROUP = 10
#: The columns that groups share, from the finest level to the coarsest.
LEVELS = (("pu_location_id", "hour"), ("pu_location_id", "date"), ("borough", "date"), ("borough", "month"))


def release_groups(trips: DataFrame, zones: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Trip counts per zone and hour, and coarser ones for trips whose group has fewer than ``smallest``.

    Each trip counts once, at the first level where the trips that are left
    form a large enough group; trips that never do are withheld.  Trips are
    counted per zone and hour first, and the levels are worked out on these
    counts, so no step holds more rows than there are zones and hours.
    """
    boroughs = bounded_broadcast(zones.select(F.col("location_id").alias("pu_location_id"), "borough"))
    groups = trips.groupBy("pu_location_id", hour_start("tpep_pickup_datetime").alias("hour")).agg(F.count("*").alias("trips"))
    groups = groups.join(boroughs, "pu_location_id", "left").withColumns(
        {"date": F.to_date("hour"), "month": F.trunc(F.to_date("hour"), "month"), "level": F.lit(None).cast("int")})
    for level, keys in enumerate(LEVELS, 1):
        left = F.sum(F.when(F.col("level").isNull(), F.col("trips"))).over(Window.partitionBy(*keys))
        groups = groups.withColumn("left", left).withColumn("level", F.coalesce("level", F.when(F.col("left") >= smallest, F.lit(level))))
    start = F.when(F.col("level") == 1, F.col("hour")).when(F.col("level") == 4, F.col("month").cast("timestamp_ntz"))
    return groups.filter("level is not null").groupBy(
        "level", F.coalesce(start, F.col("date").cast("timestamp_ntz")).alias("period_start"),
        F.when(F.col("level") <= 2, F.col("pu_location_id")).alias("pu_location_id"), "borough",
    ).agg(F.sum("trips").alias("trips"))


def public_trip_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table of trip starts that may be given away: every count in it covers at least ten different trips.

    Equal records count as one trip, since copies of a trip can't hide it.
    """
    trips = analysed_trips(spark, data_dir).drop("source_period").dropDuplicates()
    return release_groups(trips, read_zones(spark, data_dir))


PUBLIC_TRIP_RELEASE_SQL = ANALYSED_TRIPS_CTE + """
, trips AS (
  SELECT t.pu_location_id AS zone, z.borough, date_trunc('hour', t.tpep_pickup_datetime) AS hour
  FROM (SELECT DISTINCT * EXCLUDE (source_period) FROM analysed) t
  LEFT JOIN taxi_zones z ON z.location_id = t.pu_location_id),
l1 AS (SELECT *, count(*) OVER (PARTITION BY zone, hour) AS n FROM trips),
l2 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY zone, CAST(hour AS DATE)) AS n FROM l1 WHERE n < 10),
l3 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY borough, CAST(hour AS DATE)) AS n FROM l2 WHERE n < 10),
l4 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY borough, date_trunc('month', hour)) AS n FROM l3 WHERE n < 10)
SELECT 1 AS level, hour AS period_start, zone AS pu_location_id, borough, count(*) AS trips FROM l1 WHERE n >= 10 GROUP BY ALL
UNION ALL SELECT 2, date_trunc('day', hour), zone, borough, count(*) FROM l2 WHERE n >= 10 GROUP BY ALL
UNION ALL SELECT 3, date_trunc('day', hour), NULL, borough, count(*) FROM l3 WHERE n >= 10 GROUP BY ALL
UNION ALL SELECT 4, date_trunc('month', hour), NULL, borough, count(*) FROM l4 WHERE n >= 10 GROUP BY ALL
"""

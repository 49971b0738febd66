"""Zone-level reports: rankings, flows, heat maps and lookup checks.

The zone lookup has one row per zone and joins through a size-checked
broadcast, so joining it to trips adds no shuffle.  Rankings run on the
aggregated per-zone rows, whose number is bounded by the zones, never on
trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions.money import cents
from tierlake.functions.timekeys import hour_of_day, wall_clock_date
from tierlake.operators.joins import bounded_broadcast
from tierlake.plans.common_sql import ALL_TRIP_ROWS_CTE, ANALYSED_TRIPS_CTE
from tierlake.sources.trips import analysed_trips, all_trip_rows, read_zones


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0.0))


def top_pickup_zones_of(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    per = trips.filter(F.col("pu_location_id").isNotNull()).groupBy("year_month", "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"), _sum0("total_amount").alias("amount")
    )
    order = Window.partitionBy("year_month").orderBy(F.desc("trips"), F.asc("pu_location_id"))
    top = per.withColumn("zone_rank", F.row_number().over(order)).filter(F.col("zone_rank") <= k)
    lookup = bounded_broadcast(zones.select(
        F.col("location_id").alias("pu_location_id"), "zone", "borough"))
    return top.join(lookup, "pu_location_id", "left").select(
        "year_month", "zone_rank", "pu_location_id", "zone", "borough", "trips", "amount"
    )


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones of each month with their names, trips and revenue."""
    return top_pickup_zones_of(analysed_trips(spark, data_dir), read_zones(spark, data_dir))


TOP_PICKUP_ZONES_SQL = ANALYSED_TRIPS_CTE + """
, p AS (SELECT year_month, pu_location_id, count(*) AS trips,
               coalesce(sum(total_amount), 0) AS amount
        FROM analysed WHERE pu_location_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year_month
                                        ORDER BY trips DESC, pu_location_id) AS INTEGER) AS zone_rank
      FROM p)
SELECT r.year_month, r.zone_rank, r.pu_location_id, z.zone, z.borough, r.trips, r.amount
FROM r LEFT JOIN taxi_zones z ON z.location_id = r.pu_location_id
WHERE r.zone_rank <= 10
"""


def top_od_pairs_of(trips: DataFrame, k: int = 20) -> DataFrame:
    pairs = trips.filter(
        F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull()
    ).groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total_amount")
    )
    order = [F.desc("trips"), F.asc("pu_location_id"), F.asc("do_location_id")]
    # Top-k per task then a merge of k rows per task (TakeOrderedAndProject).
    top = pairs.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("pair_rank"),
        "pu_location_id", "do_location_id", "trips", "avg_total_amount",
    )


def top_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most travelled pickup-to-drop-off zone pairs."""
    return top_od_pairs_of(analysed_trips(spark, data_dir))


TOP_OD_PAIRS_SQL = ANALYSED_TRIPS_CTE + """
, p AS (SELECT pu_location_id, do_location_id, count(*) AS trips,
               avg(total_amount) AS avg_total_amount
        FROM analysed WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
        GROUP BY 1, 2),
r AS (SELECT CAST(row_number() OVER (ORDER BY trips DESC, pu_location_id, do_location_id)
                  AS INTEGER) AS pair_rank, * FROM p)
SELECT pair_rank, pu_location_id, do_location_id, trips, avg_total_amount
FROM r WHERE pair_rank <= 20
"""


def _trimmed_boroughs(zones: DataFrame) -> DataFrame:
    return zones.select("location_id", F.trim(F.col("borough")).alias("borough"))


def borough_flow_matrix_of(trips: DataFrame, zones: DataFrame) -> DataFrame:
    b = bounded_broadcast(_trimmed_boroughs(zones))
    pu = b.select(F.col("location_id").alias("pu_location_id"), F.col("borough").alias("pu_borough"))
    do = b.select(F.col("location_id").alias("do_location_id"), F.col("borough").alias("do_borough"))
    routes = trips.groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("amount"),
        F.sum("trip_distance").alias("distance"), F.count("trip_distance").alias("measured"))
    joined = routes.join(pu, "pu_location_id", "left").join(do, "do_location_id", "left")
    return joined.groupBy("pu_borough", "do_borough").agg(
        F.sum("trips").alias("trips"),
        _sum0("amount").alias("amount"),
        F.try_divide(F.sum("distance"), F.sum("measured")).alias("avg_distance"),
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean distance between every pickup and drop-off borough."""
    return borough_flow_matrix_of(analysed_trips(spark, data_dir), read_zones(spark, data_dir))


BOROUGH_FLOW_MATRIX_SQL = ANALYSED_TRIPS_CTE + """
SELECT trim(pz.borough) AS pu_borough, trim(dz.borough) AS do_borough, count(*) AS trips,
       coalesce(sum(total_amount), 0) AS amount, avg(trip_distance) AS avg_distance
FROM analysed a
LEFT JOIN taxi_zones pz ON pz.location_id = a.pu_location_id
LEFT JOIN taxi_zones dz ON dz.location_id = a.do_location_id
GROUP BY 1, 2
"""


def zone_hourly_heatmap_of(trips: DataFrame) -> DataFrame:
    keyed = trips.select("pu_location_id", hour_of_day("tpep_pickup_datetime").alias("hour"), "total_amount")
    return keyed.groupBy("pu_location_id", "hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total_amount")
    )


def zone_hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean amount per pickup zone and hour of day."""
    return zone_hourly_heatmap_of(analysed_trips(spark, data_dir))


ZONE_HOURLY_HEATMAP_SQL = ANALYSED_TRIPS_CTE + """
SELECT pu_location_id, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
       avg(total_amount) AS avg_total_amount
FROM analysed GROUP BY 1, 2
"""


def zone_revenue_rank_of(trips: DataFrame, zones: DataFrame) -> DataFrame:
    per = trips.filter(F.col("pu_location_id").isNotNull()).groupBy("year_month", "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"), _sum0("total_amount").alias("amount"),
        # Sums of doubles depend on the order of addition; cents tell true ties.
        F.coalesce(F.sum(cents("total_amount")), F.lit(0)).alias("cents"),
    )
    b = bounded_broadcast(_trimmed_boroughs(zones).select(
        F.col("location_id").alias("pu_location_id"), F.col("borough").alias("pu_borough")))
    ranked = per.join(b, "pu_location_id", "left")
    order = Window.partitionBy("year_month", "pu_borough").orderBy(F.desc("cents"))
    return ranked.select(
        "year_month", "pu_location_id", "pu_borough", "trips", "amount",
        F.rank().over(order).alias("revenue_rank"),
    )


def zone_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones ranked by revenue within their borough, per month; ties share a rank."""
    return zone_revenue_rank_of(analysed_trips(spark, data_dir), read_zones(spark, data_dir))


ZONE_REVENUE_RANK_SQL = ANALYSED_TRIPS_CTE + """
, p AS (SELECT year_month, pu_location_id, count(*) AS trips,
               coalesce(sum(total_amount), 0) AS amount,
               coalesce(sum(CAST(total_amount AS DECIMAL(18, 2))), 0) AS exact
        FROM analysed WHERE pu_location_id IS NOT NULL GROUP BY 1, 2),
j AS (SELECT p.*, trim(z.borough) AS pu_borough
      FROM p LEFT JOIN taxi_zones z ON z.location_id = p.pu_location_id)
SELECT year_month, pu_location_id, pu_borough, trips, amount,
       CAST(rank() OVER (PARTITION BY year_month, pu_borough ORDER BY exact DESC) AS INTEGER)
         AS revenue_rank
FROM j
"""


def airport_trip_summary_of(trips: DataFrame, zones: DataFrame) -> DataFrame:
    airports = bounded_broadcast(zones.filter(F.col("service_zone") == "Airports").select(
        F.col("location_id").alias("pu_location_id"), F.lit(True).alias("is_airport")))
    flagged = trips.join(airports, "pu_location_id", "left")
    at_airport = F.coalesce(F.col("is_airport"), F.lit(False))
    per = flagged.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(at_airport).alias("airport_pickups"),
        F.avg(F.when(at_airport, F.col("total_amount"))).alias("avg_airport_amount"),
        F.count_if(at_airport & (F.col("ratecode_id") == 2)).alias("flat_rate"),
        F.count_if(F.col("airport_fee") > 0).alias("fee_trips"),
    )
    return per.select(
        "year_month", "trips", "airport_pickups",
        (F.col("airport_pickups") / F.col("trips")).alias("airport_share"),
        "avg_airport_amount", "flat_rate", "fee_trips",
    )


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly airport pickups: count, share, mean amount, flat-rate and fee trips."""
    return airport_trip_summary_of(analysed_trips(spark, data_dir), read_zones(spark, data_dir))


AIRPORT_TRIP_SUMMARY_SQL = ANALYSED_TRIPS_CTE + """
, f AS (SELECT a.*, a.pu_location_id IN (SELECT location_id FROM taxi_zones
                                         WHERE service_zone = 'Airports') AS is_airport
        FROM analysed a),
g AS (SELECT year_month, count(*) AS trips,
             count(*) FILTER (WHERE is_airport) AS airport_pickups,
             avg(total_amount) FILTER (WHERE is_airport) AS avg_airport_amount,
             count(*) FILTER (WHERE is_airport AND ratecode_id = 2) AS flat_rate,
             count(*) FILTER (WHERE airport_fee > 0) AS fee_trips
      FROM f GROUP BY year_month)
SELECT year_month, trips, airport_pickups, airport_pickups / trips AS airport_share,
       avg_airport_amount, flat_rate, fee_trips
FROM g
"""


def revenue_rollup_borough_zone_of(trips: DataFrame, zones: DataFrame) -> DataFrame:
    lookup = bounded_broadcast(zones.select(
        F.col("location_id").alias("pu_location_id"), "borough", "zone"))
    per_zone = trips.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"), _sum0("total_amount").alias("amount"))
    rolled = per_zone.join(lookup, "pu_location_id", "left").rollup("borough", "pu_location_id").agg(
        F.sum("trips").alias("trips"),
        F.sum("amount").alias("amount"),
        F.max("zone").alias("zone"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "zone").when(F.col("gid") == 1, "borough").otherwise("all")
    return rolled.select(
        level.alias("level"),
        "borough",
        "pu_location_id",
        F.when(F.col("gid") == 0, F.col("zone")).alias("zone"),
        "trips",
        "amount",
    )


def revenue_rollup_borough_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and trips per pickup zone with borough subtotals and a grand total."""
    return revenue_rollup_borough_zone_of(analysed_trips(spark, data_dir), read_zones(spark, data_dir))


REVENUE_ROLLUP_BOROUGH_ZONE_SQL = ANALYSED_TRIPS_CTE + """
, j AS (SELECT a.pu_location_id, a.total_amount, z.borough, z.zone
        FROM analysed a LEFT JOIN taxi_zones z ON z.location_id = a.pu_location_id)
SELECT CASE grouping(borough, pu_location_id) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough'
            ELSE 'all' END AS level,
       borough, pu_location_id,
       CASE WHEN grouping(borough, pu_location_id) = 0 THEN max(zone) END AS zone,
       count(*) AS trips, coalesce(sum(total_amount), 0) AS amount
FROM j GROUP BY ROLLUP (borough, pu_location_id)
"""


def zone_reference_check_of(rows: DataFrame, zones: DataFrame) -> DataFrame:
    roles = F.explode(F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("pu_location_id").alias("location_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("do_location_id").alias("location_id")),
    ))
    # Aggregate before the lookup join: at most (zones + unknown ids) x 2 rows remain.
    used = rows.select(roles.alias("r")).select("r.role", "r.location_id").groupBy(
        "role", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    lookup = bounded_broadcast(zones.select(
        "location_id", F.col("borough").alias("z_borough"), F.lit(True).alias("known")))
    checked = used.join(lookup, "location_id", "left")
    known = F.coalesce(F.col("known"), F.lit(False))
    unresolved = (
        F.col("location_id").isNull() | ~known | F.col("z_borough").isNull()
        | (F.lower(F.trim(F.col("z_borough"))) == "unknown")
    )
    return checked.filter(unresolved).select("role", "location_id", known.alias("known"), "trips")


def zone_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and drop-off zone ids the lookup cannot resolve to a known borough."""
    rows = all_trip_rows(spark, data_dir, ["pu_location_id", "do_location_id"])
    return zone_reference_check_of(rows, read_zones(spark, data_dir))


ZONE_REFERENCE_CHECK_SQL = ALL_TRIP_ROWS_CTE + """
, used AS (SELECT 'pickup' AS role, pu_location_id AS location_id FROM all_rows
           UNION ALL SELECT 'dropoff', do_location_id FROM all_rows)
SELECT u.role, u.location_id, z.location_id IS NOT NULL AS known, count(*) AS trips
FROM used u LEFT JOIN taxi_zones z ON z.location_id = u.location_id
WHERE u.location_id IS NULL OR z.location_id IS NULL OR z.borough IS NULL
   OR lower(trim(z.borough)) = 'unknown'
GROUP BY 1, 2, 3
"""


def zone_daily_gold_of(trips: DataFrame) -> DataFrame:
    keyed = trips.select(
        wall_clock_date("tpep_pickup_datetime").alias("pickup_date"),
        "pu_location_id", "total_amount", "trip_distance")
    return keyed.groupBy("pickup_date", "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        _sum0("total_amount").alias("amount"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def zone_daily_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per pickup date and pickup zone (NULL zone kept)."""
    return zone_daily_gold_of(analysed_trips(spark, data_dir))


ZONE_DAILY_GOLD_SQL = ANALYSED_TRIPS_CTE + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, pu_location_id, count(*) AS trips,
       coalesce(sum(total_amount), 0) AS amount, avg(trip_distance) AS avg_distance
FROM analysed GROUP BY 1, 2
"""

"""Approximate reports built on mergeable sketches.

Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary per
partial aggregate, merged after the shuffle) and distinct counts use
``approx_count_distinct`` (HyperLogLog++).  Both are partial aggregates, so a
hot group costs one small sketch per task rather than one task holding the
group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.timekeys import duration_minutes
from tierlake.plans.common_sql import ALL_TRIP_ROWS_CTE
from tierlake.sources.trips import all_trip_rows, analysed_trips

# percentile_approx accuracy: rank error at most n / accuracy (here 0.01% of n).
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def approx_fare_percentiles_of(trips: DataFrame) -> DataFrame:
    amounts = trips.filter(F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = amounts.groupBy("year_month").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("year_month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of total amount per pickup month."""
    return approx_fare_percentiles_of(analysed_trips(spark, data_dir))


def approx_distinct_od_pairs_of(trips: DataFrame) -> DataFrame:
    both = F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull()
    pair = F.when(both, F.struct("pu_location_id", "do_location_id"))
    return trips.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(pair, DISTINCT_RSD).alias("distinct_pairs"),
        F.approx_count_distinct("pu_location_id", DISTINCT_RSD).alias("distinct_pu"),
    )


def approx_distinct_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct pickup-to-drop-off pairs and pickup zones per month."""
    return approx_distinct_od_pairs_of(analysed_trips(spark, data_dir))


def approx_median_duration_by_zone_of(trips: DataFrame) -> DataFrame:
    d = duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    positive = trips.select("pu_location_id", d.alias("d")).filter(
        F.col("pu_location_id").isNotNull() & (F.col("d") > 0))
    return positive.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("d", 0.5, QUANTILE_ACCURACY).alias("median_minutes"),
    )


def approx_median_duration_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median trip duration per pickup zone."""
    return approx_median_duration_by_zone_of(analysed_trips(spark, data_dir))


def heavy_hitters_of(keys: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all non-NULL keys, with their counts.

    One aggregation pass gives every key's count with map-side partial
    aggregation (a hot key costs one row per task).  The per-key counts are
    checkpointed (reliable storage, one row per key), and the total is a
    scalar subquery over them, so the rows are read exactly once.
    """
    counted = keys.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("est_trips"))
    counted = counted.checkpoint(eager=True)
    total = counted.select(F.sum("est_trips")).scalar()
    return counted.filter(F.col("est_trips") >= F.lit(share) * total).select(key, "est_trips")


def approx_heavy_hitter_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones that each take at least one percent of all stored trips."""
    rows = all_trip_rows(spark, data_dir, ["pu_location_id"])
    return heavy_hitters_of(rows, "pu_location_id")


# The report counts exactly, so its rows are the zones at or above one percent.
APPROX_HEAVY_HITTER_ZONES_SQL = ALL_TRIP_ROWS_CTE + """
, c AS (SELECT pu_location_id, count(*) AS est_trips FROM all_rows
        WHERE pu_location_id IS NOT NULL GROUP BY 1)
SELECT pu_location_id, est_trips FROM c WHERE est_trips >= 0.01 * (SELECT sum(est_trips) FROM c)
"""

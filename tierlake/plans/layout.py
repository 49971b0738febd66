"""Trips numbered in order, and trips stored so that questions about a place and a time read few files."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.plans.common_sql import ANALYSED_TRIPS_CTE
from tierlake.plans.lake import shared_dir
from tierlake.sources.trips import analysed_trips, current_bronze

TRIP_ORDER = (
    "tpep_pickup_datetime", "tpep_dropoff_datetime", "vendor_id", "pu_location_id", "do_location_id", "total_amount", "source_period",
)
MOST_FILES = 64


def number_rows(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """The rows with a number from 1 on by ``order``, nulls last; equal rows take neighbouring numbers.

    Range partitions are sorted by themselves, and each starts after the rows
    of those before it, so no task sees all rows.  The numbered rows are
    stored before the starts are counted: a repeated task can't change them.
    """
    within = F.monotonically_increasing_id()
    keys = [F.col(c).asc_nulls_last() for c in order]
    # The last key spreads rows that are equal in all others over partitions.
    dealt = rows.withColumn("__any", within).orderBy(*keys, "__any").drop("__any")
    placed = dealt.withColumn("__part", F.spark_partition_id()).withColumn("__place", within.bitwiseAND(F.lit((1 << 33) - 1))).checkpoint()
    sizes = placed.groupBy("__part").agg(F.count("*").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("__part", before.alias("__start")))  # one row a partition
    return placed.join(starts, "__part").select((F.col("__start") + F.col("__place") + 1).alias(name), *rows.columns)


def number_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze trip with a number of its own in pickup order, since the records carry no identifier."""
    return number_rows(current_bronze(spark, data_dir).select(*TRIP_ORDER), TRIP_ORDER, "trip_number")


NUMBER_TRIPS_SQL = ANALYSED_TRIPS_CTE + f"""
SELECT row_number() OVER (ORDER BY {", ".join(f"{c} ASC NULLS LAST" for c in TRIP_ORDER)}) AS trip_number, {", ".join(TRIP_ORDER)} FROM bronze
"""


def interleaved(columns: Sequence[Column], bits: int) -> Column:
    """A sort key that takes one bit of each whole number in turn, highest first, so that near keys are near in all of them."""
    key = F.lit(0).cast("long")
    for place, column in enumerate(columns):
        for bit in range(bits):
            one = F.shiftright(column.cast("long"), bit).bitwiseAND(F.lit(1))
            key = key.bitwiseOR(F.shiftleft(one, bit * len(columns) + len(columns) - 1 - place))
    return key


def write_clustered(trips: DataFrame, path: str, files: int = MOST_FILES) -> DataFrame:
    """Store the trips in at most ``files`` files, each with few zones and a short time; returns the stored table."""
    day = F.datediff("tpep_pickup_datetime", F.lit("2009-01-01").cast("date"))
    first = trips.agg(F.min(day)).first()[0] or 0
    key = interleaved([F.coalesce("pu_location_id", F.lit(0)), F.coalesce(day - first, F.lit(0))], bits=16)
    trips.repartitionByRange(files, key).write.parquet(path)
    return trips.sparkSession.read.parquet(path)


def rows_to_read(stored: DataFrame) -> DataFrame:
    """For each pickup zone and week, its trips and the rows of all files whose value ranges can't rule them out."""
    zone, time = F.col("pu_location_id"), F.col("tpep_pickup_datetime")
    week = lambda t: F.date_sub(F.to_date(t), F.weekday(t))
    asked = stored.filter(zone.isNotNull() & time.isNotNull()).groupBy(zone, week(time).alias("week_start")).agg(F.count("*").alias("trips"))
    ranges = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("rows"), F.min(zone).alias("low"), F.max(zone).alias("high"), F.min(time).alias("first"), F.max(time).alias("last"))
    weeks = F.sequence(week(F.col("first")), week(F.col("last")), F.expr("interval 7 days"))
    covered = ranges.select("rows", weeks.alias("weeks"), F.explode(F.sequence("low", "high")).alias("pu_location_id"))
    covered = covered.select("rows", "pu_location_id", F.explode("weeks").alias("week_start"))
    reads = covered.groupBy("pu_location_id", "week_start").agg(F.sum("rows").alias("rows_to_read"))
    return asked.join(reads, ["pu_location_id", "week_start"]).select("pu_location_id", "week_start", "trips", "rows_to_read")


def clustered_trip_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the analysed trips by pickup zone and time together, and show how much a question about one zone and week reads."""
    path = f"{shared_dir(spark)}/clustered-trips-{uuid.uuid4().hex}"
    return rows_to_read(write_clustered(analysed_trips(spark, data_dir), path))

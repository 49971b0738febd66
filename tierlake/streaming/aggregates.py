"""Continuously maintained aggregates over the trip stream.

Without a watermark the state holds one row per group for good, which is
what "no row is dropped for arriving late" requires; the groups here are
bounded by zones, hours, days, months or files, not by trips.  Results are
emitted in complete mode and replace the sink table on every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.money import exact_mean_2dp
from tierlake.functions.timekeys import hour_start, utc_instant, wall_clock_date, year_month
from tierlake.operators.joins import bounded_broadcast

PICKUP = "tpep_pickup_datetime"


def hourly_zone_counts(stream: DataFrame) -> DataFrame:
    """Trips per (one-hour pickup window, pickup zone)."""
    rows = stream.filter(F.col(PICKUP).isNotNull()).select(
        hour_start(PICKUP).alias("window_start"), "pu_location_id")
    return rows.groupBy("window_start", "pu_location_id").agg(F.count(F.lit(1)).alias("trips"))


def monthly_mean(stream: DataFrame) -> DataFrame:
    """Trips and exact mean total amount per pickup month."""
    rows = stream.filter(F.col(PICKUP).isNotNull()).select(
        year_month(PICKUP).alias("year_month"), "total_amount")
    return rows.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("trips"), exact_mean_2dp("total_amount").alias("avg_total_amount"))


def late_row_monitor(stream: DataFrame) -> DataFrame:
    """Per arriving file: rows on time for the file's month, late, early or undated."""
    pm = year_month(PICKUP)
    rows = stream.select("file_id", "period", pm.alias("pm"))
    return rows.groupBy("file_id", "period").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("pm") == F.col("period")).alias("on_time"),
        F.count_if(F.col("pm") < F.col("period")).alias("late"),
        F.count_if(F.col("pm") > F.col("period")).alias("early"),
        F.count_if(F.col("pm").isNull()).alias("undated"),
    )


def vendor_daily_revenue(stream: DataFrame) -> DataFrame:
    """Trips and revenue per (pickup date, vendor)."""
    rows = stream.filter(F.col(PICKUP).isNotNull()).select(
        wall_clock_date(PICKUP).alias("pickup_date"), "vendor_id", "total_amount")
    return rows.groupBy("pickup_date", "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("amount"))


def watermarked_hourly_counts(stream: DataFrame, manifest: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly trip counts finalized once the event-time watermark passes the hour.

    Rows that arrive after their hour closed are dropped (the point of the
    watermark: bounded state, final answers).  A pickup after its file's
    publication time cannot be real; such rows are left out so one bad
    timestamp cannot push the watermark into the future.
    """
    published = manifest.select("file_id", "published_at")
    rows = stream.join(bounded_broadcast(published), "file_id", "left").filter(
        F.col(PICKUP).isNotNull() & (F.col(PICKUP) <= F.col("published_at")))
    rows = rows.select(utc_instant(PICKUP).alias("event_time"), hour_start(PICKUP).alias("window_start"))
    # The event-time window decides when an hour is final; window_start (its
    # wall-clock twin) is the reported key.
    counted = rows.withWatermark("event_time", delay).groupBy(
        F.window("event_time", "1 hour"), "window_start").agg(F.count(F.lit(1)).alias("trips"))
    return counted.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "trips",
    )

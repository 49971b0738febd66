"""Monthly, daily and hourly reports over the analysed trips.

Each report is a ``*_of(trips)`` function over the analysed trips (silver
rows with every bronze column, see ``tierlake.sources.trips.analysed_trips``)
plus a ``(spark, data_dir)`` job that builds those trips from the stored
tables.  All are single-pass aggregations with map-side partial aggregation;
windows and calendar joins run only on the aggregated, bounded results.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions.money import exact_mean_2dp
from tierlake.functions.timekeys import (
    duration_minutes,
    hour_of_day,
    iso_weekday,
    wall_clock_date,
)
from tierlake.operators.metrics import mean_by_date_hour, mean_by_group, mean_by_hour_of_day
from tierlake.plans.common_sql import (
    ANALYSED_TRIPS_CTE,
    DURATION_MINUTES_SQL,
    exact_mean_2dp_sql,
)
from tierlake.sources.trips import ANALYSED_MONTHS, analysed_trips

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0.0))


def calendar_dates(spark: SparkSession, months: Sequence[str]) -> DataFrame:
    """Every calendar date of the analysed months' span, built by Spark."""
    first = dt.date.fromisoformat(min(months) + "-01")
    y, m = (int(x) for x in max(months).split("-"))
    last = dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)
    days = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day")))
    return spark.range(1).select(days.alias("pickup_date"))


# ---------------------------------------------------------------- monthly


def monthly_trip_summary_of(trips: DataFrame) -> DataFrame:
    return trips.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("trips"),
        _sum0("passenger_count").alias("passengers"),
        _sum0("total_amount").alias("amount"),
        _sum0("tip_amount").alias("tips"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def monthly_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, passengers, revenue, tips and mean distance per pickup month."""
    return monthly_trip_summary_of(analysed_trips(spark, data_dir))


MONTHLY_TRIP_SUMMARY_SQL = ANALYSED_TRIPS_CTE + """
SELECT year_month, count(*) AS trips,
       coalesce(sum(passenger_count), 0) AS passengers,
       coalesce(sum(total_amount), 0) AS amount,
       coalesce(sum(tip_amount), 0) AS tips,
       avg(trip_distance) AS avg_distance
FROM analysed GROUP BY year_month
"""


def vendor_monthly_stats_of(trips: DataFrame) -> DataFrame:
    return trips.groupBy("year_month", "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        _sum0("total_amount").alias("amount"),
        F.avg("passenger_count").alias("avg_passengers"),
        F.count_if(F.col("passenger_count").isNull()).alias("missing_passengers"),
    )


def vendor_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean passengers per vendor and pickup month."""
    return vendor_monthly_stats_of(analysed_trips(spark, data_dir))


VENDOR_MONTHLY_STATS_SQL = ANALYSED_TRIPS_CTE + """
SELECT year_month, vendor_id, count(*) AS trips,
       coalesce(sum(total_amount), 0) AS amount,
       avg(passenger_count) AS avg_passengers,
       count(*) FILTER (WHERE passenger_count IS NULL) AS missing_passengers
FROM analysed GROUP BY year_month, vendor_id
"""


def payment_type_mix_of(trips: DataFrame) -> DataFrame:
    per = trips.groupBy("year_month", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), _sum0("total_amount").alias("amount")
    )
    month = Window.partitionBy("year_month")
    return per.select(
        "year_month", "payment_type", "trips",
        (F.col("trips") / F.sum("trips").over(month)).alias("trip_share"),
        "amount",
    )


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips and revenue by payment type within each pickup month."""
    return payment_type_mix_of(analysed_trips(spark, data_dir))


PAYMENT_TYPE_MIX_SQL = ANALYSED_TRIPS_CTE + """
SELECT year_month, payment_type, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY year_month) AS trip_share,
       coalesce(sum(total_amount), 0) AS amount
FROM analysed GROUP BY year_month, payment_type
"""


def trip_duration_stats_of(trips: DataFrame) -> DataFrame:
    d = duration_minutes(PICKUP, DROPOFF)
    keyed = trips.select("year_month", F.col(DROPOFF), d.alias("d"))
    bad = F.col(DROPOFF).isNull() | (F.col("d") <= 0)
    return keyed.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(bad).alias("bad_times"),
        F.count_if(F.col("d") > 1440).alias("over_day"),
        F.avg(F.when(F.col("d") > 0, F.col("d"))).alias("avg_minutes"),
        F.max("d").alias("max_minutes"),
    )


def trip_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration figures per pickup month, counting impossible and over-day trips."""
    return trip_duration_stats_of(analysed_trips(spark, data_dir))


TRIP_DURATION_STATS_SQL = ANALYSED_TRIPS_CTE + f"""
, d AS (SELECT year_month, tpep_dropoff_datetime, {DURATION_MINUTES_SQL} AS d FROM analysed)
SELECT year_month, count(*) AS trips,
       count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL OR d <= 0) AS bad_times,
       count(*) FILTER (WHERE d > 1440) AS over_day,
       avg(d) FILTER (WHERE d > 0) AS avg_minutes,
       max(d) AS max_minutes
FROM d GROUP BY year_month
"""

# Trip-distance bands in miles: label and lower bound, upper bound exclusive.
DISTANCE_BANDS: list[tuple[str, float, float | None]] = [
    ("(0,1)", 0.0, 1.0),
    ("[1,2)", 1.0, 2.0),
    ("[2,5)", 2.0, 5.0),
    ("[5,10)", 5.0, 10.0),
    ("[10,20)", 10.0, 20.0),
    ("[20,50)", 20.0, 50.0),
    ("[50,100)", 50.0, 100.0),
    ("[100,inf)", 100.0, None),
]


def distance_band(c: str = "trip_distance"):
    """Band label of a distance; 'null', 'negative' and 'zero' come first."""
    x = F.col(c)
    band = F.when(x.isNull(), "null").when(x < 0, "negative").when(x == 0, "zero")
    for label, lo, hi in DISTANCE_BANDS:
        band = band.when(x < hi, label) if hi is not None else band.otherwise(label)
    return band


def distance_histogram_of(trips: DataFrame) -> DataFrame:
    keyed = trips.select("year_month", distance_band().alias("band"))
    return keyed.groupBy("year_month", "band").agg(F.count(F.lit(1)).alias("trips"))


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup month in fixed distance bands, with missing and invalid bands."""
    return distance_histogram_of(analysed_trips(spark, data_dir))


DISTANCE_HISTOGRAM_SQL = ANALYSED_TRIPS_CTE + """
SELECT year_month,
       CASE WHEN trip_distance IS NULL THEN 'null'
            WHEN trip_distance < 0 THEN 'negative'
            WHEN trip_distance = 0 THEN 'zero'
            WHEN trip_distance < 1 THEN '(0,1)'
            WHEN trip_distance < 2 THEN '[1,2)'
            WHEN trip_distance < 5 THEN '[2,5)'
            WHEN trip_distance < 10 THEN '[5,10)'
            WHEN trip_distance < 20 THEN '[10,20)'
            WHEN trip_distance < 50 THEN '[20,50)'
            WHEN trip_distance < 100 THEN '[50,100)'
            ELSE '[100,inf)' END AS band,
       count(*) AS trips
FROM analysed GROUP BY 1, 2
"""


def passenger_count_distribution_of(trips: DataFrame) -> DataFrame:
    per = trips.groupBy("year_month", "passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    month = Window.partitionBy("year_month")
    return per.select(
        "year_month", "passenger_count", "trips",
        (F.col("trips") / F.sum("trips").over(month)).alias("share"),
    )


def passenger_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of keyed-in passenger counts per pickup month, NULL and 0 included."""
    return passenger_count_distribution_of(analysed_trips(spark, data_dir))


PASSENGER_COUNT_DISTRIBUTION_SQL = ANALYSED_TRIPS_CTE + """
SELECT year_month, passenger_count, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY year_month) AS share
FROM analysed GROUP BY year_month, passenger_count
"""


def month_over_month_change_of(trips: DataFrame) -> DataFrame:
    per = trips.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total_amount")
    )
    # One row per month: the window runs over the monthly aggregate, not over trips.
    order = Window.orderBy("year_month")
    month_start = F.to_date(F.concat("year_month", F.lit("-01")))
    prev_key = F.date_format(F.add_months(month_start, -1), "yyyy-MM")
    is_prev = F.lag("year_month").over(order) == prev_key
    prev_trips = F.when(is_prev, F.lag("trips").over(order))
    prev_avg = F.when(is_prev, F.lag("avg_total_amount").over(order))
    out = per.select("year_month", "trips", "avg_total_amount",
                     prev_trips.alias("prev_trips"), prev_avg.alias("prev_avg"))
    pct = F.when(
        F.col("prev_avg").isNotNull() & (F.col("prev_avg") != 0),
        100 * (F.col("avg_total_amount") - F.col("prev_avg")) / F.col("prev_avg"),
    )
    return out.withColumn("avg_change_pct", pct)


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount and trips per pickup month with the change from the previous month."""
    return month_over_month_change_of(analysed_trips(spark, data_dir))


MONTH_OVER_MONTH_CHANGE_SQL = ANALYSED_TRIPS_CTE + """
, m AS (SELECT year_month, count(*) AS trips, avg(total_amount) AS avg_total_amount
        FROM analysed GROUP BY year_month)
SELECT m.year_month, m.trips, m.avg_total_amount, p.trips AS prev_trips,
       p.avg_total_amount AS prev_avg,
       CASE WHEN p.avg_total_amount IS NULL OR p.avg_total_amount = 0 THEN NULL
            ELSE 100 * (m.avg_total_amount - p.avg_total_amount) / p.avg_total_amount END
         AS avg_change_pct
FROM m LEFT JOIN m p
  ON p.year_month = strftime(CAST(m.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

# ---------------------------------------------------------------- gold means


def passengers_by_date_hour_of(trips: DataFrame, month: str = "2023-05") -> DataFrame:
    return mean_by_date_hour(trips, month=month)


def passengers_by_date_hour(spark: SparkSession, data_dir: str, month: str = "2023-05") -> DataFrame:
    """Mean passenger count per pickup date and hour of one month, sorted."""
    return passengers_by_date_hour_of(analysed_trips(spark, data_dir), month)


PASSENGERS_BY_DATE_HOUR_SQL = ANALYSED_TRIPS_CTE + f"""
SELECT strftime(tpep_pickup_datetime, '%Y-%m-%d') AS date,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hours,
       {exact_mean_2dp_sql('passenger_count')} AS avg_passenger_count
FROM analysed WHERE year_month = '2023-05'
GROUP BY 1, 2 ORDER BY 1, 2
"""


def mean_passengers_by_hour_of_day(spark: SparkSession, data_dir: str, month: str = "2023-05") -> DataFrame:
    """Mean passenger count per hour of day over a whole month, each trip weighing once."""
    return mean_by_hour_of_day(analysed_trips(spark, data_dir), month=month)


MEAN_BY_HOUR_OF_DAY_SQL = ANALYSED_TRIPS_CTE + f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hours,
       {exact_mean_2dp_sql('passenger_count')} AS avg_passenger_count
FROM analysed WHERE year_month = '2023-05'
GROUP BY 1 ORDER BY 1
"""


def mean_amount_by_vendor_of(trips: DataFrame) -> DataFrame:
    return trips.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_mean_2dp("total_amount").alias("avg_total_amount"),
    )


def mean_amount_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total amount per vendor: the monthly mean's grouping on another column."""
    return mean_amount_by_vendor_of(analysed_trips(spark, data_dir))


MEAN_AMOUNT_BY_VENDOR_SQL = ANALYSED_TRIPS_CTE + f"""
SELECT vendor_id, count(*) AS trips, {exact_mean_2dp_sql('total_amount')} AS avg_total_amount
FROM analysed GROUP BY vendor_id
"""


def monthly_mean_amount_of(trips: DataFrame) -> DataFrame:
    """The monthly gold table: mean total amount per pickup month."""
    return mean_by_group(trips, "year_month", "total_amount", "avg_total_amount")


def monthly_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total amount per pickup month, the published monthly answer, ordered by month."""
    return monthly_mean_amount_of(analysed_trips(spark, data_dir)).orderBy("year_month")


MONTHLY_MEAN_AMOUNT_SQL = ANALYSED_TRIPS_CTE + f"""
SELECT year_month, {exact_mean_2dp_sql('total_amount')} AS avg_total_amount
FROM analysed GROUP BY year_month ORDER BY year_month
"""

# ---------------------------------------------------------------- hourly


def tip_rate_by_hour_of(trips: DataFrame) -> DataFrame:
    kept = trips.filter(
        (F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull()
    )
    keyed = kept.select(hour_of_day(PICKUP).alias("hour"), "tip_amount", "fare_amount")
    return keyed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped"),
        (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate"),
    )


def tip_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip rate of card-paid trips by pickup hour: total tips over total fares."""
    return tip_rate_by_hour_of(analysed_trips(spark, data_dir))


TIP_RATE_BY_HOUR_SQL = ANALYSED_TRIPS_CTE + """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
       count(*) FILTER (WHERE tip_amount > 0) AS tipped,
       sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM analysed
WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL
GROUP BY 1
"""


def average_speed_by_hour_of(trips: DataFrame) -> DataFrame:
    d = duration_minutes(PICKUP, DROPOFF)
    keyed = trips.select(hour_of_day(PICKUP).alias("hour"), "trip_distance", d.alias("d"))
    plausible = (
        (F.col("d") > 0) & (F.col("d") <= 180)
        & (F.col("trip_distance") > 0) & (F.col("trip_distance") <= 100)
    )
    return keyed.filter(plausible).groupBy("hour").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("trip_distance") / (F.sum("d") / 60.0)).alias("avg_speed_mph"),
    )


def average_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average speed of plausible trips per pickup hour: total miles over total hours."""
    return average_speed_by_hour_of(analysed_trips(spark, data_dir))


AVERAGE_SPEED_BY_HOUR_SQL = ANALYSED_TRIPS_CTE + f"""
, d AS (SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, trip_distance,
               {DURATION_MINUTES_SQL} AS d FROM analysed)
SELECT hour, count(*) AS trips, sum(trip_distance) / (sum(d) / 60.0) AS avg_speed_mph
FROM d WHERE d > 0 AND d <= 180 AND trip_distance > 0 AND trip_distance <= 100
GROUP BY hour
"""


def weekday_hour_profile_of(trips: DataFrame, months: Sequence[str] = ANALYSED_MONTHS) -> DataFrame:
    spark = trips.sparkSession
    counts = trips.select(
        iso_weekday(PICKUP).alias("weekday"), hour_of_day(PICKUP).alias("hour")
    ).groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("trips"))
    days = calendar_dates(spark, months).select(
        (F.weekday("pickup_date") + 1).cast("int").alias("weekday")
    ).groupBy("weekday").agg(F.count(F.lit(1)).cast("int").alias("days"))
    grid = spark.range(7 * 24).select(
        (F.col("id") / 24 + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    out = grid.join(counts, ["weekday", "hour"], "left").join(days, "weekday", "left")
    trips_col = F.coalesce(F.col("trips"), F.lit(0)).cast("bigint")
    return out.select(
        "weekday", "hour", trips_col.alias("trips"), "days",
        (trips_col / F.col("days")).alias("avg_trips_per_day"),
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average trips per day for each weekday and hour: the weekly demand shape."""
    return weekday_hour_profile_of(analysed_trips(spark, data_dir))


WEEKDAY_HOUR_PROFILE_SQL = ANALYSED_TRIPS_CTE + """
, grid AS (SELECT w AS weekday, h AS hour FROM range(1, 8) t(w), range(0, 24) u(h)),
days AS (SELECT CAST(isodow(d) AS INTEGER) AS weekday, CAST(count(*) AS INTEGER) AS days
         FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2023-05-31',
                                             INTERVAL 1 DAY)) AS d)
         GROUP BY 1),
c AS (SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday,
             CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
      FROM analysed GROUP BY 1, 2)
SELECT CAST(g.weekday AS INTEGER) AS weekday, CAST(g.hour AS INTEGER) AS hour,
       coalesce(c.trips, 0) AS trips, days.days,
       coalesce(c.trips, 0) / days.days AS avg_trips_per_day
FROM grid g LEFT JOIN c ON c.weekday = g.weekday AND c.hour = g.hour
JOIN days ON days.weekday = g.weekday
"""

# ---------------------------------------------------------------- daily


def daily_trip_counts_of(trips: DataFrame) -> DataFrame:
    keyed = trips.select(wall_clock_date(PICKUP).alias("pickup_date"), "passenger_count", "total_amount")
    return keyed.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        _sum0("passenger_count").alias("passengers"),
        _sum0("total_amount").alias("amount"),
    )


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, passengers and revenue per pickup date."""
    return daily_trip_counts_of(analysed_trips(spark, data_dir))


DAILY_TRIP_COUNTS_SQL = ANALYSED_TRIPS_CTE + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       coalesce(sum(passenger_count), 0) AS passengers,
       coalesce(sum(total_amount), 0) AS amount
FROM analysed GROUP BY 1
"""


def _daily_counts_on_calendar(trips: DataFrame, months: Sequence[str]) -> DataFrame:
    per_day = trips.select(wall_clock_date(PICKUP).alias("pickup_date")).groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips")
    )
    cal = calendar_dates(trips.sparkSession, months)
    return cal.join(per_day, "pickup_date", "left").select(
        "pickup_date", F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips")
    )


def rolling_7day_trips_of(trips: DataFrame, months: Sequence[str] = ANALYSED_MONTHS) -> DataFrame:
    # One row per calendar date: the window runs over a bounded calendar, not over trips.
    daily = _daily_counts_on_calendar(trips, months)
    trailing = Window.orderBy("pickup_date").rowsBetween(-6, 0)
    return daily.select("pickup_date", "trips", F.avg("trips").over(trailing).alias("rolling_7d_avg"))


def rolling_7day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips with a trailing seven-day average over every calendar date."""
    return rolling_7day_trips_of(analysed_trips(spark, data_dir))


ROLLING_7DAY_TRIPS_SQL = ANALYSED_TRIPS_CTE + """
, cal AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-05-31',
                                            INTERVAL 1 DAY)) AS DATE) AS pickup_date),
c AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
      FROM analysed GROUP BY 1),
d AS (SELECT cal.pickup_date, coalesce(c.trips, 0) AS trips FROM cal LEFT JOIN c USING (pickup_date))
SELECT pickup_date, trips,
       avg(trips) OVER (ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS rolling_7d_avg
FROM d
"""


def cumulative_daily_revenue_of(trips: DataFrame) -> DataFrame:
    keyed = trips.select(wall_clock_date(PICKUP).alias("pickup_date"), "total_amount")
    daily = keyed.groupBy("pickup_date").agg(_sum0("total_amount").alias("amount"))
    mtd = Window.partitionBy(F.trunc("pickup_date", "month")).orderBy("pickup_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select("pickup_date", "amount", F.sum("amount").over(mtd).alias("month_to_date"))


def cumulative_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with its running month-to-date total."""
    return cumulative_daily_revenue_of(analysed_trips(spark, data_dir))


CUMULATIVE_DAILY_REVENUE_SQL = ANALYSED_TRIPS_CTE + """
, d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
               coalesce(sum(total_amount), 0) AS amount
        FROM analysed GROUP BY 1)
SELECT pickup_date, amount,
       sum(amount) OVER (PARTITION BY date_trunc('month', pickup_date) ORDER BY pickup_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_to_date
FROM d
"""


def busiest_hour_per_day_of(trips: DataFrame) -> DataFrame:
    keyed = trips.select(wall_clock_date(PICKUP).alias("pickup_date"), hour_of_day(PICKUP).alias("hour"))
    per = keyed.groupBy("pickup_date", "hour").agg(F.count(F.lit(1)).alias("hour_trips"))
    day = Window.partitionBy("pickup_date")
    ranked = per.select(
        "*",
        F.sum("hour_trips").over(day).alias("day_trips"),
        F.row_number().over(day.orderBy(F.desc("hour_trips"), F.asc("hour"))).alias("rn"),
    )
    return ranked.filter(F.col("rn") == 1).select(
        "pickup_date",
        F.col("hour").alias("busiest_hour"),
        "hour_trips",
        "day_trips",
        (F.col("hour_trips") / F.col("day_trips")).alias("peak_share"),
    )


def busiest_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's pickup hour with the most trips (earliest on ties) and its share."""
    return busiest_hour_per_day_of(analysed_trips(spark, data_dir))


BUSIEST_HOUR_PER_DAY_SQL = ANALYSED_TRIPS_CTE + """
, h AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
               CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS hour_trips
        FROM analysed GROUP BY 1, 2),
r AS (SELECT *, sum(hour_trips) OVER (PARTITION BY pickup_date) AS day_trips,
             row_number() OVER (PARTITION BY pickup_date ORDER BY hour_trips DESC, hour) AS rn
      FROM h)
SELECT pickup_date, hour AS busiest_hour, hour_trips, CAST(day_trips AS BIGINT) AS day_trips,
       hour_trips / day_trips AS peak_share
FROM r WHERE rn = 1
"""


def daily_demand_anomalies_of(
    trips: DataFrame, months: Sequence[str] = ANALYSED_MONTHS, threshold: float = 2.0
) -> DataFrame:
    daily = _daily_counts_on_calendar(trips, months).withColumn(
        "weekday", (F.weekday("pickup_date") + 1).cast("int")
    )
    same_weekday = Window.partitionBy("weekday")
    scored = daily.select(
        "pickup_date", "weekday", "trips",
        F.avg("trips").over(same_weekday).alias("baseline_mean"),
        F.stddev_pop("trips").over(same_weekday).alias("baseline_std"),
    )
    z = F.when(
        F.col("baseline_std") != 0,
        (F.col("trips") - F.col("baseline_mean")) / F.col("baseline_std"),
    )
    return scored.withColumn("z", z).filter(F.abs(F.col("z")) >= threshold)


def daily_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose trip count is at least two standard deviations from its weekday's mean."""
    return daily_demand_anomalies_of(analysed_trips(spark, data_dir))


DAILY_DEMAND_ANOMALIES_SQL = ANALYSED_TRIPS_CTE + """
, cal AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-05-31',
                                            INTERVAL 1 DAY)) AS DATE) AS pickup_date),
c AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
      FROM analysed GROUP BY 1),
d AS (SELECT cal.pickup_date, CAST(isodow(cal.pickup_date) AS INTEGER) AS weekday,
             coalesce(c.trips, 0) AS trips
      FROM cal LEFT JOIN c USING (pickup_date)),
s AS (SELECT *, avg(trips) OVER (PARTITION BY weekday) AS baseline_mean,
             stddev_pop(trips) OVER (PARTITION BY weekday) AS baseline_std FROM d),
z AS (SELECT *, CASE WHEN baseline_std = 0 THEN NULL
                     ELSE (trips - baseline_mean) / baseline_std END AS z FROM s)
SELECT pickup_date, weekday, trips, baseline_mean, baseline_std, z FROM z WHERE abs(z) >= 2
"""

# ---------------------------------------------------------------- codes


def rate_code_summary_of(trips: DataFrame) -> DataFrame:
    return trips.groupBy("ratecode_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        _sum0("total_amount").alias("amount"),
    )


def rate_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and revenue per rate code, unknown and missing codes included."""
    return rate_code_summary_of(analysed_trips(spark, data_dir))


RATE_CODE_SUMMARY_SQL = ANALYSED_TRIPS_CTE + """
SELECT ratecode_id, count(*) AS trips, avg(fare_amount) AS avg_fare,
       coalesce(sum(total_amount), 0) AS amount
FROM analysed GROUP BY ratecode_id
"""


def store_forward_share_of(trips: DataFrame) -> DataFrame:
    flag = F.col("store_and_fwd_flag")
    per = trips.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(flag.isNull()).alias("flag_missing"),
        F.count_if(F.upper(F.trim(flag)) == "Y").alias("flagged"),
    )
    known = F.col("trips") - F.col("flag_missing")
    return per.withColumn("flagged_share", F.when(known != 0, F.col("flagged") / known))


def store_forward_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor, how many records were held in the vehicle before sending."""
    return store_forward_share_of(analysed_trips(spark, data_dir))


STORE_FORWARD_SHARE_SQL = ANALYSED_TRIPS_CTE + """
, v AS (SELECT vendor_id, count(*) AS trips,
               count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS flag_missing,
               count(*) FILTER (WHERE upper(trim(store_and_fwd_flag)) = 'Y') AS flagged
        FROM analysed GROUP BY vendor_id)
SELECT *, CASE WHEN trips - flag_missing = 0 THEN NULL
               ELSE flagged / (trips - flag_missing) END AS flagged_share
FROM v
"""


def vendor_payment_cube_of(trips: DataFrame) -> DataFrame:
    # Subtotals come from the few finest groups, not from a copy of every trip per level.
    finest = trips.groupBy("vendor_id", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), _sum0("total_amount").alias("amount"))
    cube = finest.cube("vendor_id", "payment_type").agg(
        F.sum("trips").alias("trips"),
        F.sum("amount").alias("amount"),
        F.grouping("vendor_id").alias("gv"),
        F.grouping("payment_type").alias("gp"),
    )
    return cube.select(
        "vendor_id", "payment_type",
        (F.col("gv") == 1).alias("all_vendors"),
        (F.col("gp") == 1).alias("all_payments"),
        "trips", "amount",
    )


def vendor_payment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue for every vendor and payment type, with subtotals and total."""
    return vendor_payment_cube_of(analysed_trips(spark, data_dir))


VENDOR_PAYMENT_CUBE_SQL = ANALYSED_TRIPS_CTE + """
SELECT vendor_id, payment_type,
       grouping(vendor_id) = 1 AS all_vendors, grouping(payment_type) = 1 AS all_payments,
       count(*) AS trips, coalesce(sum(total_amount), 0) AS amount
FROM analysed GROUP BY CUBE (vendor_id, payment_type)
"""

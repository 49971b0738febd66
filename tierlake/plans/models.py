"""Models fitted on the analysed trips.

* ``fare_regression``: exact least squares from one aggregate of the
  normal-equation sums (nine numbers whatever the row count); only the 3x3
  system is solved on the driver.
* ``tip_probability_model``: logistic regression (``pyspark.ml``) on card
  trips, scored on a held-out split.
* ``hourly_demand_forecast``: seasonal mean pickups per zone, weekday and
  hour, projected onto the days after the analysed period.
* ``trip_profile_clusters``: k-means (``pyspark.ml``) on standardized
  distance, duration, fare and hour of day.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StandardScalerModel, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.timekeys import duration_minutes, hour_of_day, iso_weekday, wall_clock_date
from tierlake.operators.joins import bounded_broadcast
from tierlake.plans.common_sql import ANALYSED_TRIPS_CTE, DURATION_MINUTES_SQL
from tierlake.sources.trips import ANALYSED_MONTHS, analysed_trips, read_zones

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
SEED = 42


# ---------------------------------------------------------------- fare regression


def fare_training_rows(trips: DataFrame) -> DataFrame:
    """Standard-rate card or cash trips with plausible distance and duration."""
    d = duration_minutes(PICKUP, DROPOFF)
    rows = trips.select("ratecode_id", "payment_type", "fare_amount", "trip_distance",
                        d.alias("duration_minutes"))
    return rows.filter(
        (F.col("ratecode_id") == 1) & F.col("payment_type").isin(1, 2) & (F.col("fare_amount") > 0)
        & (F.col("trip_distance") > 0) & (F.col("trip_distance") <= 60)
        & (F.col("duration_minutes") > 0) & (F.col("duration_minutes") <= 180)
    )


def least_squares(rows: DataFrame, y: str, xs: list[str]) -> tuple[list[float], int]:
    """Coefficients (intercept first) minimizing squared error, and the row count.

    One aggregate computes the sums of X'X and X'y; their size depends only
    on the number of regressors.
    """
    terms = ["_one", *xs]
    cols = {"_one": F.lit(1.0), **{x: F.col(x).cast("double") for x in xs}}
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(terms):
        for b in terms[i:]:
            aggs.append(F.sum(cols[a] * cols[b]).alias(f"xx_{a}_{b}"))
        aggs.append(F.sum(cols[a] * F.col(y)).alias(f"xy_{a}"))
    s = rows.agg(*aggs).first()
    k = len(terms)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i, a in enumerate(terms):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = s[f"xx_{a}_{terms[j]}"] or 0.0
        xty[i] = s[f"xy_{a}"] or 0.0
    if s["n"] == 0:
        return [float("nan")] * k, 0
    coef = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    return [float(c) for c in coef], int(s["n"])


def fare_regression_of(trips: DataFrame) -> DataFrame:
    xs = ["trip_distance", "duration_minutes"]
    coef, n = least_squares(fare_training_rows(trips), "fare_amount", xs)
    rows = [(t, c, n) for t, c in zip(["intercept", *xs], coef)]
    return trips.sparkSession.createDataFrame(rows, "term string, coefficient double, training_rows bigint")


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered fare as intercept + a * distance + b * duration, by least squares."""
    return fare_regression_of(analysed_trips(spark, data_dir))


FARE_REGRESSION_SQL = ANALYSED_TRIPS_CTE + f"""
, t AS (SELECT fare_amount AS y, trip_distance AS a, {DURATION_MINUTES_SQL} AS b, ratecode_id, payment_type
        FROM analysed),
k AS (SELECT y, a, b FROM t
      WHERE ratecode_id = 1 AND payment_type IN (1, 2) AND y > 0 AND a > 0 AND a <= 60
        AND b > 0 AND b <= 180),
s AS (SELECT count(*)::DOUBLE AS n, sum(a) AS sa, sum(b) AS sb, sum(a * a) AS saa, sum(a * b) AS sab,
             sum(b * b) AS sbb, sum(y) AS sy, sum(a * y) AS say, sum(b * y) AS sby, count(*) AS rows_n
      FROM k),
d AS (SELECT *,
        n * (saa * sbb - sab * sab) - sa * (sa * sbb - sab * sb) + sb * (sa * sab - saa * sb) AS det,
        sy * (saa * sbb - sab * sab) - sa * (say * sbb - sab * sby) + sb * (say * sab - saa * sby) AS d0,
        n * (say * sbb - sab * sby) - sy * (sa * sbb - sab * sb) + sb * (sa * sby - say * sb) AS d1,
        n * (saa * sby - say * sab) - sa * (sa * sby - say * sb) + sy * (sa * sab - saa * sb) AS d2
      FROM s)
SELECT 'intercept' AS term, d0 / det AS coefficient, rows_n AS training_rows FROM d
UNION ALL SELECT 'trip_distance', d1 / det, rows_n FROM d
UNION ALL SELECT 'duration_minutes', d2 / det, rows_n FROM d
"""


# ---------------------------------------------------------------- tip model


def tip_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Card trips with a positive fare: label (tipped) and raw features."""
    d = duration_minutes(PICKUP, DROPOFF)
    hour = hour_of_day(PICKUP)
    service = bounded_broadcast(zones.select(
        F.col("location_id").alias("pu_location_id"),
        F.coalesce(F.trim("service_zone"), F.lit("unknown")).alias("pu_service_zone")))
    card = trips.filter((F.col("payment_type") == 1) & (F.col("fare_amount") > 0)
                        & F.col("tip_amount").isNotNull())
    card = card.join(service, "pu_location_id", "left")
    return card.select(
        (F.col("tip_amount") > 0).cast("double").alias("label"),
        F.coalesce("trip_distance", F.lit(0.0)).alias("trip_distance"),
        # Damps day-long and negative durations and keeps their order.
        F.coalesce(F.signum(d) * F.log1p(F.abs(d)), F.lit(0.0)).alias("log_duration"),
        F.col("fare_amount"),
        F.coalesce("passenger_count", F.lit(1.0)).alias("passenger_count"),
        F.sin(hour * (2 * math.pi / 24)).alias("hour_sin"),
        F.cos(hour * (2 * math.pi / 24)).alias("hour_cos"),
        F.coalesce("pu_service_zone", F.lit("unknown")).alias("pu_service_zone"),
    )


def tip_log_odds(lr: LogisticRegressionModel, scaler: StandardScalerModel, numeric: list[str], zones: list[str]) -> Column:
    """The fitted log odds as plain arithmetic over the raw features.

    Fitted stages can refer to their Spark session, which tasks can't take
    along once that session has observed metrics.
    """
    std = scaler.std.toArray()
    weights = np.divide(lr.coefficients.toArray(), std, out=np.zeros(len(std)), where=std != 0)
    log_odds = F.lit(float(lr.intercept - weights @ scaler.mean.toArray()))
    for name, weight in zip(numeric, weights):
        log_odds += F.col(name) * float(weight)
    of_zone = F.lit(float(weights[-1]))  # of a zone that the model never saw
    for zone, weight in zip(zones, weights[len(numeric):]):
        of_zone = F.when(F.col("pu_service_zone") == zone, float(weight)).otherwise(of_zone)
    return log_odds + of_zone


def tip_probability_model_of(trips: DataFrame, zones: DataFrame) -> DataFrame:
    data = tip_features(trips, zones).persist()  # read by every fitting and scoring step
    train, test = data.randomSplit([0.8, 0.2], seed=SEED)
    numeric = ["trip_distance", "log_duration", "fare_amount", "passenger_count", "hour_sin", "hour_cos"]
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="pu_service_zone", outputCol="zone_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["zone_idx"], outputCols=["zone_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*numeric, "zone_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0),
    ])
    model = pipe.fit(train)
    lr = model.stages[-1]
    labels = model.stages[0].labels
    scored = test.select("label", tip_log_odds(lr, model.stages[-2], numeric, labels).alias("log_odds"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="log_odds", labelCol="label", metricName="areaUnderROC").evaluate(scored)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(((F.col("log_odds") > 0) == (F.col("label") == 1)).cast("double")).alias("accuracy"),
        F.avg("label").alias("base_rate"),
        F.avg(1 / (1 + F.exp(-F.col("log_odds")))).alias("mean_probability"),
    ).first()
    data.unpersist()
    names = numeric + [f"pu_service_zone={z}" for z in labels] + ["pu_service_zone=<unseen>"]
    rows = [("intercept", float(lr.intercept))]
    rows += [(f"coef:{n}", float(c)) for n, c in zip(names, lr.coefficients.toArray())]
    rows += [
        ("heldout_auc", float(auc)),
        ("heldout_accuracy", float(stats["accuracy"] or 0.0)),
        ("heldout_base_rate", float(stats["base_rate"] or 0.0)),
        ("heldout_mean_probability", float(stats["mean_probability"] or 0.0)),
        ("heldout_rows", float(stats["n"])),
    ]
    return trips.sparkSession.createDataFrame(rows, "name string, value double")


def tip_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of P(tipped) for card trips: coefficients and held-out quality."""
    return tip_probability_model_of(analysed_trips(spark, data_dir), read_zones(spark, data_dir))


# ---------------------------------------------------------------- demand forecast


def _calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    days = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day")))
    return spark.range(1).select(days.alias("day"))


def _month_after(month: str) -> dt.date:
    y, m = (int(x) for x in month.split("-"))
    return dt.date(y + (m == 12), m % 12 + 1, 1)


def seasonal_profile(trips: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Mean pickups per (zone, weekday, hour) over every date of ``first..last``.

    Dates without trips count as zero: the denominator is the number of
    calendar dates of that weekday in the span, not the number seen.
    """
    spark = trips.sparkSession
    counts = trips.filter(F.col("pu_location_id").isNotNull()).select(
        "pu_location_id", iso_weekday(PICKUP).alias("weekday"), hour_of_day(PICKUP).alias("hour"),
    ).groupBy("pu_location_id", "weekday", "hour").agg(F.count(F.lit(1)).alias("trips"))
    days = _calendar(spark, first, last).groupBy((F.weekday("day") + 1).cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"))
    return counts.join(F.broadcast(days), "weekday").select(
        "pu_location_id", "weekday", "hour", (F.col("trips") / F.col("days")).alias("expected_trips"))


def zone_hours(zones: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each row of ``zones`` once for every hour of the dates ``first..last``: day, weekday and hour."""
    days = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day")))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23)))
    return zones.select("*", days.alias("day")).select(
        "*", (F.weekday("day") + 1).cast("int").alias("weekday"), hours.alias("hour"))


def hourly_demand_forecast_of(trips: DataFrame, months=ANALYSED_MONTHS, horizon_days: int = 7) -> DataFrame:
    """One row per zone with trips and hour of the horizon; 0 where the zone had no trips at such an hour."""
    first = dt.date.fromisoformat(min(months) + "-01")
    after = _month_after(max(months))
    profile = seasonal_profile(trips, first, after - dt.timedelta(days=1))
    slot = (F.col("weekday") * 24 + F.col("hour")).cast("int")
    # A zone has at most 168 slots, so they fit one map and the trips are read once.
    zones = profile.groupBy("pu_location_id").agg(
        F.map_from_entries(F.collect_list(F.struct(slot, "expected_trips"))).alias("expected"))
    hour_start = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"),
                                      F.col("hour"), F.lit(0), F.lit(0))
    return zone_hours(zones, after, after + dt.timedelta(days=horizon_days - 1)).select(
        "pu_location_id", hour_start.alias("forecast_hour"),
        F.coalesce(F.try_element_at("expected", slot), F.lit(0.0)).alias("expected_trips"))


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected pickups per zone and hour for the week after the analysed months."""
    return hourly_demand_forecast_of(analysed_trips(spark, data_dir))


def forecast_backtest(trips: DataFrame, train_months, test_month: str) -> DataFrame:
    """Mean absolute error over every zone and hour of a held-out month, hours without trips included.

    ``mae_seasonal`` is that of the seasonal forecast, ``mae_last_week`` that of
    repeating the week before the month.
    """
    train = trips.filter(F.col("year_month").isin(list(train_months)))
    first = dt.date.fromisoformat(min(train_months) + "-01")
    start, after = dt.date.fromisoformat(test_month + "-01"), _month_after(test_month)
    week, day = start - dt.timedelta(days=7), dt.timedelta(days=1)
    seasonal = seasonal_profile(train, first, start - day).withColumnRenamed("expected_trips", "seasonal")
    last_week = seasonal_profile(train.filter(wall_clock_date(PICKUP) >= F.lit(week)), week, start - day)
    actual = trips.filter(F.col("year_month") == test_month).groupBy(
        "pu_location_id", wall_clock_date(PICKUP).alias("day"), hour_of_day(PICKUP).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("actual"))
    zones = trips.select("pu_location_id").filter(F.col("pu_location_id").isNotNull()).distinct()
    slot = ["pu_location_id", "weekday", "hour"]
    joined = zone_hours(zones, start, after - day).join(actual, ["pu_location_id", "day", "hour"], "left").join(
        seasonal, slot, "left").join(last_week, slot, "left").fillna(0)
    return joined.agg(
        F.avg(F.abs(F.col("actual") - F.col("seasonal"))).alias("mae_seasonal"),
        F.avg(F.abs(F.col("actual") - F.col("expected_trips"))).alias("mae_last_week"),
    )


# ---------------------------------------------------------------- clusters


PROFILE_FEATURES = ["trip_distance", "duration_minutes", "fare_amount", "hour_sin", "hour_cos"]


def profile_features(trips: DataFrame) -> DataFrame:
    """The clustering features of every trip, and whether they are ``plausible``."""
    d = duration_minutes(PICKUP, DROPOFF)
    hour = hour_of_day(PICKUP)
    rows = trips.select(
        "trip_distance", d.alias("duration_minutes"), "fare_amount", hour.alias("hour"),
        F.sin(hour * (2 * math.pi / 24)).alias("hour_sin"), F.cos(hour * (2 * math.pi / 24)).alias("hour_cos"),
    )
    plausible = (
        (F.col("trip_distance") > 0) & (F.col("trip_distance") <= 100)
        & (F.col("duration_minutes") > 0) & (F.col("duration_minutes") <= 300)
        & (F.col("fare_amount") > 0)
    )
    return rows.withColumn("plausible", F.coalesce(plausible, F.lit(False)))


def profile_rows(trips: DataFrame) -> DataFrame:
    """Plausible trips with the clustering features."""
    return profile_features(trips).filter("plausible")


def fit_trip_profiles(rows: DataFrame, k: int = 5):
    """k-means on standardized features; returns the fitted pipeline model."""
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED, maxIter=50),
    ])
    return pipe.fit(rows)


def trip_profile_clusters_of(trips: DataFrame, k: int = 5) -> DataFrame:
    """Size and means of each cluster; trips with implausible values are reported as cluster -1."""
    rows = profile_features(trips)
    plausible = rows.filter("plausible")
    assigned = fit_trip_profiles(plausible, k).transform(plausible).select(*rows.columns, "cluster")
    others = rows.filter("not plausible").withColumn("cluster", F.lit(-1))
    return assigned.unionByName(others).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("duration_minutes").alias("avg_minutes"),
        F.avg("fare_amount").alias("avg_fare"),
        F.mode("hour").alias("typical_hour"),
    ).orderBy("cluster")


def trip_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """A few typical trip profiles (k-means on distance, duration, fare and hour)."""
    return trip_profile_clusters_of(analysed_trips(spark, data_dir))

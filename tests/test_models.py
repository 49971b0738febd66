"""Models: exact recovery on made-up rows, brute force and held-out checks on the tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tierlake.plans import models as M
from tierlake.plans.common_sql import ANALYSED_TRIPS_CTE, DURATION_MINUTES_SQL
from tierlake.sources.trips import analysed_trips


def test_least_squares_recovers_known_line(spark):
    rows = [(float(d), float(t), 2.0 + 1.5 * d - 0.25 * t) for d in range(1, 8) for t in range(3, 9)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    coef, n = M.least_squares(df, "y", ["a", "b"])
    assert n == 42
    assert np.allclose(coef, [2.0, 1.5, -0.25])


def test_fare_regression_matches_numpy(spark, sf_dir, duck):
    got = {r.term: r for r in M.fare_regression(spark, sf_dir).collect()}
    x = np.array(duck.execute(ANALYSED_TRIPS_CTE + f"""
        , t AS (SELECT fare_amount, trip_distance, {DURATION_MINUTES_SQL} AS dm, ratecode_id, payment_type
                FROM analysed)
        SELECT fare_amount, trip_distance, dm FROM t
        WHERE ratecode_id = 1 AND payment_type IN (1, 2) AND fare_amount > 0
          AND trip_distance > 0 AND trip_distance <= 60 AND dm > 0 AND dm <= 180""").fetchall())
    design = np.column_stack([np.ones(len(x)), x[:, 1], x[:, 2]])
    want = np.linalg.lstsq(design, x[:, 0], rcond=None)[0]
    for term, w in zip(["intercept", "trip_distance", "duration_minutes"], want):
        assert abs(got[term].coefficient - w) <= 1e-6 * max(1.0, abs(w))
        assert got[term].training_rows == len(x)


def test_forecast_beats_last_week_on_held_out_month(spark, sf_dir):
    trips = analysed_trips(spark, sf_dir)
    bt = M.forecast_backtest(trips, ["2023-01", "2023-02", "2023-03", "2023-04"], "2023-05").first()
    assert bt.mae_seasonal < bt.mae_last_week
    fc = M.hourly_demand_forecast(spark, sf_dir)
    hours = {dt.datetime(2023, 6, 1) + dt.timedelta(hours=h) for h in range(7 * 24)}
    zones = {r[0] for r in trips.select("pu_location_id").distinct().collect()} - {None}
    rows = fc.collect()
    assert len(rows) == len(hours) * len(zones)
    assert {(r.pu_location_id, r.forecast_hour) for r in rows} == {(z, h) for z in zones for h in hours}


def test_tip_model_is_calibrated(spark, sf_dir):
    out = {r.name: r.value for r in M.tip_probability_model(spark, sf_dir).collect()}
    assert out["heldout_rows"] > 0
    assert 0.0 <= out["heldout_auc"] <= 1.0
    assert abs(out["heldout_mean_probability"] - out["heldout_base_rate"]) < 0.05


def test_clusters_cover_plausible_trips(spark, sf_dir):
    out = M.trip_profile_clusters(spark, sf_dir).collect()
    trips = analysed_trips(spark, sf_dir)
    assert [r.cluster for r in out] == [-1, 0, 1, 2, 3, 4]
    assert all(r.trips > 0 for r in out)
    assert sum(r.trips for r in out) == trips.count()
    assert sum(r.trips for r in out if r.cluster >= 0) == M.profile_rows(trips).count()


def test_clusters_explain_held_out_variance(spark, sf_dir):
    from pyspark.ml.functions import vector_to_array

    rows = M.profile_rows(analysed_trips(spark, sf_dir))
    train, test = rows.randomSplit([0.8, 0.2], seed=7)
    model = M.fit_trip_profiles(train)
    scored = model.transform(test)
    centers = model.stages[-1].clusterCenters()
    feats = np.array([r.f for r in scored.select(vector_to_array("features").alias("f")).collect()])
    labels = np.array([r.cluster for r in scored.select("cluster").collect()])
    within = sum(((feats[labels == i] - c) ** 2).sum() for i, c in enumerate(centers))
    total = ((feats - feats.mean(0)) ** 2).sum()
    assert within < 0.6 * total


def test_tip_model_after_observed_metrics(spark, small_dir):
    observed = Observation()
    spark.range(3).observe(observed, F.count("*").alias("n")).collect()
    assert observed.get == {"n": 3}
    values = {r["name"]: r["value"] for r in M.tip_probability_model(spark, small_dir).collect()}
    assert values["heldout_rows"] > 0 and 0 <= values["heldout_auc"] <= 1

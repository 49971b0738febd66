"""Approximate reports stay within their stated error against exact DuckDB answers."""

from __future__ import annotations

import math

from tierlake.plans import approx_reports as A
from tierlake.plans.common_sql import ALL_TRIP_ROWS_CTE, ANALYSED_TRIPS_CTE, DURATION_MINUTES_SQL


def _rank_ok(values, v, q, tol):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
    return bool(ranks) and min(abs(k - target) for k in ranks) <= tol * n


def test_fare_percentiles(spark, sf_dir, duck):
    got = {r.year_month: r for r in A.approx_fare_percentiles(spark, sf_dir).collect()}
    exact = duck.execute(ANALYSED_TRIPS_CTE + """
        SELECT year_month, list(total_amount ORDER BY total_amount) FROM analysed
        WHERE total_amount IS NOT NULL GROUP BY 1""").fetchall()
    assert len(exact) == len(got)
    for ym, xs in exact:
        r = got[ym]
        assert r.n == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(xs, v, q, 0.001), (ym, q)


def test_distinct_pairs(spark, sf_dir, duck):
    got = {r.year_month: r for r in A.approx_distinct_od_pairs(spark, sf_dir).collect()}
    exact = duck.execute(ANALYSED_TRIPS_CTE + """
        SELECT year_month, count(*),
               count(DISTINCT (pu_location_id, do_location_id))
                 FILTER (WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL),
               count(DISTINCT pu_location_id)
        FROM analysed GROUP BY 1""").fetchall()
    for ym, trips, pairs, pus in exact:
        r = got[ym]
        assert r.trips == trips
        assert abs(r.distinct_pairs - pairs) <= 0.05 * pairs
        assert abs(r.distinct_pu - pus) <= 0.05 * pus


def test_median_duration(spark, sf_dir, duck):
    got = {r.pu_location_id: r for r in A.approx_median_duration_by_zone(spark, sf_dir).collect()}
    exact = duck.execute(ANALYSED_TRIPS_CTE + f"""
        , x AS (SELECT pu_location_id, {DURATION_MINUTES_SQL} AS d FROM analysed)
        SELECT pu_location_id, list(d ORDER BY d) FROM x
        WHERE d > 0 AND pu_location_id IS NOT NULL GROUP BY 1""").fetchall()
    assert len(exact) == len(got)
    for z, xs in exact:
        assert got[z].n == len(xs)
        assert _rank_ok(xs, got[z].median_minutes, 0.5, 0.01), z


def test_heavy_hitters(spark, sf_dir, duck):
    got = {r.pu_location_id: r.est_trips for r in A.approx_heavy_hitter_zones(spark, sf_dir).collect()}
    exact = dict(duck.execute(ALL_TRIP_ROWS_CTE + """
        SELECT pu_location_id, count(*) FROM all_rows WHERE pu_location_id IS NOT NULL GROUP BY 1""").fetchall())
    n = sum(exact.values())
    for zone, c in exact.items():
        if c >= 0.01 * n:
            assert zone in got and abs(got[zone] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert zone not in got


def test_heavy_hitters_with_one_hot_key(spark):
    # Made-up keys: key 7 holds a third of the rows.
    rows = [(7,)] * 300 + [(i,) for i in range(600)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "k bigint")
    got = {r.k: r.est_trips for r in A.heavy_hitters_of(df, "k", 0.01).collect()}
    assert got == {7: 301}

"""Graph operators against brute-force answers on small made-up graphs."""

from __future__ import annotations

import numpy as np

from tierlake.operators.graph import connected_components, pagerank


def test_components(spark):
    nodes = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 6, 7, 9]], "id bigint")
    edges = spark.createDataFrame([(2, 1), (3, 2), (5, 4), (7, 7), (6, 5)], "src bigint, dst bigint")
    got = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 7: 7, 9: 9}


def test_pagerank_matches_dense_solution(spark):
    ids = [10, 20, 30, 40, 50]
    w = {(10, 20): 3, (20, 30): 1, (30, 10): 2, (30, 20): 5, (40, 10): 1}  # 50 has no out-links
    nodes = spark.createDataFrame([(i,) for i in ids], "id bigint")
    edges = spark.createDataFrame([(u, v, float(c)) for (u, v), c in w.items()],
                                  "src bigint, dst bigint, weight double")
    got = {r.id: r.rank for r in pagerank(nodes, edges).collect()}
    n = len(ids)
    idx = {v: i for i, v in enumerate(ids)}
    m = np.zeros((n, n))
    for (u, v), c in w.items():
        m[idx[u], idx[v]] = c
    out = m.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        contrib = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                contrib += r[i] * m[i] / out[i]
        r = 0.15 / n + 0.85 * (contrib + dangling / n)
    for v in ids:
        assert abs(got[v] - r[idx[v]]) <= 1e-6 * r[idx[v]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_zone_pagerank_matches_dense_solution(spark, sf_dir, duck):
    from tierlake.plans.common_sql import ANALYSED_TRIPS_CTE
    from tierlake.plans.graph_reports import zone_flow_pagerank

    got = {r.location_id: r.pagerank for r in zone_flow_pagerank(spark, sf_dir).collect()}
    edges = duck.execute(ANALYSED_TRIPS_CTE + """
        SELECT pu_location_id, do_location_id, count(*) FROM analysed
        WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
          AND pu_location_id <> do_location_id GROUP BY 1, 2""").fetchall()
    nodes = sorted(r[0] for r in duck.execute(ANALYSED_TRIPS_CTE + """
        SELECT pu_location_id FROM analysed WHERE pu_location_id IS NOT NULL
        UNION SELECT do_location_id FROM analysed WHERE do_location_id IS NOT NULL""").fetchall())
    n = len(nodes)
    idx = {v: i for i, v in enumerate(nodes)}
    m = np.zeros((n, n))
    for u, v, c in edges:
        m[idx[u], idx[v]] = c
    out = m.sum(1)
    p = np.divide(m, out[:, None], out=np.zeros_like(m), where=out[:, None] > 0)
    # Solve the fixed point directly: (I - d P^T - d/n * 1 * dangling^T) r = (1 - d)/n.
    a = np.eye(n) - 0.85 * p.T - 0.85 / n * np.outer(np.ones(n), (out == 0).astype(float))
    r = np.linalg.solve(a, np.full(n, 0.15 / n))
    assert set(got) == set(nodes)
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) <= 1e-6 * r[idx[v]]

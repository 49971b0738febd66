"""Hard negatives against a search through all made-up vectors."""

import numpy as np

from tierlake.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 12))
    out = []
    for k in range(600):
        label = int(rng.integers(4)) if k % 3 else 0
        vector = np.round((centres[label] * rng.uniform(0, 1) + rng.normal(size=12)) * 4) / 16
        out.append((k, label, vector.tolist(), "x"))
    out += [(700, None, [0.5] * 12, "x"), (701, 1, None, "x"), (702, 1, [0.5] * 11 + [None], "x"), (703, 1, [0.5] * 11 + [float("nan")], "x")]
    out += [(704, 1, [], "x"), (705, 2, [0.0] * 12, "x"), (710, 9, [0.25] * 12, "x"), (711, 1, [1.0, 2.0], "x")]
    return out + out[:20]


def expected(anchors):
    kept = {}
    for key, label, vector, _ in rows():
        if label is not None and vector and all(x is not None and np.isfinite(x) for x in vector):
            kept[key] = (label, np.floor(np.array(vector) * 256).astype(int))
    found = []
    for anchor in anchors:
        label, own = kept[anchor]
        scores = sorted((-int(v @ own), key, other) for key, (other, v) in kept.items() if key != anchor and len(v) == len(own))
        for positive, key, _ in [s for s in scores if s[2] == label][:5]:
            negatives = [(s, k) for s, k, other in scores if other != label and 30 * -positive <= -100 * s <= 90 * -positive]
            found += [(anchor, key, rank, k, -positive, -s) for rank, (s, k) in enumerate(negatives[:10], 1)]
    return sorted(found)


def test_same_as_search_through_all(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", 10)
    vectors = hard_negatives.labelled_vectors(spark.createDataFrame(rows(), SCHEMA), 256)
    found = hard_negatives.hard_negatives(vectors, vectors.filter("vec_id % 15 = 0"))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == expected([k for k in [*range(0, 600, 15), 705]])


def test_large_components_stay_exact(spark):
    big = [(1, 0, [3_000_000_019, 1]), (2, 0, [3_000_000_017, 5]), (3, 1, [2_000_000_011, 3]), (4, 1, [2_000_000_011, 2])]
    vectors = spark.createDataFrame(big, "vec_id long, label int, vector array<long>")
    found = hard_negatives.hard_negatives(vectors, vectors.filter("vec_id = 1"))
    product = lambda a, b: sum(x * y for x, y in zip(big[a - 1][2], big[b - 1][2]))
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1, 3, product(1, 2), product(1, 3)), (1, 2, 2, 4, product(1, 2), product(1, 4))]


def test_empty_table(spark):
    empty = hard_negatives.labelled_vectors(spark.createDataFrame([], SCHEMA), 256)
    assert hard_negatives.hard_negatives(empty, empty).collect() == []

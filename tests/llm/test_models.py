"""Classifiers on held-out rows, and exact vector search against brute force."""

import os
import random

import numpy as np
import pytest

from tierlake.llm import language_id, quality, toxicity, vector_search
from tierlake.llm.ordinal import fit_ordinal


def table(spark, sf_dir, name):
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def test_language_of_held_out_documents(spark, sf_dir):
    truth = {r["doc_id"]: r["lang"] for r in table(spark, sf_dir, "documents").select("doc_id", "lang").collect()}
    rows = [r for r in language_id.document_languages(spark, sf_dir).collect() if r["held_out"]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    labelled = spark.createDataFrame([("en", "the cat and the dog"), ("en", "the bird and the cat"), ("fr", "le chat et le chien"), (None, "x")], "lang string, text string")
    odd = spark.createDataFrame([(1, None, "a"), (2, " 12 !?", "a"), (3, "the cats", "a"), (3, "the cats", "a")], "doc_id long, text string, score string")
    for model in (language_id.train_language_model(labelled), language_id.train_language_model(labelled.limit(0))):
        rows = language_id.predict_languages(odd, model).orderBy("doc_id").collect()
        assert [r["lang_pred"] for r in rows[:2]] == ["und", "und"]
        assert len(rows) == 4
    assert language_id.keep_known_languages(odd, language_id.train_language_model(labelled)).count() == 2


@pytest.fixture(scope="module")
def insult_model(spark):
    # The insults and the texts around them are made up for this test.
    rng = random.Random(1)
    plain = ["".join(rng.choices("aeioulnrst", k=5)) for _ in range(300)] + ["a", "man", "you", "are", "an", "class"]
    text = lambda extra: " ".join([*rng.choices(plain, k=30), extra])
    rows = [(k, text(rng.choice(["idiot", "moron", "stupid", "ass"]) if k % 2 else "friend")) for k in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    return toxicity.train_toxicity_model(documents, spark.createDataFrame([(k, k % 2) for k in range(400)], "doc_id long, toxic int"))


def predicted(spark, model, texts):
    scored = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    return {texts[r["doc_id"]]: r["predicted"] for r in scored.collect()}


def test_toxicity_of_insults_within_sentences(spark, insult_model):
    # Made-up sentences with disguised insults.
    bad = [
        "you i d i o t, go", "what an i d i o t.", "he is a s t u p i d man", "(i d i o t)", "an a s s there", "i-d-i-o-t!",
        "you idio+", "you idio+, go", "you !diot", "you (!diot!)", "you m0r0n!", "a$$", "i d i 0 0 0 o t",
    ]
    clean = ["a c l a s s here", "1 2 3 4", "see u.s.a. now", "hello! (friend)", "a b c d", "+ + +", "!!! ((("]
    assert predicted(spark, insult_model, bad + clean) == dict.fromkeys(bad, 1) | dict.fromkeys(clean, 0)


def test_toxicity_of_altered_and_torn_words(spark, insult_model):
    # Made-up sentences with disguised insults.
    bad = [
        "you idioot, go", "an iidiot", "what a mooron!", "an id iot there", "a stu pid man", "you i  d  i  o  t", "you íd1ot", "an ídiot",
        "an i\u0301diot", "a mor on", "you i diot",
    ]
    clean = ["a class, a friend", "an assembly", "good food soon", "the moon", "a ss there", "as sign", "café naïve", "x  -  y  -  z"]
    assert predicted(spark, insult_model, bad + clean) == dict.fromkeys(bad, 1) | dict.fromkeys(clean, 0)


def test_letter_steps_follow_all_texts(spark):
    texts = [("ab " * 5,), ("Ab-漢字 " * 3,), (None,), ("",)]
    steps = toxicity.letter_steps(spark.createDataFrame(texts, "text string"))
    assert np.isclose(np.exp(steps[ord("a"), ord("b")]), 8.01 / (8 + 0.01 * len(steps)))
    assert steps[ord("b"), ord("a")] < steps[ord("b"), ord(" ")]
    assert np.isfinite(toxicity.letter_steps(spark.createDataFrame([], "text string"))).all()


def test_toxicity_of_long_tokens(spark, insult_model):
    # Made-up tokens without white space.
    bad = ["idio" + "o" * 80 + "t", "friend/" * 30 + "1d1ot", "friend," * 2000 + "m0r0n,friend"]
    clean = ["friend/" * 30 + "fr1end"]
    assert predicted(spark, insult_model, bad + clean) == dict.fromkeys(bad, 1) | dict.fromkeys(clean, 0)


def test_toxicity_learns_from_every_label(spark):
    """Made-up texts: four of 9000 toxic ones hold another insult than the rest."""
    rows = spark.range(18_000).selectExpr("id as doc_id", "case when id % 2 = 0 then 'a fine day' when id in (1, 4001, 6001, 12001) then 'you zorblat' else 'you grumph' end as text")
    model = toxicity.train_toxicity_model(rows, rows.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic"))
    assert {"grumph", "zorblat"} <= set(model.lexicon)
    assert model.frequencies["grumph"] == pytest.approx(np.log(8996 / (9000 * 3 + 9000 * 2)))


def test_labels_meet_words_instead_of_texts(spark):
    """Made-up texts; also with few labels, these are not broadcast."""
    rows = spark.createDataFrame([(1, "You  idiot, you!"), (2, "Fine."), (3, None), (4, "7"), (5, "unmarked")], "doc_id long, text string")
    marked = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 0)], "doc_id long, toxic int")
    words = toxicity._labelled_words(rows, marked)
    assert sorted(map(tuple, words.collect())) == [(0, []), (0, ["fine"]), (1, ["you", "idiot"])]
    assert sorted(map(tuple, toxicity._labelled_words(rows, marked, ["you", "idiot"]).collect())) == [(0, []), (0, []), (1, ["idiot", "you"])]
    plan = words._jdf.queryExecution().optimizedPlan().toString()
    assert "split(lower(text" in plan.split("Join ")[1] and "Broadcast" not in words._jdf.queryExecution().executedPlan().toString()


def test_toxicity_of_disguised_words(spark):
    # The insults and the texts around them are made up for this test.
    rng = random.Random(1)
    plain = ["".join(rng.choices("aeioulnrst", k=5)) for _ in range(300)]
    text = lambda extra: " ".join([*rng.choices(plain, k=30), extra])
    rows = [(k, text(rng.choice(["idiot", "moron"]) if k % 2 else "friend")) for k in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(documents, labels)
    tested = ["id10t", "i d i o t", "m0r0n!", "idiooot", "IDIOT", text("friend"), None, "", "call 555 1234"]
    scored = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(tested)), "doc_id long, text string"), model)
    assert [r["predicted"] for r in scored.orderBy("doc_id").collect()] == [1, 1, 1, 1, 1, 0, 0, 0, 0]


def test_quality_of_held_out_documents(spark, sf_dir):
    documents, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    model = quality.train_quality_model(documents, labels.filter("doc_id % 3 != 0"))
    grades = quality.grade_documents(documents, model).join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    assert sum((r["top_probability"] >= 0.5) == (r["quality"] == 1) for r in grades) >= 0.95 * len(grades)


def test_ordinal_fit_orders_three_grades():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 2))
    grades = np.digitize(x @ [2.0, -1.0] + rng.logistic(size=3000), [-1.0, 1.5])
    model = fit_ordinal(x, grades, 2, l2=0.0)
    assert np.allclose(model.weights, [2.0, -1.0], atol=0.25)
    assert np.allclose(model.thresholds, [-1.0, 1.5], atol=0.25)


@pytest.mark.parametrize("shard_rows", [40, 8192])
def test_exact_search(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    rng = random.Random(2)
    rows = [(k, [rng.uniform(-1, 1) for _ in range(6)]) for k in range(150)] + [(k, [0.5] * 6) for k in range(150, 220)]
    odd = [(300, None), (301, [None] * 6), (302, [float("nan")] * 6), (303, []), (304, [float("inf")] * 6)]
    vectors = vector_search.integer_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    found = vector_search.top_inner_products(vectors, vectors.filter("vec_id % 20 = 0"), k=7).collect()
    points = {k: np.floor(np.array(v, dtype=np.float32).astype(float) * 64).astype(int) for k, v in rows}
    expected = {
        (q, rank, k, score)
        for q in points if q % 20 == 0
        for rank, (score, k) in enumerate(sorted(((int(points[q] @ p), k) for k, p in points.items() if k != q), key=lambda x: (-x[0], x[1]))[:7], 1)
    }
    assert {tuple(r) for r in found} == expected

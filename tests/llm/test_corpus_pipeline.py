"""Stages of the corpus pipeline on small made-up documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from tierlake.llm import shingle_join, substring_dedup

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(k, text, "en", len(text or "")) for k, text in rows], SCHEMA)


def numbered(word, n):
    return " ".join(f"{word}{k}" for k in range(n))


def test_only_repeated_passages_are_cut(spark):
    passage = numbered("same", 40)
    rows = [
        (1, "def f():\n\treturn  1\n"),
        (2, None),
        (3, f"First\n\n  é {passage}\n\tlast  line\n"),
        (4, f"{passage}  end "),
        (5, passage.replace(" ", "\n")),
    ]
    out = corpus_pipeline.without_repeated_passages(spark, documents(spark, rows), "")
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in out.collect()} == {
        1: (rows[0][1], len(rows[0][1])), 2: (None, 0), 3: ("First\n\n  é \n\tlast  line\n", 24), 4: ("  end ", 6), 5: ("", 0),
    }


def test_null_and_repeated_ids(spark, tmp_path):
    copied, other, third = numbered("a", 60), numbered("b", 60), numbered("c", 60)
    docs = documents(spark, [(1, copied), (1, copied), (2, other), (2, third), (None, numbered("d", 60)), (None, numbered("e", 60)), (None, None)])
    for number, stage in enumerate((corpus_pipeline.known_languages, corpus_pipeline.one_of_each_group, corpus_pipeline.without_repeated_passages)):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    kept = sorted((r["text"], r["doc_id"]) for r in docs.collect())
    assert kept == [(copied, 1), (other, 2), (third, 2), (numbered("d", 60), None), (numbered("e", 60), None)]


def test_operators_give_a_row_for_each_row(spark, tmp_path):
    text = numbered("a", 60)
    docs = documents(spark, [(5, text), (5, text), (None, text), (None, "other words"), (None, None)])
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    key = lambda row: tuple((x is None, x) for x in row)
    found = [tuple(r) for r in shingle_join.document_components(spark, str(tmp_path)).collect()]
    assert sorted(found, key=key) == sorted([(5, 56, 5), (5, 56, 5), (None, 56, 5), (None, 1, None), (None, 0, None)], key=key)
    found = [tuple(r)[:3] for r in substring_dedup.documents_without_repeats(spark, str(tmp_path)).collect()]
    assert sorted(found, key=key) == sorted([(5, 60, 60), (5, 60, 60), (None, 60, 60), (None, 2, 0), (None, 0, 0)], key=key)


def test_documents_without_language_labels_stay(spark):
    docs = documents(spark, [(1, "some words"), (2, "12 !?"), (3, None), (4, "été")]).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_languages(spark, docs, "").collect()) == [1, 4]


def test_missing_languages_are_filled_in(spark):
    texts = [("the cat and the dog", "en"), ("le chat et le chien", "fr")] * 5 + [("the dog and the cat", None), ("12 !?", None)]
    docs = spark.createDataFrame([(k, t, lang, len(t)) for k, (t, lang) in enumerate(texts)], SCHEMA)
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_languages(spark, docs, "").collect()}
    assert kept == {**{k: lang for k, (_, lang) in enumerate(texts[:10])}, 10: "en"}


def test_a_column_named_like_a_key(spark):
    docs = spark.createDataFrame([(1, numbered("a", 60), 5), (2, numbered("a", 60), 5), (3, numbered("b", 60), 5)], "doc_id long, text string, row_key int")
    found = sorted((r["doc_id"], r["component_id"]) for r in shingle_join.near_duplicate_components(docs).collect())
    assert found == [(1, 1), (2, 1), (3, 3)]
    assert sorted(tuple(r)[:3] for r in substring_dedup.remove_repeated_passages(docs).collect()) == [(1, 60, 60), (2, 60, 60), (3, 60, 0)]

"""Collocations against a plain count over small made-up texts."""

import random
import re
from collections import Counter

from tierlake.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n int"


def expected(rows, least, first):
    """Every phrase counted in a dictionary, every cut tried, every longer phrase searched."""
    counts, totals = Counter(), Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\x0b\f\r]", (text or "").translate(lower)):
            words = tuple(re.findall(r"[^ \t]+", piece))
            totals[lang] += len(words)
            counts.update((lang, words[k : k + m]) for m in range(1, 6) for k in range(len(words) - m + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    covered = {
        (lang, p[k : k + m]) for (lang, p), a in frequent.items() for m in range(2, len(p)) for k in range(len(p) - m + 1) if a >= counts[lang, p[k : k + m]]
    }
    found = {}
    for (lang, p), a in frequent.items():
        if (lang, p) not in covered:
            score, k = min((1000 * a * totals[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return sorted(
        (lang, rank, p.decode(), -a, left, right, totals[lang], -score)
        for lang, some in found.items() for rank, (score, a, p, left, right) in enumerate(sorted(some)[:first], 1)
    )


def rows():
    rng = random.Random(5)
    vocabulary = ["new", "York", "CITY", "of", "the", "é", "a.b", "x|y", "Été", "zu"]
    out = [(1, None, "en", 1), (2, "", None, 1), (3, " \t. ,\n", "en", 1), (4, "new york " * 3000, "en", 1), (4, "new york " * 3000, "en", 1)]
    for k in range(300):
        words = rng.choices(vocabulary, k=rng.randint(0, 40)) + ["New", "York", "City"] * rng.randint(0, 2)
        out.append((k, rng.choice([" ", "  ", "\t", ", "]).join(words), rng.choice(["en", "en", "de", "und", None]), k))
    return out


def test_same_as_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SPLIT_FROM", 500)
    monkeypatch.setattr(collocations, "WINDOWS", 1000)
    documents = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    for bits in (8, 26):  # a full bitmap lets everything through
        found = collocations.collocations(documents, least=20, first=30, bits=bits)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == expected(rows(), 20, 30)


def test_more_rows_than_one_slice(spark):
    many = rows() * 5
    assert len(many) > collocations.SLICE_ROWS
    documents = spark.createDataFrame(many, SCHEMA).coalesce(1)
    assert sorted(map(tuple, collocations.collocations(documents, least=100, first=30).collect())) == expected(many, 100, 30)


def test_nothing_frequent(spark):
    for some in (rows()[:3], []):
        assert collocations.collocations(spark.createDataFrame(some, SCHEMA)).collect() == []

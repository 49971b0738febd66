"""Repeated passages, near duplicates and benchmark leaks against brute force over small made-up texts."""

import random
import re
from collections import Counter

import pytest

from tierlake.llm import decontamination, shingle_join, substring_dedup

SCHEMA = "doc_id long, text string, component_id string, place int"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(3000)]
    new = lambda n: rng.choices(vocabulary, k=n)
    base, passage = new(120), new(50)
    out = [None, "", " \n ", "one two", "One  two", "one two three four five", " ".join(base), " ".join(base), " ".join(base).upper()]
    for changes in range(1, 12):  # ever farther copies, linked in a chain
        base = list(base)
        for _ in range(2):
            base[rng.randrange(len(base))] = rng.choice(vocabulary)
        out.append(" ".join(base))
    for _ in range(12):
        out.append(" ".join(new(rng.randint(0, 90)) + passage + new(rng.randint(0, 90))))
    out.append(" ".join(passage * 3))
    out += [" ".join(new(n)) for n in (34, 35, 36, 5000)]
    return out


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(k * 7, t, "x", 1) for k, t in enumerate(texts())], SCHEMA)


def test_repeated_passages(documents):
    all_words = [words(t) for t in texts()]
    size = substring_dedup.WINDOW
    counts = Counter(tuple(w[k : k + size]) for w in all_words for k in range(len(w) - size + 1))
    rows = {r["doc_id"] // 7: r for r in substring_dedup.remove_repeated_passages(documents).collect()}
    assert len(rows) == len(all_words)
    for k, own in enumerate(all_words):
        gone = {p for s in range(len(own) - size + 1) if counts[tuple(own[s : s + size])] > 1 for p in range(s, s + size)}
        assert (rows[k]["n_words"], rows[k]["n_removed"]) == (len(own), len(gone))
        assert rows[k]["text"] == " ".join(w for p, w in enumerate(own) if p not in gone)


def test_cover_has_every_difference():
    assert {(a - b) % substring_dedup.PERIOD for a in substring_dedup.COVER for b in substring_dedup.COVER} == set(range(substring_dedup.PERIOD))


def test_near_duplicates(documents):
    sets = []
    for text in texts():
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[k : k + 5]) for k in range(max(len(own) - 4, 1))} if own else set())
    component = list(range(len(sets)))
    for _ in sets:  # spread the smallest id along the links
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    component[a] = min(component[a], component[b])
    rows = shingle_join.near_duplicate_components(documents).collect()
    assert {r["doc_id"] // 7: (r["n_shingles"], r["component_id"] // 7) for r in rows} == dict(enumerate(zip(map(len, sets), component)))


def test_benchmark_leaks(spark, documents):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("klmnopqrst", k=5)) for _ in range(900)]
    item = rng.choices(vocabulary, k=30)
    edited = list(item)
    for k in (4, 11, 12, 20, 27):
        edited[k] = "changed"
    del edited[16]
    filler = " ".join(rng.choices(vocabulary, k=40))
    held = [" ".join(item), f"{filler}. {' '.join(edited).upper()}! {filler}", filler, " ".join(item[:9]), None]
    leaky = spark.createDataFrame([(1000 + k, t, "x", 1) for k, t in enumerate(held)], SCHEMA).unionAll(documents)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "short one")], "item_id long, text string")
    rows = {r["doc_id"]: r for r in decontamination.find_leaks(leaky, benchmark).collect()}
    assert set(rows) == {1000, 1001}
    assert rows[1000]["share"] == 1.0 and (rows[1000]["first_word"], rows[1000]["last_word"]) == (0, 29)
    assert 0.5 <= rows[1001]["share"] < 1.0 and rows[1001]["first_word"] == 40
    kept = decontamination.drop_leaks(leaky, benchmark)
    assert kept.columns == leaky.columns and kept.count() == leaky.count() - 2


def test_benchmark_items_with_repeated_or_no_id(spark):
    items = [" ".join(f"{letter}{k}" for k in range(20)) for letter in "abcd"]
    documents = spark.createDataFrame([(k, f"before {text} after", "x", 1) for k, text in enumerate([*items, "clean text only"])], SCHEMA)
    benchmark = spark.createDataFrame(list(zip([1, 1, None, None], items)), "item_id long, text string")
    rows = decontamination.find_leaks(documents, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["share"]) for r in rows) == [(0, 1, 1.0), (1, 1, 1.0), (2, None, 1.0), (3, None, 1.0)]
    assert [r["doc_id"] for r in decontamination.drop_leaks(documents, benchmark).collect()] == [4]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert substring_dedup.remove_repeated_passages(empty).count() == 0
    assert shingle_join.near_duplicate_components(empty).count() == 0
    assert decontamination.find_leaks(empty, benchmark).count() == 0

"""Finding training documents that hold passages of benchmark items, also edited ones.

Rare word n-grams of the items are seeds: those whose words would seldom meet
by chance.  Around the places where a document shares a seed with an item, a
Smith-Waterman alignment of their words tells how much of the item is there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.arrow_rows import HashTable, keep_documents, plain_words
from tierlake.llm.words import WordBlock

SEED_WORDS = 3
#: A seed may be expected by chance this many times in a thousand million places.
CHANCE = 1000.0
MATCH, MISMATCH, GAP = 2, -1, -1
#: A document holds an item if their alignment scores this share of the item's own.
LEAST_SHARE = 0.5
#: Benchmark items are sent to the tasks in groups of at most so many words.
GROUP_WORDS = 2_000_000
WORDS = r"\pL\pN"
LEAKS = "doc_id long, item_id long, share double, first_word long, last_word long"


def best_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman score of two word sequences, and the first and last aligned place in ``passage``."""
    columns = np.arange(len(passage) + 1)
    scores = np.zeros(len(passage) + 1, dtype=np.int64)
    starts = columns.copy()
    best = (0, 0, 0)
    for word in item:
        joined = scores[:-1] + np.where(passage == word, MATCH, MISMATCH)
        down = scores + GAP
        row, origin = down, starts.copy()
        better = joined >= row[1:]
        row[1:][better], origin[1:][better] = joined[better], starts[:-1][better]
        fresh = row <= 0
        row[fresh], origin[fresh] = 0, columns[fresh]
        # Gaps along the passage: the best earlier score less what the way costs.
        level = row - GAP * columns
        peak = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == peak, columns, 0))
        scores = peak + GAP * columns
        starts = np.where(scores > 0, origin[source], columns)
        top = int(scores.argmax())
        if scores[top] > best[0]:
            best = (int(scores[top]), int(starts[top]), top - 1)
    return best


@dataclass
class LeakFinder:
    """The items' words by their row, and the items and places of each seed."""

    ids: list[int | None]
    """The ``item_id`` of each row; several items may have the same or none."""
    items: dict[int, np.ndarray]
    seeds: HashTable
    """Ranges of ``uses`` by seed hash."""
    uses: np.ndarray
    """Row of the item and place of each seed use."""

    def _hits(self, block: WordBlock) -> Iterator[tuple[int, int, np.ndarray]]:
        """Document, item and the word places where the item would start, for each pair that shares a seed."""
        starts = block.window_starts(SEED_WORDS)
        known, ranges = self.seeds.find(block.window_hashes(starts, SEED_WORDS))
        if not len(ranges):
            return
        starts, sizes = starts[known], ranges[:, 1] - ranges[:, 0]
        before = np.concatenate([[0], np.cumsum(sizes)])
        uses = self.uses[np.arange(before[-1]) + np.repeat(ranges[:, 0] - before[:-1], sizes)]
        starts = np.repeat(starts, sizes)
        documents = block.document_of_word[starts]
        order = np.lexsort((starts - uses[:, 1], uses[:, 0], documents))
        documents, uses, starts = documents[order], uses[order], starts[order]
        cuts = np.flatnonzero((np.diff(documents) != 0) | (np.diff(uses[:, 0]) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(order)]):
            yield int(documents[a]), int(uses[a, 0]), starts[a:b] - uses[a:b, 1]

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int | None, float, int, int]]:
        """Row, item id, share of the item found, and first and last word of the passage."""
        for block in plain_words(texts, WORDS):
            for document, item, places in self._hits(block):
                words = self.items[item]
                first, last = block.offsets[document], block.offsets[document + 1]
                best, done = (0.0, 0, 0), first
                for place in places:
                    end = min(place + 2 * len(words), last)
                    if end <= done:
                        continue  # a passage around an earlier seed has covered it
                    start = max(place - len(words), first)
                    score, a, b = best_alignment(words, block.hashes[start:end])
                    best = max(best, (score / (MATCH * len(words)), -int(start + a - first), int(start + b - first)))
                    done = end
                if best[0] >= LEAST_SHARE:
                    yield block.first + document, self.ids[item], best[0], -best[1], best[2]


def _word_shares(documents: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each of the ascending word hashes occurs among all words of the documents."""
    sent = documents.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = HashTable(sent.value, np.arange(len(sent.value)))
        counts = np.zeros(len(sent.value) + 1, dtype=np.int64)
        for batch in batches:
            for block in plain_words(batch.column("text"), WORDS):
                counts[:-1] += np.bincount(wanted.find(block.hashes)[1], minlength=len(counts) - 1)
                counts[-1] += len(block.hashes)
        yield pa.record_batch([pa.array(np.arange(len(counts))), pa.array(counts)], ["word", "n"])

    totals = documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    out = np.zeros(len(words) + 1)
    for row in totals.collect():
        out[row["word"]] = row["n"]
    return np.maximum(out[:-1], 1) / max(out[-1], 1)


def leak_finders(documents: DataFrame, benchmark: DataFrame) -> Iterator[LeakFinder]:
    """A finder for each group of items, with the seeds that are rare by the documents' word frequencies.

    Items without words are left out; an item shorter than a seed cannot be found.
    """
    group: list[tuple[int | None, str]] = []
    size = 0
    for row in benchmark.filter("text is not null").select("item_id", "text").toLocalIterator():
        group.append((row["item_id"], row["text"]))
        size += len(row["text"].split())
        if size >= GROUP_WORDS:
            yield _finder(documents, group)
            group, size = [], 0
    if group:
        yield _finder(documents, group)


def _finder(documents: DataFrame, group: list[tuple[int | None, str]]) -> LeakFinder:
    items: dict[int, np.ndarray] = {}
    hashes, rarity, uses = [np.zeros(0, dtype=np.uint64)], [np.zeros(0)], [np.zeros((0, 2), dtype=np.int64)]
    blocks = list(plain_words(pa.array([t for _, t in group], pa.large_string()), WORDS))
    vocabulary = np.unique(np.concatenate([b.hashes for b in blocks]))
    shares = _word_shares(documents, vocabulary)
    for block in blocks:
        logs = np.concatenate([[0], np.cumsum(np.log(shares[np.searchsorted(vocabulary, block.hashes)]))])
        starts = block.window_starts(SEED_WORDS)
        hashes.append(block.window_hashes(starts, SEED_WORDS))
        rarity.append(logs[starts + SEED_WORDS] - logs[starts])
        own = np.arange(block.first, block.first + block.documents)
        uses.append(np.stack([own[block.document_of_word[starts]], block.position[starts]], axis=1))
        items |= {int(i): block.hashes[a:b].copy() for i, a, b in zip(own, block.offsets[:-1], block.offsets[1:]) if b > a}
    seeds, chance, use = np.concatenate(hashes), np.concatenate(rarity), np.concatenate(uses)
    # Items of common words only keep their rarest seeds.
    limit = np.log(CHANCE / 1e9)
    rarest = {}
    for item, value in zip(use[:, 0].tolist(), chance.tolist()):
        rarest[item] = min(rarest.get(item, 0.0), value)
    kept = chance <= np.maximum(limit, [rarest[i] for i in use[:, 0].tolist()])
    order = np.flatnonzero(kept)[np.argsort(seeds[kept], kind="stable")]
    distinct, first = np.unique(seeds[order], return_index=True)
    ranges = np.stack([first, np.append(first[1:], len(order))], axis=1) if len(first) else np.zeros((0, 2), dtype=np.int64)
    return LeakFinder([i for i, _ in group], items, HashTable(distinct, ranges), use[order])


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item of which it holds half or more, be it edited.

    ``share`` is the alignment's score over that of a full copy; the passage
    runs from ``first_word`` to ``last_word`` among the document's words of
    letters and digits.  Null texts hold nothing; clean documents have no row.
    """
    spark = documents.sparkSession
    found = spark.createDataFrame([], LEAKS)
    for finder in leak_finders(documents, benchmark):
        sent = spark.sparkContext.broadcast(finder)

        def find(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(sent.value.leaks(batch.column("text")))
                if rows:
                    row, items, *values = zip(*rows)
                    columns = [batch.column("doc_id").take(pa.array(row)), pa.array(items, pa.int64()), *map(pa.array, values)]
                    yield pa.record_batch(columns, ["doc_id", "item_id", "share", "first_word", "last_word"])

        found = found.unionAll(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, LEAKS))
    return found


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    kept = documents
    for finder in leak_finders(documents, benchmark):
        sent = documents.sparkSession.sparkContext.broadcast(finder)

        def clean(sent=sent):
            def keeps(texts: pa.Array) -> np.ndarray:
                out = np.ones(len(texts), dtype=bool)
                out[[row for row, *_ in sent.value.leaks(texts)]] = False
                return out

            return keeps

        kept = keep_documents(kept, clean)
    return kept


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and how much of it is there."""
    documents, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_leaks(documents, benchmark)

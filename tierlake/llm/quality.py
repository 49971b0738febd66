"""Text quality by ordinal regression on graded ratings.

The features are hashed: each word counts by its letters and by its shape, in
which runs of capitals, small letters, digits or one sign are one symbol, and
a word equal to the one before it counts as a repetition.  A text's score is
the mean weight of its words; ordered thresholds turn it into the expected
grade and the probability of at least a wanted grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.arrow_rows import per_document
from tierlake.llm.ordinal import OrdinalModel, fit_ordinal
from tierlake.llm.samples import first_by_hash
from tierlake.llm.words import word_blocks

BUCKETS = 1024
#: Training reads at most so many rated documents of each grade, chosen by a hash of their id.
DOCUMENTS_PER_GRADE = 3000
_SCALE = 20.0  # brings mean frequencies to the size that the fit's steps suit


def _classes() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("a") : ord("z") + 1] = ord("a")
    table[0x80:] = ord("a")  # parts of letters beyond ASCII
    table[ord("A") : ord("Z") + 1] = ord("A")
    table[ord("0") : ord("9") + 1] = ord("0")
    return table


_CLASSES = _classes()


def _shapes(texts: pa.Array) -> pa.Array:
    """The texts with each run of one character class shortened to one symbol."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    classes = _CLASSES[np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]] if data else np.zeros(0, dtype=np.uint8)
    changes = np.ones(len(classes), dtype=bool)
    changes[1:] = classes[1:] != classes[:-1]
    firsts = bounds[:-1] - bounds[0]
    changes[firsts[firsts < len(classes)]] = True
    places = np.concatenate([[0], np.cumsum(changes)])[bounds - bounds[0]]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(places.astype(np.int64)), pa.py_buffer(classes[changes]))


def _features(texts: pa.Array):
    """Document and bucket of each feature, by block of documents, with the number of words of each document."""
    done = 0
    for block in word_blocks(texts, lower=True):
        some = texts.slice(done, block.documents)
        done += block.documents
        half = np.uint64(BUCKETS // 2)
        words = (block.hashes % half).astype(np.int64)
        again = np.zeros(len(words), dtype=bool)
        again[1:] = (block.hashes[1:] == block.hashes[:-1]) & (block.document_of_word[1:] == block.document_of_word[:-1])
        words[again] = 0
        shapes = np.concatenate([b.hashes for b in word_blocks(_shapes(some), block_bytes=1 << 40)])
        yield block, np.concatenate([block.document_of_word] * 2), np.concatenate([words, (shapes % half).astype(np.int64) + BUCKETS // 2])


def hashed_shares(texts: pa.Array) -> np.ndarray:
    """How much of each text falls into each bucket; a text without words has zeros."""
    parts = [np.zeros((0, BUCKETS), dtype=np.float32)]
    for block, documents, buckets in _features(texts):
        counts = np.bincount(documents * BUCKETS + buckets, minlength=block.documents * BUCKETS)
        shares = counts.reshape(-1, BUCKETS) / np.maximum(block.counts, 1)[:, None]
        parts.append((_SCALE * shares).astype(np.float32))
    return np.concatenate(parts)


@dataclass
class QualityModel:
    grades: list[int]
    ordinal: OrdinalModel

    def grade(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """``expected_grade`` and ``top_probability``, that of the best grade."""
        sums = [np.zeros(0)]
        for block, documents, buckets in _features(texts):
            total = np.bincount(documents, weights=self.ordinal.weights[buckets], minlength=block.documents)
            sums.append(_SCALE * total / np.maximum(block.counts, 1))
        tails = self.ordinal.tails(np.concatenate(sums))[:, : len(self.grades) - 1]
        expected = self.grades[0] + tails @ np.diff(np.array(self.grades, dtype=float))
        return {"expected_grade": expected, "top_probability": tails[:, -1] if tails.shape[1] else np.ones(len(tails))}


def train_quality_model(documents: DataFrame, ratings: DataFrame) -> QualityModel:
    """Fit the grades in ``ratings`` (``doc_id, quality``) to the documents' texts; null grades are left out.

    At most ``DOCUMENTS_PER_GRADE`` documents a grade are read.
    """
    rated = ratings.filter("quality is not null and doc_id is not null").select("doc_id", "quality")
    sample = F.broadcast(first_by_hash(rated, "quality", "doc_id", DOCUMENTS_PER_GRADE))
    shares = per_document(
        documents.join(sample.select("doc_id"), "doc_id", "left_semi"),
        lambda: lambda texts: {"shares": pa.array([row.tobytes() for row in hashed_shares(texts)], pa.binary())},
        "shares binary",
    )
    rows = shares.join(sample, "doc_id").select("quality", "shares").collect()
    grades = sorted({r["quality"] for r in rows}) or [0]
    x = np.array([np.frombuffer(r["shares"], dtype=np.float32) for r in rows]).reshape(-1, BUCKETS)
    places = np.array([grades.index(r["quality"]) for r in rows], dtype=np.int64)
    return QualityModel(grades, fit_ordinal(x, places, len(grades) - 1))


def grade_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, expected_grade, top_probability`` of each whole ``text``; a null text is taken as empty."""
    sent = documents.sparkSession.sparkContext.broadcast(model)
    return per_document(documents, lambda: sent.value.grade, "expected_grade double, top_probability double")


def selected_documents(spark: SparkSession, data_dir: str, least: float = 0.5) -> DataFrame:
    """The documents that reach the best grade with a probability of ``least`` or more, with their expected grade."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return grade_documents(documents, train_quality_model(documents, labels)).filter(F.col("top_probability") >= least)

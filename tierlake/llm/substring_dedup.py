"""Removal of word passages that occur more than once in a collection.

A window of ``WINDOW`` words is repeated if the same words start anywhere else.
Hashing every window of every text would shuffle a row a word, so anchors come
first: shorter windows at places that fall on a difference cover modulo
``PERIOD``.  For any two equal windows, some offset below the period puts both
copies on the cover, so they share an anchor; only windows around anchors that
occur elsewhere are then compared whole.

Both comparisons ask which hashes occur once: a count with the smallest
row and place names the lone occurrence itself, so no group of copies is
ever gathered or joined.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.row_keys import ROW_KEY, keyed_rows, read_keyed
from tierlake.llm.words import WordBlock, word_blocks
from tierlake.plans.lake import shared_dir

WINDOW = 35
PERIOD = 21
#: Every difference modulo 21 is one of two of these places.
COVER = (0, 1, 4, 14, 16)
ANCHOR = WINDOW - PERIOD + 1
_ROWS = "hash long, row_key long, place int"
_KEPT = ("row_key", "doc_id", "text")
_MARKED = "row_key long, doc_id long, text string, lone_anchors array<int>, open boolean"
_COVERED = np.isin(np.arange(PERIOD), COVER)
#: Makes the texts that stay of a block, the mask of its removed words and its texts.
TextWriter = Callable[[WordBlock, np.ndarray, pa.Array], pa.Array]


def _anchors(block: WordBlock) -> np.ndarray:
    starts = block.window_starts(ANCHOR)
    return starts[_COVERED[block.position[starts] % PERIOD]]


def _listed(block: WordBlock, places: pa.Array) -> np.ndarray:
    """Mask of the block's words that stand at the listed places of their documents."""
    mask = np.zeros(len(block.starts) + 1, dtype=bool)
    own = places.slice(block.first, block.documents)
    sizes = own.value_lengths().fill_null(0).to_numpy()
    mask[own.flatten().to_numpy() + np.repeat(block.offsets[:-1], sizes)] = True
    return mask[:-1]


def _spread(starts: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Mask of the places from ``before`` below each start to ``after`` above it, the last excluded."""
    edges = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edges, np.maximum(starts - before, 0), 1)
    np.add.at(edges, np.minimum(starts + after, size), -1)
    return np.cumsum(edges[:-1]) > 0


def _suspects(block: WordBlock, lone_anchors: pa.Array) -> np.ndarray:
    """Starts of the windows that hold an anchor which occurs elsewhere."""
    anchors = _anchors(block)
    shared = anchors[~_listed(block, lone_anchors)[anchors]]
    starts = block.window_starts(WINDOW)
    return starts[_spread(shared, PERIOD - 1, 1, len(block.starts))[starts]]


def _rows(batch: pa.RecordBatch, block: WordBlock, starts: np.ndarray, length: int) -> pa.RecordBatch:
    ids = batch.column("row_key").take(pa.array(block.document_of_word[starts] + block.first))
    hashes = block.window_hashes(starts, length).view(np.int64)
    return pa.record_batch([pa.array(hashes), ids, pa.array(block.position[starts].astype(np.int32))], ["hash", "row_key", "place"])


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text")):
            yield _rows(batch, block, _anchors(block), ANCHOR)


def _suspect_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text")):
            yield _rows(batch, block, _suspects(block, batch.column("lone_anchors")), WINDOW)


def _mark_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell documents with suspect windows; the others need no list of anchors any more."""
    for batch in batches:
        lists = batch.column("lone_anchors")
        open_ = np.concatenate([np.zeros(0, dtype=bool), *(
            np.bincount(b.document_of_word[_suspects(b, lists)], minlength=b.documents) > 0 for b in word_blocks(batch.column("text")))])
        kept = pc.if_else(pa.array(open_), lists, pa.scalar(None, lists.type))
        yield pa.record_batch([*map(batch.column, _KEPT), kept, pa.array(open_)], [*_KEPT, "lone_anchors", "open"])


def _joined(block: WordBlock, removed: np.ndarray, texts: pa.Array) -> pa.Array:
    """The kept words of each document, joined by one space."""
    data = block.data.tobytes()
    words = [data[a:b] for a, b in zip(block.starts[~removed].tolist(), block.ends[~removed].tolist())]
    sizes = np.bincount(block.document_of_word[~removed], minlength=block.documents)
    return pa.array([b" ".join(words[b - n : b]).decode() for b, n in zip(np.cumsum(sizes).tolist(), sizes.tolist())], pa.string())


def _cut(block: WordBlock, removed: np.ndarray, texts: pa.Array) -> pa.Array:
    """The texts as they are, but for the bytes from the first to the last word of each removed passage."""
    if not removed.any():
        return texts
    first = removed & ((block.position == 0) | ~np.r_[False, removed[:-1]])
    last = removed & np.r_[first[1:] | ~removed[1:], True]
    owners, passages = block.document_of_word[first], np.stack([block.starts[first], block.ends[last]], axis=1)
    bounds = np.concatenate([[0], np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())])
    data, out = block.data.tobytes(), texts.to_pylist()
    for document in np.unique(owners).tolist():
        own = passages[slice(*np.searchsorted(owners, [document, document + 1]))]
        edges = [bounds[document], *own.ravel().tolist(), bounds[document + 1]]
        out[document] = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
    return pa.array(out, texts.type)


def _kept_text(batches: Iterator[pa.RecordBatch], write: TextWriter) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text")):
            own = batch.slice(block.first, block.documents)
            removed = np.zeros(len(block.starts), dtype=bool)
            if pc.any(own.column("open")).as_py():
                starts = _suspects(block, batch.column("lone_anchors"))
                opened = own.column("open").to_numpy(zero_copy_only=False)[block.document_of_word[starts]]
                starts = starts[opened & ~_listed(block, batch.column("lone_windows"))[starts]]
                removed = _spread(starts, 0, WINDOW, len(block.starts))
            gone = np.bincount(block.document_of_word[removed], minlength=block.documents)
            texts = write(block, removed, own.column("text"))
            yield pa.record_batch([own.column("row_key"), own.column("doc_id"), pa.array(block.counts.astype(np.int64)), pa.array(gone.astype(np.int64)), texts], ["row_key", "doc_id", "n_words", "n_removed", "text"])


def _lone_places(rows: DataFrame, name: str) -> DataFrame:
    """``row_key`` and the list ``name`` of places whose hash occurs nowhere else."""
    found = rows.groupBy("hash").agg(F.count("*").alias("n"), F.min("row_key").alias("row_key"), F.min("place").alias("place"))
    return found.filter("n = 1").groupBy("row_key").agg(F.collect_list("place").alias(name))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each text without the words that a repeated window covers.

    Windows are judged on the texts as given, within a document too, so every
    copy of a passage goes.  Kept words are joined by one space.  A null text
    has no words.  Each row gives one row, also where ids are null or repeated.
    """
    return _without_repeats(documents, _joined).drop("row_key")


def cut_repeated_passages(documents: DataFrame) -> DataFrame:
    """As ``remove_repeated_passages``, but all that stands outside the removed passages stays as it is, white space too.

    Rows also have their ``row_key``, that of ``documents`` if these have keys.
    """
    return _without_repeats(documents, _cut)


def _without_repeats(documents: DataFrame, write: TextWriter) -> DataFrame:
    spark = documents.sparkSession
    documents = keyed_rows(documents).select(F.col(ROW_KEY).alias("row_key"), F.col("doc_id").cast("long"), "text")
    anchors = _lone_places(documents.mapInArrow(_anchor_rows, _ROWS), "lone_anchors")
    path = f"{shared_dir(spark)}/passages-{uuid.uuid4().hex}"
    marked = documents.join(anchors, "row_key", "left").select(*_KEPT, "lone_anchors")
    marked.mapInArrow(_mark_open, _MARKED).write.partitionBy("open").parquet(path)
    saved = spark.read.schema(_MARKED).parquet(path)

    suspects = saved.filter("open")
    windows = _lone_places(suspects.select("row_key", "text", "lone_anchors").mapInArrow(_suspect_rows, _ROWS), "lone_windows")
    opened = suspects.join(windows, "row_key", "left")
    closed = saved.filter("not open").withColumn("lone_windows", F.lit(None).cast("array<int>"))
    columns = [*_KEPT, "lone_anchors", "open", "lone_windows"]
    return opened.select(columns).unionByName(closed.select(columns)).mapInArrow(partial(_kept_text, write=write), "row_key long, doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document before and after removal, with a digest of the words kept."""
    kept = remove_repeated_passages(read_keyed(spark, f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

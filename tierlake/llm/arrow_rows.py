"""Running Arrow functions over the rows of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tierlake.llm.words import WordBlock, word_blocks

#: Rows are taken so many at a time, so that copies of their texts stay small.
SLICE_ROWS = 1024
#: What a function makes of a column of texts: one array per result column.
TextFunction = Callable[[pa.Array], dict[str, np.ndarray]]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``SLICE_ROWS``."""
    for batch in batches:
        for first in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(first, SLICE_ROWS)


def per_document(documents: DataFrame, function: Callable[[], TextFunction], columns: str, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` and the ``columns`` that ``function()`` computes from each ``text``; other columns are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = function()
        for batch in slices(batches):
            results = compute(batch.column("text"))
            yield pa.record_batch([*map(batch.column, keys), *map(pa.array, results.values())], [*keys, *results])

    kept = documents.select(*keys, "text")
    types = "".join(f"{key} {kept.schema[key].dataType.simpleString()}, " for key in keys)
    return kept.mapInArrow(run, types + columns)


def keep_documents(documents: DataFrame, function: Callable[[], Callable[[pa.Array], np.ndarray]]) -> DataFrame:
    """The documents, with all their columns, for whose ``text`` ``function()`` gives true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keeps = function()
        for batch in slices(batches):
            yield batch.filter(pa.array(keeps(batch.column("text")), pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def plain_words(texts: pa.Array, kept: str = r"\pL") -> Iterator[WordBlock]:
    """Lower-case words made of the ``kept`` character classes only, letters by default."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    return word_blocks(pc.replace_substring_regex(texts, rf"[^{kept}]+", " "))


def hashes_of(words: list[str]) -> np.ndarray:
    """The hashes that blocks give to these words, none of which holds white space."""
    blocks = word_blocks(pa.array(words, pa.large_string()))
    return np.concatenate([np.zeros(0, dtype=np.uint64), *(b.hashes for b in blocks)])


class HashTable:
    """Rows of values by 64-bit hash."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(hashes)
        self._hashes, self._values = hashes[order], values[order]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known, and the values of those."""
        if not len(self._hashes):
            return np.zeros(len(hashes), dtype=bool), self._values
        place = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        known = self._hashes[place] == hashes
        return known, self._values[place[known]]

"""Words and word windows of Arrow text columns as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes other than space and 0x09-0x0D; a null text
has no words.  Texts are taken in blocks of whole documents, so memory follows
the block size or the longest document, never the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix finalizer)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


class _Powers:
    """Powers of an odd base modulo 2**64, and of its inverse, grown as needed."""

    def __init__(self, base: int) -> None:
        self._bases = (base, pow(base, -1, 1 << 64))
        self._tables = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._tables[0]) < n:
            size = 1 << int(n - 1).bit_length()
            for k, base in enumerate(self._bases):
                table = np.full(size, base, dtype=np.uint64)
                table[0] = 1
                self._tables[k] = np.multiply.accumulate(table)
        return self._tables[0][:n], self._tables[1][:n]


_BYTE_POWERS = _Powers(_BYTE_BASE | 1)
_WORD_POWERS = _Powers(_WORD_BASE)


@dataclass
class WordBlock:
    """The words of consecutive documents of one batch."""

    first: int
    """Row of the first document in the batch."""
    data: np.ndarray
    """The documents' UTF-8 bytes."""
    starts: np.ndarray
    ends: np.ndarray
    """Byte positions of the words in ``data``."""
    offsets: np.ndarray
    """Words of document ``k`` are ``offsets[k]:offsets[k + 1]``."""
    lower: bool

    @property
    def documents(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.documents), self.counts)

    @cached_property
    def position(self) -> np.ndarray:
        """Each word's place in its document, from 0."""
        return np.arange(len(self.starts)) - np.repeat(self.offsets[:-1], self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        powers, inverse = _BYTE_POWERS.upto(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        codes = _LOWER_CODES if self.lower else _BYTE_CODES
        np.cumsum(codes[self.data] * powers[:-1], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.starts) + 1, dtype=np.uint64)
        np.cumsum(self.hashes * _WORD_POWERS.upto(len(self.starts) + 1)[0][:-1], out=sums[1:])
        return sums

    def window_hashes(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Hashes of the word sequences of ``length`` words from word indexes ``starts``."""
        inverse = _WORD_POWERS.upto(len(self.starts) + 1)[1]
        return mix((self._sums[starts + length] - self._sums[starts]) * inverse[starts] + np.uint64(1))

    def window_starts(self, length: int) -> np.ndarray:
        """Word indexes where a window of ``length`` words of one document starts."""
        room = np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))
        return np.flatnonzero(room >= length)


def word_blocks(texts: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """The words of a string column, in blocks of whole documents."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], lower)
        first = last


def _block(first: int, data: np.ndarray, bounds: np.ndarray, lower: bool) -> WordBlock:
    inside = ~_SPACE[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after[bounds] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return WordBlock(first, data, starts, ends, np.searchsorted(starts, bounds), lower)

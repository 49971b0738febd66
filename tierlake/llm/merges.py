"""Byte-pair merging of many words at once.

Every word keeps an agenda of its adjacent symbol pairs; the pair with the
highest priority, the leftmost of equal ones, is merged until none is left.
Words of one length are rows of a matrix, so a step merges one pair in every
row; long words use a heap, which costs time in proportion to their length
times its logarithm.
"""

from __future__ import annotations

import heapq

import numpy as np

LONGEST_ROW = 48
_SHIFT = 22
_EMPTY = -1


class PairTable:
    """Priorities and merged symbols of symbol pairs, in an open-addressed hash table.

    Priorities are positive and symbols below 2**22.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, priority: np.ndarray, merged: np.ndarray) -> None:
        keys = (left.astype(np.int64) << _SHIFT) | right
        self._bits = max(int(4 * len(keys)).bit_length(), 4)
        self._mask = (1 << self._bits) - 1
        self._keys = np.full(1 << self._bits, _EMPTY, dtype=np.int64)
        self._priority = np.zeros(1 << self._bits, dtype=np.int32)
        self._merged = np.zeros(1 << self._bits, dtype=np.int32)
        waiting, slots = np.arange(len(keys)), self._slots(keys)
        while len(waiting):
            free = self._keys[slots] == _EMPTY
            chosen, which = np.unique(slots[free], return_index=True)
            placed = np.flatnonzero(free)[which]
            self._keys[chosen] = keys[waiting[placed]]
            self._priority[chosen] = priority[waiting[placed]]
            self._merged[chosen] = merged[waiting[placed]]
            left_over = np.ones(len(waiting), dtype=bool)
            left_over[placed] = False
            waiting, slots = waiting[left_over], (slots[left_over] + 1) & self._mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.int64(0x2545F4914F6CDD1D) >> np.int64(64 - self._bits)) & self._mask

    def _find(self, values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << _SHIFT) | right
        slots = self._slots(keys)
        found = self._keys[slots]
        out = np.where(found == keys, values[slots], np.int32(0))
        open_ = np.flatnonzero((found != keys) & (found != _EMPTY))
        slots = slots[open_]
        while len(open_):
            slots = (slots + 1) & self._mask
            found = self._keys[slots]
            hit = found == keys[open_]
            out[open_[hit]] = values[slots[hit]]
            more = ~hit & (found != _EMPTY)
            open_, slots = open_[more], slots[more]
        return out

    def priorities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Priority of each pair, 0 for pairs that do not merge."""
        return self._find(self._priority, left, right)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair becomes; the pairs must merge."""
        return self._find(self._merged, left, right)


def merge_words(table: PairTable, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge each word ``symbols[offsets[k]:offsets[k + 1]]``; returns symbols and offsets again."""
    lengths = np.diff(offsets)
    out = symbols.astype(np.int32, copy=True)  # a merged word takes the first places of its own slice
    left = lengths.copy()
    for k in np.flatnonzero(lengths > LONGEST_ROW):
        word = _merge_long(table, symbols[offsets[k] : offsets[k + 1]])
        out[offsets[k] : offsets[k] + len(word)] = word
        left[k] = len(word)
    for length in np.unique(lengths[(lengths > 1) & (lengths <= LONGEST_ROW)]).tolist():
        rows = np.flatnonzero(lengths == length)
        places = offsets[rows][:, None] + np.arange(length)
        merged, left[rows] = _merge_rows(table, out[places])
        out[places] = merged
    kept = np.arange(len(out)) - np.repeat(offsets[:-1], lengths) < np.repeat(left, lengths)
    return out[kept], np.concatenate([[0], np.cumsum(left)])


def _merge_rows(table: PairTable, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    count, width = words.shape
    done, lengths = words.copy(), np.full(count, width)
    rows = np.arange(count)
    agenda = table.priorities(words[:, :-1].ravel(), words[:, 1:].ravel()).reshape(count, width - 1)
    while True:
        best = agenda.argmax(axis=1)
        top = agenda[np.arange(len(best)), best]
        active = top > 0
        if not active.all():
            ended = rows[~active]
            done[ended, :width], lengths[ended] = words[~active], width
            rows, words, agenda, best = rows[active], words[active], agenda[active], best[active]
        if not len(rows):
            return done, lengths
        line = np.arange(len(rows))
        joined = table.merged(words[line, best], words[line, best + 1])
        width -= 1
        later = np.arange(width) > best[:, None]
        words = np.where(later, words[:, 1:], words[:, :-1])
        words[line, best] = joined
        if width == 1:
            done[rows, :1], lengths[rows] = words, 1
            return done, lengths
        later = np.arange(width - 1) >= best[:, None]
        agenda = np.where(later, agenda[:, 1:], agenda[:, :-1])
        k = np.flatnonzero(best > 0)
        agenda[k, best[k] - 1] = table.priorities(words[k, best[k] - 1], words[k, best[k]])
        k = np.flatnonzero(best < width - 1)
        agenda[k, best[k]] = table.priorities(words[k, best[k]], words[k, best[k] + 1])


def _merge_long(table: PairTable, word: np.ndarray) -> np.ndarray:
    symbols = word.tolist()
    after = list(range(1, len(symbols))) + [-1]
    before = list(range(-1, len(symbols) - 1))
    first = table.priorities(word[:-1], word[1:]).tolist()
    agenda = [(-p, k, symbols[k], symbols[k + 1]) for k, p in enumerate(first) if p]
    heapq.heapify(agenda)
    while agenda:
        _, k, left, right = heapq.heappop(agenda)
        following = after[k]
        if symbols[k] != left or following < 0 or symbols[following] != right:
            continue  # one of the two has been merged meanwhile
        symbols[k] = int(table.merged(np.array([left]), np.array([right]))[0])
        symbols[following] = -1
        after[k] = after[following]
        if after[k] >= 0:
            before[after[k]] = k
        for a in (before[k], k):
            b = after[a] if a >= 0 else -1
            if b >= 0:
                p = int(table.priorities(np.array([symbols[a]]), np.array([symbols[b]]))[0])
                if p:
                    heapq.heappush(agenda, (-p, a, symbols[a], symbols[b]))
    return np.array([s for s in symbols if s >= 0], dtype=np.int32)

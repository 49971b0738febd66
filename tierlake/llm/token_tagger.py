"""A linear-chain conditional random field over words: which begin, continue or lie outside a wanted span."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tierlake.llm.words import WordBlock

BEGIN, INSIDE, OUTSIDE = range(3)
#: Choices of each part of a word's shape: length, digits, capitals, signs, changes between letters and digits.
SHAPE = (7, 4, 3, 3, 3)
SHAPES = int(np.prod(SHAPE))
WORD_BUCKETS = 1 << 12
FILES = 4
#: Feature numbers: shapes, the word before, the one before that, the word after, the file, and a place for padding.
_STARTS = np.cumsum([0, SHAPES, WORD_BUCKETS, WORD_BUCKETS, WORD_BUCKETS, FILES])
FEATURES = int(_STARTS[-1]) + 1
PADDING = FEATURES - 1


def _per_word(block: WordBlock, flags: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, dtype=np.int32)
    np.cumsum(flags, out=sums[1:])
    return sums[block.ends] - sums[block.starts]


def word_features(block: WordBlock) -> np.ndarray:
    """Five feature numbers for each word: its shape, its neighbours and its document's share of words with digits."""
    data = block.data
    digit, upper = (data >= 48) & (data <= 57), (data >= 65) & (data <= 90)
    letter = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
    length = block.ends - block.starts
    digits, capitals, letters = (_per_word(block, flags) for flags in (digit, upper, letter))
    changes = _per_word(block, np.r_[False, (digit[1:] & letter[:-1]) | (letter[1:] & digit[:-1])][: len(data)])
    parts = (
        np.minimum(np.log2(np.maximum(length, 1)).astype(np.int64), 6),
        np.select([digits == 0, 4 * digits < length, 4 * digits < 3 * length], [0, 1, 2], 3),
        np.select([capitals == 0, 4 * capitals <= length], [0, 1], 2),
        np.minimum(length - digits - letters, 2),
        np.select([changes < 2, changes < 5], [0, 1], 2),
    )
    words = (block.hashes % np.uint64(WORD_BUCKETS - 1)).astype(np.int64) + 1
    around = []
    for step in (-1, -2, 1):  # bucket 0 stands for the document's edge
        place = block.position + step
        inside = (place >= 0) & (place < block.counts[block.document_of_word])
        around.append(np.where(inside, np.roll(words, -step), 0))
    numeric = np.bincount(block.document_of_word, weights=digits > 0, minlength=block.documents) / np.maximum(block.counts, 1)
    file = np.digitize(numeric, [0.01, 0.05, 0.2])[block.document_of_word]
    return np.stack([np.ravel_multi_index(parts, SHAPE), *around, file], axis=1).astype(np.int32) + _STARTS[:5].astype(np.int32)


@dataclass
class TokenTagger:
    """Weights of each feature for each tag, and of each change from one tag to the next."""

    weights: np.ndarray
    changes: np.ndarray

    @classmethod
    def train(cls, features: np.ndarray, tags: np.ndarray, rounds: int = 80, rate: float = 0.5, decay: float = 0.02) -> "TokenTagger":
        """Fit word sequences of equal length; shorter ones end in ``PADDING`` features tagged ``OUTSIDE``."""
        count, length, _ = features.shape
        weights, changes = np.zeros((FEATURES, 3)), np.zeros((3, 3))
        squares, change_squares = np.full_like(weights, 1e-3), np.full_like(changes, 1e-3)
        padded = features[:, :, 0] == PADDING
        gold = np.eye(3)[tags]
        gold_changes = np.einsum("nta,ntb->ab", gold[:, :-1], gold[:, 1:])
        for _ in range(rounds):
            scores = weights[features].sum(axis=2)
            local = np.exp(scores - scores.max(axis=2, keepdims=True))
            local[padded] = (0, 0, 1)
            step = np.exp(changes)
            step[OUTSIDE, INSIDE] = 0
            forward, backward = np.empty_like(local), np.ones_like(local)
            forward[:, 0] = local[:, 0] * (1, 0, 1)
            for t in range(1, length):
                forward[:, t - 1] /= forward[:, t - 1].sum(axis=1, keepdims=True)
                forward[:, t] = forward[:, t - 1] @ step * local[:, t]
            for t in range(length - 2, -1, -1):
                backward[:, t] = (backward[:, t + 1] * local[:, t + 1]) @ step.T
                backward[:, t] /= backward[:, t].sum(axis=1, keepdims=True)
            expected = forward * backward
            expected /= expected.sum(axis=2, keepdims=True)
            pairs = forward[:, :-1, :, None] * step * (backward * local)[:, 1:, None, :]
            pairs /= pairs.sum(axis=(2, 3), keepdims=True)
            error = gold - expected
            gradient = np.stack([
                sum(np.bincount(features[:, :, k].ravel(), weights=error[:, :, tag].ravel(), minlength=FEATURES) for k in range(features.shape[2]))
                for tag in range(3)
            ], axis=1) - decay * weights
            change = gold_changes - pairs.sum(axis=(0, 1)) - decay * changes
            squares += gradient**2
            change_squares += change**2
            weights += rate * gradient / np.sqrt(squares)
            changes += rate * change / np.sqrt(change_squares)
        weights[PADDING] = 0
        return cls(weights, changes)

    def _promising(self, features: np.ndarray) -> np.ndarray:
        """Words that a span needs: without one, no span scores above leaving all words outside."""
        gain = self.weights[:, :OUTSIDE].max(axis=1) - self.weights[:, OUTSIDE]
        enter = np.delete(self.changes[:, :OUTSIDE].ravel(), 2 * OUTSIDE + INSIDE).max() - self.changes[OUTSIDE, OUTSIDE]
        leave = self.changes[:OUTSIDE, OUTSIDE].max() - self.changes[OUTSIDE, OUTSIDE]
        least = -enter - max(leave, 0)
        others = sum(gain[first:last].max() for first, last in zip(_STARTS[1:5], _STARTS[2:6]))
        rows = np.flatnonzero(gain[features[:, 0]] + others > least)
        return rows[gain[features[rows]].sum(axis=1) > least]

    def _best_tags(self, features: np.ndarray) -> np.ndarray:
        """The best tag sequence (Viterbi); equal scores leave words outside."""
        scores = self.weights[features].sum(axis=1)
        changes = self.changes.copy()
        changes[OUTSIDE, INSIDE] = -np.inf
        best = scores[0] + (0, -np.inf, 0)
        back = np.empty((len(scores), 3), dtype=np.int8)
        for t in range(1, len(scores)):
            ways = best[:, None] + changes
            back[t] = 2 - ways[::-1].argmax(axis=0)
            best = ways.max(axis=0) + scores[t]
        tags = np.empty(len(scores), dtype=np.int8)
        tags[-1] = 2 - (best + changes[:, OUTSIDE])[::-1].argmax()
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = back[t, tags[t]]
        return tags

    def spans(self, block: WordBlock) -> Iterator[tuple[int, int]]:
        """First and last word of each span; a span stays within a line of text."""
        features = word_features(block)
        promising = self._promising(features)
        if not len(promising):
            return
        lines = np.cumsum(block.data == ord("\n"))[block.starts]
        cuts = np.flatnonzero((np.diff(lines) != 0) | (np.diff(block.document_of_word) != 0)) + 1
        bounds = np.r_[0, cuts, len(lines)]
        for line in np.unique(np.searchsorted(bounds, promising, side="right") - 1):
            first = bounds[line]
            tags = self._best_tags(features[first : bounds[line + 1]])
            for begin in np.flatnonzero(tags == BEGIN):
                end = begin + 1
                while end < len(tags) and tags[end] == INSIDE:
                    end += 1
                yield int(first + begin), int(first + end - 1)

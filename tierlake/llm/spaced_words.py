"""Texts as sequences of distinct space-led words.

Tokenizers split a text between a non-space character and a following space,
so each distinct word between such places needs to be tokenized once for a
whole block of texts.  Arrow splits and numbers the words; only texts with
runs of white space are cut by a regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
_WHITE = r"\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: Texts in which some space does not follow a non-space character.
_RUNS = rf"^ |[{_WHITE}] "
_CUT = re.compile(r"(?<=\S)(?= )")


@dataclass
class SpacedWords:
    """``codes[offsets[k]:offsets[k + 1]]`` are the words of text ``k``; joined, they are the text."""

    words: list[str]
    codes: np.ndarray
    offsets: np.ndarray


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of whole texts of about ``block_bytes``; null texts become empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, before + block_bytes, side="right")), first + 1)
        yield texts.slice(first, last - first)
        first = last


def spaced_words(texts: pa.Array, leading_space: bool = False) -> SpacedWords:
    """Distinct words of the texts, each with its leading spaces.

    With ``leading_space`` every non-empty text is taken as if a space came
    before it.  Empty texts have no words.
    """
    lists = pc.split_pattern(texts, " ")
    bounds = lists.offsets.to_numpy().astype(np.int64)
    bounds -= bounds[0]
    encoded = lists.flatten().dictionary_encode()
    plain = encoded.dictionary.to_pylist()
    codes = encoded.indices.to_numpy().astype(np.int64)
    size = len(plain)
    if not leading_space:
        first = np.zeros(len(codes), dtype=bool)
        first[bounds[:-1]] = True
        codes += np.where(first, size, 0)
    words = [" " + w for w in plain]
    if not leading_space:
        words += plain

    empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    runs = pc.match_substring_regex(texts, _RUNS).to_numpy(zero_copy_only=False)
    special = np.flatnonzero(empty | runs)
    if len(special):
        known: dict[str, int] = {}
        parts, counts, done = [], np.diff(bounds), 0
        for k in special:
            parts.append(codes[done : bounds[k]])
            done = bounds[k + 1]
            text = texts[int(k)].as_py()
            cut = _CUT.split(" " * leading_space + text) if text else []
            parts.append(np.array([known.setdefault(w, len(words) + len(known)) for w in cut], dtype=np.int64))
            counts[k] = len(cut)
        codes = np.concatenate([*parts, codes[done:]])
        words += known
        bounds = np.concatenate([[0], np.cumsum(counts)])

    used = np.zeros(len(words), dtype=bool)
    used[codes] = True
    renumbered = np.cumsum(used) - 1
    return SpacedWords([w for w, u in zip(words, used.tolist()) if u], renumbered[codes], bounds)


def gather(values: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``values[offsets[c]:offsets[c + 1]]`` for each code, end to end, and their bounds."""
    lengths = np.diff(offsets)[codes]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    index = np.arange(bounds[-1]) + np.repeat(offsets[codes] - bounds[:-1], lengths)
    return values[index], bounds

"""Byte-level byte-pair encoding of distinct words, from a tokenizers JSON file.

``words`` here hold their leading spaces.  Each is normalized and cut into
pre-tokens as the file says; every distinct pre-token is merged once.  Words
that hold a special token's text go to the tokenizers library.
"""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tierlake.llm.merges import PairTable, merge_words
from tierlake.llm.spaced_words import gather

#: The pre-token pattern that byte-level tokenizers imply.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@dataclass
class Pieces:
    """Ids of distinct pre-tokens, and the pre-tokens of each word."""

    ids: np.ndarray
    id_bounds: np.ndarray
    pretokens: np.ndarray
    word_bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Number of ids of each word."""
        sums = np.concatenate([[0], np.cumsum(np.diff(self.id_bounds)[self.pretokens])])
        return np.diff(sums[self.word_bounds])

    def of_words(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and their bounds."""
        ids, bounds = gather(self.ids, self.id_bounds, self.pretokens)
        return ids, bounds[self.word_bounds]


class BytePairEncoder:
    def __init__(self, tokenizer: str) -> None:
        self._library = Tokenizer.from_str(tokenizer)
        self._library.no_padding()
        self._library.no_truncation()
        spec = json.loads(tokenizer)
        model, split = spec["model"], spec["pre_tokenizer"]
        self._special = [t["content"] for t in spec["added_tokens"]]
        steps = (spec["normalizer"] or {}).get("normalizers", [spec["normalizer"]] if spec["normalizer"] else [])
        self._normal = [s["type"] for s in steps]
        parts = split.get("pretokenizers", [split])
        supported = (
            model["type"] == "BPE"
            and not model["dropout"]
            and not model["continuing_subword_prefix"]
            and not any(" " in s for s in self._special)
            and self._normal in ([], ["NFC", "Replace", "Lowercase"])
            and parts[-1]["type"] == "ByteLevel"
            and not parts[-1]["add_prefix_space"]
            and (len(parts) == 1 and parts[0]["use_regex"] or len(parts) == 2 and (parts[0]["type"], parts[0]["behavior"], parts[0]["invert"]) == ("Split", "Removed", True))
        )
        if not supported:
            raise ValueError("only byte-level BPE tokenizers of the known layouts are supported")
        self._pretokens = regex.compile(parts[0]["pattern"]["Regex"] if len(parts) == 2 else BYTE_LEVEL_PATTERN).findall
        self._drops_space = len(parts) == 2

        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        characters = byte_characters()
        self._of_byte = np.array([vocabulary[c] for c in characters])
        self._of_last_byte = np.array([vocabulary[c + suffix] for c in characters])
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([vocabulary[m[k]] for m in merges]) for k in (0, 1))
        merged = np.array([vocabulary[a.removesuffix(suffix) + b if suffix else a + b] for a, b in merges])
        self._table = PairTable(left, right, np.arange(len(merges), 0, -1), merged)

    def simplified(self, texts: pa.Array) -> pa.Array:
        """Texts with the same ids but fewer distinct words, where case and spaces do not count."""
        if not (self._normal and self._drops_space) or self._special and pc.any(pc.match_substring(texts, "<|")).as_py():
            return texts
        # No pre-token goes on from a letter to an ASCII mark.
        return pc.replace_substring_regex(pc.ascii_lower(texts), r"(\pL)([!-/:-@\[-`{-~])", r"\1 \2")

    def _cut(self, word: str) -> list[str]:
        if self._normal:
            word = unicodedata.normalize("NFC", word)
            # Characters are lowered one by one, so a final capital sigma is no exception.
            word = "".join(map(str.lower, word)) if "Σ" in word else word.lower()
        bare = word[1:] if word[:1] == " " else word
        if bare.isalpha():
            return [bare if self._drops_space else word]
        return self._pretokens(word)

    def encode(self, words: list[str]) -> Pieces:
        """Ids of words, none of which has a space after another character."""
        known: dict[str, int] = {}
        cut = list(map(self._cut, words))
        text = "".join(words)
        special = [k for s in self._special if s in text for k, w in enumerate(words) if s in w]
        for k in special:
            cut[k] = [words[k]]
        codes = [known.setdefault(p, len(known)) for p in chain.from_iterable(cut)]
        data = [p.encode() for p in known]
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, data), dtype=np.int64, count=len(data)))])
        flat = np.frombuffer(b"".join(data), dtype=np.uint8)
        symbols = self._of_byte[flat]
        symbols[bounds[1:] - 1] = self._of_last_byte[flat[bounds[1:] - 1]]
        ids, bounds = merge_words(self._table, symbols, bounds)
        pretokens = np.array(codes, dtype=np.int64)
        word_bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, cut), dtype=np.int64, count=len(cut)))])
        if special:
            texts = list(dict.fromkeys(words[k] for k in special))
            extra = [self._library.encode(t, add_special_tokens=False).ids for t in texts]
            first = len(bounds) - 1
            ids = np.concatenate([ids, np.array([i for x in extra for i in x], dtype=ids.dtype)])
            bounds = np.concatenate([bounds, bounds[-1] + np.cumsum([len(x) for x in extra])])
            place = {t: first + n for n, t in enumerate(texts)}
            for k in special:
                pretokens[word_bounds[k]] = place[words[k]]
        return Pieces(ids, bounds, pretokens, word_bounds)

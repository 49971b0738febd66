"""SentencePiece encoding and decoding of whole documents for merge-type vocabularies.

Each block of texts is cut into its distinct space-led words; a score-ordered
agenda of adjacent symbol pairs merges every word once, and the ids of the
texts are put together from those of their words.  The sentencepiece library
encodes the same distinct words of each Arrow batch as a check; where it
differs, its ids are used.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.merges import PairTable, merge_words
from tierlake.llm.spaced_words import gather, spaced_words, text_blocks

SPACE = "▁"
CHECKED_WORDS = 20_000
DECODED_ROWS = 500


def _utf8(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Up to four UTF-8 bytes of each code point, and how many there are."""
    size = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
    out = np.zeros((len(points), 4), dtype=np.int64)
    for n, lead in ((1, 0), (2, 0xC0), (3, 0xE0), (4, 0xF0)):
        rows = np.flatnonzero(size == n)
        rest = points[rows]
        for k in range(n - 1, 0, -1):
            out[rows, k] = 0x80 | (rest & 0x3F)
            rest = rest >> 6
        out[rows, 0] = lead | rest
    return out, size


class PieceEncoder:
    """Encoder of a BPE model file whose pieces never hold a space after another character."""

    def __init__(self, model: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p, size = self.processor, self.processor.get_piece_size()
        ids = [i for i in range(size) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
        pieces = {p.id_to_piece(i): i for i in ids}
        scores = {i: p.get_score(i) for i in ids if len(p.id_to_piece(i)) > 1}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("not a merge-type vocabulary with word-initial spaces")
        if p.encode("a  b") == p.encode("a b") or "".join(p.encode("a", out_type=str)) != SPACE + "a":
            raise ValueError("models that drop spaces or add no leading space are not supported")
        #: Characters without a piece of their own stand for themselves above the piece ids.
        self._unknown = size
        self._of_char = np.arange(0x110000, dtype=np.int32) + size
        for piece, i in pieces.items():
            if len(piece) == 1:
                self._of_char[ord(piece)] = i
        order = {score: n for n, score in enumerate(sorted(set(scores.values())), 1)}
        symbol = lambda s: pieces[s] if s in pieces else int(self._of_char[ord(s)]) if len(s) == 1 else -1
        pairs = [(symbol(s[:k]), symbol(s[k:]), order[scores[i]], i) for s, i in pieces.items() for k in range(1, len(s))]
        self._table = PairTable(*np.array([x for x in pairs if x[0] >= 0 and x[1] >= 0]).T)
        self._space = [pieces[SPACE]]
        self._bytes = np.array([p.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and offsets of words that start with the spaces before them."""
        text = "".join(words).replace(" ", SPACE)
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        offsets = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
        symbols, offsets = merge_words(self._table, self._of_char[points], offsets)
        odd = np.flatnonzero(symbols >= self._unknown)
        if len(odd):
            tokens, size = _utf8(symbols[odd].astype(np.int64) - self._unknown)
            lengths = np.ones(len(symbols), dtype=np.int64)
            lengths[odd] = size
            starts = np.concatenate([[0], np.cumsum(lengths)])
            symbols = np.repeat(symbols, lengths)
            for k in range(4):
                rows = size > k
                symbols[starts[odd[rows]] + k] = self._bytes[tokens[rows, k]]
            offsets = starts[offsets]
        return symbols, offsets

    def merge_checked(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``merge``, with the library's ids for each run of words where the two differ."""
        ids, offsets = self.merge(words)
        parts, sizes = [np.zeros(0, dtype=np.int32)], [np.zeros(1, dtype=np.int64)]
        for first in range(0, len(words), CHECKED_WORDS):
            some = words[first : first + CHECKED_WORDS]
            # The library adds the first space itself, but none to an empty text.
            expected = [x or self._space for x in self.processor.encode([w[1:] for w in some], num_threads=1)]
            sizes.append(np.fromiter(map(len, expected), dtype=np.int64, count=len(some)))
            parts.append(np.fromiter(chain.from_iterable(expected), dtype=np.int32, count=int(sizes[-1].sum())))
        checked, bounds = np.concatenate(parts), np.cumsum(np.concatenate(sizes))
        return (ids, offsets) if np.array_equal(checked, ids) and np.array_equal(bounds, offsets) else (checked, bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts end to end, and their bounds."""
        words = spaced_words(pc.replace_substring(texts, SPACE, " "), leading_space=True)
        ids, bounds = gather(*self.merge_checked(words.words), words.codes)
        return ids, bounds[words.offsets]


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids``, the piece ids of each whole ``text`` without begin or end ids.

    A null text is taken as empty and has no ids.  Rows are independent, so
    repeated ``doc_id`` values give a row each; other columns are left out.
    """
    model = documents.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            done = 0
            for texts in text_blocks(batch.column("text")):
                ids, bounds = encoder.encode(texts)
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32))
                yield pa.record_batch([batch.column("doc_id").slice(done, len(texts)), lists], ["doc_id", "ids"])
                done += len(texts)

    kept = documents.select("doc_id", "text")
    return kept.mapInArrow(encode, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, the library's decoding of ``ids``; null ids decode to an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _encoder(model.value).processor
        for batch in batches:
            for first in range(0, len(batch), DECODED_ROWS):
                some = batch.slice(first, DECODED_ROWS)
                texts = [processor.decode(ids) if ids else "" for ids in _lists(some.column("ids"))]
                yield pa.record_batch([some.column("doc_id"), some.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kept = encoded.select("doc_id", "ids")
    return kept.mapInArrow(decode, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def _lists(column: pa.ListArray) -> Iterator[list[int]]:
    values = column.values.to_numpy(zero_copy_only=False)
    bounds = column.offsets.to_numpy()
    return (values[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:]))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; report its token count and digests of ids and decoded text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    decoded = decode_ids(encode_texts(documents, model_file), model_file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )

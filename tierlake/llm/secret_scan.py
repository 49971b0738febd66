"""Secrets in texts: credentials of known form, and others that a sequence model recognises by their surroundings.

Three patterns give the base findings.  The values they find also teach a
conditional random field how secrets look and what stands around them.  It
reads every text and adds the spans that no pattern covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.token_tagger import BEGIN, INSIDE, OUTSIDE, PADDING, TokenTagger, word_features
from tierlake.llm.words import WordBlock, word_blocks

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Every text that a pattern matches holds this.
HINT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""
KINDS = ("assign", "access", "hex", "tagged")
LEAST_VALUE, LEAST_ACCESS_KEY = 6, 20
#: Word sequences that train the model: so many with secrets and so many from other places, of so many words.
SEQUENCES = 2000
SEQUENCE_WORDS = 32
#: Signs around a word that aren't part of the secret in it.
QUOTES = "\"'`,;:()[]{}<>"
_SPANS = "array<struct<kind: string, start: int, end: int>>"


def known_secrets(text: str) -> list[tuple[int, int, int, int]]:
    """Kind number, start and end of each finding, and the start of its value, in characters and by kind."""
    found = [(0, m.start(), m.end(), m.start(2)) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= LEAST_VALUE]
    found += [(1, m.start(), m.end(), m.start()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= LEAST_ACCESS_KEY]
    return found + [(2, m.start(), m.end(), m.start()) for m in HEX.finditer(text)]


def _hinted(texts: pa.Array) -> np.ndarray:
    return np.flatnonzero(pc.match_substring_regex(texts, HINT).to_numpy(zero_copy_only=False))


def _texts(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """The batch's texts, null ones empty, and where each starts in bytes."""
    texts = batch.column("text").cast(pa.large_string()).fill_null("")
    return texts, np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy())]


def _sequence(block: WordBlock, features: np.ndarray, tags: np.ndarray, document: int, middle: int) -> tuple[bytes, bytes]:
    """Features and tags of the words around one word of a document, padded to full length."""
    low, high = block.offsets[document], block.offsets[document + 1]
    first = max(low, min(middle - SEQUENCE_WORDS // 2, high - SEQUENCE_WORDS))
    own = slice(first, min(first + SEQUENCE_WORDS, high))
    chosen = np.full((SEQUENCE_WORDS, features.shape[1]), PADDING, dtype=np.int32)
    marks = np.full(SEQUENCE_WORDS, OUTSIDE, dtype=np.int8)
    chosen[: own.stop - own.start], marks[: own.stop - own.start] = features[own], tags[own]
    return chosen.tobytes(), marks.tobytes()


def _sequences(with_secrets: bool):
    """Training sequences: around each known secret, or around one word of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, _ = _texts(batch)
            hinted = _hinted(texts)
            chosen = hinted if with_secrets else np.arange(len(texts))
            secret = set(hinted.tolist())
            rows, order = texts.take(pa.array(chosen)), batch.column("place").take(pa.array(chosen)).to_pylist()
            starts = np.r_[0, np.cumsum(pc.binary_length(rows).to_numpy())]
            found = []
            for block in word_blocks(rows, lower=True):
                features, tags = word_features(block), np.full(len(block.starts), OUTSIDE, dtype=np.int8)
                middles = []
                for document in range(block.documents):
                    row = block.first + document
                    if int(chosen[row]) in secret:
                        text, offset = rows[row].as_py(), starts[row] - starts[block.first]
                        for _, _, end, value in known_secrets(text):
                            low = offset + len(text[:value].encode())
                            first = np.searchsorted(block.ends, low, side="right")
                            last = np.searchsorted(block.starts, low + len(text[value:end].encode()))
                            tags[first:last] = INSIDE
                            tags[first] = BEGIN
                            middles += [(document, first)] if with_secrets else []
                    if not with_secrets and block.counts[document]:
                        middles.append((document, block.offsets[document] + order[row] % int(block.counts[document])))
                found += [(order[block.first + d], *_sequence(block, features, tags, d, m)) for d, m in middles]
            place, features, tags = zip(*found) if found else ((), (), ())
            yield pa.record_batch([pa.array(place, pa.int64()), pa.array(features, pa.binary()), pa.array(tags, pa.binary())], ["place", "features", "tags"])

    return run


def train_secret_tagger(documents: DataFrame, sequences: int = SEQUENCES) -> TokenTagger | None:
    """A tagger taught by the known secrets of the documents; none where there are no secrets.

    It learns from at most ``sequences`` places with a secret and as many
    without regard to secrets, the first in the order of a hash of ``doc_id``.
    """
    rows = documents.select("text", F.xxhash64("doc_id").alias("place"))
    kinds = "place long, features binary, tags binary"
    known = rows.mapInArrow(_sequences(True), kinds).orderBy("place", "features").limit(sequences).toArrow()
    if not len(known):
        return None
    last = rows.select("place").orderBy("place").limit(sequences).agg(F.max("place")).first()[0]
    others = rows.filter(F.col("place") <= last).mapInArrow(_sequences(False), kinds).orderBy("place", "features").limit(sequences).toArrow()
    table = pa.concat_tables([known, others])
    tags = np.frombuffer(b"".join(table.column("tags").to_pylist()), dtype=np.int8).reshape(-1, SEQUENCE_WORDS)
    features = np.frombuffer(b"".join(table.column("features").to_pylist()), dtype=np.int32)
    return TokenTagger.train(features.reshape(*tags.shape, -1), tags)


def _added(tagger: TokenTagger, texts: pa.Array, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Row, start and end, in characters, of each span that the tagger finds."""
    for block in word_blocks(texts, lower=True):
        for first, last in tagger.spans(block):
            row = block.first + int(block.document_of_word[first])
            offset = starts[row] - starts[block.first]
            before = len(block.data[offset : block.starts[first]].tobytes().decode())
            words = block.data[block.starts[first] : block.ends[last]].tobytes().decode()
            start = before + len(words) - len(words.lstrip(QUOTES))
            end = before + len(words.rstrip(QUOTES))
            if end > start:
                yield row, start, end


def find_secrets(documents: DataFrame, tagger: TokenTagger | None) -> DataFrame:
    """``doc_id`` and ``spans`` of each document: kind, start and end in characters, by start and then by kind.

    ``assign``, ``access`` and ``hex`` are the known forms; ``tagged`` are the
    tagger's spans that meet none of those.  A null or empty text has no
    spans, each row gives one row, and other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, starts = _texts(batch)
            found: dict[int, list[tuple[int, int, int]]] = {}
            for row in _hinted(texts).tolist():
                found[row] = [(start, kind, end) for kind, start, end, _ in known_secrets(texts[row].as_py())]
            for row, start, end in _added(tagger, texts, starts) if tagger else ():
                own = found.setdefault(row, [])
                if all(end <= s or start >= e for s, _, e in own):
                    own.append((start, KINDS.index("tagged"), end))
            spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(found.get(row, ()))] for row in range(len(texts))]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    kept = documents.select("doc_id", "text")
    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, spans {_SPANS}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where: ``kind:start:end`` joined by commas."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_secrets(documents, train_secret_tagger(documents))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    base = F.sha2(F.expr(joined.format("filter(spans, s -> s.kind != 'tagged')")), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), F.expr(joined.format("spans")).alias("spans"))

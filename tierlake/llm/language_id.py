"""Language identification by words first, then by shorter and shorter character n-grams.

A known word scores by its log frequency in each language.  Any other word is
scored character by character with the longest known n-gram that ends there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.llm.arrow_rows import HashTable, hashes_of, per_document, plain_words, slices
from tierlake.llm.samples import first_by_hash
from tierlake.llm.words import WordBlock, mix

UNDETERMINED = "und"
LONGEST_GRAM = 5
#: Training reads at most so many labelled documents of each language, chosen by a hash of their text.
DOCUMENTS_PER_LANGUAGE = 1000
#: The model keeps the most frequent words and n-grams of each language.
KNOWN_WORDS = 10_000
KNOWN_GRAMS = 40_000
LEAST_COUNT = 3
_GRAM_BASE = np.uint64(0x9FB21C651E98DF25)


@dataclass
class LanguageModel:
    languages: list[str]
    words: HashTable
    """Log frequency in each language, by word hash."""
    grams: HashTable
    """Log frequency in each language among n-grams of one length, by n-gram hash."""


def _log_frequencies(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=0) + 0.5 * len(counts) + 1
    return np.log((counts + 0.5) / totals)


def _gram_hashes(points: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` code points up to each place; places below ``n - 1`` hold no n-gram."""
    codes = mix(points.astype(np.uint64) + np.uint64(1))
    sums = np.zeros(len(points), dtype=np.uint64)
    for k in range(n):
        sums[n - 1 :] = sums[n - 1 :] * _GRAM_BASE + codes[k : len(codes) - n + 1 + k]
    return mix(sums + np.uint64(n))


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of documents; rows without either are left out.

    At most ``DOCUMENTS_PER_LANGUAGE`` different texts a language are read,
    and for each the collected tables hold at most ``KNOWN_WORDS`` and ``KNOWN_GRAMS``.
    """
    rows = labelled.filter("text is not null and lang is not null").select("lang", "text")
    sample = first_by_hash(rows, "lang", "text", DOCUMENTS_PER_LANGUAGE)
    words = sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).filter("word != ''")
    counts = words.groupBy("lang", "word").count().checkpoint()
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LONGEST_GRAM)), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1))), lambda k: F.substring(padded, k, n))))
    gram_counts = counts.select("lang", "count", F.explode(grams).alias("word")).groupBy("lang", "word").agg(F.sum("count").alias("count"))

    def table(frame: DataFrame, most: int) -> pd.DataFrame:
        placed = frame.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word")))
        by_word = placed.groupBy("word").agg(F.sum("count").alias("all"), F.min("place").alias("place"), F.map_from_entries(F.collect_list(F.struct("lang", "count"))).alias("by"))
        best = by_word.filter((F.col("all") >= LEAST_COUNT) & (F.col("place") <= most)).collect()
        return pd.DataFrame([r["by"] for r in best], index=[r["word"] for r in best], dtype=float).fillna(0.0)

    known, parts = table(counts, KNOWN_WORDS), table(gram_counts, KNOWN_GRAMS)
    languages = sorted(set(known.columns) | set(parts.columns))
    known, parts = (t.reindex(columns=languages, fill_value=0.0) for t in (known, parts))
    sizes = parts.index.str.len().to_numpy(dtype=int)
    gram_hashes, gram_scores = [np.zeros(0, dtype=np.uint64)], [np.zeros((0, len(languages)))]
    for n in range(1, LONGEST_GRAM + 1):
        own = parts[sizes == n]
        points = np.array([[ord(c) for c in g] for g in own.index], dtype=np.uint64).reshape(len(own), n)
        gram_hashes.append(_gram_hashes(points.ravel(), n)[n - 1 :: n] if len(own) else gram_hashes[0])
        gram_scores.append(_log_frequencies(own.to_numpy()))
    return LanguageModel(
        languages,
        HashTable(hashes_of(list(known.index)), _log_frequencies(known.to_numpy())),
        HashTable(np.concatenate(gram_hashes), np.concatenate(gram_scores)),
    )


def _backoff_scores(model: LanguageModel, words: list[str]) -> np.ndarray:
    """Score of each word in each language from the longest known n-gram ending at each of its characters."""
    points = np.frombuffer((" " + "  ".join(words) + " ").encode("utf-32-le"), dtype=np.uint32)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    place = np.arange(len(points)) - np.repeat(starts, lengths)
    scores = np.zeros((len(points), len(model.languages)), dtype=np.float32)
    todo = np.flatnonzero(place > 0)
    for n in range(LONGEST_GRAM, 0, -1):
        hashes = _gram_hashes(points, n)
        fits = place[todo] >= n - 1
        known, values = model.grams.find(hashes[todo])
        taken = known & fits
        scores[todo[taken]] = values[fits[known]]
        todo = todo[~taken]
    return np.add.reduceat(scores, starts, axis=0) / LONGEST_GRAM


def _block_scores(model: LanguageModel, block: WordBlock) -> np.ndarray:
    """Summed word scores of each document in each language."""
    codes, hashes = pd.factorize(block.hashes)
    example = np.zeros(len(hashes), dtype=np.int64)
    example[codes[::-1]] = np.arange(len(codes))[::-1]
    scores = np.zeros((len(hashes), len(model.languages)), dtype=np.float32)
    known, values = model.words.find(hashes)
    scores[known] = values
    unseen = np.flatnonzero(~known)
    if len(unseen):
        data = block.data.tobytes()
        bounds = zip(block.starts[example[unseen]].tolist(), block.ends[example[unseen]].tolist())
        scores[unseen] = _backoff_scores(model, [data[a:b].decode() for a, b in bounds])
    sums = np.zeros((len(codes) + 1, len(model.languages)))
    np.cumsum(scores[codes], axis=0, dtype=np.float64, out=sums[1:])
    return np.diff(sums[block.offsets], axis=0)


def identify(model: LanguageModel, texts: pa.Array) -> dict[str, np.ndarray]:
    """``lang_pred`` and its posterior probability ``score``; texts without a letter are ``und`` with score 0."""
    totals, lettered = [np.zeros((0, len(model.languages)))], [np.zeros(0, dtype=bool)]
    for block in plain_words(texts):
        lettered.append(block.counts > 0)
        totals.append(_block_scores(model, block) if model.languages else np.zeros((block.documents, 0)))
    total, has = np.concatenate(totals), np.concatenate(lettered) & bool(model.languages)
    if not model.languages:
        return {"lang_pred": np.full(len(has), UNDETERMINED, dtype=object), "score": np.zeros(len(has))}
    weights = np.exp(total - total.max(axis=1, keepdims=True))
    names = np.array(model.languages, dtype=object)[total.argmax(axis=1)]
    return {"lang_pred": np.where(has, names, UNDETERMINED), "score": np.where(has, 1 / weights.sum(axis=1), 0.0)}


def _shared(spark: SparkSession, model: LanguageModel) -> Callable[[], Callable[[pa.Array], dict[str, np.ndarray]]]:
    sent = spark.sparkContext.broadcast(model)
    return lambda: partial(identify, sent.value)


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of each whole ``text``; a null text is ``und``."""
    return per_document(documents, _shared(documents.sparkSession, model), "lang_pred string, score double")


def _has_letters(texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=bool), *(block.counts > 0 for block in plain_words(texts))])


def keep_known_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose text has letters, so that a language can be told; a null ``lang`` becomes the predicted one.

    Where the model has learned no language, ``lang`` stays as it is.
    """
    identifier = _shared(documents.sparkSession, model)
    known = bool(model.languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identify_texts = identifier()
        for batch in slices(batches):
            if known:
                predicted = pa.array(identify_texts(batch.column("text"))["lang_pred"], pa.string())
                kept = pc.not_equal(predicted, UNDETERMINED)
                if "lang" in batch.schema.names:
                    place = batch.schema.get_field_index("lang")
                    batch = batch.set_column(place, "lang", pc.coalesce(batch.column(place), predicted.cast(batch.schema.field(place).type)))
            else:
                kept = pa.array(_has_letters(batch.column("text")), pa.bool_())
            yield batch.filter(kept)

    return documents.mapInArrow(run, documents.schema)


def fold(key: str, folds: int) -> Column:
    """A document's fold from 0, by the CRC-32 of its id as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model that never saw the held-out third."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = fold("doc_id", 3) == 1
    model = train_language_model(documents.filter(~held_out))
    predicted = predict_languages(documents, model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

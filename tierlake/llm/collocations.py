"""Phrases whose words stand together more often than chance, with exact counts over the whole corpus.

Each prefix has a stripe: a counter of the words that follow it.  Tasks count
stripes of their texts and Spark merges them elementwise.  An entry of a merged
stripe is a longer phrase with its frequency, which is in turn the total of
that phrase as a prefix; the largest entry tells whether a longer phrase
covers the prefix.

Phrases grow word by word.  Only a phrase whose first and last words without
the other end are both frequent can be frequent, so each pass counts just
those.  Tasks know the frequent phrases by a bitmap of fixed size: a false hit
adds a phrase to the count, where its true frequency drops it again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.llm.key_bitmap import BITMAP_BITS, key_bitmap, marked
from tierlake.llm.words import WordBlock, mix, word_blocks

LONGEST_PHRASE = 5
#: Texts are taken in slices of so many rows and blocks of about so many bytes.
SLICE_ROWS = 1024
BLOCK_BYTES = 4 << 20
#: Word windows counted together before their stripes leave the task.
WINDOWS = 1 << 21
#: Prefixes this frequent have their stripes split by the next word, so that many tasks merge them.
SPLIT_FROM = 1_000_000
SPLIT_PARTS = 64
PIECE_ENDS = r"[.,;:!?\n\x0B\f\r]+"
UNKNOWN_LANGUAGE = "und"


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[WordBlock, np.ndarray, np.ndarray, pa.Array, np.ndarray]]:
    """Word blocks with each word's key, the words left in its piece from it on, and its language's place among ``names``.

    A piece end becomes the word ``.``, which no other word can be.
    """
    for start in range(0, len(batch), SLICE_ROWS):
        some = batch.slice(start, SLICE_ROWS)
        texts = pc.replace_substring_regex(some.column("text").cast(pa.large_string()).fill_null(""), PIECE_ENDS, " . ")
        texts = pc.ascii_lower(texts)  # only right on an array of its own, not on a cast slice
        languages = some.column("lang").dictionary_encode()
        seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in languages.dictionary.to_pylist()], dtype=np.uint64)
        codes = languages.indices.to_numpy()
        for block in word_blocks(texts, block_bytes=BLOCK_BYTES):
            count = len(block.starts)
            language = codes[block.first : block.first + block.documents][block.document_of_word]
            ends = np.append(block.data, np.uint8(0))[block.starts] == ord(".")
            stops = np.where(ends, np.arange(count), block.offsets[1:][block.document_of_word])
            left = np.minimum.accumulate(stops[::-1])[::-1] - np.arange(count)
            yield block, mix(block.hashes ^ seeds[language]), left, languages.dictionary, language


def _strings(block: WordBlock, words: np.ndarray) -> pa.Array:
    starts, lengths = block.starts[words], block.ends[words] - block.starts[words]
    offsets = np.r_[0, np.cumsum(lengths)]
    data = block.data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(words), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, word, key, n`` of the words of each block, and the number of all its words where ``word`` is null."""
    for batch in batches:
        for block, keys, left, names, language in _blocks(batch):
            inside = np.flatnonzero(left)
            distinct, first, counts = np.unique(keys[inside], return_index=True, return_counts=True)
            first = inside[first]
            spoken, totals = np.unique(language[inside], return_counts=True)
            columns = [
                names.take(pa.array(np.r_[language[first], spoken])),
                pa.concat_arrays([_strings(block, first), pa.nulls(len(spoken), pa.string())]),
                pa.array(np.r_[distinct.view(np.int64), np.zeros(len(spoken), dtype=np.int64)]),
                pa.array(np.r_[counts, totals]),
            ]
            yield pa.record_batch(columns, ["lang", "word", "key", "n"])


def _rotated(keys: np.ndarray, place: int) -> np.ndarray:
    """Keys of words that stand ``place`` words into a phrase; XORed together they make the phrase's key."""
    return keys if not place else (keys << np.uint64(11 * place)) | (keys >> np.uint64(64 - 11 * place))


def _extended(prefix: Column, word: Column, place: int) -> Column:
    """The key of a phrase from those of its prefix of ``place`` words and of its last word."""
    return prefix.bitwiseXOR(F.shiftleft(word, 11 * place).bitwiseOR(F.shiftrightunsigned(word, 64 - 11 * place)))


def _stripes(prefixes: np.ndarray, words: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    """One row for each prefix and part: the words that follow, and how often."""
    order = np.lexsort((words, parts, prefixes))
    prefixes, words, parts = prefixes[order], words[order], parts[order]
    new_prefix = np.r_[True, (prefixes[1:] != prefixes[:-1]) | (parts[1:] != parts[:-1])][: len(order)]
    entry = np.flatnonzero(new_prefix | np.r_[True, words[1:] != words[:-1]][: len(order)])
    counts = np.diff(np.append(entry, len(order))).astype(np.int32)
    stripe = np.flatnonzero(new_prefix[entry])
    offsets = pa.array(np.append(stripe, len(entry)).astype(np.int32))
    rows = entry[stripe]
    columns = [
        pa.array(prefixes[rows].view(np.int64)),
        pa.array(parts[rows].astype(np.int32)),
        pa.ListArray.from_arrays(offsets, pa.array(words[entry].view(np.int64))),
        pa.ListArray.from_arrays(offsets, pa.array(counts)),
    ]
    return pa.record_batch(columns, ["prefix", "part", "words", "counts"])


def _count_stripes(size: int, frequent: np.ndarray, split: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stripes of the phrases of ``size`` words whose first and last ``size - 1`` words are marked frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        windows = 0
        for batch in batches:
            for _, keys, left, _, _ in _blocks(batch):
                room = len(keys) - size + 2
                if room < 2:
                    continue
                shorter = _rotated(keys[:room], 0).copy()
                for place in range(1, size - 1):
                    shorter ^= _rotated(keys[place : place + room], place)
                likely = marked(frequent, shorter)
                starts = np.flatnonzero((left[: room - 1] >= size) & likely[:-1] & likely[1:])
                prefixes, words = shorter[starts], keys[starts + size - 1]
                parts = np.where(marked(split, prefixes), words % np.uint64(SPLIT_PARTS), np.uint64(0)).astype(np.int8)
                held.append((prefixes, words, parts))
                windows += len(starts)
                if windows >= WINDOWS:
                    yield _stripes(*(np.concatenate(x) for x in zip(*held)))
                    held, windows = [], 0
        if windows:
            yield _stripes(*(np.concatenate(x) for x in zip(*held)))

    return run


def frequent_phrases(documents: DataFrame, least: int, longest: int = LONGEST_PHRASE, bits: int = BITMAP_BITS) -> tuple[DataFrame, DataFrame]:
    """``lang, size, words, n`` of all phrases of up to ``longest`` words that occur ``least`` times, and ``lang, total`` words.

    Overlapping occurrences count; none crosses a piece end or a document.
    """
    texts = documents.select("text", F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    counted = texts.mapInArrow(_count_words, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
    counted = counted.filter((F.col("n") >= least) | F.isnull("word")).checkpoint()
    totals = counted.filter(F.isnull("word")).select("lang", F.col("n").alias("total"))
    single = counted.filter(F.isnotnull("word"))
    level = single.select("lang", F.lit(1).alias("size"), F.array("word").alias("words"), "key", "n")
    levels = level
    for size in range(2, longest + 1):
        frequent, split = key_bitmap(level, bits), key_bitmap(level.filter(F.col("n") >= SPLIT_FROM), bits)
        if not frequent.any():
            break
        stripes = texts.mapInArrow(_count_stripes(size, frequent, split), "prefix long, part int, words array<long>, counts array<int>")
        entries = stripes.repartition("prefix", "part").select("prefix", "part", "counts", F.posexplode("words").alias("place", "next"))
        entries = entries.select("prefix", "part", "next", F.col("counts")[F.col("place")].alias("n")).groupBy("prefix", "part", "next").agg(F.sum("n").alias("n"))
        entries = entries.filter(F.col("n") >= least).select("prefix", "next", "n")
        shorter = level.select("lang", "words", F.col("key").alias("prefix"))
        last = single.select("word", F.col("key").alias("next"))
        level = entries.join(shorter, "prefix").join(last, "next").select(
            "lang", F.lit(size).alias("size"), F.concat("words", F.array("word")).alias("words"), _extended(F.col("prefix"), F.col("next"), size - 1).alias("key"), "n"
        ).checkpoint()
        levels = levels.unionByName(level)
    return levels.drop("key"), totals


def collocations(documents: DataFrame, least: int = 100, first: int = 2000, longest: int = LONGEST_PHRASE, bits: int = BITMAP_BITS) -> DataFrame:
    """The ``first`` phrases of each language by how much more often their parts meet than chance has it.

    A phrase of 2 to ``longest`` words that occurs ``a >= least`` times among
    the language's ``n`` words is cut in two; its parts occur ``l`` and ``r``
    times.  The score is ``floor(1000 * a * n / (l * r))`` of the lowest-scoring
    cut, the earliest of equal ones.  Phrases that a longer one always
    covers are left out.  Returns ``lang, rank, phrase, a, l, r, n, score``;
    equal scores go to the larger ``a``, then to the smaller phrase.

    Null texts are empty, null languages are ``und``, repeated rows count each
    time, and a language without frequent phrases has no rows.
    """
    levels, totals = frequent_phrases(documents, least, longest, bits)
    text = F.array_join("words", " ")
    parts = levels.select("lang", text.alias("part"), "n")
    phrases = levels.filter("size > 1").select("lang", "size", "words", text.alias("phrase"), F.col("n").alias("a"))

    longer = phrases.filter("size > 2").select("lang", F.explode(F.array(F.expr("slice(words, 1, size - 1)"), F.expr("slice(words, 2, size - 1)"))).alias("inner"), "a")
    covered = longer.groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = phrases.join(covered, ["lang", "phrase"], "left").filter("longer is null or longer < a")

    cut = kept.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("head"), F.expr("array_join(slice(words, k + 1, size - k), ' ')").alias("rest"))
    cut = cut.join(parts.select("lang", F.col("part").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cut = cut.join(parts.select("lang", F.col("part").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(totals, "lang")
    wide = "cast({} as decimal(19, 0)) * cast({} as decimal(18, 0))"
    score = F.expr(f"({wide.format('1000 * a', 'total')}) div ({wide.format('l', 'r')})")
    lowest = cut.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= first)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))

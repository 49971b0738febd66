"""Toxicity scores that see through disguised spelling.

Words that were learned to mark toxic texts are looked up in each text as it
stands.  Tokens with digits or signs for letters, letters set apart, or drawn
out letters are first restored: a Viterbi search finds the words that their
frequencies, a character language model for unknown words and the costs of each
disguise make most likely.  It also chooses where words end among letters set
apart, and whether a sign stands for a letter or for itself.  Unknown words
with doubled or accented letters, and words torn in two, are restored if they
could be one of the learned words.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.arrow_rows import HashTable, hashes_of, per_document, plain_words, slices
from tierlake.llm.language_id import fold
from tierlake.llm.spaced_words import gather, text_blocks
from tierlake.llm.words import word_blocks

LARGEST_LEXICON = 1000
LEAST_DOCUMENTS = 3
#: A lexicon word is at least exp(2) times as frequent in toxic documents.
LEAST_LOG_RATIO = 2.0
MODEL_WORDS = 50_000
#: In the character model, letters from this code point on (beyond Latin, Greek and Cyrillic) share one place.
SHARED_PLACE = 0x530
#: So many letters share it, each taken as equally likely.
LETTERS_SHARING = 20_000
COUNTED_CHARACTERS = 1 << 20

#: Letters that a digit or sign may stand for.
STAND_INS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
_REPEATS = "|".join(f"{c}{c}{c}" for c in "abcdefghijklmnopqrstuvwxyz")
_SIGNS = "0-9@$!|+(€"
_DISGUISED = rf"\pL[{_SIGNS}]|[{_SIGNS}]\pL|{_REPEATS}"
#: Letters that an unknown word may have too many of, or in place of plain ones.
_ALTERED = "|".join(f"{c}{c}" for c in "abcdefghijklmnopqrstuvwxyz") + r"|[\x{c0}-\x{24f}]|\pM"
_LETTERS = re.compile(r"[^\W\d_]+")
_REPEATED = re.compile(r"(.)\1+", re.DOTALL)
#: Three or more letters set apart, which may stand between punctuation.
_SPACED = rf"(^|[^\pL0-9])[\pL{_SIGNS}]([ .\-_*]{{1,3}}[\pL{_SIGNS}]){{2,}}([^\pL0-9]|$)"
_APART = rf"(?:[^\W_]|[{_SIGNS}])"
_SPACED_RUN = re.compile(rf"(?<![^\W_]){_APART}(?:[ .\-_*]{{1,3}}{_APART}){{2,}}(?![^\W_])")
_DRAWN_OUT = re.compile(r"(.)\1{3,}", re.DOTALL)
_REPLACED, _SHORTENED = -1.0, -0.5
#: Signs that are hardly ever punctuation cost this much if they stand for no letter.
_IGNORED = dict.fromkeys("@$+€", -6.0)

#: A word under way: whether it is a known one, its letters so far or else the last one, and whether that is drawn out.
Word = tuple[bool, str, bool]
#: The log probability of a reading, and the lexicon words in it, each with those before it.
Reading = tuple[float, tuple | None]


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    """What a word adds to the log odds that its text is toxic."""
    threshold: float
    bigrams: np.ndarray
    """Log probability of a letter or space after another, by their places."""
    frequencies: dict[str, float]
    """Log probability of each known word."""
    torn: list[tuple[str, str]] = field(default_factory=list)
    """Lexicon words with their parts, as ``torn_insults`` gives them."""

    @cached_property
    def _beginnings(self) -> set[str]:
        return {word[:k] for word in self.frequencies for k in range(1, len(word) + 1)}

    def insults(self, text: str) -> set[str]:
        """The lexicon words in the most likely plain reading of a disguised token or of letters set apart."""
        edge: Reading | None = (0.0, None)
        words: dict[Word, Reading] = {}
        for char in _DRAWN_OUT.sub(r"\1\1\1", text):
            options = _plain_letters(char) if char.isalpha() else [(c, _REPLACED) for c in STAND_INS.get(char, "")]
            following: dict[Word, Reading] = {}
            for letter, cost in options:
                self._spell(following, edge, words, letter, cost)
            if char.isdigit() and options or char.isalpha():
                edge = None
            else:  # a sign may also stand between words, or mean nothing within one
                cost = _IGNORED.get(char, 0.0)
                ended = self._ended(edge, words)
                edge = (ended[0] + cost, ended[1])
                for word, (score, found) in words.items():
                    _keep_best(following, word, (score + cost, found))
            words = following
        found, insults = self._ended(edge, words)[1], set()
        while found:
            word, found = found
            insults.add(word)
        return insults

    def _spell(self, following: dict[Word, Reading], edge: Reading | None, words: dict[Word, Reading], letter: str, cost: float) -> None:
        """Add to ``following`` each way to go on with a letter."""
        if edge:
            _keep_best(following, (False, letter, False), (edge[0] + cost + self._step(" ", letter), edge[1]))
            if letter in self._beginnings:
                _keep_best(following, (True, letter, False), (edge[0] + cost, edge[1]))
        for (known, spelled, drawn), (score, found) in words.items():
            if not known:
                _keep_best(following, (False, letter, False), (score + cost + self._step(spelled, letter), found))
            elif spelled + letter in self._beginnings:
                _keep_best(following, (True, spelled + letter, False), (score + cost, found))
            if spelled[-1] == letter:
                _keep_best(following, (known, spelled, True), (score + cost + (0.0 if drawn else _SHORTENED), found))

    def _ended(self, edge: Reading | None, words: dict[Word, Reading]) -> Reading:
        """The best reading in which no word is under way."""
        best = edge or (-np.inf, None)
        for (known, spelled, _), (score, found) in words.items():
            total = score + (self.frequencies.get(spelled, -np.inf) if known else self._step(spelled, " "))
            if total > best[0]:
                best = (total, (spelled, found) if known and spelled in self.lexicon else found)
        return best

    def _step(self, last: str, letter: str) -> float:
        return float(self.bigrams[min(ord(last), SHARED_PLACE), min(ord(letter), SHARED_PLACE)])

    @cached_property
    def _outlines(self) -> set[str]:
        return set(map(_outline, self.lexicon))

    def altered_insults(self, text: str) -> set[str]:
        """The lexicon words that unknown words with doubled or accented letters stand for."""
        words = set(_LETTERS.findall(unicodedata.normalize("NFC", text)))
        return {i for w in words if w not in self.frequencies and _outline(w) in self._outlines for i in self.insults(w)}

    def torn_insults(self) -> Iterator[tuple[str, str]]:
        """Each lexicon word with the ways to tear it in two that still read as that word.

        A part of three or more letters must be no word itself: ``as sign`` is plain text.
        """
        for word in self.lexicon:
            for k in range(1, len(word)):
                parts = word[:k], word[k:]
                if any(len(p) > 2 and p not in self.frequencies for p in parts) and word in self.insults(" ".join(parts)):
                    yield word, " ".join(parts)


def _plain_letters(letter: str) -> list[tuple[str, float]]:
    """A letter, and the one it is without its accent."""
    bare = unicodedata.normalize("NFD", letter)[0]
    return [(letter, 0.0)] if bare == letter else [(letter, 0.0), (bare, _REPLACED)]


def _outline(word: str) -> str:
    """The word without accents and repeated letters."""
    bare = "".join(c for c in unicodedata.normalize("NFD", word) if not unicodedata.combining(c))
    return _REPEATED.sub(r"\1", bare)


@lru_cache(maxsize=1)
def _places() -> np.ndarray:
    """The place of each code point in the character model: its lower-case letter's, or that of the space."""
    places = np.full(0x110000, ord(" "), dtype=np.int64)
    for point in range(0x110000):
        if chr(point).isalpha():
            places[point] = min(ord(chr(point).lower()[0]), SHARED_PLACE)
    return places


def letter_steps(documents: DataFrame) -> np.ndarray:
    """Log probability of each letter or space after another, counted over all texts.

    The table has one size for every corpus; tasks send the counts of the pairs they met.
    """
    size = SHARED_PLACE + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, dtype=np.int64)
        for batch in slices(batches):
            for texts in text_blocks(batch.column("text"), COUNTED_CHARACTERS):
                joined = f" {' '.join(texts.to_pylist())} "
                for first in range(0, len(joined) - 1, COUNTED_CHARACTERS):
                    points = np.frombuffer(joined[first : first + COUNTED_CHARACTERS + 1].encode("utf-32-le"), dtype=np.uint32)
                    places = _places()[points]
                    counts += np.bincount(places[:-1] * size + places[1:], minlength=len(counts))
        met = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(met), pa.array(counts[met])], ["pair", "n"])

    pairs = np.full(size * size, 0.01)
    for row in documents.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[row["pair"]] += row["n"]
    pairs = pairs.reshape(size, size)
    pairs[ord(" "), ord(" ")] = 0.01  # a run of other characters is one space
    steps = np.log(pairs / pairs.sum(axis=1, keepdims=True))
    steps[:, SHARED_PLACE] -= np.log(LETTERS_SHARING)
    return steps.astype(np.float32)


def _keep_best(readings: dict[Word, Reading], word: Word, reading: Reading) -> None:
    if word not in readings or reading[0] > readings[word][0]:
        readings[word] = reading


def _labelled_words(documents: DataFrame, marked: DataFrame, wanted: list[str] | None = None) -> DataFrame:
    """``toxic, words`` of each labelled text: its distinct lower-case words, or just the ``wanted`` ones in order.

    Only these words meet the labels, not the texts.  They travel as one
    string, which takes less room than an array, and there may be as many
    labels as documents, so labels are never broadcast.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    if wanted is not None:
        words = F.sort_array(F.array_intersect(words, F.lit(wanted)))
    texts = documents.filter("text is not null").select("doc_id", F.array_join(words, " ").alias("words"))
    joined = texts.join(marked.hint("shuffle_hash"), "doc_id")
    return joined.select("toxic", F.filter(F.split("words", " "), lambda word: word != "").alias("words"))


def _joint_fit(texts: DataFrame, lexicon: list[str]) -> tuple[list[float], float]:
    """The weights of the lexicon words and the threshold, from ``toxic, words`` of texts of both classes.

    ``words`` are those of the lexicon that a text holds.  Words that only stand beside toxic words, as in copies of
    one text, get their due from a joint fit.
    """
    seen = texts.groupBy("toxic", F.col("words").alias("found")).agg(F.count("*").cast("double").alias("n")).checkpoint()
    vectors = CountVectorizerModel.from_vocabulary(lexicon, "found", "features").transform(seen)
    fit = LogisticRegression(labelCol="toxic", weightCol="n", regParam=1e-5, standardization=False).fit(vectors)
    weights = fit.coefficients.toArray().tolist()
    # Evidence to a thousandth has few values, however many texts there are.
    weight_of = F.map_from_arrays(F.lit(lexicon), F.lit(weights))
    evidence = F.round(F.aggregate("found", F.lit(0.0), lambda total, word: total + weight_of[word]), 3).alias("evidence")
    values = seen.select("toxic", evidence, F.col("n").cast("long").alias("n"))
    highest_clean, lowest_bad = values.agg(
        F.expr("percentile(evidence, 0.99, n) filter (where toxic = 0)"), F.expr("percentile(evidence, 0.01, n) filter (where toxic = 1)")
    ).first()
    # Where the classes lie apart, the middle between them serves weaker evidence best.
    return weights, (highest_clean + lowest_bad) / 2 if highest_clean < lowest_bad else -float(fit.intercept)


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn a lexicon and a character model from the texts of documents labelled ``toxic`` 0 or 1.

    Null texts and labels are left out.  Every labelled document counts, once
    if its label is repeated, and the character model is counted over all texts.
    The sizes of the lexicon and of the list of known words are bounded by this
    module's constants.
    """
    marked = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    # Each text also counts once under the null word.
    rows = _labelled_words(documents, marked).select("toxic", F.explode(F.array_append("words", F.lit(None))).alias("word"))
    counts = rows.groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).checkpoint()
    total = counts.filter("word is null").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    counts = counts.filter("word is not null")
    clean, bad = total["n"] - total["toxic"], total["toxic"]
    ratio = F.log((F.col("toxic") + 0.5) / (bad + 1)) - F.log((F.col("n") - F.col("toxic") + 0.5) / (clean + 1))
    marks = counts.withColumn("ratio", ratio).filter((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("ratio") >= LEAST_LOG_RATIO))
    lexicon = [r["word"] for r in marks.orderBy(F.desc(F.col("toxic") * F.col("ratio")), "word").limit(LARGEST_LEXICON).collect()]
    weights, threshold = _joint_fit(_labelled_words(documents, marked, lexicon), lexicon) if lexicon else ([], float(np.log((clean + 0.5) / (bad + 0.5))))

    frequent = [(r["word"], r["n"]) for r in counts.orderBy(F.desc("n"), "word").limit(MODEL_WORDS).collect()]
    # Words with drawn out letters are disguised themselves.
    known = {w: n for w, n in frequent if not re.search(_REPEATS, w)}
    log_total = np.log(max(sum(known.values()), 1))
    frequencies = {w: float(np.log(n) - log_total) for w, n in known.items()}
    model = ToxicityModel(dict(zip(lexicon, weights)), threshold, letter_steps(documents), frequencies)
    model.torn = list(model.torn_insults())
    return model


class ToxicityScorer:
    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        self._words = {w: k for k, w in enumerate(model.lexicon)}
        self._weights = np.array([*model.lexicon.values(), 0.0])
        self._table = HashTable(hashes_of(list(model.lexicon)), np.arange(len(model.lexicon)))
        pairs = [b.window_hashes(b.window_starts(2), 2) for b in word_blocks(pa.array([parts for _, parts in model.torn], pa.large_string()))]
        places = np.array([self._words[w] for w, _ in model.torn], dtype=np.int64)
        self._torn = HashTable(np.concatenate([np.zeros(0, dtype=np.uint64), *pairs]), places)

    def _restored(self, text: str) -> list[int]:
        """Places in the lexicon of the words that a disguised text holds."""
        return [self._words[w] for w in self._model.insults(text)]

    def _unaltered(self, text: str) -> list[int]:
        return [self._words[w] for w in self._model.altered_insults(text)]

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """``score`` from 0 to 1 and ``predicted``, which is 1 from a score of 0.5 on."""
        parts = [self._block(texts) for texts in text_blocks(texts)]
        score = np.concatenate([np.zeros(0), *parts])
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    def _block(self, texts: pa.Array) -> np.ndarray:
        found = []
        for block in plain_words(texts):
            known, words = self._table.find(block.hashes)
            found.append((block.document_of_word[known] + block.first, words))
            starts = block.window_starts(2)
            known, words = self._torn.find(block.window_hashes(starts, 2))
            found.append((block.document_of_word[starts[known]] + block.first, words))
        lower = pc.utf8_lower(texts)
        tokens = pc.ascii_split_whitespace(lower)
        encoded = tokens.flatten().dictionary_encode()
        disguised = pc.match_substring_regex(encoded.dictionary, _DISGUISED).to_numpy(zero_copy_only=False)
        altered = pc.match_substring_regex(encoded.dictionary, _ALTERED).to_numpy(zero_copy_only=False) & ~disguised
        restored: list[list[int]] = [[]] * len(disguised)
        for which, restore in ((disguised, self._restored), (altered, self._unaltered)):
            for k in np.flatnonzero(which).tolist():
                restored[k] = restore(encoded.dictionary[k].as_py())
        bounds = np.concatenate([[0], np.cumsum([len(r) for r in restored])]).astype(np.int64)
        words, ends = gather(np.array(list(chain.from_iterable(restored)), dtype=np.int64), bounds, encoded.indices.to_numpy())
        owner = np.repeat(np.arange(len(texts)), pc.list_value_length(tokens).to_numpy())
        found.append((np.repeat(owner, np.diff(ends)), words))
        for k in np.flatnonzero(pc.match_substring_regex(lower, _SPACED).to_numpy(zero_copy_only=False)):
            runs = {run for run in _SPACED_RUN.findall(lower[int(k)].as_py()) if any(map(str.isalpha, run))}
            own = [w for run in runs for w in self._restored(run)]
            found.append((np.full(len(own), k), np.array(own, dtype=np.int64)))
        # A word counts once in a document.
        size = len(self._weights)
        once = np.unique(np.concatenate([d * size + w for d, w in found]).astype(np.int64))
        evidence = np.bincount(once // size, weights=self._weights[once % size], minlength=len(texts))
        return 1 / (1 + np.exp(-(evidence - self._model.threshold)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` of each whole ``text``; an empty or null text has no evidence."""
    sent = documents.sparkSession.sparkContext.broadcast(model)
    scorer: Callable[[], Callable] = lambda: ToxicityScorer(sent.value).score
    return per_document(documents, scorer, "score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that never saw the labels of the held-out fifth."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = fold("doc_id", 5) == 0
    scored = score_toxicity(documents, train_toxicity_model(documents, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")

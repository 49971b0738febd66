"""Token ids and counts equal those of the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tierlake.llm import sentencepiece_codec, token_counts, token_store

SCHEMA = "doc_id long, text string, ids string, n_tokens string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts():
    """Made-up texts that mix scripts, runs of white space and strings that name special tokens."""
    rng = random.Random(5)
    parts = [*" \n aeiouthnTHΣİé漢😀▁<>01'.,\t\x1c\x85\xa0½", "<|endoftext|>", "<s>", "'s", "  ", " the"]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)]
    return [None, "", " ", "the the", "the the", "a" * 3000 + " b", *made]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(k, t, "x", None) for k, t in enumerate(texts())], SCHEMA)


def test_sentencepiece_round_trip(documents):
    model = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = sentencepiece_codec.decode_ids(sentencepiece_codec.encode_texts(documents, model), model).collect()
    assert len(rows) == documents.count()
    for row in rows:
        ids = library.encode(texts()[row["doc_id"]] or "")
        assert row["ids"] == ids
        assert row["text"] == (library.decode(ids) if ids else "")


def test_own_merges_equal_the_library():
    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        encoder = sentencepiece_codec.PieceEncoder(file.read())
    words = [" the", " " + "ab" * 80, "   x", " 漢é", " Straßen", " 1234"]
    ids, bounds = encoder.merge(words)
    own = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    assert own == encoder.processor.encode([w[1:] for w in words])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts(documents, name):
    library = Tokenizer.from_file(tokenizer(name))
    for row in token_counts.count_tokens(documents, tokenizer(name)).collect():
        text = texts()[row["doc_id"]] or ""
        assert row["n_bytes"] == len(text.encode())
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)


def test_stored_ids(spark, documents, tmp_path):
    path = f"{tmp_path}/ids"
    token_store.write_token_ids(documents, tokenizer("word_bpe_49k.json"), path)
    stored = token_store.read_token_ids(spark, path)
    library, start = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), 0
    index = {r["doc_id"]: r for r in token_store.token_index(stored).collect()}
    for doc_id, text in enumerate(texts()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_store.END_ID]
        row = index[doc_id]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert stored.filter("doc_id = 3").count() == 1


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    assert sentencepiece_codec.encode_texts(empty, tokenizer("piece_bpe_32k.model")).count() == 0
    assert token_counts.count_tokens(empty, tokenizer("byte_bpe_50k.json")).count() == 0
    token_store.write_token_ids(empty, tokenizer("word_bpe_49k.json"), f"{tmp_path}/none")
    assert token_store.token_index(token_store.read_token_ids(spark, f"{tmp_path}/none")).count() == 0

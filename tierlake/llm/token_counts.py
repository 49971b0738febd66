"""Token counts of documents without their token ids.

The pieces of each distinct pre-token of a block of texts are counted once; a
document's count is the sum of those counts over its pre-tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.byte_pairs import BytePairEncoder
from tierlake.llm.spaced_words import spaced_words, text_blocks

TOKEN_LIMIT = 512


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> BytePairEncoder:
    return BytePairEncoder(tokenizer)


def text_token_counts(texts: pa.Array, encoder: BytePairEncoder) -> np.ndarray:
    """Tokens of each text: pieces of its words summed over their occurrences."""
    words = spaced_words(texts)
    pieces = encoder.encode(words.words).counts()
    sums = np.concatenate([[0], np.cumsum(pieces[words.codes])])
    return np.diff(sums[words.offsets])


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole ``text``; a null text is taken as empty.

    No begin, end or padding tokens are added.  Rows are independent, so
    repeated ``doc_id`` values give a row each; other columns are left out.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for batch in batches:
            done = 0
            for texts in text_blocks(batch.column("text")):
                size = pc.binary_length(texts).cast(pa.int64())
                ids = batch.column("doc_id").slice(done, len(texts))
                yield pa.record_batch([ids, size, pa.array(text_token_counts(texts, encoder))], ["doc_id", "n_bytes", "n_tokens"])
                done += len(texts)

    kept = documents.select("doc_id", "text")
    return kept.mapInArrow(count, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a context of ``TOKEN_LIMIT`` tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(documents, tokenizer_file).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)

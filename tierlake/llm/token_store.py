"""Token ids of documents as ORC files, and reads of them.

Ids are an integer column, which ORC stores in stripes with run-length
encoding; row indexes and a Bloom filter on ``doc_id`` let readers skip the
stripes without a wanted document.  Files follow each other in ascending
``doc_id`` order, and each row names its ``part`` in that order.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.llm.byte_pairs import BytePairEncoder
from tierlake.llm.spaced_words import gather, spaced_words, text_blocks
from tierlake.plans.lake import shared_dir

END_ID = 1
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "compression": "none",
}


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> BytePairEncoder:
    return BytePairEncoder(tokenizer)


def write_token_ids(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Encode each whole ``text``, append ``end_id`` and write ``doc_id, ids, part`` rows to new ORC files at ``path``.

    No special tokens are added; a null text is taken as empty and keeps only
    the end id.  Rows with equal ``doc_id`` stand side by side.  A table
    without rows gives files without rows.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for batch in batches:
            done = 0
            for texts in text_blocks(batch.column("text")):
                words = spaced_words(encoder.simplified(texts))
                ids, bounds = gather(*encoder.encode(words.words).of_words(), words.codes)
                bounds = bounds[words.offsets]
                ids = np.insert(ids.astype(np.int32), bounds[1:], end_id)
                lists = pa.ListArray.from_arrays((bounds + np.arange(len(bounds))).astype(np.int32), ids)
                yield pa.record_batch([batch.column("doc_id").slice(done, len(texts)), lists], ["doc_id", "ids"])
                done += len(texts)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(encode, f"doc_id {ordered.schema['doc_id'].dataType.simpleString()}, ids array<int>")
    encoded.withColumn("part", F.spark_partition_id()).write.options(**ORC_OPTIONS).orc(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``part`` of the documents in the files at ``path``; a filter on ``doc_id`` skips stripes."""
    return spark.read.schema("doc_id long, ids array<int>, part int").orc(path)


def token_index(stored: DataFrame) -> DataFrame:
    """Per stored document: ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4"))
            bounds = lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            columns = [batch.column("doc_id"), batch.column("part"), pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "part", "n_tokens", "ids_crc32"])

    rows = stored.select("doc_id", "part", "ids").mapInArrow(measure, "doc_id long, part int, n_tokens long, ids_crc32 long")
    rows = rows.checkpoint()
    # One row per file: their running sum is small, and documents are numbered within their own file only.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("part_start") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return rows.join(parts, "part").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def stored_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to ORC files in the shared folder and index what the files hold."""
    path = f"{shared_dir(spark)}/token-ids-{uuid.uuid4().hex}"
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_ids(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return token_index(read_token_ids(spark, path))

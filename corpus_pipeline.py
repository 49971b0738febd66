"""From raw documents to token ids of a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again for the next stage:

1. documents without a recognisable language go, and those without a language label get one;
2. of each group of near duplicates, the document with the smallest id stays;
3. passages that several places share are cut from the texts;
4. documents that hold a benchmark item go;
5. the remaining texts become token ids.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.decontamination import drop_leaks
from tierlake.llm.language_id import keep_known_languages, train_language_model
from tierlake.llm.row_keys import ROW_KEY, scanned_rows
from tierlake.llm.sentencepiece_codec import encode_texts
from tierlake.llm.shingle_join import near_duplicate_rows
from tierlake.llm.substring_dedup import cut_repeated_passages
from tierlake.plans.lake import shared_dir


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told, by a model of the documents' own labels; a null ``lang`` is filled in."""
    return keep_known_languages(docs, train_language_model(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The row with the smallest id of each near-duplicate component; texts without words have no duplicates."""
    rows = scanned_rows(docs)
    kept = near_duplicate_rows(rows).filter("row_key = first.row_key").select(F.col("row_key").alias(ROW_KEY))
    return rows.join(kept, ROW_KEY, "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, their texts without passages that occur elsewhere too and otherwise unchanged."""
    rows = scanned_rows(docs)
    texts = cut_repeated_passages(rows).select(F.col("row_key").alias(ROW_KEY), "text", "n_removed")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return rows.drop("text").join(texts, ROW_KEY).withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, edited or not."""
    return drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each text."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark items", without_benchmark_items),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``data_dir``; results between them stay in the cluster's shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

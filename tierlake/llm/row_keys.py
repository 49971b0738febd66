"""Keys that tell rows apart where ids are missing or repeated."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tierlake.plans.lake import shared_dir

#: A column of this name holds the key; it is reserved for that.
ROW_KEY = "__row_key"
#: The rows of one file are numbered below this.
FILE_ROWS = 1 << 40


def scanned_rows(table: DataFrame) -> DataFrame:
    """A table just as Spark read it from files, with a key made of the file's number and the row's place in it."""
    try:
        rows = table.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias(ROW_KEY))
    except AnalysisException:  # it comes from elsewhere
        return keyed_rows(table)
    path = F.col(ROW_KEY)["file_path"]
    files = sorted(r[0] for r in rows.select(path).distinct().collect())
    numbers = table.sparkSession.createDataFrame(list(enumerate(files)), "__number long, __path string")
    keyed = rows.join(F.broadcast(numbers), path == F.col("__path"))
    return keyed.withColumn(ROW_KEY, F.col("__number") * FILE_ROWS + F.col(ROW_KEY)["row_index"]).drop("__path", "__number")


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The rows of Parquet files with a key."""
    return scanned_rows(spark.read.parquet(path))


def keyed_rows(documents: DataFrame) -> DataFrame:
    """The documents with a key; where they have none yet, they are stored with one, so that it never changes."""
    if ROW_KEY in documents.columns:
        return documents
    path = f"{shared_dir(documents.sparkSession)}/rows-{uuid.uuid4().hex}"
    documents.withColumn(ROW_KEY, F.monotonically_increasing_id()).write.parquet(path)
    return documents.sparkSession.read.parquet(path)

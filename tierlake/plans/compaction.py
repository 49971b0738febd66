"""Fewer, larger files for partitioned tables that many small loads have filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tierlake.plans.lake import Lake

TARGET_BYTES = 128 << 20


def partition_files(lake: Lake, layer: str, table: str, partition_col: str) -> DataFrame:
    """Rows, data files and their bytes of each partition; reads no data columns."""
    path, size = F.col("_metadata.file_path"), F.col("_metadata.file_size")
    files = lake.read(layer, table).groupBy(partition_col, path.alias("file")).agg(F.count("*").alias("row_count"), F.max(size).alias("bytes"))
    return files.groupBy(partition_col).agg(F.sum("row_count").alias("row_count"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"))


def _wanted(found: Row, target_bytes: int) -> int:
    return max(1, -(-found.bytes // target_bytes))


def compact_partitions(lake: Lake, layer: str, table: str, partition_col: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite each partition that has more files than its bytes need at ``target_bytes`` a file; the rows stay the same.

    A copy of these partitions is made first and stands in for them, for all
    readers of the table's name, while Spark replaces the originals.  A run
    that was stopped is completed from that copy by the next one, or when the
    lake is opened.  Returns ``{partition_col}, row_count, files_before, files_after``.
    """
    lake.finish_rewrites()
    before = {r[partition_col]: r for r in partition_files(lake, layer, table, partition_col).collect()}
    now, rewritten = before, True
    while rewritten:  # merged files may be smaller in all, and so need fewer still
        wanted = {value: _wanted(r, target_bytes) for value, r in now.items() if r.files > _wanted(r, target_bytes)}
        rewritten = bool(wanted)
        if rewritten:
            _rewrite(lake, layer, table, partition_col, wanted)
            now = {r[partition_col]: r for r in partition_files(lake, layer, table, partition_col).collect()}
    if {v: r.row_count for v, r in now.items()} != {v: r.row_count for v, r in before.items()}:
        raise RuntimeError(f"{layer}.{table} changed while its files were merged")
    kind = lake.read(layer, table).schema[partition_col].dataType.simpleString()
    rows = [(value, r.row_count, before[value].files, r.files) for value, r in now.items()]
    return lake.spark.createDataFrame(rows, f"{partition_col} {kind}, row_count bigint, files_before bigint, files_after bigint")


def _rewrite(lake: Lake, layer: str, table: str, partition_col: str, wanted: dict[str, int]) -> None:
    rows = lake.read(layer, table).filter(F.col(partition_col).isin(list(wanted)))
    with lake.rewriting(rows, layer, table, partition_col, list(wanted)) as copy:
        lake.write_partitions(packed(copy, partition_col, wanted), layer, table, partition_col)


def packed(rows: DataFrame, partition_col: str, files: dict[str, int]) -> DataFrame:
    """Stored rows dealt so that writing them by ``partition_col`` gives each value its number of files, of about equal size."""
    tasks, total = [], 0
    for value, count in files.items():
        tasks += [F.lit(value), F.struct(F.lit(total).alias("first"), F.lit(count).alias("count"))]
        total += count
    own = F.create_map(*tasks)[F.col(partition_col)]
    # A row's place in its stored file decides, so that a repeated task deals the same.
    place = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), own["count"])
    return rows.withColumn("__task", (own["first"] + place).cast("int")).repartitionById(total, F.col("__task")).drop("__task")

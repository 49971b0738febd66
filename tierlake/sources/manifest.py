"""The manifest of published monthly files.

One manifest row per published or announced file: ``file_id``, ``period``
('yyyy-MM'), ``uri``, ``published_at`` and ``byte_size``.  A period may be
republished; the latest publication is the period's *current* file.  The
manifest is file-level metadata (one row per file), so the small mapping
from a period range to its current files may be collected to the driver and
turned into literal filters that the Parquet reader can push down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of periods a single load may name; a load is one row per month.
MAX_PERIODS = 100_000


def period_frame(spark: SparkSession, first: str, last: str) -> DataFrame:
    """One row per month of the range, built by Spark (``sequence`` + ``explode``)."""
    start = dt.date.fromisoformat(first + "-01")
    end = dt.date.fromisoformat(last + "-01")
    months = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 month")))
    return spark.range(1).select(months.alias("m")).select(F.date_format("m", "yyyy-MM").alias("period"))


def published(manifest: DataFrame) -> DataFrame:
    """Files that are published and not an empty placeholder.

    ``byte_size`` 0 marks a placeholder; an unknown (NULL) size is not 0.
    """
    return manifest.filter(
        F.col("published_at").isNotNull() & ~F.col("byte_size").eqNullSafe(F.lit(0))
    )


def current_files(manifest: DataFrame, first: str, last: str) -> DataFrame:
    """The current file of each period in ``first..last``.

    Latest ``published_at`` wins; a tie goes to the larger ``file_id``.
    Columns: period, file_id, published_at, byte_size.
    """
    in_range = published(manifest).filter(F.col("period").between(first, last))
    best = F.max(F.struct("published_at", "file_id", "byte_size"))
    return in_range.groupBy("period").agg(best.alias("b")).select(
        "period",
        F.col("b.file_id").alias("file_id"),
        F.col("b.published_at").alias("published_at"),
        F.col("b.byte_size").alias("byte_size"),
    )


def current_file_map(manifest: DataFrame, first: str, last: str) -> dict[int, str]:
    """``{file_id: period}`` of the current files in the range (bounded by the range)."""
    rows = current_files(manifest, first, last).select("file_id", "period").collect()
    if len(rows) > MAX_PERIODS:
        raise ValueError("too many current files for one load")
    return {int(r.file_id): r.period for r in rows}


def period_status(
    spark: SparkSession,
    manifest: DataFrame,
    file_rows: DataFrame,
    first: str,
    last: str,
) -> DataFrame:
    """Outcome of each month of the range: 'ok', 'empty' or 'missing'.

    ``file_rows`` has one row per file that holds rows: ``file_id``,
    ``row_count``.  'ok' needs a current file with rows; 'empty' means the
    period has a published placeholder of size 0 or a published file without
    rows; anything else is 'missing'.  Columns: period, file_id (current file,
    NULL unless ok), status, row_count (NULL unless ok).
    """
    periods = period_frame(spark, first, last)
    cur = current_files(manifest, first, last).select(
        "period", F.col("file_id").alias("cur_id")
    )
    pub = manifest.filter(F.col("published_at").isNotNull() & F.col("period").between(first, last))
    pub = pub.join(file_rows.select("file_id", "row_count"), "file_id", "left")
    has_empty = pub.groupBy("period").agg(
        F.max(
            (F.coalesce(F.col("byte_size"), F.lit(-1)) == 0)
            | F.coalesce(F.col("row_count"), F.lit(0)).eqNullSafe(0)
        ).alias("has_empty")
    )
    cur = cur.join(
        file_rows.select(F.col("file_id").alias("cur_id"), "row_count"), "cur_id", "left"
    )
    out = periods.join(cur, "period", "left").join(has_empty, "period", "left")
    ok = F.col("cur_id").isNotNull() & (F.coalesce(F.col("row_count"), F.lit(0)) > 0)
    status = (
        F.when(ok, "ok")
        .when(F.coalesce(F.col("has_empty"), F.lit(False)), "empty")
        .otherwise("missing")
    )
    return out.select(
        "period",
        F.when(ok, F.col("cur_id")).cast("bigint").alias("file_id"),
        status.alias("status"),
        F.when(ok, F.col("row_count")).cast("bigint").alias("row_count"),
    )

"""Trip-record sources: the stored layouts and the conformed bronze rows.

Each published file belongs to one of two layouts (the older one and the
newer, drifted one).  A layout is read with its own schema, conformed, then
unioned by name, because one scan over files whose types drift cannot be
read with a single schema.  The plan is one scan per layout and no shuffle:
the current-file filter is a literal ``IN`` on ``file_id`` that reaches the
Parquet reader, and the period of each file is a literal map lookup.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.conform import BRONZE_TYPES, align, conform
from tierlake.operators.refine import keep_months
from tierlake.sources.manifest import current_file_map

# The stored trip layouts, older first.
TRIP_LAYOUTS: tuple[str, ...] = ("taxi_trips", "taxi_trips_v2")

# Month range loaded into bronze and the pickup months analysed in silver.
LOAD_FIRST = "2023-01"
LOAD_LAST = "2023-07"
ANALYSED_MONTHS: tuple[str, ...] = ("2023-01", "2023-02", "2023-03", "2023-04", "2023-05")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_files")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")


def read_layouts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """One DataFrame per stored layout, each with its own schema."""
    return [read_table(spark, data_dir, name) for name in TRIP_LAYOUTS]


def all_trip_rows(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Every stored row of every layout (superseded files too), conformed, ``file_id`` kept.

    Selecting ``columns`` first lets each layout's scan read only those.
    """
    parts = []
    for df in read_layouts(spark, data_dir):
        c = align(conform(df), BRONZE_TYPES)
        parts.append(c.select(*columns) if columns else c)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def bronze_of_files(
    layouts: Sequence[DataFrame],
    files: Mapping[int, str],
    period_col: str = "source_period",
    strict: bool = True,
) -> DataFrame:
    """Conformed bronze rows of the given files.

    ``files`` maps each wanted ``file_id`` to its period, which becomes
    ``period_col``.  ``file_id`` itself is not carried into bronze.  Columns
    outside the contract (a future layout's additions) are kept after it.
    """
    if not files:
        raise ValueError("no files to load")
    ids = sorted(files)
    period_of = F.create_map(
        *[x for fid in ids for x in (F.lit(fid).cast("bigint"), F.lit(files[fid]))]
    )
    parts = []
    for df in layouts:
        kept = conform(df.filter(F.col("file_id").isin(ids)), strict=strict)
        kept = kept.withColumn(period_col, period_of[F.col("file_id")])
        parts.append(align(kept, BRONZE_TYPES, drop=("file_id",)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*[c for c in out.columns if c != period_col], period_col)


def current_bronze(
    spark: SparkSession, data_dir: str, first: str = LOAD_FIRST, last: str = LOAD_LAST
) -> DataFrame:
    """Bronze rows of the current file of every period in ``first..last``."""
    files = current_file_map(read_manifest(spark, data_dir), first, last)
    return bronze_of_files(read_layouts(spark, data_dir), files)


def analysed_trips(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] = ANALYSED_MONTHS,
    first: str = LOAD_FIRST,
    last: str = LOAD_LAST,
) -> DataFrame:
    """Trips the reports analyse: bronze rows picked up in ``months``.

    Every bronze column plus ``year_month``; duplicates stay.  The pickup
    month, not the file's month, decides: a late trip delivered in a later
    file counts towards its own month.
    """
    bronze = current_bronze(spark, data_dir, first, last)
    return keep_months(bronze, "tpep_pickup_datetime", "year_month", months)

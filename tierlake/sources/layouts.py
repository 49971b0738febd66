"""Files whose layouts nobody listed beforehand, loaded into one table.

Executors read the files' footers.  Each column gets the narrowest type that
holds every file's values; files of one layout are then read by one scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.conform import TRIP_RENAMES
from tierlake.sources.landing import _fs_and_path

#: Number types from narrow to wide; a later one holds the values of those before it.
WIDENING = ("int", "bigint", "double")
FOOTERS = "path string, place int, column_name string, data_type string"


class ConflictingTypes(ValueError):
    """A column has types in different files that no common type holds."""


def _footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import from_arrow_type

    for pdf in batches:
        rows = []
        for path in pdf["path"]:
            files, name = _fs_and_path(path)
            with files.open_input_file(name) as file:
                schema = pq.read_schema(file)
            rows += [(path, place, f.name, from_arrow_type(f.type, prefer_timestamp_ntz=True).simpleString()) for place, f in enumerate(schema)]
        yield pd.DataFrame(rows, columns=["path", "place", "column_name", "data_type"])


def file_columns(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``path, place, column_name, data_type`` of every column of every file, from the footers."""
    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths)))
    return files.mapInPandas(_footers, FOOTERS)


def merged_type(column: str, types: set[str]) -> str:
    """The narrowest type that holds values of all ``types``."""
    if len(types) == 1:
        return next(iter(types))
    if not types <= set(WIDENING):
        raise ConflictingTypes(f"column {column}: files have it as {', '.join(sorted(types))}")
    return max(types, key=WIDENING.index)


def read_any_layout(spark: SparkSession, paths: Sequence[str], renames: Mapping[str, str] = TRIP_RENAMES) -> DataFrame:
    """All rows of the files in one DataFrame, names in lower case after ``renames`` and null where a file lacks a column.

    Raises ``ConflictingTypes`` before any row is read.  The plan has one scan
    for each distinct layout, not for each file.
    """
    new_names = {old.lower(): new for old, new in renames.items()}
    layouts: dict[str, list] = {}  # footers are file-level metadata
    for r in file_columns(spark, paths).orderBy("path", "place").collect():
        layouts.setdefault(r.path, []).append((r.column_name, new_names.get(r.column_name.lower(), r.column_name.lower()), r.data_type))
    types: dict[str, set[str]] = {}
    for path, columns in layouts.items():
        names = [name for _, name, _ in columns]
        if len(set(names)) < len(names):
            raise ValueError(f"{path} has several columns of one name: {sorted({n for n in names if names.count(n) > 1})}")
        for _, name, kind in columns:
            types.setdefault(name, set()).add(kind)
    merged = {name: merged_type(name, kinds) for name, kinds in types.items()}
    by_layout: dict[tuple, list[str]] = {}
    for path, columns in layouts.items():
        by_layout.setdefault(tuple(columns), []).append(path)
    parts = [
        spark.read.parquet(*same).select([F.col(f"`{stored}`").cast(merged[name]).alias(name) for stored, name, _ in columns])
        for columns, same in by_layout.items()
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows


def column_report(table: DataFrame, columns: DataFrame, renames: Mapping[str, str] = TRIP_RENAMES) -> DataFrame:
    """``column_name, data_type, file_count, value_count`` of a table loaded from files with the given ``file_columns``."""
    spark = table.sparkSession
    new_names = F.create_map(*[F.lit(x) for old, new in renames.items() for x in (old.lower(), new)])
    lower = F.lower("column_name")
    files = columns.groupBy(F.coalesce(new_names[lower], lower).alias("column_name")).agg(F.count_distinct("path").alias("file_count"))
    counts = table.agg(*[F.count(f"`{c}`").alias(c) for c in table.columns]).first()
    values = [(f.name, f.dataType.simpleString(), counts[f.name]) for f in table.schema]
    return spark.createDataFrame(values, "column_name string, data_type string, value_count bigint").join(files, "column_name").select(
        "column_name", "data_type", "file_count", "value_count")

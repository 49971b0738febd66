"""Schema contract for trip records: renames, target types and alignment.

Monthly files drift: the same field is ``Airport_fee`` in one file and
``airport_fee`` in the next, ``VendorID`` is ``int`` in older files and
``bigint`` in newer ones.  ``conform`` maps every layout onto one contract in a
single ``select`` so Catalyst sees one projection, not a stack of renames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Source column names that the trip contract renames (matched ignoring case).
TRIP_RENAMES: dict[str, str] = {
    "VendorID": "vendor_id",
    "RatecodeID": "ratecode_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "Airport_fee": "airport_fee",
}

# Conformed trip columns and their types, in bronze column order.
TRIP_TYPES: dict[str, T.DataType] = {
    "vendor_id": T.LongType(),
    "tpep_pickup_datetime": T.TimestampNTZType(),
    "tpep_dropoff_datetime": T.TimestampNTZType(),
    "passenger_count": T.DoubleType(),
    "trip_distance": T.DoubleType(),
    "ratecode_id": T.DoubleType(),
    "store_and_fwd_flag": T.StringType(),
    "pu_location_id": T.LongType(),
    "do_location_id": T.LongType(),
    "payment_type": T.LongType(),
    "fare_amount": T.DoubleType(),
    "extra": T.DoubleType(),
    "mta_tax": T.DoubleType(),
    "tip_amount": T.DoubleType(),
    "tolls_amount": T.DoubleType(),
    "improvement_surcharge": T.DoubleType(),
    "total_amount": T.DoubleType(),
    "congestion_surcharge": T.DoubleType(),
    "airport_fee": T.DoubleType(),
}

# Bronze carries the dispatch tags of the newer layout as well.
BRONZE_TYPES: dict[str, T.DataType] = {
    **TRIP_TYPES,
    "tags": T.ArrayType(T.StringType()),
}


def resolve_names(columns: list[str], renames: Mapping[str, str]) -> dict[str, str]:
    """Map each input column to its conformed name.

    Matching ignores case, as Spark resolves names.  Two input columns that
    would end up with the same name raise ``ValueError`` instead of silently
    producing an ambiguous schema.
    """
    lowered = {k.lower(): v for k, v in renames.items()}
    out: dict[str, str] = {}
    seen: dict[str, str] = {}
    for c in columns:
        target = lowered.get(c.lower(), c)
        key = target.lower()
        if key in seen:
            raise ValueError(
                f"columns {seen[key]!r} and {c!r} both conform to {target!r}"
            )
        seen[key] = c
        out[c] = target
    return out


def rename_columns(df: DataFrame, renames: Mapping[str, str] = TRIP_RENAMES) -> DataFrame:
    """Rename the contract's columns where present; other columns are untouched."""
    names = resolve_names(df.columns, renames)
    return df.select([F.col(f"`{c}`").alias(n) for c, n in names.items()])


def cast_columns(
    df: DataFrame,
    types: Mapping[str, T.DataType] = TRIP_TYPES,
    strict: bool = True,
) -> DataFrame:
    """Cast present contract columns to their target types, in place.

    ``strict`` uses ``cast`` (a malformed value fails the job under ANSI mode);
    otherwise ``try_cast`` turns it into NULL.
    """
    lowered = {k.lower(): t for k, t in types.items()}
    cols = []
    for field in df.schema.fields:
        target = lowered.get(field.name.lower())
        c = F.col(f"`{field.name}`")
        if target is not None and field.dataType != target:
            c = c.cast(target) if strict else c.try_cast(target)
        cols.append(c.alias(field.name))
    return df.select(cols)


def conform(
    df: DataFrame,
    renames: Mapping[str, str] = TRIP_RENAMES,
    types: Mapping[str, T.DataType] = TRIP_TYPES,
    strict: bool = True,
) -> DataFrame:
    """Rename, then cast, in one projection.  Idempotent; drops and adds nothing."""
    names = resolve_names(df.columns, renames)
    lowered = {k.lower(): t for k, t in types.items()}
    cols = []
    for field in df.schema.fields:
        new = names[field.name]
        target = lowered.get(new.lower())
        c = F.col(f"`{field.name}`")
        if target is not None and field.dataType != target:
            c = c.cast(target) if strict else c.try_cast(target)
        cols.append(c.alias(new))
    return df.select(cols)


def align(
    df: DataFrame,
    types: Mapping[str, T.DataType],
    keep_extra: bool = True,
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Order columns as the contract lists them and fill absent ones with typed NULLs.

    Used before a union of layouts, so each layout contributes the same
    schema and the union is a plain ``UNION ALL`` with no per-row work.
    """
    present = {c.lower(): c for c in df.columns}
    dropped = {d.lower() for d in drop}
    cols = []
    for name, dtype in types.items():
        src = present.get(name.lower())
        cols.append(F.col(f"`{src}`").alias(name) if src else F.lit(None).cast(dtype).alias(name))
    if keep_extra:
        wanted = {n.lower() for n in types}
        cols += [
            F.col(f"`{c}`")
            for c in df.columns
            if c.lower() not in wanted and c.lower() not in dropped
        ]
    return df.select(cols)

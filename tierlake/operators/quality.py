"""Row-level data-quality rules and the expressions they share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fare components that make up total_amount, in the order they are added.
FARE_PARTS: tuple[str, ...] = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Largest difference between total_amount and its parts that is still a match.
TOTAL_TOLERANCE = 0.005


def parts_sum(columns: Sequence[str], parts: Sequence[str] = FARE_PARTS) -> Column:
    """Sum of the fare components; NULL or absent parts count as 0."""
    present = {c.lower(): c for c in columns}
    out = F.lit(0.0)
    for p in parts:
        src = present.get(p.lower())
        out = out + (F.coalesce(F.col(src), F.lit(0.0)) if src else F.lit(0.0))
    return out


def total_mismatch(columns: Sequence[str]) -> Column:
    """True when total_amount is present and differs from its parts by more than a half cent."""
    return F.col("total_amount").isNotNull() & (
        F.abs(F.col("total_amount") - parts_sum(columns)) > TOTAL_TOLERANCE
    )


def validation_rules(columns: Sequence[str]) -> list[tuple[str, Column]]:
    """Row rules of the per-file quality report, as (name, breaks-the-rule) pairs.

    A NULL tested value breaks no rule unless the rule is about NULLs.
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return [
        ("pickup_null", pickup.isNull()),
        ("dropoff_not_after_pickup", pickup.isNotNull() & dropoff.isNotNull() & (dropoff <= pickup)),
        ("negative_total", F.coalesce(F.col("total_amount") < 0, F.lit(False))),
        ("zero_distance", F.coalesce(F.col("trip_distance") == 0, F.lit(False))),
        ("passengers_missing_or_zero",
         F.col("passenger_count").isNull() | (F.col("passenger_count") == 0)),
        ("total_mismatch", F.coalesce(total_mismatch(columns), F.lit(False))),
    ]


def quarantine_reason() -> Column:
    """First rule a bronze row breaks, in order; NULL for a clean row."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return (
        F.when(pickup.isNull(), "pickup_null")
        .when(dropoff.isNull() | (dropoff <= pickup), "dropoff_not_after_pickup")
        .when(F.col("total_amount") < 0, "negative_total")
        .when(F.col("total_amount").isNull(), "total_null")
    )


def unpivot_counts(df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, str]],
                   name_col: str, value_col: str) -> DataFrame:
    """One row per (keys, name) from columns holding per-name counts."""
    arr = F.explode(F.array(*[
        F.struct(F.lit(n).alias(name_col), F.col(c).alias(value_col)) for n, c in pairs
    ]))
    return df.select(*keys, arr.alias("u")).select(*keys, f"u.{name_col}", f"u.{value_col}")

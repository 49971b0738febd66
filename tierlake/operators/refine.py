"""Month keys, filters and projections that refine bronze into silver."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.timekeys import year_month


def derive_month(df: DataFrame, ts_col: str | None, key: str | None) -> DataFrame:
    """Add ``key`` = ``'yyyy-MM'`` of ``ts_col``.

    Does nothing when either argument is unset or when ``key`` already exists:
    an existing key is trusted, even if it disagrees with the timestamp.
    """
    if not ts_col or not key:
        return df
    if key.lower() in {c.lower() for c in df.columns}:
        return df
    return df.withColumn(key, year_month(ts_col))


def filter_in(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values``; NULL never matches."""
    if not column:
        raise ValueError("filter column must be given")
    if not values:
        raise ValueError("filter values must not be empty")
    return df.filter(F.col(column).isin(list(values)))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose ``column`` equals ``value``; NULL never matches."""
    return df.filter(F.col(column) == F.lit(value))


def project_exprs(df: DataFrame, exprs: Sequence[str]) -> DataFrame:
    """Project any Spark SQL expressions."""
    if not exprs:
        raise ValueError("projection list must not be empty")
    return df.selectExpr(*exprs)


def _month_start(period: str) -> dt.datetime:
    y, m = period.split("-")
    return dt.datetime(int(y), int(m), 1)


def _next_month(d: dt.datetime) -> dt.datetime:
    return dt.datetime(d.year + (d.month == 12), d.month % 12 + 1, 1)


def month_ranges(months: Iterable[str]) -> list[tuple[dt.datetime, dt.datetime]]:
    """Collapse 'yyyy-MM' keys into half-open timestamp ranges of consecutive months."""
    starts = sorted({_month_start(m) for m in months})
    ranges: list[tuple[dt.datetime, dt.datetime]] = []
    for s in starts:
        e = _next_month(s)
        if ranges and ranges[-1][1] == s:
            ranges[-1] = (ranges[-1][0], e)
        else:
            ranges.append((s, e))
    return ranges


def ntz_literal(moment: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal built from text, so no session time zone shifts it."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def pickup_range_predicate(ts_col: str, months: Iterable[str]) -> Column:
    """Timestamp range predicate equivalent to ``year_month(ts) IN months``.

    A filter on a derived month string cannot reach the Parquet reader, but
    a range on the stored timestamp can (``PushedFilters``), which lets the
    scan skip row groups and, on a table partitioned by time, whole files.
    """
    preds = [
        (F.col(ts_col) >= ntz_literal(s)) & (F.col(ts_col) < ntz_literal(e))
        for s, e in month_ranges(months)
    ]
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def keep_months(df: DataFrame, ts_col: str, key: str, months: Sequence[str]) -> DataFrame:
    """Add the month key from ``ts_col`` and keep the given months.

    When the key is derived here, a pushable timestamp range is added next to
    the ``IN`` test; an existing key is trusted and filtered as stored.
    """
    if not months:
        raise ValueError("filter values must not be empty")
    derived = key.lower() not in {c.lower() for c in df.columns}
    out = derive_month(df, ts_col, key)
    if derived:
        out = out.filter(pickup_range_predicate(ts_col, months))
    return filter_in(out, key, months)

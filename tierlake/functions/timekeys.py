"""Time-bucket keys taken from stored wall-clock timestamps.

Trip times are ``timestamp_ntz``: wall-clock values with no zone.  Every key
here is derived without a detour through the session time zone, so a 02:30
pickup on a daylight-saving night stays in hour 2 whatever the session zone
is.  ``date_format`` on a ``timestamp_ntz`` would cast it to ``timestamp``
first and shift such values, hence the ``to_date`` step below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock_date(ts: ColumnOrName) -> Column:
    """Calendar date of a wall-clock timestamp (``DateType``)."""
    return F.to_date(_col(ts))


def year_month(ts: ColumnOrName) -> Column:
    """Month key ``'yyyy-MM'`` of a wall-clock timestamp; NULL stays NULL."""
    return F.date_format(wall_clock_date(ts), "yyyy-MM")


def date_string(ts: ColumnOrName) -> Column:
    """Day key ``'yyyy-MM-dd'`` as a string, as the hourly gold table keeps it."""
    return F.date_format(wall_clock_date(ts), "yyyy-MM-dd")


def hour_of_day(ts: ColumnOrName) -> Column:
    """Hour 0 to 23 of the stored wall-clock value."""
    return F.hour(_col(ts))


def iso_weekday(ts: ColumnOrName) -> Column:
    """Weekday of the wall-clock date, 1 = Monday to 7 = Sunday."""
    return (F.weekday(wall_clock_date(ts)) + 1).cast("int")


def duration_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end - start`` in minutes, negative allowed, NULL if either is NULL."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(60_000_000.0)


def hour_start(ts: ColumnOrName) -> Column:
    """Start of the wall-clock hour, still ``timestamp_ntz``.

    ``date_trunc`` would return a zone-aware ``timestamp`` and, in a session
    whose offset is not whole hours, a value off the wall-clock hour.
    """
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def utc_instant(ts: ColumnOrName) -> Column:
    """The wall-clock value read as a UTC instant (``timestamp``).

    Event-time operators (watermarks, ``window``) need ``timestamp``; reading
    the wall clock as UTC keeps hour windows on wall-clock hours in any
    session zone, and daylight-saving nights neither repeat nor skip an hour.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, _col(ts)))

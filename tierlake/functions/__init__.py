"""Column expressions shared by the operators and reports."""
from tierlake.functions.timekeys import (
    date_string,
    duration_minutes,
    hour_of_day,
    hour_start,
    iso_weekday,
    utc_instant,
    wall_clock_date,
    year_month,
)

__all__ = [
    "date_string",
    "duration_minutes",
    "hour_of_day",
    "hour_start",
    "iso_weekday",
    "utc_instant",
    "wall_clock_date",
    "year_month",
]

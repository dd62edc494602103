"""Date arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    make_date,
    make_dt_interval,
    month,
    substring,
    year,
)

from tillwise.functions.numeric import as_column

SECONDS_PER_DAY = 86_400.0


def instant(moment: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional 24-hour days, with microsecond precision."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / SECONDS_PER_DAY


def add_days(moment: Column | str, days: int) -> Column:
    """Add a whole number of 24-hour days to a timestamp."""
    return as_column(moment) + make_dt_interval(lit(days))


def month_number(moment: Column | str) -> Column:
    """Return the month index counted from year 0, so that differences ignore the day of the month."""
    return year(moment) * 12 + month(moment) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index from `month_number`."""
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def month_label(moment: Column | str) -> Column:
    """Format a date or timestamp as `yyyy-MM`."""
    return substring(as_column(moment).cast("date").cast("string"), 1, 7)


def month_starts(start: datetime, end: datetime) -> list[datetime]:
    """Return midnight on the first of each month from `start` (exclusive) to `end` (inclusive)."""
    month_indices = range(start.year * 12 + start.month, end.year * 12 + end.month)
    return [
        datetime(month_index // 12, month_index % 12 + 1, 1)
        for month_index in month_indices
    ]

"""Arithmetic on dates and timezone-naive timestamps.

Source timestamps have no time zone. None of these functions use the session time zone, so results
are consistent across clusters and daylight saving transitions.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

MICROS_PER_HOUR = 3_600_000_000


def local_time(timestamp: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal; `F.lit` alone would attach a time zone."""
    return F.lit(timestamp.isoformat() if timestamp else None).cast("timestamp_ntz")


def month_of(date_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(as_column(date_col).cast("date"), "month")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return calendar days from `start` to `end`, ignoring the time of day; negative if `end` is earlier."""
    return F.datediff(as_column(end).cast("date"), as_column(start).cast("date"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole microseconds from `start` to `end`."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr("INTERVAL 1 MICROSECOND")
    )


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional hours from `start` to `end`."""
    return micros_between(start, end) / MICROS_PER_HOUR

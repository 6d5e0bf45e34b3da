"""Date arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Naive datetimes are treated as UTC, not local time."""
    naive_utc = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return F.lit(naive_utc.isoformat()).cast("timestamp_ntz")


def calendar_day(timestamp_col: str) -> Column:
    """Return the date part of a timestamp."""
    return F.col(timestamp_col).cast("date")


def month_start(timestamp_col: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(calendar_day(timestamp_col), "month")


def calendar_days_between(start: str, end: str) -> Column:
    """Count calendar days from ``start`` to ``end``: 23:59 to 00:01 is one day."""
    return F.datediff(calendar_day(end), calendar_day(start))


def elapsed_hours(start: str, end: str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional hours."""
    seconds = (F.col(end) - F.col(start)).cast("decimal(20,6)")
    return seconds.cast("double") / 3600

"""Duration and month expressions for TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    lit,
    timestamp_diff,
    to_date,
    unix_timestamp,
    year,
)

from cartlake.functions.columns import ColumnLike

HOUR = 3_600
DAY = 24 * HOUR


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; plain ``lit`` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def elapsed(start: ColumnLike, end: ColumnLike, unit: int) -> Column:
    """Return the signed, fractional duration in units of ``HOUR`` or ``DAY``.

    Both timestamps are truncated to whole seconds.
    """
    return (unix_timestamp(end) - unix_timestamp(start)) / unit


def elapsed_precise(start: ColumnLike, end: ColumnLike, unit: int) -> Column:
    """Like ``elapsed``, but with microsecond precision."""
    return timestamp_diff("MICROSECOND", start, end) / (unit * 1_000_000)


def year_month(timestamp: ColumnLike) -> Column:
    """Format a timestamp as the ``yyyy-MM`` join key shared by the marts."""
    return date_format(timestamp, "yyyy-MM")


def month_index(month: ColumnLike) -> Column:
    """Convert a date, timestamp or ``yyyy-MM`` key to a sequential month index."""
    date = to_date(month)
    return year(date) * 12 + F.month(date)

"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone.

``timestampdiff``, ``date_trunc`` and ``unix_micros`` first convert to the session time zone, which
shifts wall-clock times that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.numeric import as_column

MICROS_PER_DAY = 86_400_000_000


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return F.expr(f"INTERVAL {num_days:d} DAYS")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Count the 24-hour days from ``start`` to ``end``, rounding toward negative infinity."""
    elapsed = as_column(end) - as_column(start)
    truncated_days = elapsed.cast("interval day")
    return truncated_days.cast("long") - (elapsed < truncated_days).cast("long")


def epoch_micros(value: Column | str) -> Column:
    """Return microseconds since the Unix epoch, for use in time-based window frames."""
    day = as_column(value).cast("date")
    # Casting an interval to long gives whole seconds, so scale it first to keep microseconds.
    micros_of_day = ((as_column(value) - day.cast("timestamp_ntz")) * 1_000_000).cast(
        "long"
    )
    return F.unix_date(day) * MICROS_PER_DAY + micros_of_day


def month_start(value: Column | str) -> Column:
    """Truncate to the first day of the calendar month."""
    return F.trunc(as_column(value).cast("date"), "month")


def week_start(value: Column | str) -> Column:
    """Truncate to the first day of the week (Monday)."""
    return F.trunc(as_column(value).cast("date"), "week")


def month_index(value: Column | str) -> Column:
    """Return a sequential month index, for computing differences in calendar months."""
    day = as_column(value).cast("date")
    return F.year(day) * 12 + F.month(day)

"""Date and time arithmetic on local timestamps.

All timestamps are ``timestamp_ntz`` and are never converted to a time-zone-aware type, so results do
not depend on the session time zone or on daylight saving time.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    explode,
    lit,
    pmod,
    sequence,
    trunc,
)

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(moment: datetime) -> Column:
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def days_before(as_of: datetime, days: int) -> datetime:
    """Subtract ``days`` days from ``as_of``, keeping the time of day."""
    return as_of - timedelta(days=days)


def day_bounds(as_of: datetime, days_back: int) -> tuple[datetime, datetime]:
    """Return the midnights that start and end the calendar day ``days_back`` days before ``as_of``."""
    start = datetime.combine(days_before(as_of, days_back).date(), time.min)
    return start, start + timedelta(days=1)


def month_bounds(year: int, month: int) -> tuple[datetime, datetime]:
    """Return the start of the given month and the start of the next month."""
    return datetime(year, month, 1), datetime(year + month // 12, month % 12 + 1, 1)


def months_in_range(first: date, last: date) -> list[tuple[int, int]]:
    """Return ``(year, month)`` for each month from ``first`` to ``last`` inclusive."""
    month_indices = range(
        12 * first.year + first.month - 1, 12 * last.year + last.month
    )
    return [(index // 12, index % 12 + 1) for index in month_indices]


def month_start(moment: Column) -> Column:
    return trunc(moment.cast("date"), "month")


def period_label(year: int, month: int) -> str:
    """Format the month label used in exports: year and month without zero padding, e.g. 2024-3."""
    return f"{year}-{month}"


def format_period(moment: Column) -> Column:
    """Format a timestamp column as the ``period_label`` of its month."""
    return concat(
        F.year(moment).cast("string"), lit("-"), F.month(moment).cast("string")
    )


def explode_days(first: date, last: date) -> Column:
    """Generate one row for each day from ``first`` to ``last`` inclusive."""
    return explode(sequence(lit(first), lit(last)))


def hours_between(start: Column, end: Column) -> Column:
    """Return the wall-clock time from ``start`` to ``end`` in fractional hours."""
    return _interval_to_seconds(end - start).cast("double") / 3600


def epoch_micros(moment: Column) -> Column:
    """Return wall-clock microseconds since the epoch, so that durations can be compared exactly."""
    return (
        _interval_to_seconds(moment - timestamp_ntz_literal(EPOCH)) * 1_000_000
    ).cast("bigint")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp_micros: Column, length: timedelta) -> Column:
    """Return the index of the ``length``-wide bucket containing a timestamp. Bucket 0 starts at the epoch."""
    bucket_micros = lit(to_micros(length))
    return call_function(
        "div", timestamp_micros - pmod(timestamp_micros, bucket_micros), bucket_micros
    )


def _interval_to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18, 6)")

"""Time-window filters that jobs and reports use to select requests.

Each filter compares a plain column with literals, so the predicate is pushed down to the Parquet or JDBC scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan

from wardmark.functions.clock import (
    day_bounds,
    days_before,
    timestamp_ntz_literal,
    month_bounds,
)

LOOKBACK_DAYS = 90
REPORTING_DAYS_BACK = 2
RECENT_HOURS = 48


def closed_since(
    requests: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return rows closed strictly after ``as_of`` minus ``days``. There is no upper bound."""
    return requests.filter(
        col("closed_date") > timestamp_ntz_literal(days_before(as_of, days))
    )


def filter_closed_between(
    requests: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return rows closed at or after ``start`` and before ``end``."""
    closed_date = col("closed_date")
    return requests.filter(
        (closed_date >= timestamp_ntz_literal(start))
        & (closed_date < timestamp_ntz_literal(end))
    )


def closed_in_month(requests: DataFrame, year: int, month: int) -> DataFrame:
    return filter_closed_between(requests, *month_bounds(year, month))


def filter_created_between(
    requests: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return rows created at or after ``start`` and before ``end``."""
    created_date = col("created_date")
    return requests.filter(
        (created_date >= timestamp_ntz_literal(start))
        & (created_date < timestamp_ntz_literal(end))
    )


def created_on_day(
    requests: DataFrame, as_of: datetime, days_back: int = REPORTING_DAYS_BACK
) -> DataFrame:
    """Return rows created on the dashboard's reporting day. Both midnight bounds are exclusive."""
    start, end = day_bounds(as_of, days_back)
    created_date = col("created_date")
    return requests.filter(
        (created_date > timestamp_ntz_literal(start))
        & (created_date < timestamp_ntz_literal(end))
    )


def created_recently(
    requests: DataFrame, as_of: datetime, hours: int = RECENT_HOURS
) -> DataFrame:
    """Return rows created after ``as_of`` minus ``hours``, up to and including ``as_of``."""
    start = as_of - timedelta(hours=hours)
    created_date = col("created_date")
    return requests.filter(
        (created_date > timestamp_ntz_literal(start))
        & (created_date <= timestamp_ntz_literal(as_of))
    )


def has_latitude(requests: DataFrame) -> DataFrame:
    """Return rows with a latitude, which the coverage audits expect to be tagged. Longitude is not checked."""
    return requests.filter(col("lat").isNotNull() & ~isnan("lat"))

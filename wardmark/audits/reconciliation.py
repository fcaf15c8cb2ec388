"""Reconcile dashboard counts against the request table and report tag freshness."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
)

from wardmark.operators.filters import created_on_day, created_recently
from wardmark.operators.membership import filter_tags_by_type
from wardmark.reports.dashboard import (
    DASHBOARD_LAYER,
    count_requests_per_district,
    count_request_tag_pairs,
)
from wardmark.scratch import checkpoint


def reconcile_day(requests: DataFrame, tags: DataFrame, as_of: datetime) -> DataFrame:
    """Return a single row with four reconciliation counts for the reporting day.

    The first two must match. The second exceeds the third when requests have multiple tags, and the
    fourth exceeds the third when there are duplicate rows or requests without a community district.
    """
    daily_requests = created_on_day(requests, as_of)
    pair_counts = checkpoint(count_request_tag_pairs(daily_requests, tags))
    counts = [
        sum_daily_counts(count_requests_per_district(pair_counts)),
        count_day_rows(pair_counts),
        count_day_distinct(pair_counts),
        count_day_source(daily_requests),
    ]
    return requests.sparkSession.range(1).select(
        *(df.scalar().alias(df.columns[0]) for df in counts)
    )


def sum_daily_counts(daily_counts: DataFrame) -> DataFrame:
    """Sum the daily aggregate. The total is null for a day with no rows."""
    return daily_counts.agg(F.sum("sr_count").alias("post_join_sr_count"))


def count_day_rows(pair_counts: DataFrame) -> DataFrame:
    """Count the rows in the daily view, given the output of ``count_request_tag_pairs``."""
    return pair_counts.agg(coalesce(F.sum("pairs"), lit(0)).alias("count_srs"))


def count_day_distinct(pair_counts: DataFrame) -> DataFrame:
    """Count the distinct requests in the daily view, given the output of ``count_request_tag_pairs``."""
    return pair_counts.agg(count_distinct("sr_number").alias("post_join_1d_ago"))


def count_day_source(daily_requests: DataFrame) -> DataFrame:
    """Count the day's request rows before any join."""
    return daily_requests.agg(count("*").alias("actual_sr"))


def freshness_report(
    requests: DataFrame, tags: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the row count and creation time range of the 48-hour view."""
    return count_request_tag_pairs(created_recently(requests, as_of), tags).agg(
        coalesce(F.sum("pairs"), lit(0)).alias("sr_count"),
        F.min("earliest_created").alias("earliest_created"),
        F.max("latest_created").alias("latest_created"),
    )


def reconcile_all_days(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Reconcile every day in the history: dashboard_total = source_rows - at_midnight - untagged + extra."""
    created_at = col("created_date")
    created_day = created_at.cast("date")
    request_counts = (
        requests.filter(created_at.isNotNull())
        .groupBy("sr_number", created_day.alias("created_day"))
        .agg(
            count("*").alias("rows"),
            count_if(created_at != created_day.cast("timestamp_ntz")).alias("shown"),
        )
    )
    tag_counts = (
        filter_tags_by_type(tags, DASHBOARD_LAYER)
        .groupBy("sr_number")
        .agg(count("*").alias("tags"))
    )
    return (
        request_counts.join(tag_counts, "sr_number", "left")
        .fillna({"tags": 0})
        .groupBy("created_day")
        .agg(
            F.sum("rows").alias("source_rows"),
            expr("sum(rows - shown) AS at_midnight"),
            expr("sum(if(tags = 0, shown, 0)) AS untagged"),
            expr("sum(shown * greatest(tags - 1, 0)) AS extra"),
            expr("sum(shown * tags) AS dashboard_total"),
        )
    )

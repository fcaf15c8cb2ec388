"""Dashboard views: recent requests joined to their stored community district."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from wardmark.operators.filters import created_on_day, created_recently
from wardmark.operators.layers import CD
from wardmark.operators.membership import filter_tags_by_type
from wardmark.operators.requests import replace_nans_with_null
from wardmark.operators.skew import lookup_join, many_to_many_join
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.operators.tagging import build_membership_rows
from wardmark.tuning import ConfigThreshold

DASHBOARD_LAYER = CD.type

DAY_VIEW = "district_requests_day"
RECENT_VIEW = "district_requests_recent"
COUNTS_VIEW = "district_counts_day"


def district_requests_day(
    requests: DataFrame, tags: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the daily view: the reporting day's requests joined to their stored districts."""
    joined_df = _join_requests_to_tags(created_on_day(requests, as_of), tags)
    return joined_df.select("sr_number", "type", "geoid", "created_date", "lat", "lon")


def district_requests_recent(
    requests: DataFrame, tags: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the 48-hour view. ``expr1`` is the membership row's copy of the request ID."""
    joined_df = _join_requests_to_tags(created_recently(requests, as_of), tags)
    return joined_df.selectExpr(
        "sr_number", "sr_number AS expr1", "geoid", "type", "created_date", "lat", "lon"
    )


def district_counts_day(
    requests: DataFrame, tags: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the daily aggregate: ``sr_count`` is the daily view's row count per stored geoid."""
    return count_requests_per_district(
        count_request_tag_pairs(created_on_day(requests, as_of), tags)
    )


VIEWS = {
    DAY_VIEW: district_requests_day,
    RECENT_VIEW: district_requests_recent,
    COUNTS_VIEW: district_counts_day,
}


def register_view(
    name: str, requests: DataFrame, tags: DataFrame, as_of: datetime
) -> DataFrame:
    """Register one of ``VIEWS`` as a temporary view and return it as a DataFrame."""
    VIEWS[name](requests, tags, as_of).createOrReplaceTempView(name)
    return requests.sparkSession.table(name)


def count_request_tag_pairs(
    requests: DataFrame,
    tags: DataFrame,
    *group_cols: str,
    limit: ConfigThreshold | None = None,
) -> DataFrame:
    """Return each stored tag with its number of matching request rows (``pairs``) and their creation time range.

    Totals match those of the full view, but pre-aggregating avoids a row explosion when both sides have duplicate keys.
    ``group_cols`` are additional request columns to group by. ``limit`` is passed to ``lookup_join``.
    """
    request_counts_df = requests.groupBy("sr_number", *group_cols).agg(
        count("*").alias("pairs"),
        F.min("created_date").alias("earliest_created"),
        F.max("created_date").alias("latest_created"),
    )
    return lookup_join(
        filter_tags_by_type(tags, DASHBOARD_LAYER),
        request_counts_df,
        ["sr_number"],
        limit=limit,
    )


def count_requests_per_district(pair_counts_df: DataFrame) -> DataFrame:
    return pair_counts_df.groupBy("geoid").agg(F.sum("pairs").alias("sr_count"))


def daily_district_counts(
    requests: DataFrame, tags: DataFrame, index: PolygonIndex, as_of: datetime
) -> DataFrame:
    """Count the reporting day's requests per community district, both by spatial join and by stored tag.

    The nightly job tags only closed requests, so ``still_open`` explains much of the difference.
    """
    day_requests_df = created_on_day(requests, as_of)
    spatial_counts_df = (
        build_membership_rows(day_requests_df, index, "closed_date")
        .groupBy("geoid", "sr_number")
        .agg(count("closed_date").alias("closings"))
        .groupBy("geoid")
        .agg(
            count("*").alias("sr_count"),
            count_if(col("closings") == 0).alias("still_open"),
        )
    )
    stored_counts_df = (
        count_request_tag_pairs(day_requests_df, tags)
        .groupBy("geoid")
        .agg(count_distinct("sr_number").alias("stored_count"))
    )
    districts_df = index.districts().select("geoid")
    return (
        districts_df.join(spatial_counts_df, "geoid", "left")
        .join(stored_counts_df, "geoid", "left")
        .fillna(0)
    )


def sample_day(requests: DataFrame, as_of: datetime, size: int = 1000) -> DataFrame:
    """Return the reporting day's first ``size`` rows with all columns, sorted by every column for determinism."""
    return (
        replace_nans_with_null(created_on_day(requests, as_of))
        .orderBy(*requests.columns)
        .limit(size)
    )


def sample_recent(
    requests: DataFrame, tags: DataFrame, as_of: datetime, size: int = 2000
) -> DataFrame:
    """Return the first ``size`` rows of the 48-hour view in a deterministic order."""
    view_df = district_requests_recent(requests, tags, as_of)
    return view_df.orderBy("sr_number", "geoid", "created_date", "lat", "lon").limit(
        size
    )


def _join_requests_to_tags(requests: DataFrame, tags: DataFrame) -> DataFrame:
    projected_df = replace_nans_with_null(
        requests.select("sr_number", "created_date", "lat", "lon")
    )
    return many_to_many_join(
        projected_df, filter_tags_by_type(tags, DASHBOARD_LAYER), "sr_number"
    )

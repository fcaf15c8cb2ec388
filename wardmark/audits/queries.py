"""Entry points that run each audit against the dataset in ``data_dir``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardmark.audits import coverage, reconciliation, request_quality, tag_quality
from wardmark.operators.filters import created_on_day
from wardmark.operators.layers import CD
from wardmark.operators.requests import project_dates_and_point
from wardmark.reports import dashboard
from wardmark.sources.dataset import DEFAULT_AS_OF, Dataset


def requests_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all requests to their stored tags."""
    dataset = Dataset(spark, data_dir)
    return coverage.requests_with_tags(
        project_dates_and_point(dataset.requests), dataset.tags
    )


def untagged_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of requests that have a latitude and are not in the membership table."""
    dataset = Dataset(spark, data_dir)
    return coverage.untagged_not_in(dataset.requests, dataset.tags)


def unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with a latitude and either no membership row or one with a null layer type."""
    dataset = Dataset(spark, data_dir)
    return coverage.unmatched_rows(dataset.requests, dataset.tags)


def count_untagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows returned by ``unmatched_rows``."""
    dataset = Dataset(spark, data_dir)
    return coverage.count_untagged(dataset.requests, dataset.tags)


def untagged_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason each untagged request has no district."""
    dataset = Dataset(spark, data_dir)
    return coverage.untagged_reasons(dataset.requests, dataset.tags, dataset.index())


def monthly_tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of closed requests with stored tags, to reveal months that no run processed."""
    dataset = Dataset(spark, data_dir)
    return coverage.monthly_tag_coverage(dataset.requests, dataset.tags)


def reconcile_day(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the four reconciliation counts for the reporting day side by side."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.reconcile_day(dataset.requests, dataset.tags, as_of)


def sum_daily_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Sum the district counts in the daily aggregate."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.sum_daily_counts(
        dashboard.district_counts_day(dataset.requests, dataset.tags, as_of)
    )


def count_day_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the rows in the daily view."""
    return reconciliation.count_day_rows(
        _count_day_pairs(Dataset(spark, data_dir), as_of)
    )


def count_day_distinct(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the distinct requests in the daily view."""
    return reconciliation.count_day_distinct(
        _count_day_pairs(Dataset(spark, data_dir), as_of)
    )


def count_day_source(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the source request rows for the reporting day, before any join."""
    return reconciliation.count_day_source(
        created_on_day(Dataset(spark, data_dir).requests, as_of)
    )


def freshness_report(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the row count and creation time range of the 48-hour view."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.freshness_report(dataset.requests, dataset.tags, as_of)


def count_recent(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the rows in the 48-hour view."""
    return freshness_report(spark, data_dir, as_of).select("sr_count")


def earliest_recent(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the earliest creation time in the 48-hour view."""
    return freshness_report(spark, data_dir, as_of).select("earliest_created")


def latest_recent(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the latest creation time in the 48-hour view."""
    return freshness_report(spark, data_dir, as_of).select("latest_created")


def reconcile_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source row counts with dashboard totals for every day of history."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.reconcile_all_days(dataset.requests, dataset.tags)


def tag_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale and missing tags by comparing stored tags with those computed from the current boundaries."""
    dataset = Dataset(spark, data_dir)
    return tag_quality.tag_drift_audit(dataset.requests, dataset.tags, dataset.index())


def multi_tagged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests tagged with multiple community districts or precincts."""
    return tag_quality.multi_tagged_requests(Dataset(spark, data_dir).tags)


def review_sample_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of requests, stratified by district."""
    return tag_quality.review_sample_by_district(Dataset(spark, data_dir).tags)


def non_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each request column."""
    return request_quality.non_null_profile(Dataset(spark, data_dir).requests)


def board_versus_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the community board recorded at intake with the district containing the coordinates."""
    dataset = Dataset(spark, data_dir)
    return request_quality.board_versus_polygon(dataset.requests, dataset.index(CD))


def misplaced_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spatial outliers: requests located far from other requests for the same lot."""
    return request_quality.misplaced_points(Dataset(spark, data_dir).requests)


def frequent_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots whose request volume is high enough to skew district metrics."""
    return request_quality.frequent_lots(Dataset(spark, data_dir).requests)


def _count_day_pairs(dataset: Dataset, as_of: datetime) -> DataFrame:
    return dashboard.count_request_tag_pairs(
        created_on_day(dataset.requests, as_of), dataset.tags
    )

"""Entry points that run each report against the dataset in ``data_dir``."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardmark.operators.layers import CD
from wardmark.reports import dashboard, districts, durations, sketches, timelines
from wardmark.sinks.warehouse import Warehouse
from wardmark.sources.dataset import DEFAULT_AS_OF, Dataset


def daily_district_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the reporting day's requests per community district, both by spatial join and by stored tag."""
    dataset = Dataset(spark, data_dir)
    return dashboard.daily_district_counts(
        dataset.requests, dataset.tags, dataset.index(CD), as_of
    )


def district_requests_day(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Register and read the daily view."""
    return scan_view(spark, data_dir, as_of, dashboard.DAY_VIEW)


def district_requests_recent(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Register and read the 48-hour view."""
    return scan_view(spark, data_dir, as_of, dashboard.RECENT_VIEW)


def scan_view(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    name: str = dashboard.COUNTS_VIEW,
) -> DataFrame:
    """Register and read a dashboard view. Defaults to the daily aggregate."""
    dataset = Dataset(spark, data_dir)
    return dashboard.register_view(name, dataset.requests, dataset.tags, as_of)


def sample_day(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return up to 1000 full request rows from the reporting day for manual inspection."""
    return dashboard.sample_day(Dataset(spark, data_dir).requests, as_of)


def sample_recent(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return up to 2000 rows of the 48-hour view for manual inspection."""
    dataset = Dataset(spark, data_dir)
    return dashboard.sample_recent(dataset.requests, dataset.tags, as_of)


def request_district_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the profile table, which has one row per request and one column per layer."""
    dataset = Dataset(spark, data_dir)
    profile_df = districts.request_district_profile(dataset.requests, dataset.tags)
    return Warehouse.trial(spark).save("request_district_profile", profile_df)


def named_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored requests per district and add the district name."""
    dataset = Dataset(spark, data_dir)
    return districts.named_district_counts(
        dataset.tags, dataset.features(*districts.NAMED_LAYERS)
    )


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by layer, district, year and agency, with subtotals."""
    dataset = Dataset(spark, data_dir)
    return districts.district_rollup(dataset.requests, dataset.tags)


def top_complaints_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common complaint types per district, for every layer."""
    dataset = Dataset(spark, data_dir)
    return districts.top_complaints_by_district(dataset.requests, dataset.index())


def district_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crosswalk weights for reallocating metrics between layers."""
    return districts.district_crosswalk(Dataset(spark, data_dir).tags)


def district_daily_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build each community district's daily time series for the past year."""
    dataset = Dataset(spark, data_dir)
    return timelines.district_daily_trend(dataset.requests, dataset.index(CD), as_of)


def open_backlog_by_month(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    first_month: date = date(2000, 1, 1),
) -> DataFrame:
    """Count open requests per community district at the start of each month."""
    dataset = Dataset(spark, data_dir)
    return timelines.open_backlog_by_month(
        dataset.requests, dataset.index(CD), first_month, as_of.date().replace(day=1)
    )


def resolution_time_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact resolution time statistics per stored district."""
    dataset = Dataset(spark, data_dir)
    return durations.resolution_time_by_district(dataset.requests, dataset.tags)


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate resolution time percentiles per community district and agency."""
    dataset = Dataset(spark, data_dir)
    return durations.approx_resolution_quantiles(dataset.requests, dataset.index(CD))


def approx_distinct_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly sketches per district, then estimate distinct requests and lots from the sketches alone."""
    dataset = Dataset(spark, data_dir)
    sketches_df = Warehouse.trial(spark).save(
        "district_sketches",
        sketches.build_yearly_sketches(dataset.requests, dataset.tags),
    )
    return sketches.estimate_distinct_counts(sketches_df)

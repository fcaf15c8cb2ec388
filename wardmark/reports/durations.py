"""Request resolution time statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, percentile_approx, when

from wardmark.functions.clock import hours_between
from wardmark.operators.membership import deduplicate_tags
from wardmark.operators.ranking import compute_order_statistics
from wardmark.operators.requests import get_request_lifetimes
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.operators.tagging import build_membership_rows
from wardmark.sources.schemas import DISTRICT_COLUMNS

ESTIMATED_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def resolution_time_by_district(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute the exact mean, median and 90th percentile of resolution time per stored district."""
    durations_df = with_hours(get_request_lifetimes(requests)).filter(
        "hours IS NOT NULL"
    )
    stats_df = compute_order_statistics(
        durations_df.join(deduplicate_tags(tags), "sr_number"),
        DISTRICT_COLUMNS,
        "hours",
        median_hours=lambda count: ceil(count / 2),
        p90_hours=lambda count: ceil(count * 9 / 10),
    )
    return stats_df.withColumnsRenamed({"count": "requests", "mean": "mean_hours"})


def approx_resolution_quantiles(
    requests: DataFrame, index: PolygonIndex, accuracy: int = 5000
) -> DataFrame:
    """Estimate resolution time percentiles per district and agency using mergeable sketches.

    The rank error is at most 1 / ``accuracy`` of the group size.
    """
    closed_df = requests.filter("agency IS NOT NULL AND closed_date >= created_date")
    durations_df = with_hours(
        build_membership_rows(
            closed_df, index, "agency", "created_date", "closed_date"
        ).distinct()
    )
    percentiles = percentile_approx(
        "hours", list(ESTIMATED_QUANTILES.values()), accuracy
    )
    return durations_df.groupBy("geoid", "agency").agg(
        F.count("*").alias("durations"),
        *(percentiles[i].alias(name) for i, name in enumerate(ESTIMATED_QUANTILES)),
    )


def with_hours(df: DataFrame) -> DataFrame:
    """Add wall-clock ``hours`` from creation to closure; null if the timestamps are missing or out of order."""
    created = col("created_date")
    closed = col("closed_date")
    return df.withColumn(
        "hours", when(closed >= created, hours_between(created, closed))
    )

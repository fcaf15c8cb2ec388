"""Tag coverage audits: find requests without stored tags and classify the cause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from wardmark.functions.clock import month_start
from wardmark.functions.planar import has_valid_coordinates
from wardmark.operators.anti_join import anti_join
from wardmark.operators.filters import has_latitude
from wardmark.operators.layers import DISTRICT_TYPES
from wardmark.operators.membership import filter_complete_tags
from wardmark.operators.requests import project_points
from wardmark.operators.skew import lookup_join, many_to_many_join
from wardmark.operators.spatial_join import PolygonIndex


def requests_with_tags(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Left join requests to their stored tags on ``sr_number``."""
    projected_tags = tags.select(
        "sr_number", col("sr_number").alias("tag_sr_number"), "type", "geoid"
    )
    return many_to_many_join(requests, projected_tags, "sr_number", "left")


def untagged_requests(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Return request rows that have a latitude and no matching row in ``tags``."""
    return _anti_join_tags(has_latitude(requests), tags)


def untagged_not_in(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Return ``untagged_requests`` with SQL ``NOT IN`` semantics: a null id in ``tags`` empties the result.

    Spark executes a native ``NOT IN`` by broadcasting the entire membership table, so this uses an
    anti join and a single existence check for a null id instead.
    """
    return untagged_requests(requests, tags).filter(
        ~tags.filter("sr_number IS NULL").exists()
    )


def unmatched_rows(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the rows of ``requests_with_tags`` that have a latitude and a null ``type``."""
    # Tags with a non-null type only matter for the anti join, so join only requests that have a null-type tag.
    null_type_tags = tags.filter("type IS NULL")
    null_type_requests = lookup_join(
        has_latitude(requests),
        null_type_tags.select("sr_number").distinct(),
        ["sr_number"],
        "left_semi",
    )
    return requests_with_tags(null_type_requests, null_type_tags).unionByName(
        untagged_requests(requests, tags), allowMissingColumns=True
    )


def count_untagged(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Count ``unmatched_rows``, pre-aggregating both sides by request to avoid join fan-out."""
    request_counts = (
        has_latitude(requests).groupBy("sr_number").agg(count("*").alias("rows"))
    )
    null_type_counts = tags.groupBy("sr_number").agg(
        count_if(col("type").isNull()).alias("untyped")
    )
    total = F.sum(col("rows") * coalesce("untyped", lit(1)))
    return request_counts.join(null_type_counts, "sr_number", "left").agg(
        coalesce(total, lit(0)).alias("untagged")
    )


def untagged_reasons(
    requests: DataFrame, tags: DataFrame, index: PolygonIndex
) -> DataFrame:
    """Return one row per request without a complete tag, with the first ``reason`` that applies.

    ``no_point`` and ``outside`` cannot be fixed by a repair. The nightly job skips ``open`` requests;
    ``missed`` requests are those it should have tagged.
    """
    untagged = _anti_join_tags(
        project_points(requests, "created_date", "closed_date"),
        filter_complete_tags(tags),
    )
    reason = (
        when(count_if(has_valid_coordinates()) == 0, "no_point")
        .when(count("geoid") == 0, "outside")
        .when(count("closed_date") == 0, "open")
        .otherwise("missed")
    )
    return (
        index.tag(untagged, keep_unmatched=True)
        .groupBy("sr_number")
        .agg(reason.alias("reason"), F.min("created_date").alias("created_date"))
    )


def monthly_tag_coverage(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute the share of requests with valid coordinates that have a stored tag, by month closed and layer."""
    closed_requests = (
        requests.filter(has_valid_coordinates() & col("closed_date").isNotNull())
        .select("sr_number", month_start(col("closed_date")).alias("month_start"))
        .distinct()
    )
    layer_flags = (
        filter_complete_tags(tags)
        .groupBy("sr_number")
        .agg(*(bool_or(col("type") == layer).alias(layer) for layer in DISTRICT_TYPES))
    )
    return (
        closed_requests.join(layer_flags, "sr_number", "left")
        .groupBy("month_start")
        .agg(
            count("*").alias("requests"),
            *(count_if(layer).alias(layer) for layer in DISTRICT_TYPES),
        )
        .unpivot(["month_start", "requests"], DISTRICT_TYPES, "type", "tagged")
        .selectExpr(
            "month_start", "type", "requests", "tagged", "tagged / requests AS share"
        )
    )


def _anti_join_tags(requests: DataFrame, tags: DataFrame) -> DataFrame:
    return anti_join(requests, tags, "sr_number")

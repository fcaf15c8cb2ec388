"""Set operations on membership rows. Stored tags may contain duplicates and nulls; new tags never do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from wardmark.operators.ranking import keep_latest, with_position
from wardmark.operators.skew import lookup_join, spread_join
from wardmark.scratch import checkpoint
from wardmark.sources.schemas import TAG_COLUMNS

# A merge replaces a request's tags one layer at a time.
MERGE_KEY = ("sr_number", "type")


def filter_complete_tags(tags: DataFrame) -> DataFrame:
    """Drop membership rows with a null in any tag column, keeping duplicates."""
    return tags.filter(
        "sr_number IS NOT NULL AND type IS NOT NULL AND geoid IS NOT NULL"
    )


def deduplicate_tags(tags: DataFrame) -> DataFrame:
    """Return the distinct membership rows that contain no nulls."""
    return filter_complete_tags(tags).select(*TAG_COLUMNS).distinct()


def filter_tags_by_type(tags: DataFrame, layer_type: str) -> DataFrame:
    return tags.filter(col("type") == layer_type)


def with_stored_districts(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Join each request row to its distinct stored districts, adding ``type`` and ``geoid``."""
    return spread_join(requests, deduplicate_tags(tags), ["sr_number"])


def find_missing_tags(stored_tags: DataFrame, staged_tags: DataFrame) -> DataFrame:
    """Return the staged tags that are not stored yet. A small batch is looked up without shuffling ``stored_tags``."""
    staged_tags = checkpoint(deduplicate_tags(staged_tags))
    existing_tags = lookup_join(
        stored_tags.select(*TAG_COLUMNS), staged_tags, TAG_COLUMNS, "left_semi"
    )
    return staged_tags.join(existing_tags.distinct(), TAG_COLUMNS, "left_anti")


def drop_superseded_tags(
    tags: DataFrame, stored_tags: DataFrame, version_column: str
) -> DataFrame:
    """Drop the rows from ``get_latest_tags`` whose request and layer are already stored with a newer version."""
    tags = checkpoint(tags)
    incoming_versions = tags.select(*MERGE_KEY, col(version_column).alias("_offered"))
    newer_tags = lookup_join(
        stored_tags,
        incoming_versions,
        MERGE_KEY,
        "left_semi",
        col(version_column) > col("_offered"),
    )
    return tags.join(newer_tags, list(MERGE_KEY), "left_anti")


def get_latest_tags(tags: DataFrame, version_column: str) -> DataFrame:
    """Return the distinct tags of the latest version for each request and layer, including ``version_column``.

    Merging these once gives the same table as merging each version in order.
    """
    return keep_latest(
        filter_complete_tags(tags).select(*TAG_COLUMNS, version_column),
        MERGE_KEY,
        version_column,
    ).distinct()


def sort_membership(tags: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` ordered by request, geoid and type. All sort as strings, with nulls last."""
    order_by = [asc_nulls_last(name) for name in ("sr_number", "geoid", "type")]
    return with_position(tags.select(*TAG_COLUMNS), order_by).select(
        "position", *TAG_COLUMNS
    )

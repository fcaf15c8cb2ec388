"""Data quality checks for the stored tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, lit, xxhash64

from wardmark.functions.text import join_distinct_values
from wardmark.operators.layers import CD, PD
from wardmark.operators.membership import filter_complete_tags, deduplicate_tags
from wardmark.operators.ranking import top_n_per_group
from wardmark.operators.requests import project_points
from wardmark.operators.skew import spread_join
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.sources.schemas import DISTRICT_COLUMNS, TAG_COLUMNS

# These layers cover the land without overlaps, so a request should fall in exactly one district of each.
TILING_TYPES = (CD.type, PD.type)


def tag_drift_audit(
    requests: DataFrame, tags: DataFrame, index: PolygonIndex
) -> DataFrame:
    """Recompute tags for existing requests that have stored tags, and report the ``stale`` and ``missing`` ones."""
    stored_tags = filter_complete_tags(tags)
    stored_ids = stored_tags.select("sr_number").distinct()
    audited_points = spread_join(
        project_points(requests), stored_ids, ["sr_number"], "left_semi"
    )
    # Keep unmatched rows so that their requests are still recognised as existing.
    recomputed_tags = index.tag(audited_points, keep_unmatched=True)

    combined_tags = stored_tags.select(
        *TAG_COLUMNS, lit(False).alias("is_fresh")
    ).unionByName(recomputed_tags.select(*TAG_COLUMNS, lit(True).alias("is_fresh")))
    return (
        combined_tags.groupBy(*TAG_COLUMNS)
        .agg(
            bool_or("is_fresh").alias("fresh"),
            bool_or(~col("is_fresh")).alias("stored"),
        )
        .withColumn("known", bool_or("fresh").over(Window.partitionBy("sr_number")))
        .filter("known AND fresh != stored AND type IS NOT NULL")
        .selectExpr(*TAG_COLUMNS, "if(stored, 'stale', 'missing') AS finding")
    )


def multi_tagged_requests(tags: DataFrame) -> DataFrame:
    """Return the requests with multiple tag rows in a tiling layer. These inflate the layer's district totals."""
    return (
        filter_complete_tags(tags)
        .filter(col("type").isin(*TILING_TYPES))
        .groupBy("sr_number", "type")
        .agg(
            count("*").alias("stored_rows"),
            F.size(collect_set("geoid")).cast("bigint").alias("districts"),
            join_distinct_values(col("geoid")).alias("geoids"),
        )
        .filter("stored_rows > 1")
    )


def review_sample_by_district(
    tags: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` requests from each district for manual review.

    Requests are ordered by a hash, so the sample depends on ``seed`` but not on row order or duplicates.
    """
    distinct_tags = deduplicate_tags(tags)
    hash_order = [xxhash64(lit(seed), "type", "geoid", "sr_number"), col("sr_number")]
    sample = top_n_per_group(
        distinct_tags, DISTRICT_COLUMNS, hash_order, size, "draw_no"
    )
    populations = distinct_tags.groupBy(*DISTRICT_COLUMNS).agg(
        count("*").alias("population")
    )
    return sample.join(populations, DISTRICT_COLUMNS).select(
        *DISTRICT_COLUMNS, "draw_no", "sr_number", "population"
    )

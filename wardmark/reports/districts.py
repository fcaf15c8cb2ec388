"""Request counts per district."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    trim,
    upper,
    when,
)

from wardmark.functions.text import join_distinct_values, strip_text
from wardmark.operators.layers import BID, CBD, CD, DISTRICT_TYPES, PD
from wardmark.operators.membership import filter_complete_tags, with_stored_districts
from wardmark.operators.ranking import top_n_per_group
from wardmark.operators.requests import get_request_lifetimes
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.operators.tagging import build_membership_rows
from wardmark.scratch import checkpoint
from wardmark.sources.schemas import DISTRICT_COLUMNS

# The layers that have a lookup table.
NAMED_LAYERS = (BID, CBD, CD, PD)

ROLLUP_LEVELS = ("type", "geoid", "created_year", "agency")


def request_district_profile(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Pivot tags to one row per request and one column per layer, so reports can join without fan-out."""
    pivoted_df = (
        filter_complete_tags(tags)
        .groupBy("sr_number")
        .agg(
            *(
                join_distinct_values(when(col("type") == layer, col("geoid"))).alias(
                    layer.lower()
                )
                for layer in DISTRICT_TYPES
            )
        )
    )
    return get_request_lifetimes(requests).join(pivoted_df, "sr_number", "left")


def named_district_counts(tags: DataFrame, features: DataFrame) -> DataFrame:
    """Count stored requests per district and add its name, including empty districts and unmatched tags.

    Geoids are trimmed in lookup tables but not in membership rows, so the join key is trimmed on both sides.
    """
    has_lookup = col("type").isin([spec.type for spec in NAMED_LAYERS])
    district_key = ["type", strip_text(col("geoid")).alias("geoid")]
    grouped_features = features.filter(has_lookup).groupBy(*district_key)
    grouped_tags = filter_complete_tags(tags).filter(has_lookup).groupBy(*district_key)
    names_df = grouped_features.agg(
        F.min("name").alias("name"), lit(True).alias("known")
    )
    counts_df = grouped_tags.agg(count_distinct("sr_number").alias("requests"))
    return (
        names_df.join(counts_df, DISTRICT_COLUMNS, "full")
        .fillna({"known": False, "requests": 0})
        .select(*DISTRICT_COLUMNS, "known", "name", "requests")
    )


def district_rollup(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Count distinct requests by layer, district, year and agency, with subtotals at every ``depth``."""
    facts_df = requests.selectExpr(
        "sr_number",
        "year(created_date) AS created_year",
        "agency",
        "closed_date IS NOT NULL AS is_closed",
    )
    depth = col("depth")
    group_cols = [
        when(depth > level, col(name)).alias(name)
        for level, name in enumerate(ROLLUP_LEVELS)
    ]
    # Unlike ROLLUP, explode preserves the join's partitioning, so deduplicating requests needs no extra shuffle.
    deduplicated_df = (
        with_stored_districts(facts_df, tags)
        .withColumn("depth", explode(lit(list(range(len(ROLLUP_LEVELS) + 1)))))
        .groupBy("sr_number", "depth", *group_cols)
        .agg(bool_or("is_closed").alias("is_closed"))
    )
    total_placeholder_df = requests.sparkSession.range(1).select(lit(0).alias("depth"))
    return (
        deduplicated_df.unionByName(total_placeholder_df, allowMissingColumns=True)
        .groupBy("depth", *ROLLUP_LEVELS)
        .agg(
            count("sr_number").alias("requests"),
            count_if("is_closed").alias("closed_requests"),
        )
    )


def top_complaints_by_district(
    requests: DataFrame, index: PolygonIndex, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` most common complaint types per district, ignoring case and surrounding spaces."""
    normalized_df = requests.withColumn("complaint", trim(upper("customer_ct"))).filter(
        "complaint != ''"
    )
    counts_df = checkpoint(
        build_membership_rows(normalized_df, index, "complaint")
        .groupBy(*DISTRICT_COLUMNS, "complaint")
        .agg(count_distinct("sr_number").alias("requests"))
    )
    totals_df = counts_df.groupBy(*DISTRICT_COLUMNS).agg(
        F.sum("requests").alias("total")
    )
    top_df = top_n_per_group(
        counts_df,
        DISTRICT_COLUMNS,
        [desc("requests"), col("complaint")],
        top_n,
        "place",
    )
    return top_df.join(totals_df, DISTRICT_COLUMNS).selectExpr(
        *DISTRICT_COLUMNS, "place", "complaint", "requests", "requests / total AS share"
    )


def district_crosswalk(tags: DataFrame) -> DataFrame:
    """Compute crosswalk weights between districts of different layers, based on shared requests.

    Requests are pre-aggregated by their set of districts, so district pairs are generated once per
    distinct combination rather than once per request.
    """
    combinations_df = checkpoint(
        filter_complete_tags(tags)
        .groupBy("sr_number")
        .agg(sort_array(collect_set(struct(*DISTRICT_COLUMNS))).alias("districts"))
        .groupBy("districts")
        .agg(count("*").alias("requests"))
    )
    source_cols = ["from_type", "from_geoid"]
    target_cols = ["to_type", "to_geoid"]
    sources_df = combinations_df.select("*", inline("districts").alias(*source_cols))
    source_totals_df = sources_df.groupBy(*source_cols).agg(
        F.sum("requests").alias("from_requests")
    )
    return (
        sources_df.select("*", inline("districts").alias(*target_cols))
        .filter("from_type != to_type")
        .groupBy(*source_cols, *target_cols)
        .agg(F.sum("requests").alias("shared"))
        .join(source_totals_df, source_cols)
        .withColumn("weight", col("shared") / col("from_requests"))
    )

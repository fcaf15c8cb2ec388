"""Occasional maintenance jobs that rewrite the entire membership table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, expr, lit, when

from wardmark.operators.skew import lookup_join, spread_join
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.operators.tagging import build_membership_rows
from wardmark.scratch import checkpoint
from wardmark.sinks.membership_table import LINEAGE_COLUMNS
from wardmark.sinks.warehouse import Warehouse
from wardmark.sources.schemas import DISTRICT_COLUMNS, TAG_COLUMNS


def clean_membership(
    warehouse: Warehouse, tags: DataFrame, requests: DataFrame, features: DataFrame
) -> DataFrame:
    """Overwrite the membership table with the valid, deduplicated rows of ``tags`` and quarantine the invalid ones.

    Rows already in the table keep their lineage columns. Returns every distinct row with its occurrence count
    (``copies``) and validation result (``verdict``).
    """
    validated_tags = checkpoint(validate_tags(tags, requests, features))
    warehouse.save("quarantine/membership", validated_tags.filter("verdict != 'ok'"))
    table = warehouse.membership()
    tags_with_lineage = table.read_with_origins().dropna("all", subset=LINEAGE_COLUMNS)
    lineage = tags_with_lineage.groupBy(*TAG_COLUMNS).agg(
        *(F.max(name).alias(name) for name in LINEAGE_COLUMNS)
    )
    table.replace(
        validated_tags.filter("verdict = 'ok'").join(lineage, TAG_COLUMNS, "left")
    )
    return validated_tags


def validate_tags(
    tags: DataFrame, requests: DataFrame, features: DataFrame
) -> DataFrame:
    """Classify each distinct row as ``incomplete``, ``unknown_request``, ``unknown_district`` or ``ok``."""
    known_requests = requests.select(
        "sr_number", lit(True).alias("request_known")
    ).distinct()
    known_districts = features.select(
        *DISTRICT_COLUMNS, lit(True).alias("district_known")
    ).distinct()
    flagged_tags = lookup_join(tags, known_districts, DISTRICT_COLUMNS, "left")
    verdict = (
        when(expr("sr_number IS NULL OR type IS NULL OR geoid IS NULL"), "incomplete")
        .when(col("request_known").isNull(), "unknown_request")
        .when(col("district_known").isNull(), "unknown_district")
        .otherwise("ok")
    )
    return (
        spread_join(flagged_tags, known_requests, ["sr_number"], "left")
        .groupBy(*TAG_COLUMNS, verdict.alias("verdict"))
        .agg(count("*").alias("copies"))
        .select(*TAG_COLUMNS, "copies", "verdict")
    )


def retag_after_boundary_change(
    warehouse: Warehouse,
    requests: DataFrame,
    old_features: DataFrame,
    new_features: DataFrame,
) -> DataFrame:
    """Retag all requests with the new boundaries, and write the membership and a diff of tags ``gained`` and ``lost``.

    The live membership table is not modified. Returns the saved diff.
    """
    old_index = PolygonIndex.build(old_features)
    new_index = PolygonIndex.build(new_features)
    old_tags = build_membership_rows(requests, old_index)
    new_tags = warehouse.save(
        "next_edition/membership", build_membership_rows(requests, new_index).distinct()
    )
    tag_diff = (
        old_tags.withColumn("is_new", lit(False))
        .unionByName(new_tags.withColumn("is_new", lit(True)))
        .groupBy(*TAG_COLUMNS)
        .agg(bool_and("is_new").alias("only_new"), bool_or("is_new").alias("in_new"))
        .filter("only_new OR NOT in_new")
        .selectExpr(*TAG_COLUMNS, "if(only_new, 'gained', 'lost') AS change")
    )
    return warehouse.save("next_edition/changes", tag_diff)

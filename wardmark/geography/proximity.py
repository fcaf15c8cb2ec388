"""Proximity analyses for requests that lie near a district but outside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, count_if, lit

from wardmark.operators.edge_joins import join_edges_within_radius
from wardmark.operators.layers import edges
from wardmark.operators.requests import make_points
from wardmark.operators.skew import lookup_join, spread_join
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.scratch import checkpoint
from wardmark.sources.schemas import DISTRICT_COLUMNS, TAG_COLUMNS

# Distances that differ by at most this much are treated as a tie, broken by the smallest geoid.
TIE_TOLERANCE_M = 0.001


def nearest_district(
    requests: DataFrame, index: PolygonIndex, within_m: float = 1000
) -> DataFrame:
    """Return the nearest district and its distance for each geocoded request outside all districts of one layer.

    Both are null if no district is within ``within_m``.
    """
    unmatched_points = checkpoint(
        _find_unmatched_request_points(make_points(requests), index.materialized())
    )
    min_distance = F.min("distance_m").over(Window.partitionBy("sr_number"))
    nearest = (
        join_edges_within_radius(
            unmatched_points, edges(index.features, "geoid"), within_m + TIE_TOLERANCE_M
        )
        .groupBy("sr_number", "geoid")
        .agg(F.min("distance_m").alias("distance_m"))
        .withColumn("excess_m", col("distance_m") - min_distance)
        .filter(col("excess_m") <= TIE_TOLERANCE_M)
        .groupBy("sr_number")
        .agg(F.min("geoid").alias("geoid"), F.min("distance_m").alias("distance_m"))
        .filter(col("distance_m") <= within_m)
    )
    return (
        unmatched_points.select("sr_number")
        .distinct()
        .join(nearest, "sr_number", "left")
    )


def requests_near_districts(
    requests: DataFrame, index: PolygonIndex, within_m: float = 150
) -> DataFrame:
    """Count the requests ``inside`` each district and those ``nearby`` (outside, within ``within_m`` of an edge)."""
    points = make_points(requests)
    inside_tags = index.tag(points).select(*TAG_COLUMNS, lit(True).alias("is_inside"))
    near_boundary = join_edges_within_radius(
        points, edges(index.features, *DISTRICT_COLUMNS), within_m
    )
    counts = (
        inside_tags.union(near_boundary.select(*TAG_COLUMNS, lit(False)))
        .groupBy(*TAG_COLUMNS)
        .agg(bool_or("is_inside").alias("is_inside"))
        .groupBy(*DISTRICT_COLUMNS)
        .agg(
            count_if("is_inside").alias("inside"),
            count_if(~col("is_inside")).alias("nearby"),
        )
    )
    return index.districts().join(counts, DISTRICT_COLUMNS, "left").fillna(0)


def border_requests(
    requests: DataFrame, index: PolygonIndex, within_m: float = 25
) -> DataFrame:
    """Count each district's requests within ``within_m`` of each ``neighbour`` in the same layer.

    A geocoding error of that size could have assigned these requests to the wrong district.
    """
    neighbour_edges = edges(index.features, "geoid").withColumnRenamed(
        "geoid", "neighbour"
    )
    near_boundary = join_edges_within_radius(
        make_points(requests), neighbour_edges, within_m, index.cells_per_degree
    )
    return (
        index.tag(near_boundary.select("sr_number", "lon", "lat", "neighbour"))
        .filter("geoid != neighbour")
        .groupBy("geoid", "neighbour")
        .agg(count_distinct("sr_number").alias("requests"))
    )


def _find_unmatched_request_points(points: DataFrame, index: PolygonIndex) -> DataFrame:
    """Return the points of requests with no point in any district, shuffling only requests with an unmatched point."""
    unmatched_points = (
        index.tag(points, keep_unmatched=True)
        .filter("geoid IS NULL")
        .select(*points.columns)
    )
    unmatched_points = checkpoint(unmatched_points.distinct())
    candidate_points = lookup_join(
        points,
        unmatched_points.select("sr_number").distinct(),
        ["sr_number"],
        "left_semi",
    )
    matched_ids = index.tag(candidate_points).select("sr_number").distinct()
    return spread_join(unmatched_points, matched_ids, ["sr_number"], "left_anti")

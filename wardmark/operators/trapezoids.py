"""Decompose polygons into disjoint trapezoids, so that areas and intersections are exact sums.

A region is split into horizontal slices at the y coordinate of every vertex and edge crossing. Edges do
not cross within a slice, so sorting them from west to east determines which intervals between them are
covered. The result does not depend on ring orientation or nesting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    lead,
    least,
    row_number,
    struct,
    when,
)

from wardmark.functions.planar import Edge, explode_grid_indices, grid_index
from wardmark.operators.edge_joins import find_edge_crossings
from wardmark.operators.layers import edges
from wardmark.operators.spatial_join import PolygonIndex


def decompose_into_trapezoids(
    index: PolygonIndex, region_cols: Sequence[str]
) -> DataFrame:
    """Decompose the union of each region's features into trapezoids.

    Each row has the ``region_cols`` and a ``piece`` struct, which holds the trapezoid's ``south`` and
    ``north`` y bounds and the x coordinates of its corners: ``sw``, ``nw``, ``se``, ``ne``.
    """
    sliced_edges = _slice_edges(index, region_cols)
    midpoint_order = expr("x_south + x_north")
    feature_window = Window.partitionBy(*region_cols, "south", "feature_id").orderBy(
        midpoint_order
    )
    region_window = Window.partitionBy(*region_cols, "south").orderBy(
        midpoint_order, desc("enters")
    )

    # From west to east, a feature's edges alternate between entry and exit. The union is where depth is positive.
    boundary_edges = (
        sliced_edges.repartition(*region_cols, "south")
        .withColumn("enters", row_number().over(feature_window) % 2)
        .withColumn(
            "depth",
            F.sum(2 * col("enters") - 1).over(
                region_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter("depth = enters")
    )
    trapezoid = struct(
        "south",
        "north",
        col("x_south").alias("sw"),
        col("x_north").alias("nw"),
        lead("x_south").over(region_window).alias("se"),
        lead("x_north").over(region_window).alias("ne"),
    )
    return (
        boundary_edges.withColumn("piece", trapezoid)
        .filter("enters = 1")
        .select(*region_cols, "piece")
    )


def area(trapezoid: Column) -> Column:
    """Return the area of a trapezoid in square degrees."""
    base_sum = (trapezoid["se"] - trapezoid["sw"]) + (trapezoid["ne"] - trapezoid["nw"])
    return base_sum / 2 * (trapezoid["north"] - trapezoid["south"])


def compute_intersection_areas(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute the intersection ``area`` of each pair of trapezoids ``a`` and ``b``, whose y ranges must overlap."""

    def interpolate_x_sql(trapezoid: str, side: str, y: str) -> str:
        fraction = (
            f"({y} - {trapezoid}.south) / ({trapezoid}.north - {trapezoid}.south)"
        )
        return f"({trapezoid}.s{side} + {fraction} * ({trapezoid}.n{side} - {trapezoid}.s{side}))"

    # With p(v) = max(v, 0), the intersection width is p(ae - bw) - p(ae - be) - p(aw - bw) + p(aw - be).
    signs = {"ew": 1, "ee": -1, "ww": -1, "we": 1}
    gaps = pairs.selectExpr(
        "*", "greatest(a.south, b.south) AS low", "least(a.north, b.north) AS high"
    ).selectExpr(
        *extra_cols,
        "high - low AS height",
        *(
            f"{interpolate_x_sql('a', a, y)} - {interpolate_x_sql('b', b, y)} AS {a}{b}_{y}"
            for a, b in signs
            for y in ("low", "high")
        ),
    )
    width = sum(
        sign * _mean_positive_part(col(f"{gap}_low"), col(f"{gap}_high"))
        for gap, sign in signs.items()
    )
    return gaps.select(*extra_cols, (width * col("height")).alias("area"))


def _mean_positive_part(start: Column, end: Column) -> Column:
    """Return the mean of max(v, 0) as v varies linearly from ``start`` to ``end``."""
    low = least(start, end)
    high = greatest(start, end)
    return (
        when(low >= 0, (low + high) / 2)
        .when(high > 0, high * high / (2 * (high - low)))
        .otherwise(0.0)
    )


def _slice_edges(index: PolygonIndex, region_cols: Sequence[str]) -> DataFrame:
    """Return one row per non-horizontal edge and slice it spans, with its x at the slice's south and north bounds."""
    scale, edge = index.cells_per_degree, Edge.of()
    feature_edges = edges(index.features, *dict.fromkeys(["feature_id", *region_cols]))
    y_coords = feature_edges.select(*region_cols, "y1").union(
        find_edge_crossings(feature_edges, region_cols, scale).select(*region_cols, "y")
    )
    slices = (
        y_coords.toDF(*region_cols, "south")
        .distinct()
        .withColumn(
            "north",
            lead("south").over(Window.partitionBy(*region_cols).orderBy("south")),
        )
        .withColumn("row", grid_index(col("south"), scale))
    )
    south, north = col("south"), col("north")
    return (
        feature_edges.withColumn(
            "row", explode_grid_indices(edge.south, edge.north, scale)
        )
        .join(slices, [*region_cols, "row"])
        .filter((edge.south <= south) & (south < edge.north))
        .withColumns({"x_south": edge.x_at(south), "x_north": edge.x_at(north)})
    )

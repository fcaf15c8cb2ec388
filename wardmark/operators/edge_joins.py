"""Edge-to-edge and point-to-edge spatial joins that use grid cells as the join key to limit candidate pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, struct, when

from wardmark.functions.planar import (
    EDGE_COLUMNS,
    METRES_PER_DEGREE_EAST,
    METRES_PER_DEGREE_NORTH,
    Edge,
    explode_grid_indices,
)
from wardmark.operators.grid import CELL_COLUMNS, explode_edges_to_cells, with_cell
from wardmark.operators.skew import lookup_join

# Pad the search radius so that floating-point error cannot exclude a point at exactly that distance.
_RADIUS_PADDING_FACTOR = 1.0001


def index_edges_by_cell(
    edges: DataFrame, cells_per_unit: Column | float, edge_col: str, *keep_cols: str
) -> DataFrame:
    """Return one row per edge and cell it passes through, with the edge in a struct column named ``edge_col``."""
    return explode_edges_to_cells(edges, cells_per_unit).select(
        *keep_cols, *CELL_COLUMNS, struct(*EDGE_COLUMNS).alias(edge_col)
    )


def find_edge_crossings(
    edges: DataFrame, group_cols: Sequence[str], cells_per_unit: Column | float
) -> DataFrame:
    """Find crossings between edges in the same group, excluding intersections at an endpoint of either edge.

    Returns ``group_cols``, the two edges as ``a`` and ``b``, and the intersection point as ``x`` and ``y``.
    A crossing is duplicated if its edges share several cells.
    """
    indexed_edges = index_edges_by_cell(
        edges, cells_per_unit, "a", *group_cols
    ).distinct()
    a, b = Edge.of(col("a")), Edge.of(col("b"))
    candidate_pairs = indexed_edges.join(
        indexed_edges.withColumnRenamed("a", "b"), [*CELL_COLUMNS, *group_cols]
    )
    start_side = b.side(a.x1, a.y1)
    end_side = b.side(a.x2, a.y2)
    return (
        candidate_pairs.filter((col("a") < col("b")) & a.crosses(b))
        .withColumn("along", start_side / (start_side - end_side))
        .selectExpr(
            *group_cols,
            "a",
            "b",
            "a.x1 + along * (a.x2 - a.x1) AS x",
            "a.y1 + along * (a.y2 - a.y1) AS y",
        )
    )


def join_edges_within_radius(
    points: DataFrame,
    edges: DataFrame,
    radius_m: float,
    cells_per_degree: float | None = None,
    same: Sequence[str] = (),
) -> DataFrame:
    """Join each point to every edge within ``radius_m``, using the columns in ``same`` as additional join keys.

    Adds ``distance_m`` and ``fraction``, the relative position of the nearest point along the edge. Edges
    are replicated to all cells within the radius, so each point needs a single lookup. The cell width
    defaults to the radius and can be overridden with ``cells_per_degree``.
    """
    resolution = cells_per_degree or METRES_PER_DEGREE_EAST / radius_m
    buffer_x, buffer_y = (
        _RADIUS_PADDING_FACTOR * radius_m / metres
        for metres in (METRES_PER_DEGREE_EAST, METRES_PER_DEGREE_NORTH)
    )
    edge = Edge.of()
    lon = col("lon")
    lat = col("lat")
    edge_cells = edges.withColumn(
        "cell_y",
        explode_grid_indices(edge.south - buffer_y, edge.north + buffer_y, resolution),
    )
    # Clip the edge to each buffered grid row so that a long edge is not replicated across its whole bounding box.
    min_y = greatest(edge.south, col("cell_y") / resolution - buffer_y)
    max_y = least(edge.north, (col("cell_y") + 1) / resolution + buffer_y)
    clipped_xs = [
        when(edge.y1 != edge.y2, edge.x_at(y)).otherwise(x)
        for y, x in ((min_y, edge.x1), (max_y, edge.x2))
    ]
    min_x = least(*clipped_xs) - buffer_x
    max_x = greatest(*clipped_xs) + buffer_x
    edge_cells = edge_cells.withColumn(
        "cell_x", explode_grid_indices(min_x, max_x, resolution)
    )
    return (
        lookup_join(with_cell(points, resolution), edge_cells, [*CELL_COLUMNS, *same])
        .withColumn("fraction", edge.nearest_fraction(lon, lat))
        .withColumn("distance_m", edge.distance_m(lon, lat, col("fraction")))
        .filter(col("distance_m") <= radius_m)
        .drop(*CELL_COLUMNS)
    )

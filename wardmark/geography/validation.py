"""Validate polygon layers before they are used for tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    when,
)

from wardmark.functions.planar import explode_grid_indices, grid_index
from wardmark.operators.edge_joins import find_edge_crossings
from wardmark.operators.grid import CELL_COLUMNS
from wardmark.operators.layers import edges, reproject_layer, vertices, with_extent
from wardmark.operators.skew import join_where
from wardmark.scratch import checkpoint
from wardmark.sources.schemas import DISTRICT_COLUMNS

# Geometry faults that can be detected from a feature's rings alone, without an edge self-join.
RING_FAULTS = {
    "empty": "size(rings) = 0",
    "open_ring": "exists(rings, ring -> get(ring, 0) != get(ring, size(ring) - 1))",
    "collapsed_ring": """
        exists(
            transform(rings, ring -> array_remove(ring, get(ring, 0))),
            others -> coalesce(forall(others, vertex -> vertex = others[0]), true)
        )
    """,
    "repeated_vertex": "exists(rings, ring -> size(filter(ring, (vertex, i) -> vertex = get(ring, i + 1))) > 0)",
}

_MAX_GRID_INDEX = 2.0**24


def validate_layer_geometry(features: DataFrame) -> DataFrame:
    """Count invalid ``features`` per district and ``fault``, using their stored coordinates.

    Checks for the faults in ``RING_FAULTS`` and for ``crossing``: two edges that intersect between their endpoints.
    """
    shapes = features.groupBy(*DISTRICT_COLUMNS, "rings").agg(
        count("*").alias("copies")
    )
    shapes = checkpoint(
        with_extent(shapes).withColumn("feature_id", monotonically_increasing_id())
    )

    faults = array(
        *(when(expr(condition), fault) for fault, condition in RING_FAULTS.items())
    )
    ring_faults = shapes.select(
        *DISTRICT_COLUMNS, "copies", explode_outer(faults).alias("fault")
    )
    crossing_faults = _find_self_intersections(shapes).select(
        *DISTRICT_COLUMNS, "copies", lit("crossing").alias("fault")
    )
    return (
        ring_faults.filter("fault IS NOT NULL")
        .unionByName(crossing_faults)
        .groupBy(*DISTRICT_COLUMNS, "fault")
        .agg(F.sum("copies").alias("features"))
    )


def boundary_edition_diff(
    old: DataFrame, new: DataFrame, tolerance_degrees: float = 1e-7
) -> DataFrame:
    """Classify each district as ``added``, ``removed``, ``reshaped`` or ``same`` between two editions.

    A district is unchanged if every vertex in either edition has a match within the tolerance in the other.
    Differences in coordinate system, record order, ring direction or starting vertex are therefore ignored.
    """
    shape_columns = [*DISTRICT_COLUMNS, "crs", "rings"]
    combined = old.select(*shape_columns, lit(False).alias("is_new")).union(
        new.select(*shape_columns, lit(True))
    )
    combined = checkpoint(reproject_layer(combined))

    all_vertices = vertices(combined, *DISTRICT_COLUMNS, "is_new")
    scale = 0.01 / tolerance_degrees
    x, y = col("x"), col("y")
    probes = all_vertices.withColumns(
        {"cell_x": grid_index(x, scale), "cell_y": grid_index(y, scale)}
    )
    candidates = (
        all_vertices.withColumn(
            "cell_x",
            explode_grid_indices(x - tolerance_degrees, x + tolerance_degrees, scale),
        )
        .withColumn(
            "cell_y",
            explode_grid_indices(y - tolerance_degrees, y + tolerance_degrees, scale),
        )
        .selectExpr(
            *DISTRICT_COLUMNS,
            *CELL_COLUMNS,
            "NOT is_new AS is_new",
            "x AS twin_x",
            "y AS twin_y",
        )
    )
    is_match = (
        greatest(F.abs(x - col("twin_x")), F.abs(y - col("twin_y")))
        <= tolerance_degrees
    )
    unmatched = join_where(
        probes,
        candidates,
        [*DISTRICT_COLUMNS, "is_new", *CELL_COLUMNS],
        "left_anti",
        is_match,
    )
    changed_districts = unmatched.select(
        *DISTRICT_COLUMNS, lit(True).alias("moved")
    ).distinct()

    change_type = (
        when(col("old_features") == 0, "added")
        .when(col("new_features") == 0, "removed")
        .when(col("moved"), "reshaped")
        .otherwise("same")
    )
    return (
        combined.groupBy(*DISTRICT_COLUMNS)
        .agg(
            count_if(~col("is_new")).alias("old_features"),
            count_if("is_new").alias("new_features"),
        )
        .join(changed_districts, DISTRICT_COLUMNS, "left")
        .select(
            *DISTRICT_COLUMNS,
            change_type.alias("change"),
            "old_features",
            "new_features",
        )
    )


def _find_self_intersections(shapes: DataFrame) -> DataFrame:
    """Return the shapes with crossing edges. Units vary, so each shape gets a grid with cells about one edge wide."""
    max_abs_coord = greatest(
        *(F.abs(name) for name in ("min_x", "min_y", "max_x", "max_y"))
    )
    target_scale = least(
        col("vertex_count") / col("outline"), _MAX_GRID_INDEX / max_abs_coord
    )
    gridded = shapes.filter("outline > 0").withColumn(
        "grid", F.pow(2.0, floor(log2(target_scale)))
    )
    shape_keys = ["feature_id", *DISTRICT_COLUMNS, "copies"]
    return (
        find_edge_crossings(
            edges(gridded, *shape_keys, "grid"), shape_keys, col("grid")
        )
        .select(*shape_keys)
        .distinct()
    )

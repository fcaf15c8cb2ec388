"""Repair a polygon layer's topology by removing overlaps and sliver gaps between features.

1. Snap together vertices within a tolerance of each other, and snap edges to vertices within that
   tolerance. This collapses slivers and thin overlaps into shared edges.
2. Split edges where they cross, producing a planar graph.
3. Assign each side of each edge to one owner. Overlaps go to the smaller feature, which preserves
   enclaves, with ties broken by the smallest geoid.
4. Keep the edges whose two sides have different owners, and stitch each owner's edges into rings.

Every step is a grid join or an aggregation; no task sees more than one feature or one cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    expr,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from wardmark.functions.planar import EDGE_COLUMNS, METRES_PER_DEGREE_NORTH
from wardmark.functions.projection import NAD83
from wardmark.operators.edge_joins import find_edge_crossings, join_edges_within_radius
from wardmark.operators.layers import deduplicate_geometries, edges
from wardmark.operators.outlines import oriented_area_km2, restitch_rings
from wardmark.operators.skew import spread_join
from wardmark.operators.spatial_join import FEATURE_KEY, PolygonIndex
from wardmark.scratch import checkpoint
from wardmark.sources.schemas import DISTRICT_COLUMNS

_EDGE_KEY = [*EDGE_COLUMNS, "type"]

# Offset from an edge to the probe points that find its owners: about a micrometre, well above rounding error.
_PROBE_OFFSET_DEGREES = 1e-11


def repair_layer_topology(features: DataFrame, tolerance_m: float = 0.25) -> DataFrame:
    """Return one valid feature per district of each layer, in NAD83 degrees.

    ``outcome`` is ``kept`` if the outline is unchanged apart from ring orientation, closure and
    duplicates; ``mended`` if it changed; and ``dropped``, with no rings, if no area remains.
    """
    index = PolygonIndex.build(deduplicate_geometries(features))
    cells_per_degree = index.cells_per_degree
    original_edges = _to_undirected_edges(edges(index.features, *FEATURE_KEY))

    edges_df = checkpoint(_snap_vertices(original_edges, tolerance_m))
    edges_df = checkpoint(
        _split_edges(
            edges_df, _find_vertices_on_edges(edges_df, tolerance_m, cells_per_degree)
        )
    )
    edges_df = checkpoint(
        _split_edges(edges_df, _find_crossing_points(edges_df, cells_per_degree))
    )
    boundary_edges = checkpoint(_extract_boundary_edges(edges_df, index))

    outcome = (
        when(col("after").isNull(), "dropped")
        .when(col("before") == col("after"), "kept")
        .otherwise("mended")
    )
    return (
        index.districts()
        .join(_hash_outlines(original_edges, "before"), DISTRICT_COLUMNS, "left")
        .join(
            _hash_outlines(_to_undirected_edges(boundary_edges), "after"),
            DISTRICT_COLUMNS,
            "left",
        )
        .join(
            restitch_rings(boundary_edges, index.features, DISTRICT_COLUMNS),
            DISTRICT_COLUMNS,
            "left",
        )
        .withColumn("rings", coalesce("rings", array()))
        .withColumns(
            {"outcome": outcome, "area_km2": oriented_area_km2(), "crs": lit(NAD83)}
        )
        .select(*DISTRICT_COLUMNS, "outcome", "area_km2", "crs", "rings")
    )


def _to_undirected_edges(edges_df: DataFrame) -> DataFrame:
    """Drop zero-length edges and sort each edge's endpoints so that shared edges compare equal."""
    is_ordered = "x1 < x2 OR (x1 = x2 AND y1 < y2)"
    swapped_columns = dict(zip(EDGE_COLUMNS, ("x2", "y2", "x1", "y1")))
    sorted_endpoints = {
        name: expr(f"if({is_ordered}, {name}, {swapped})")
        for name, swapped in swapped_columns.items()
    }
    return edges_df.filter("x1 != x2 OR y1 != y2").withColumns(sorted_endpoints)


def _get_distinct_vertices(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "type", "inline(array((x1 AS lon, y1 AS lat), (x2 AS lon, y2 AS lat)))"
    ).distinct()


def _snap_vertices(edges_df: DataFrame, tolerance_m: float) -> DataFrame:
    """Snap each vertex to the lexicographically smallest vertex of its layer within the tolerance."""
    vertices = checkpoint(_get_distinct_vertices(edges_df))
    snap_targets = vertices.selectExpr(
        "type", "lon AS x1", "lat AS y1", "lon AS x2", "lat AS y2"
    )
    snap_mapping = checkpoint(
        join_edges_within_radius(
            vertices,
            snap_targets,
            tolerance_m,
            METRES_PER_DEGREE_NORTH / (16 * tolerance_m),
            same=["type"],
        )
        .filter("x1 < lon OR (x1 = lon AND y1 < lat)")
        .groupBy("type", "lon", "lat")
        .agg(F.min(struct("x1", "y1")).alias("target"))
    )
    for x, y in (("x1", "y1"), ("x2", "y2")):
        edges_with_target = spread_join(
            edges_df, snap_mapping.toDF("type", x, y, "target"), [x, y, "type"], "left"
        )
        edges_df = edges_with_target.withColumns(
            {x: coalesce("target.x1", x), y: coalesce("target.y1", y)}
        ).drop("target")
    return _to_undirected_edges(edges_df)


def _find_vertices_on_edges(
    edges_df: DataFrame, tolerance_m: float, cells_per_degree: float
) -> DataFrame:
    nearby_vertices = join_edges_within_radius(
        _get_distinct_vertices(edges_df),
        edges_df.select(*_EDGE_KEY).distinct(),
        tolerance_m,
        cells_per_degree,
        same=["type"],
    )
    return nearby_vertices.filter("fraction > 0 AND fraction < 1").selectExpr(
        *_EDGE_KEY, "lon AS x", "lat AS y"
    )


def _find_crossing_points(edges_df: DataFrame, cells_per_degree: float) -> DataFrame:
    crossings = find_edge_crossings(
        edges_df.select(*_EDGE_KEY), ["type"], cells_per_degree
    )
    return crossings.selectExpr("inline(array(a, b))", "type", "x", "y")


def _split_edges(edges_df: DataFrame, split_points: DataFrame) -> DataFrame:
    """Split each edge into consecutive segments at its ``split_points``, if it has any."""
    split_points = checkpoint(split_points)
    endpoints = split_points.selectExpr(
        *_EDGE_KEY, "inline(array((x1 AS x, y1 AS y), (x2 AS x, y2 AS y)))"
    )
    position_along_edge = expr("(x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)")
    edge_window = Window.partitionBy(*_EDGE_KEY).orderBy(
        expr("int(x = x2 AND y = y2) - int(x = x1 AND y = y1)"),
        position_along_edge,
        "x",
        "y",
    )
    segments = (
        split_points.unionByName(endpoints)
        .distinct()
        .withColumns(
            {
                "next_x": lead("x").over(edge_window),
                "next_y": lead("y").over(edge_window),
            }
        )
        .filter("next_x IS NOT NULL")
    )
    segment_columns = dict(zip(EDGE_COLUMNS, ("x", "y", "next_x", "next_y")))
    new_endpoints = (
        coalesce(segment_col, edge_col).alias(edge_col)
        for edge_col, segment_col in segment_columns.items()
    )
    return _to_undirected_edges(
        spread_join(edges_df, segments, _EDGE_KEY, "left").select(
            *FEATURE_KEY, *new_endpoints
        )
    )


def _extract_boundary_edges(edges_df: DataFrame, index: PolygonIndex) -> DataFrame:
    """Return the edges between different owners, once per owner and oriented with that owner on the left."""
    offset_sql = f"side * {_PROBE_OFFSET_DEGREES}D / hypot(x2 - x1, y2 - y1)"
    probes = (
        edges_df.select(*_EDGE_KEY)
        .distinct()
        .selectExpr("type AS layer", *EDGE_COLUMNS, "explode(array(1, -1)) AS side")
        .selectExpr(
            "*",
            f"(x1 + x2) / 2 - (y2 - y1) * {offset_sql} AS lon",
            f"(y1 + y2) / 2 + (x2 - x1) * {offset_sql} AS lat",
        )
    )
    bbox_areas = index.features.groupBy(*DISTRICT_COLUMNS).agg(
        expr("max((max_x - min_x) * (max_y - min_y)) AS size")
    )
    candidate_owners = checkpoint(
        index.with_edges(edges_df)
        .tag(probes)
        .filter("type = layer")
        .drop("layer", "lon", "lat")
    )
    owners = (
        spread_join(candidate_owners, bbox_areas, DISTRICT_COLUMNS)
        .groupBy(*_EDGE_KEY)
        .agg(
            expr("min(if(side = 1, struct(size, geoid), NULL)).geoid AS on_left"),
            expr("min(if(side = -1, struct(size, geoid), NULL)).geoid AS on_right"),
        )
        .filter("on_left IS DISTINCT FROM on_right")
    )
    directed_edges_sql = "stack(2, on_left, x1, y1, x2, y2, on_right, x2, y2, x1, y1) AS (geoid, x1, y1, x2, y2)"
    return owners.selectExpr("type", directed_edges_sql).filter("geoid IS NOT NULL")


def _hash_outlines(edges_df: DataFrame, output_col: str) -> DataFrame:
    """Compute an order-independent hash of each district's set of undirected edges."""
    edge_hashes = edges_df.select(
        *DISTRICT_COLUMNS, xxhash64(*EDGE_COLUMNS).alias("hash")
    ).distinct()
    return edge_hashes.groupBy(*DISTRICT_COLUMNS).agg(bit_xor("hash").alias(output_col))

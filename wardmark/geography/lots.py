"""Analyses of the land lot layer, which grows with the data, and of the lot number (``bbl``) on requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, expr, lit, struct

from wardmark.functions.planar import Edge, explode_grid_indices, has_valid_coordinates
from wardmark.operators.components import with_component
from wardmark.operators.edge_joins import index_edges_by_cell
from wardmark.operators.grid import CELL_COLUMNS, with_cell
from wardmark.operators.layers import (
    deduplicate_geometries,
    edges,
    reproject_layer,
    vertices,
    with_extent,
)
from wardmark.operators.requests import make_points
from wardmark.operators.skew import lookup_join, spread_join, with_group_totals
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.operators.tagging import build_membership_rows
from wardmark.scratch import checkpoint
from wardmark.sources.schemas import DISTRICT_COLUMNS


def tag_large_layer(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Return distinct request tags for a layer of any size, using a shuffle join above the broadcast limit."""
    return build_membership_rows(
        requests, PolygonIndex.build(deduplicate_geometries(features))
    ).distinct()


def lots_to_districts(lots: DataFrame, index: PolygonIndex) -> DataFrame:
    """Return every district that each lot intersects.

    Two polygons intersect if and only if their edges do or a ring of one lies inside the other. If a
    ring intersects no edge, testing its first vertex is enough to determine containment.
    """
    reprojected_lots = reproject_layer(deduplicate_geometries(lots))
    lots_with_id = reprojected_lots.selectExpr(
        "monotonically_increasing_id() AS shape", "geoid AS bbl", "rings"
    )
    lot_shapes = checkpoint(with_extent(lots_with_id))

    output_columns = ["bbl", *DISTRICT_COLUMNS]
    edge_matches = _find_edge_intersections(lot_shapes, index).select(*output_columns)
    lots_in_districts = index.tag(_get_ring_start_points(lot_shapes, "bbl")).select(
        *output_columns
    )
    districts_in_lots = _find_enclosed_district_rings(lot_shapes, index).select(
        *output_columns
    )
    return edge_matches.union(lots_in_districts).union(districts_in_lots).distinct()


def tag_by_known_lot(requests: DataFrame, index: PolygonIndex) -> DataFrame:
    """Tag requests that have no valid coordinates using the most frequent request location for their lot."""
    points = make_points(requests, "bbl")
    most_frequent_points = (
        points.filter("bbl IS NOT NULL")
        .groupBy("bbl", "lon", "lat")
        .agg(count_distinct("sr_number").alias("requests"))
        .groupBy("bbl")
        .agg(F.min(struct(-col("requests"), "lon", "lat")).alias("usual"))
        .select("bbl", "usual.lon", "usual.lat")
    )
    rows_without_coordinates = (
        requests.filter(~has_valid_coordinates().eqNullSafe(True))
        .select("sr_number", "bbl")
        .dropna()
    )
    unlocated_requests = checkpoint(
        spread_join(
            rows_without_coordinates,
            points.select("sr_number").distinct(),
            ["sr_number"],
            "left_anti",
        )
    )
    return build_membership_rows(
        spread_join(unlocated_requests, most_frequent_points, ["bbl"]), index
    ).distinct()


def lot_versus_polygon(requests: DataFrame, lots: DataFrame) -> DataFrame:
    """Return geocoded requests that reference a lot in the layer but have no point within it.

    ``found_bbl`` is the smallest lot number among the lots that do cover the request, or null if none does.
    """
    index = PolygonIndex.build(deduplicate_geometries(lots))
    known_bbls = index.districts().selectExpr("geoid AS bbl")
    points_with_known_bbl = checkpoint(
        spread_join(
            make_points(requests, "bbl").dropna(), known_bbls, ["bbl"], "left_semi"
        )
    )
    return (
        index.tag(points_with_known_bbl, keep_unmatched=True)
        .groupBy("sr_number", "bbl")
        .agg(
            F.min("geoid").alias("found_bbl"),
            expr("count_if(geoid = bbl) AS agreements"),
        )
        .filter("agreements = 0")
        .drop("agreements")
    )


def dissolve_lots_to_blocks(lots: DataFrame, requests: DataFrame) -> DataFrame:
    """Group the lots connected through shared vertices into blocks, and count each block's requests."""
    lots = lots.withColumnRenamed("geoid", "bbl")
    lot_vertices = vertices(lots, "bbl", "crs").select("bbl", "crs", "x", "y")
    # Linking each lot to the smallest bbl at a vertex connects them all without a pairwise self-join.
    links = with_group_totals(
        lot_vertices, ["crs", "x", "y"], least=F.min("bbl")
    ).select("bbl", "least")
    blocks = checkpoint(
        with_component(
            lots.select("bbl").distinct(), "bbl", links, "block_id", "block_lots"
        )
    )

    request_counts = (
        spread_join(requests.select("bbl", "sr_number").dropna(), blocks, ["bbl"])
        .groupBy("block_id")
        .agg(count_distinct("sr_number").alias("block_requests"))
    )
    blocks_with_counts = spread_join(
        blocks, request_counts, ["block_id"], "left"
    ).fillna({"block_requests": 0})
    return blocks_with_counts.select("bbl", "block_id", "block_lots", "block_requests")


def _get_ring_start_points(features: DataFrame, *keep_columns: str) -> DataFrame:
    rings = features.select(*keep_columns, explode("rings").alias("ring"))
    return rings.selectExpr(
        *keep_columns, "get(ring, 0).x AS lon", "get(ring, 0).y AS lat"
    )


def _find_edge_intersections(lot_shapes: DataFrame, index: PolygonIndex) -> DataFrame:
    cells_per_degree = index.cells_per_degree
    lot_edges = index_edges_by_cell(
        edges(lot_shapes, "bbl"), cells_per_degree, "a", "bbl"
    )
    district_edges = index_edges_by_cell(
        edges(index.features, *DISTRICT_COLUMNS),
        cells_per_degree,
        "b",
        *DISTRICT_COLUMNS,
    )
    flat_district_edges = district_edges.select(*DISTRICT_COLUMNS, *CELL_COLUMNS, "b.*")
    return lookup_join(lot_edges, flat_district_edges, CELL_COLUMNS).filter(
        Edge.of(col("a")).touches(Edge.of())
    )


def _find_enclosed_district_rings(
    lot_shapes: DataFrame, index: PolygonIndex
) -> DataFrame:
    """Find district rings whose first vertex lies inside a lot, using ray casting.

    Few lots have such a vertex in their bounding box, so those candidates are tested edge by edge.
    Each box is joined at a grid level that suits its size, so an outlier vertex adds only a few cells.
    """
    lon = col("lon")
    lat = col("lat")
    cells_per_degree = F.pow(16.0, "level")
    start_points = _get_ring_start_points(index.features, *DISTRICT_COLUMNS).distinct()
    start_points = with_cell(
        start_points.withColumn("level", explode(lit([-1, 0, 1, 2]))), cells_per_degree
    )
    level_sql = "greatest(-1, least(2, int(ceil(-log(16, greatest(max_x - min_x, max_y - min_y))))))"
    bboxes = lot_shapes.withColumn("level", expr(level_sql))
    bboxes = bboxes.withColumn(
        "cell_x", explode_grid_indices(col("min_x"), col("max_x"), cells_per_degree)
    )
    bboxes = bboxes.withColumn(
        "cell_y", explode_grid_indices(col("min_y"), col("max_y"), cells_per_degree)
    )
    is_in_bbox = "lon BETWEEN min_x AND max_x AND lat BETWEEN min_y AND max_y"
    candidates = lookup_join(bboxes, start_points, [*CELL_COLUMNS, "level"]).filter(
        is_in_bbox
    )
    candidate_key = ["bbl", "shape", *DISTRICT_COLUMNS, "lon", "lat"]
    edge = Edge.of()
    ray_crossings = edges(candidates, *candidate_key).filter(
        ((edge.y1 > lat) != (edge.y2 > lat)) & (edge.x_at(lat) > lon)
    )
    return ray_crossings.groupBy(*candidate_key).count().filter("count % 2 = 1")

"""Build polygon rings from unordered edges and from sets of grid cells."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    collect_list,
    count_distinct,
    explode,
    expr,
    lit,
    size,
    sort_array,
    xxhash64,
)

from wardmark.functions.planar import EDGE_COLUMNS, KM2_PER_SQUARE_DEGREE
from wardmark.operators.grid import CELL_COLUMNS, SIDE_OFFSETS, shift_cells
from wardmark.scratch import checkpoint
from wardmark.sources.schemas import RINGS_TYPE

Vertex = tuple[float, float]

_ARROW_RINGS = pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))


def stitch_rings(edges: DataFrame, feature_key: Sequence[str]) -> DataFrame:
    """Stitch each feature's directed edges into closed ``rings``. A collected group is no larger than its output row."""
    edges_by_feature = edges.groupBy(*feature_key).agg(
        collect_list(array(*EDGE_COLUMNS)).alias("edges")
    )
    return edges_by_feature.mapInArrow(
        _stitch_ring_batches,
        edges.select(*feature_key, lit(None).cast(RINGS_TYPE).alias("rings")).schema,
    )


def restitch_rings(
    edges: DataFrame, before: DataFrame, feature_key: Sequence[str]
) -> DataFrame:
    """Return the same result as ``stitch_rings``, optimized for when most ``rings`` in ``before`` are unchanged.

    The previous rings are closed, oriented to match the edges and rotated to start at their minimum vertex, all in
    the JVM. A feature is stitched again only if those rings do not match its edges exactly, or if they share a vertex.
    """
    closed_ring_sql = "concat(slice(ring, least, size(ring)), slice(ring, 1, least))"
    candidate_rings = (
        before.select(*feature_key, explode("rings").alias("ring"))
        .withColumn(
            "ring",
            expr("filter(ring, (vertex, i) -> vertex != ring[(i + 1) % size(ring)])"),
        )
        .withColumn("ring", expr("explode(array(ring, reverse(ring)))"))
        .withColumn("least", expr("int(array_position(ring, array_min(ring)))"))
        .withColumn(
            "ring",
            expr(f"explode(if(size(ring) > 2, array({closed_ring_sql}), array()))"),
        )
        .selectExpr(
            "*",
            "ring[0].x AS x1",
            "ring[0].y AS y1",
            "ring[1].x AS x2",
            "ring[1].y AS y2",
        )
    )
    edge_hashes_sql = "transform(slice(ring, 2, size(ring)), (head, i) -> xxhash64(ring[i].x, ring[i].y, head.x, head.y))"
    candidate_features = (
        candidate_rings.join(edges, [*feature_key, *EDGE_COLUMNS], "left_semi")
        .groupBy(*feature_key)
        .agg(
            sort_array(collect_list("ring")).alias("rings"),
            F.sum(size("ring") - 1).alias("vertices"),
            expr(
                f"bit_xor(aggregate({edge_hashes_sql}, 0L, (all, hash) -> all ^ hash)) AS fingerprint"
            ),
        )
    )
    expected_fingerprints = edges.groupBy(*feature_key).agg(
        count_distinct("x1", "y1").alias("vertices"),
        bit_xor(xxhash64(*EDGE_COLUMNS)).alias("fingerprint"),
    )
    unchanged = checkpoint(
        candidate_features.join(
            expected_fingerprints, expected_fingerprints.columns, "left_semi"
        ).select(*feature_key, "rings")
    )
    return unchanged.unionByName(
        stitch_rings(edges.join(unchanged, list(feature_key), "left_anti"), feature_key)
    )


def trace_cell_outlines(
    cells: DataFrame, feature_key: Sequence[str], cells_per_degree: float
) -> DataFrame:
    """Trace the boundary ``rings`` of each feature's grid cells. Shells run counter-clockwise and holes clockwise."""
    feature_cells = cells.select(*feature_key, *CELL_COLUMNS)
    exterior_neighbours = shift_cells(feature_cells, SIDE_OFFSETS).join(
        feature_cells, [*feature_key, *CELL_COLUMNS], "left_anti"
    )
    midpoint_x_sql = "cell_x + (1 - dx) / 2"
    midpoint_y_sql = "cell_y + (1 - dy) / 2"
    boundary_edges = exterior_neighbours.selectExpr(
        *feature_key,
        f"({midpoint_x_sql} + dy / 2) / {cells_per_degree}D AS x1",
        f"({midpoint_y_sql} - dx / 2) / {cells_per_degree}D AS y1",
        f"({midpoint_x_sql} - dy / 2) / {cells_per_degree}D AS x2",
        f"({midpoint_y_sql} + dx / 2) / {cells_per_degree}D AS y2",
    )
    # The closing vertex repeats the first, which is a corner because rings start at their minimum vertex.
    is_corner_sql = "i = 0 OR i = size(ring) - 1 OR (ring[i - 1].x != ring[i + 1].x AND ring[i - 1].y != ring[i + 1].y)"
    simplified_rings = expr(
        f"transform(rings, ring -> filter(ring, (vertex, i) -> {is_corner_sql}))"
    )
    return stitch_rings(boundary_edges, feature_key).withColumn(
        "rings", simplified_rings
    )


def oriented_area_km2() -> Column:
    """Compute the area of closed ``rings`` with counter-clockwise shells and clockwise holes."""
    trapezoid_area_sql = (
        "(vertex.x + ring[i - 1].x - 2 * ring[0].x) * (vertex.y - ring[i - 1].y) / 2"
    )
    trapezoid_areas_sql = f"flatten(transform(rings, ring -> transform(ring, (vertex, i) -> if(i = 0, 0D, {trapezoid_area_sql}))))"
    return (
        expr(f"aggregate({trapezoid_areas_sql}, 0D, (total, strip) -> total + strip)")
        * KM2_PER_SQUARE_DEGREE
    )


def _stitch_ring_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rings = pa.array(map(_chain, batch["edges"].to_pylist()), _ARROW_RINGS)
        yield batch.drop_columns("edges").append_column("rings", rings)


def _chain(edges: Iterable[Sequence[float]]) -> list[list[Vertex]]:
    """Traverse the edges and emit a ring whenever the path revisits a vertex, so that every ring is simple."""
    successors: dict[Vertex, list[Vertex]] = defaultdict(list)
    for x1, y1, x2, y2 in sorted(map(tuple, edges)):
        successors[x1, y1].append((x2, y2))

    rings = []
    for start in list(successors):
        path, visited = [start], {start}
        while successors[path[-1]]:
            vertex = successors[path[-1]].pop()
            if vertex in visited:
                cycle_start = path.index(vertex)
                path, cycle = path[:cycle_start], path[cycle_start:]
                visited.difference_update(cycle)
                min_index = cycle.index(min(cycle))
                rings.append(cycle[min_index:] + cycle[: min_index + 1])
            path.append(vertex)
            visited.add(vertex)
    return sorted(rings)

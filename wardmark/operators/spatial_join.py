"""Grid-based point-in-polygon join.

Polygons are tessellated on a grid into *tiles*, one per feature and cell, and points are equi-joined to
the tiles of their cell. An interior tile matches without further testing. A boundary tile stores
only the few edges that intersect it, so the cost per point does not depend on how detailed the
polygons are. Each point is tested against a feature at most once, and every step runs in the JVM.

Features of very different sizes use separate grids, so a feature that spans the city or has an outlier
vertex neither creates excessive tiles on a grid sized for land lots nor makes its cells coarser.

The exact test uses ray casting: it counts the edges crossed by a ray going east from the point (the even-odd rule).
Edges further east in the same grid row are not in the tile, but they form continuous chains, and a
chain crosses the ray an odd number of times if and only if exactly one of its endpoints lies above it. Each
endpoint either lies outside the grid row, which ``east_parity`` accounts for across the whole tile, or connects
to an edge of the tile, which stores the endpoint's y coordinate as ``handover_y``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    inline_outer,
    monotonically_increasing_id,
)

from wardmark import tuning
from wardmark.functions.planar import has_valid_coordinates
from wardmark.operators.grid import CELL_COLUMNS, explode_edges_to_cells, with_cell
from wardmark.operators.layers import edges, reproject_layer, with_extent
from wardmark.operators.skew import spread_join
from wardmark.scratch import checkpoint

FEATURE_KEY = ["feature_id", "type", "geoid"]

_TILE_CELL_COLUMNS = ["tile_x", "tile_y"]
_EDGES_PER_CELL_SIDE = 2
_MAX_TILES_PER_VERTEX = 8
_MAX_BOUNDARY_TILES_PER_VERTEX = 32
# A grid holds the features whose best cell size is within this many powers of two of its dominant size class.
_MAX_SIZE_CLASS_SPAN = 3
_MIN_CELL_SIZE = 2.0**-20
_TILE_BYTES = 96
_TILE_EDGE_BYTES = 56

# Tests whether ``tile`` covers the point at ``lon`` and ``lat``. Edges are oriented upward. A point on an
# edge makes the crossing count null, which propagates through the remaining edges and counts as covered.
_TILE_COVERS_SQL = """
    coalesce(
        aggregate(
            tile.edges,
            tile.east_parity,
            (crossed, e) -> crossed + if(e.handover_y > lat, 1, 0) + CASE
                WHEN lat < e.y1 OR lat > e.y2 THEN 0
                WHEN (e.x2 - e.x1) * (lat - e.y1) > (e.y2 - e.y1) * (lon - e.x1) THEN int(lat < e.y2)
                WHEN lon < least(e.x1, e.x2) OR lon > greatest(e.x1, e.x2) THEN 0
                WHEN (e.x2 - e.x1) * (lat - e.y1) < (e.y2 - e.y1) * (lon - e.x1) THEN 0
            END
        ) % 2 = 1,
        true
    )
"""


class _LayerStats(NamedTuple):
    """Totals for a set of features, in degrees. ``detail`` is the sum of their best cell sizes, weighted by vertex count."""

    vertices: int
    outline: float
    area: float
    detail: float

    @staticmethod
    def total(stats: Iterable[_LayerStats]) -> _LayerStats:
        return _LayerStats(*map(sum, zip(_LayerStats(0, 0, 0, 0), *stats)))

    def suitable_grid(self) -> float:
        """Return the grid resolution in cells per degree. It is a power of two, so cell assignment is exact."""
        return 2.0 ** -round(
            math.log2(max(self.detail / max(self.vertices, 1), _MIN_CELL_SIZE))
        )

    def tile_bytes(self, scale: float) -> float:
        """Return an upper bound on the total tile size, assuming each edge straddles a cell corner and shares no tiles."""
        tile_edge_count = self.outline * scale + 3 * self.vertices
        return (
            self.area * scale**2 + tile_edge_count
        ) * _TILE_BYTES + tile_edge_count * _TILE_EDGE_BYTES


class _Grid(NamedTuple):
    """The tiles for a set of ``size_classes``: one row per cell if they are broadcast, otherwise one per tile."""

    size_classes: list[int]
    cells_per_degree: float
    tiles: DataFrame
    is_broadcast: bool


@dataclass(frozen=True)
class PolygonIndex:
    """A spatial index of polygon features, used to tag points.

    ``features`` holds the polygons in NAD83 degrees, with a unique ``feature_id`` per input row. Each belongs to
    one of the ``grids``, the first of which is sized for the size class with the most vertices.
    """

    features: DataFrame
    grids: list[_Grid]

    @classmethod
    def build(
        cls, features: DataFrame, cells_per_degree: float | None = None
    ) -> PolygonIndex:
        """Build an index from rows of ``type``, ``geoid``, ``crs`` and ``rings``.

        Features are reprojected and their statistics computed eagerly, so an unknown CRS or an invalid
        id fails here, before a job has written anything. The statistics determine whether the tiles are
        broadcast and which grids are used, unless ``cells_per_degree`` (a power of two) sets a single grid.
        """
        features_with_id = reproject_layer(features).select(
            monotonically_increasing_id().alias("feature_id"), "type", "geoid", "rings"
        )
        checkpointed_features = checkpoint(
            _with_size_class(with_extent(features_with_id))
        )
        agg_exprs = (
            "sum(vertex_count)",
            "sum(outline)",
            "sum(area_bound)",
            "sum(best_cell * vertex_count)",
        )
        # Safe to collect: there are only a few dozen size classes between the smallest cell and the whole globe.
        class_stats_df = (
            checkpointed_features.filter("vertex_count > 0")
            .groupBy("size_class")
            .agg(*map(expr, agg_exprs))
        )
        stats_by_class = {
            row[0]: _LayerStats(*row[1:]) for row in class_stats_df.collect()
        }

        grids = []
        broadcast_budget = tuning.BROADCAST_BYTES.get(features.sparkSession)
        for size_classes, scale in (
            [(list(stats_by_class), float(cells_per_degree))]
            if cells_per_degree
            else _choose_grids(stats_by_class)
        ):
            grid_stats = _LayerStats.total(
                stats_by_class[size_class] for size_class in size_classes
            )
            if is_broadcast := grid_stats.tile_bytes(scale) <= broadcast_budget:
                broadcast_budget -= grid_stats.tile_bytes(scale)
            feature_edges = edges(
                checkpointed_features.filter(col("size_class").isin(size_classes)),
                *FEATURE_KEY,
            )
            grids.append(
                _Grid(
                    size_classes,
                    scale,
                    _tessellate(feature_edges, scale, is_broadcast),
                    is_broadcast,
                )
            )
        return cls(checkpointed_features, grids)

    @property
    def cells_per_degree(self) -> float:
        return self.grids[0].cells_per_degree

    @property
    def is_broadcast(self) -> bool:
        return all(grid.is_broadcast for grid in self.grids)

    def with_edges(self, new_edges: DataFrame) -> PolygonIndex:
        """Rebuild the index on the same grids from edges that form closed rings. Their size is unknown, so it uses a shuffle join."""

        def rebuild_grid(grid: _Grid) -> _Grid:
            grid_features = self.features.filter(
                col("size_class").isin(grid.size_classes)
            )
            feature_edges = (
                new_edges.join(grid_features, "feature_id", "left_semi")
                if len(self.grids) > 1
                else new_edges
            )
            return grid._replace(
                tiles=_tessellate(feature_edges, grid.cells_per_degree, False),
                is_broadcast=False,
            )

        return replace(self, grids=[rebuild_grid(grid) for grid in self.grids])

    def materialized(self) -> PolygonIndex:
        """Return a copy of the index with its tiles checkpointed, for jobs that tag more than once."""
        return replace(
            self,
            grids=[grid._replace(tiles=checkpoint(grid.tiles)) for grid in self.grids],
        )

    def districts(self) -> DataFrame:
        """Return the distinct ``type`` and ``geoid`` pairs."""
        return self.features.select("type", "geoid").distinct()

    def tag(self, points: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Join each row to every feature that covers its ``lon`` and ``lat``, adding ``type`` and ``geoid``.

        Points on a boundary match; points inside a hole do not. Unmatched rows are dropped, or appear once
        with nulls if ``keep_unmatched`` is set. When it is not set, ``points`` may be a streaming DataFrame.
        """
        candidates = (
            points if keep_unmatched else points.filter(has_valid_coordinates())
        )
        if self.is_broadcast:
            return _tag_by_broadcast_join(candidates, self.grids, keep_unmatched)
        if len(self.grids) == 1:
            return _tag_by_shuffle_join(candidates, self.grids[0], keep_unmatched)

        tagged_per_grid = (
            (
                _tag_by_broadcast_join(candidates, [grid])
                if grid.is_broadcast
                else _tag_by_shuffle_join(candidates, grid)
            )
            for grid in self.grids
        )
        tagged = reduce(DataFrame.union, tagged_per_grid)
        if not keep_unmatched:
            return tagged
        tagged = checkpoint(tagged)
        unmatched = spread_join(
            points, tagged.select("lon", "lat").distinct(), ["lon", "lat"], "left_anti"
        )
        return tagged.unionByName(unmatched, allowMissingColumns=True)


def _choose_grids(
    stats_by_class: dict[int, _LayerStats],
) -> Iterator[tuple[list[int], float]]:
    """Yield the size classes and cells per degree of each grid. Larger classes share a grid if they add little cost."""
    dominant_class = max(
        sorted(stats_by_class),
        key=lambda size_class: stats_by_class[size_class].vertices,
        default=0,
    )
    nearby_classes = [
        size_class
        for size_class in stats_by_class
        if abs(size_class - dominant_class) <= _MAX_SIZE_CLASS_SPAN
    ]
    grid_stats = _LayerStats.total(
        stats_by_class[size_class] for size_class in nearby_classes
    )
    scale = grid_stats.suitable_grid()
    other_classes = stats_by_class.keys() - nearby_classes
    low_cost_classes = [
        size_class
        for size_class in other_classes
        if size_class > dominant_class
        and stats_by_class[size_class].tile_bytes(scale) <= grid_stats.tile_bytes(scale)
    ]
    yield nearby_classes + low_cost_classes, scale
    if remaining_stats := {
        size_class: stats_by_class[size_class]
        for size_class in other_classes.difference(low_cost_classes)
    }:
        yield from _choose_grids(remaining_stats)


def _with_size_class(features: DataFrame) -> DataFrame:
    """Add each feature's preferred cell size as ``best_cell``, and its rounded base-2 logarithm as ``size_class``.

    The cell is about two typical edges wide, unless that would produce far more tiles than there are vertices.
    A triangle fan from any point to all edges covers the feature, which gives the upper bound ``area_bound``.
    """

    def build_percentile_sql(array_sql: str) -> str:
        """Select the 65th percentile rather than the median, since every closed ring has one zero-length edge."""
        return f"get(sort_array({array_sql}), int(vertex_count * 0.65))"

    def build_per_edge_sql(edge_sql: str) -> str:
        edge_sql = edge_sql.replace("head", "ring[(i + 1) % size(ring)]")
        return f"flatten(transform(rings, ring -> transform(ring, (tail, i) -> {edge_sql})))"

    triangle_areas_sql = build_per_edge_sql(
        "abs((tail.x - it.x) * (head.y - it.y) - (head.x - it.x) * (tail.y - it.y)) / 2"
    )
    fan_origin_sql = f"named_struct('x', {build_percentile_sql('flatten(rings).x')}, 'y', {build_percentile_sql('flatten(rings).y')})"
    fan_area_sql = f"transform(array({fan_origin_sql}), it -> aggregate({triangle_areas_sql}, 0D, (total, area) -> total + area))[0]"
    best_cell_sql = f"""greatest(
        {_EDGES_PER_CELL_SIDE} * {build_percentile_sql(build_per_edge_sql("abs(head.x - tail.x) + abs(head.y - tail.y)"))},
        try_divide(outline, {_MAX_BOUNDARY_TILES_PER_VERTEX} * vertex_count),
        sqrt(try_divide(area_bound, {_MAX_TILES_PER_VERTEX} * vertex_count)),
        {_MIN_CELL_SIZE}
    )"""
    return (
        features.selectExpr(
            "*",
            f"least({fan_area_sql}, (max_x - min_x) * (max_y - min_y)) AS area_bound",
        )
        .selectExpr("*", f"{best_cell_sql} AS best_cell")
        .selectExpr("*", "int(round(log2(best_cell))) AS size_class")
    )


def _tag_by_broadcast_join(
    points: DataFrame, grids: list[_Grid], keep_unmatched: bool = False
) -> DataFrame:
    """Tag points with one broadcast join per grid and no shuffle."""
    columns = points.columns
    how = "left" if keep_unmatched or len(grids) > 1 else "inner"
    boundary_matches_sql = f"filter(borders, tile -> {_TILE_COVERS_SQL}).district"
    grid_matches_sql = (
        f"if(size(borders) = 0, inside, concat(inside, {boundary_matches_sql}))"
    )
    for grid_number, grid in enumerate(grids):
        all_matches_sql = (
            f"concat(coalesce(covering, array()), coalesce({grid_matches_sql}, array()))"
            if grid_number
            else grid_matches_sql
        )
        points_with_cell = with_cell(points, grid.cells_per_degree, _TILE_CELL_COLUMNS)
        points = points_with_cell.join(
            broadcast(grid.tiles), _TILE_CELL_COLUMNS, how
        ).select(*columns, expr(f"{all_matches_sql} AS covering"))
    # With a plain inline, Catalyst would infer a non-empty filter that evaluates the exact test a second time.
    tagged = points.select(*columns, inline_outer("covering"))
    return tagged if keep_unmatched else tagged.filter("type IS NOT NULL")


def _tag_by_shuffle_join(
    points: DataFrame, grid: _Grid, keep_unmatched: bool = False
) -> DataFrame:
    points_with_cell = with_cell(points, grid.cells_per_degree, _TILE_CELL_COLUMNS)
    how = "left" if keep_unmatched else "inner"
    matches = spread_join(
        points_with_cell, grid.tiles, _TILE_CELL_COLUMNS, how, expr(_TILE_COVERS_SQL)
    )
    return matches.select(*points.columns, "tile.district.*")


def _tessellate(
    feature_edges: DataFrame, scale: float, is_broadcast: bool
) -> DataFrame:
    cell_edges = _split_edges_by_cell(feature_edges, scale)
    if not is_broadcast:
        return _build_tiles(cell_edges.repartition("cell_y", "feature_id"))
    # Partitioning by grid row lets a small layer be grouped by cell without another shuffle.
    partitioned_edges = cell_edges.repartition(
        tuning.get_compute_bound_partitions(feature_edges.sparkSession), "cell_y"
    )
    return _group_by_cell(_build_tiles(partitioned_edges))


def _split_edges_by_cell(feature_edges: DataFrame, scale: float) -> DataFrame:
    """Orient each edge upward and return one row per cell it intersects. ``exits`` flags it once per grid row it leaves."""
    upward_edges = feature_edges.selectExpr(
        *FEATURE_KEY,
        "if(y1 <= y2, x1, x2) AS x1",
        "least(y1, y2) AS y1",
        "if(y1 <= y2, x2, x1) AS x2",
        "greatest(y1, y2) AS y2",
    )
    return explode_edges_to_cells(upward_edges, scale).selectExpr(
        *FEATURE_KEY,
        *CELL_COLUMNS,
        """
        struct(x1, y1, x2, y2, CASE
            WHEN floor(y1 * scale) = cell_y AND floor(x1 * scale) > cell_x THEN y1
            WHEN floor(y2 * scale) = cell_y AND floor(x2 * scale) > cell_x THEN y2
        END AS handover_y) AS edge
        """,
        "cell_x = first_cell_x AND floor(y2 * scale) > cell_y AS exits",
    )


def _build_tiles(cell_edges: DataFrame) -> DataFrame:
    """Return one row per feature and cell. ``tile.edges`` is null where the feature covers the whole cell."""
    # Closed rings exit a grid row an even number of times, so the exits up to a cell have the same parity as those east of it.
    row_window_sql = "(PARTITION BY cell_y, feature_id ORDER BY cell_x)"
    boundary_tiles = (
        cell_edges.groupBy(*FEATURE_KEY, *CELL_COLUMNS)
        .agg(collect_list("edge").alias("edges"), count_if("exits").alias("exits"))
        .selectExpr(
            "struct(type, geoid) AS district",
            "cell_y AS tile_y",
            "cell_x AS boundary_x",
            "edges",
            f"int(sum(exits) OVER {row_window_sql} % 2) AS east_parity",
            f"lead(cell_x) OVER {row_window_sql} AS next_boundary_x",
        )
    )
    return boundary_tiles.selectExpr(
        "*",
        "explode(sequence(boundary_x, if(east_parity = 1, next_boundary_x - 1, boundary_x))) AS tile_x",
    ).selectExpr(
        *_TILE_CELL_COLUMNS,
        "struct(district, east_parity, if(tile_x = boundary_x, edges, NULL) AS edges) AS tile",
    )


def _group_by_cell(tiles: DataFrame) -> DataFrame:
    """Group tiles into one row per cell, so that each point needs one lookup regardless of the number of layers."""
    return tiles.groupBy(*_TILE_CELL_COLUMNS).agg(
        expr("collect_list(tile.district) FILTER (WHERE tile.edges IS NULL) AS inside"),
        expr("collect_list(tile) FILTER (WHERE tile.edges IS NOT NULL) AS borders"),
    )

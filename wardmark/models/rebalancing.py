"""Propose district boundaries that balance the request load.

Land is rasterized into grid cells, each with a load and an original district. Border cells are then reassigned
between districts. Each pass partitions whole districts into zones that are optimized in parallel, and the
zones are offset between passes so that load can propagate across the map. Cells with more than half the mean
district load (e.g. from one very busy address) are pinned, since moving them would only relocate the imbalance.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, expr, lit, struct

from wardmark import tuning
from wardmark.functions.planar import explode_grid_indices
from wardmark.functions.projection import NAD83
from wardmark.operators.grid import CELL_COLUMNS, SIDE_OFFSETS, with_cell
from wardmark.operators.outlines import trace_cell_outlines, oriented_area_km2
from wardmark.operators.requests import project_points
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.scratch import checkpoint, checkpoint_with_metrics

# A move's benefit is the load difference between the two districts, normalized by the mean load. It must exceed
# the penalties for each cell side of added border, for leaving the cell's original district, and for any increase
# in squared distance (in district widths) from the original centroid of the cell's assigned district.
BORDER_COST = 0.04
CHANGE_COST = 0.03
DRIFT_COST = 0.2

_DISTRICTS_PER_ZONE_SIDE = 4
_ZONE_OFFSETS = ((0, 0), (0.5, 0.5), (0.25, 0.75), (0.75, 0.25))
_MAX_SWEEPS = 30
_PINNED_LOAD_FRACTION = 0.5

GridCell = tuple[int, int]


def rebalance_districts(
    requests: DataFrame,
    index: PolygonIndex,
    cells_per_degree: float = 256,
    min_kept_share: float = 0.5,
) -> DataFrame:
    """Return a proposed grid-aligned polygon for each district of a layer.

    Reassignment preserves district connectivity. ``kept_share`` is the fraction of its original cells that a
    district retains, and is at least ``min_kept_share``. Points on a shared boundary are counted once, so the
    total load is the same before and after.
    """
    index = index.materialized()
    tagged_points = (
        index.tag(project_points(requests))
        .groupBy("sr_number", "lon", "lat")
        .agg(F.min("geoid").alias("geoid"))
    )
    cell_counts = (
        with_cell(tagged_points, cells_per_degree)
        .groupBy(*CELL_COLUMNS, "geoid")
        .agg(count("*").alias("load"))
    )
    loads, metrics = checkpoint_with_metrics(cell_counts, load=F.sum("load"))
    num_districts = max(index.districts().count(), 1)
    mean_load = (metrics["load"] or 0) / num_districts
    cells = _reassign_border_cells(
        _build_land_cells(index, loads, cells_per_degree, mean_load),
        num_districts,
        mean_load,
        min_kept_share,
    )

    loads_before = loads.groupBy("geoid").agg(F.sum("load").alias("requests_before"))
    loads_after = cells.groupBy("geoid").agg(F.sum("load").alias("requests_after"))
    kept_shares = cells.groupBy("present").agg(
        expr("avg(int(geoid = present)) AS kept_share")
    )
    return (
        index.districts()
        .join(loads_before, "geoid", "left")
        .join(loads_after, "geoid", "left")
        .join(kept_shares.withColumnRenamed("present", "geoid"), "geoid", "left")
        .fillna(0)
        .join(trace_cell_outlines(cells, ["geoid"], cells_per_degree), "geoid", "left")
        .withColumn("rings", coalesce("rings", array()))
        .withColumns({"area_km2": oriented_area_km2(), "crs": lit(NAD83)})
        .select(
            "type",
            "geoid",
            "requests_before",
            "requests_after",
            "kept_share",
            "area_km2",
            "crs",
            "rings",
        )
    )


def _build_land_cells(
    index: PolygonIndex, loads: DataFrame, cells_per_degree: float, mean_load: float
) -> DataFrame:
    """Return cells that contain a request or whose centre is on land, with their load and original district.

    A district whose load pins the cell takes precedence, followed by the district containing the cell centre.
    """
    cell_centres = (
        index.features.withColumn(
            "cell_x", explode_grid_indices(col("min_x"), col("max_x"), cells_per_degree)
        )
        .select(
            "cell_x",
            explode_grid_indices(col("min_y"), col("max_y"), cells_per_degree).alias(
                "cell_y"
            ),
        )
        .distinct()
        .withColumns(
            {
                "lon": (col("cell_x") + 0.5) / cells_per_degree,
                "lat": (col("cell_y") + 0.5) / cells_per_degree,
            }
        )
    )
    candidates = loads.unionByName(
        index.tag(cell_centres).select(*CELL_COLUMNS, "geoid", lit(0).alias("load"))
    )
    load = col("load")
    original_geoid = F.min(
        struct(load <= _PINNED_LOAD_FRACTION * mean_load, load > 0, -load, "geoid")
    )["geoid"]
    return candidates.groupBy(*CELL_COLUMNS).agg(
        F.sum("load").alias("load"),
        original_geoid.alias("present"),
        original_geoid.alias("geoid"),
    )


def _reassign_border_cells(
    cells: DataFrame, num_districts: int, mean_load: float, min_kept_share: float
) -> DataFrame:
    # District and zone partition sizes are bounded by the grid, regardless of request volume.
    district_window = Window.partitionBy("present")
    centroid_x, centroid_y = (avg(axis).over(district_window) for axis in CELL_COLUMNS)
    min_kept_cells = count("*").over(district_window) * min_kept_share
    cells, metrics = checkpoint_with_metrics(
        cells.withColumns(
            {"home_x": centroid_x, "home_y": centroid_y, "must_keep": min_kept_cells}
        ),
        cells=count("*"),
    )
    if not mean_load:
        return cells
    district_width = math.sqrt(metrics["cells"] / num_districts)

    def rebalance_group(zone: pd.DataFrame) -> pd.DataFrame:
        return _rebalance_zone(zone.drop(columns="zone"), mean_load, district_width)

    zone_width = _DISTRICTS_PER_ZONE_SIDE * district_width
    num_partitions = tuning.get_compute_bound_partitions(cells.sparkSession)
    for offset_x, offset_y in _ZONE_OFFSETS:
        zone_key = expr(
            f"xxhash64(floor(home_x / {zone_width} + {offset_x}), floor(home_y / {zone_width} + {offset_y}))"
        )
        zones = (
            cells.withColumn("zone", zone_key)
            .repartition(num_partitions, "zone")
            .groupBy("zone")
        )
        cells = zones.applyInPandas(rebalance_group, cells.schema)
    return checkpoint(cells)


def _rebalance_zone(
    zone: pd.DataFrame, mean_load: float, district_width: float
) -> pd.DataFrame:
    """Greedily move border cells from higher-load to lower-load districts while the net gain is positive."""
    cells = list(zip(zone.cell_x.tolist(), zone.cell_y.tolist()))
    assignments = dict(zip(cells, zone.geoid))
    original_assignments = dict(zip(cells, zone.present))
    centroids = dict(zip(zone.geoid, zip(zone.home_x.tolist(), zone.home_y.tolist())))
    cell_loads = dict(zip(cells, zone["load"].tolist()))
    district_loads = zone["load"].groupby(zone.geoid).sum().to_dict()
    min_kept_cells = dict(zip(zone.present, zone.must_keep))
    kept_counts = Counter(zone.geoid[zone.geoid == zone.present])

    def can_reassign(cell: GridCell) -> bool:
        source = assignments[cell]
        violates_min_share = (
            source == original_assignments[cell]
            and kept_counts[source] - 1 < min_kept_cells[source]
        )
        return (
            not violates_min_share
            and cell_loads[cell] <= _PINNED_LOAD_FRACTION * mean_load
            and _can_remove_cell(cell, assignments)
        )

    def find_best_move(cell: GridCell) -> tuple[float, str]:
        source = assignments[cell]
        adjacent_districts = [
            assignments.get(neighbour) for neighbour in _get_adjacent_cells(cell)
        ]

        def compute_cost(district: str) -> float:
            drift = (math.dist(cell, centroids[district]) / district_width) ** 2
            is_reassigned = district != original_assignments[cell]
            return (
                DRIFT_COST * drift
                + CHANGE_COST * is_reassigned
                - BORDER_COST * adjacent_districts.count(district)
            )

        def compute_gain(target: str) -> float:
            return (
                (district_loads[source] - district_loads[target] - cell_loads[cell])
                / mean_load
                + compute_cost(source)
                - compute_cost(target)
            )

        return max(
            (
                (compute_gain(target), target)
                for target in {*adjacent_districts} - {source, None}
            ),
            default=(0.0, source),
        )

    for _ in range(_MAX_SWEEPS):
        previous_assignments = dict(assignments)
        for _, cell in sorted(
            (-gain, cell) for cell in cells if (gain := find_best_move(cell)[0]) > 0
        ):
            gain, target = find_best_move(cell)
            if gain > 0 and can_reassign(cell):
                kept_counts[original_assignments[cell]] += (
                    target == original_assignments[cell]
                ) - (assignments[cell] == original_assignments[cell])
                district_loads[assignments[cell]] -= cell_loads[cell]
                district_loads[target] += cell_loads[cell]
                assignments[cell] = target
        if assignments == previous_assignments:
            break
    centroid_x, centroid_y = zip(
        *(centroids[district] for district in assignments.values())
    )
    return zone.assign(
        geoid=list(assignments.values()), home_x=centroid_x, home_y=centroid_y
    )


def _can_remove_cell(cell: GridCell, assignments: Mapping[GridCell, str]) -> bool:
    """Return whether the cell has neighbours in its district and they remain connected after its removal."""

    def get_district_neighbours(current: GridCell) -> set[GridCell]:
        return {
            neighbour
            for neighbour in _get_adjacent_cells(current)
            if assignments.get(neighbour) == assignments[cell]
        }

    neighbours = get_district_neighbours(cell)
    visited = {cell}
    frontier = set(sorted(neighbours)[:1])
    while frontier:
        visited |= frontier
        if neighbours <= visited:
            return True
        frontier = set().union(*map(get_district_neighbours, frontier)) - visited
    return False


def _get_adjacent_cells(cell: GridCell) -> list[GridCell]:
    return [(cell[0] + dx, cell[1] + dy) for dx, dy in SIDE_OFFSETS]

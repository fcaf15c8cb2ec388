"""Infer polygons for areas without a boundary file from the requests that reference them.

Each distinct point casts a distance-weighted vote for its section in nearby grid cells, and each cell is
assigned to the section with the most votes. Sections therefore never overlap, may be concave, and extend
only as far as the requests do. Mislocated points create small components away from their section, so the
vote is repeated using only the points in each section's main connected components.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    struct,
)

from wardmark.functions.planar import has_valid_coordinates
from wardmark.functions.projection import NAD83
from wardmark.functions.text import strip_text
from wardmark.operators.grid import (
    CELL_COLUMNS,
    label_connected_cells,
    shift_cells,
    with_cell,
)
from wardmark.operators.outlines import trace_cell_outlines, oriented_area_km2
from wardmark.operators.skew import lookup_join, spread_join
from wardmark.scratch import checkpoint

SECTION_TYPE = "SECTION"

_SEARCH_RADIUS_CELLS = 3
_OUTLIER_IQR_MULTIPLIER = 3
_MIN_COMPONENT_FRACTION = 0.2
_COARSEST_GRID, _FINEST_GRID = 2.0**7, 2.0**10


def infer_section_boundaries(
    requests: DataFrame, section_col: str = "sanitation_section"
) -> DataFrame:
    """Return a polygon layer with one feature per section, suitable for tagging.

    ``spots`` counts the section's distinct valid points after outlier removal, and ``share_inside`` is the
    fraction of them inside its polygon. A section with no points or no assigned cells has empty ``rings``.
    """
    labelled_points = requests.select(section_col, "lon", "lat").distinct()
    labelled_points = checkpoint(
        labelled_points.select(
            strip_text(col(section_col)).alias("geoid"), "lon", "lat"
        ).filter("geoid != ''")
    )
    valid_points = checkpoint(
        _remove_outliers(labelled_points.filter(has_valid_coordinates()))
    )
    cells_per_degree = _choose_grid_resolution(valid_points)
    cell_counts = checkpoint(
        with_cell(valid_points, cells_per_degree)
        .groupBy("geoid", *CELL_COLUMNS)
        .agg(count("*").alias("spots"))
    )

    cells = checkpoint(_vote(_filter_to_main_components(cell_counts)))
    coverage = (
        cell_counts.join(
            cells.withColumn("is_inside", lit(True)), ["geoid", *CELL_COLUMNS], "left"
        )
        .groupBy("geoid")
        .agg(
            F.sum("spots").alias("spots"),
            expr("sum(if(is_inside, spots, 0)) / sum(spots) AS share_inside"),
        )
    )
    return (
        labelled_points.select("geoid")
        .distinct()
        .join(coverage, "geoid", "left")
        .fillna(0)
        .join(trace_cell_outlines(cells, ["geoid"], cells_per_degree), "geoid", "left")
        .withColumn("rings", coalesce("rings", array()))
        .select(
            lit(SECTION_TYPE).alias("type"),
            "geoid",
            "spots",
            "share_inside",
            oriented_area_km2().alias("area_km2"),
            lit(NAD83).alias("crs"),
            "rings",
        )
    )


def _remove_outliers(points: DataFrame) -> DataFrame:
    """Drop points far outside their section's interquartile range, such as zero, swapped or unsigned coordinates."""
    axes = ("lon", "lat")
    quartiles = points.groupBy("geoid").agg(
        *(percentile_approx(axis, [0.25, 0.75]).alias(f"{axis}s") for axis in axes)
    )
    filtered = lookup_join(points, quartiles, ["geoid"])
    for axis in axes:
        q1 = col(f"{axis}s")[0]
        q3 = col(f"{axis}s")[1]
        margin = _OUTLIER_IQR_MULTIPLIER * (q3 - q1 + 1 / _COARSEST_GRID)
        filtered = filtered.filter(col(axis).between(q1 - margin, q3 + margin))
    return filtered.select("geoid", *axes)


def _choose_grid_resolution(points: DataFrame) -> float:
    """Choose cells per degree for about one point per cell in the median section, taking twice the IQR as its extent."""
    section_stats = points.groupBy("geoid").agg(
        count("*").alias("spots"),
        *(
            percentile_approx(axis, [0.25, 0.75], 1000).alias(axis)
            for axis in ("lon", "lat")
        ),
    )
    spacing = expr("sqrt(4 * (lon[1] - lon[0]) * (lat[1] - lat[0]) / spots)")
    median_spacing = (
        section_stats.filter(spacing > 0)
        .agg(percentile_approx(spacing, 0.5))
        .first()[0]
        or 1.0
    )
    return min(
        max(2.0 ** -round(math.log2(median_spacing)), _COARSEST_GRID), _FINEST_GRID
    )


def _vote(cell_counts: DataFrame) -> DataFrame:
    """Assign each cell within the search radius of a point to the ``geoid`` with the highest weighted vote."""
    axis_offsets = range(-_SEARCH_RADIUS_CELLS, _SEARCH_RADIUS_CELLS + 1)
    offsets = [
        (dx, dy)
        for dx in axis_offsets
        for dy in axis_offsets
        if math.hypot(dx, dy) < _SEARCH_RADIUS_CELLS + 0.5
    ]
    # Use integer weights so that ties do not depend on summation order.
    weight = expr("spots * bigint(10000 / pow(1 + dx * dx + dy * dy, 2))")
    return (
        shift_cells(cell_counts, offsets)
        .groupBy(*CELL_COLUMNS, "geoid")
        .agg(F.sum(weight).alias("votes"))
        .groupBy(*CELL_COLUMNS)
        .agg(F.max(struct("votes", "geoid"))["geoid"].alias("geoid"))
    )


def _filter_to_main_components(cell_counts: DataFrame) -> DataFrame:
    """Keep counts in cells assigned to their own section, dropping components much smaller than its largest."""
    component_keys = ["geoid", "region_x", "region_y"]
    labelled_counts = checkpoint(
        label_connected_cells(checkpoint(_vote(cell_counts)), same=["geoid"]).join(
            cell_counts, ["geoid", *CELL_COLUMNS]
        )
    )
    component_sizes = labelled_counts.groupBy(*component_keys).agg(
        F.sum("spots").alias("size")
    )
    max_sizes = component_sizes.groupBy("geoid").agg(F.max("size").alias("largest"))
    main_components = component_sizes.join(max_sizes, "geoid").filter(
        col("size") >= _MIN_COMPONENT_FRACTION * col("largest")
    )
    return spread_join(labelled_counts, main_components, component_keys, "left_semi")

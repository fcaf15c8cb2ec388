"""Grid-based request density, independent of district boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    struct,
)

from wardmark.operators.grid import CELL_COLUMNS, label_connected_cells, with_cell
from wardmark.operators.requests import make_points
from wardmark.operators.skew import with_group_totals
from wardmark.scratch import checkpoint, checkpoint_with_metrics


def hotspot_regions(requests: DataFrame, cells_per_degree: float = 256) -> DataFrame:
    """Return the cells with at least the mean request count, grouped into connected regions."""
    points = with_cell(make_points(requests), cells_per_degree)
    cell_counts, metrics = checkpoint_with_metrics(
        points.groupBy(*CELL_COLUMNS).agg(
            count_distinct("sr_number").alias("requests")
        ),
        cells=count("*"),
        requests=F.sum("requests"),
    )
    hotspot_cells = cell_counts.filter(
        col("requests") * metrics["cells"] >= lit(metrics["requests"])
    )
    region_key = ["region_x", "region_y"]
    regions = with_group_totals(
        label_connected_cells(hotspot_cells, corners=True),
        region_key,
        region_requests=F.sum("requests"),
    )
    output_columns = [
        *CELL_COLUMNS,
        "requests",
        *region_key,
        "region_cells",
        "region_requests",
    ]
    return regions.select(*(col(name).cast("bigint") for name in output_columns))


def adaptive_heat_map(
    requests: DataFrame,
    max_depth: int = 16,
    min_points: int = 20,
    max_splits_per_depth: int = 1000,
) -> DataFrame:
    """Return the leaves of a quadtree of request counts. Cells at ``depth`` d are 2^-d degrees wide.

    A cell is split if it contains more than ``min_points`` and more than 1 / ``max_splits_per_depth``
    of all points, so fewer than ``max_splits_per_depth`` cells are split at any depth.
    """
    points = with_cell(make_points(requests).distinct(), 2.0**max_depth)
    fine_counts, metrics = checkpoint_with_metrics(
        points.groupBy(*CELL_COLUMNS).agg(count("*").alias("points")),
        points=F.sum("points"),
    )
    split_threshold = max(min_points, (metrics["points"] or 0) // max_splits_per_depth)

    # Roll up the shallow levels from a coarse grid, and compute deeper levels only under its split cells.
    coarse_depth = max_depth * 2 // 3
    coarse_cell = _ancestor_cell(lit(max_depth - coarse_depth))
    coarse_counts = checkpoint(
        fine_counts.withColumns(coarse_cell)
        .groupBy(*CELL_COLUMNS)
        .agg(F.sum("points").alias("points"))
    )
    split_cells = coarse_counts.filter(col("points") > split_threshold).select(
        struct(*CELL_COLUMNS).alias("split_cell")
    )
    is_descendant = struct(
        *(index.alias(name) for name, index in coarse_cell.items())
    ) == col("split_cell")
    descendants = fine_counts.join(broadcast(split_cells), is_descendant, "left_semi")
    tree = _build_count_pyramid(coarse_counts, 0, coarse_depth).union(
        _build_count_pyramid(descendants, coarse_depth + 1, max_depth)
    )

    sibling_window = Window.partitionBy("depth", *_ancestor_cell(lit(1)).values())
    depth = col("depth")
    return (
        tree.withColumn(
            "is_reached",
            (depth == 0) | (F.sum("points").over(sibling_window) > split_threshold),
        )
        .filter(
            col("is_reached")
            & ((depth == max_depth) | (col("points") <= split_threshold))
        )
        .select("depth", *(col(name).cast("bigint") for name in CELL_COLUMNS), "points")
    )


def _build_count_pyramid(
    cell_counts: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Roll up point counts at ``max_depth`` to every depth from ``min_depth`` to ``max_depth``."""
    return (
        cell_counts.withColumn(
            "depth", explode(sequence(lit(min_depth), lit(max_depth)))
        )
        .withColumns(_ancestor_cell(max_depth - col("depth")))
        .groupBy("depth", *CELL_COLUMNS)
        .agg(F.sum("points").alias("points"))
    )


def _ancestor_cell(levels_up: Column) -> dict[str, Column]:
    return {
        name: call_function("shiftright", col(name), levels_up) for name in CELL_COLUMNS
    }

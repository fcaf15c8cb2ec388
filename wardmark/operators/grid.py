"""Assign points and edges to square grid cells, so that spatial searches become equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from wardmark.functions.planar import grid_index, has_valid_coordinates
from wardmark.operators.components import with_component

CELL_COLUMNS = ["cell_x", "cell_y"]
SIDE_OFFSETS = [(1, 0), (0, 1), (-1, 0), (0, -1)]

# Tolerance in cells. Far larger than the interpolation error along an edge, so no intersected cell is missed.
_MARGIN = 1e-6


def with_cell(
    points: DataFrame,
    cells_per_degree: Column | float,
    cell_columns: Sequence[str] = CELL_COLUMNS,
) -> DataFrame:
    """Add the grid cell containing each row's ``lon`` and ``lat``. Invalid coordinates give a null join key."""
    cell_x = when(has_valid_coordinates(), grid_index(col("lon"), cells_per_degree))
    return points.withColumns(
        dict(zip(cell_columns, (cell_x, grid_index(col("lat"), cells_per_degree))))
    )


def explode_edges_to_cells(
    edges: DataFrame, cells_per_unit: Column | float
) -> DataFrame:
    """Explode each edge into one row per cell that it intersects.

    A long diagonal edge gets only the cells along it, not its whole bounding box. Besides the cell,
    this adds the grid's ``scale`` and ``first_cell_x``, the edge's westernmost cell in that grid row.
    """
    interpolate_x = "x1 + try_divide({} - y1, y2 - y1) * (x2 - x1)".format
    entry_x_sql = (
        f"coalesce({interpolate_x('greatest(least(y1, y2), cell_y / scale)')}, x1)"
    )
    exit_x_sql = f"coalesce({interpolate_x('least(greatest(y1, y2), (cell_y + 1) / scale)')}, x2)"
    first_cell_sql = f"int(floor(greatest(least(x_in, x_out) * scale - {_MARGIN}, least(x1, x2) * scale)))"
    last_cell_sql = f"int(floor(least(greatest(x_in, x_out) * scale + {_MARGIN}, greatest(x1, x2) * scale)))"
    return (
        edges.withColumn("scale", lit(cells_per_unit))
        .selectExpr(
            "*",
            "explode(sequence(int(floor(y1 * scale)), int(floor(y2 * scale)))) AS cell_y",
        )
        .selectExpr("*", f"{entry_x_sql} AS x_in", f"{exit_x_sql} AS x_out")
        .selectExpr("*", f"{first_cell_sql} AS first_cell_x")
        .selectExpr(
            "* EXCEPT (x_in, x_out)",
            f"explode(sequence(first_cell_x, {last_cell_sql})) AS cell_x",
        )
    )


def shift_cells(cells: DataFrame, offsets: Sequence[tuple[int, int]]) -> DataFrame:
    """Return one shifted copy of each row per cell offset, adding the offset as ``dx`` and ``dy``."""
    offsets_sql = ", ".join(f"({dx}, {dy})" for dx, dy in offsets)
    return cells.selectExpr(
        "*", f"inline(array({offsets_sql})) AS (dx, dy)"
    ).withColumns({"cell_x": expr("cell_x + dx"), "cell_y": expr("cell_y + dy")})


def label_connected_cells(
    cells: DataFrame, same: Sequence[str] = (), corners: bool = False
) -> DataFrame:
    """Label each cell with its connected component's minimum cell (``region_x``, ``region_y``) and size (``region_cells``).

    Cells are connected if they match on the ``same`` columns and share a side or, with ``corners``, a corner.
    """
    # Pack both coordinates into one id that sorts by x and then by y.
    cell_id_sql = "shiftleft(bigint(cell_x), 32) + cell_y"
    cells_with_id = cells.selectExpr("*", f"{cell_id_sql} AS cell_no")
    offsets = [(1, 0), (0, 1), (1, 1), (1, -1)] if corners else [(1, 0), (0, 1)]
    neighbours = shift_cells(cells_with_id, offsets).selectExpr(
        *CELL_COLUMNS, *same, "cell_no AS neighbour_no"
    )
    adjacent_pairs = cells_with_id.join(neighbours, [*CELL_COLUMNS, *same]).select(
        "cell_no", "neighbour_no"
    )
    return (
        with_component(
            cells_with_id, "cell_no", adjacent_pairs, "region", "region_cells"
        )
        .withColumn("region_x", expr("int(shiftright(region + 2147483648, 32))"))
        .withColumn("region_y", expr("int(region - shiftleft(bigint(region_x), 32))"))
        .drop("cell_no", "region")
    )

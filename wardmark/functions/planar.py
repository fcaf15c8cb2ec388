"""Planar geometry on longitude and latitude: points, edges, grid cells and distances."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    isnan,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

# Length of one degree at the city's latitude. All distances and areas use this planar approximation.
METRES_PER_DEGREE_EAST = 84_400.0
METRES_PER_DEGREE_NORTH = 111_000.0
KM2_PER_SQUARE_DEGREE = METRES_PER_DEGREE_EAST * METRES_PER_DEGREE_NORTH / 1e6

EDGE_COLUMNS = ("x1", "y1", "x2", "y2")


def has_valid_coordinates() -> Column:
    """Check that ``lon`` and ``lat`` are within their valid ranges. Null and NaN do not pass."""
    return expr("lat >= -90 AND lat <= 90 AND lon >= -180 AND lon <= 180")


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)


def grid_index(coordinate: Column, cells_per_unit: Column | float) -> Column:
    """Return the grid column or row index of a coordinate, or null if the index overflows an int."""
    return floor(coordinate * cells_per_unit).try_cast("int")


def explode_grid_indices(
    low: Column, high: Column, cells_per_unit: Column | float
) -> Column:
    """Generate one row for each grid column or row that intersects the range from ``low`` to ``high``."""
    return explode(
        sequence(grid_index(low, cells_per_unit), grid_index(high, cells_per_unit))
    )


def length_m(degrees_east: Column, degrees_north: Column) -> Column:
    """Return the length in metres of an offset given in degrees."""
    east_m = degrees_east * METRES_PER_DEGREE_EAST
    north_m = degrees_north * METRES_PER_DEGREE_NORTH
    return sqrt(east_m * east_m + north_m * north_m)


class Edge(NamedTuple):
    """A line segment whose endpoint coordinates are column expressions."""

    x1: Column
    y1: Column
    x2: Column
    y2: Column

    @classmethod
    def of(cls, struct: Column | None = None) -> Edge:
        """Build an edge from a struct, or by default from the ``x1``, ``y1``, ``x2`` and ``y2`` columns."""
        return cls(
            *(col(name) if struct is None else struct[name] for name in EDGE_COLUMNS)
        )

    @property
    def west(self) -> Column:
        return least(self.x1, self.x2)

    @property
    def east(self) -> Column:
        return greatest(self.x1, self.x2)

    @property
    def south(self) -> Column:
        return least(self.y1, self.y2)

    @property
    def north(self) -> Column:
        return greatest(self.y1, self.y2)

    def side(self, x: Column, y: Column) -> Column:
        """Return the cross product: positive for a point left of the edge, negative if right, zero if collinear."""
        return (self.x2 - self.x1) * (y - self.y1) - (self.y2 - self.y1) * (x - self.x1)

    def x_at(self, y: Column) -> Column:
        """Return the x coordinate of the edge's line at ``y``, or null for a horizontal edge."""
        return self.x1 + try_divide(y - self.y1, self.y2 - self.y1) * (
            self.x2 - self.x1
        )

    def nearest_fraction(self, x: Column, y: Column) -> Column:
        """Project a point onto the edge and return its fractional position, clamped to [0, 1]."""
        y_weight = (METRES_PER_DEGREE_NORTH / METRES_PER_DEGREE_EAST) ** 2
        dx, dy = self.x2 - self.x1, self.y2 - self.y1
        fraction = try_divide(
            (x - self.x1) * dx + (y - self.y1) * dy * y_weight,
            dx * dx + dy * dy * y_weight,
        )
        return least(greatest(fraction, lit(0.0)), lit(1.0))

    def distance_m(self, x: Column, y: Column, fraction: Column) -> Column:
        """Return the distance in metres from ``(x, y)`` to the point at ``fraction`` along the edge."""
        return length_m(
            x - self.x1 - fraction * (self.x2 - self.x1),
            y - self.y1 - fraction * (self.y2 - self.y1),
        )

    def crosses(self, other: Edge) -> Column:
        """Check whether the edges intersect at exactly one point that is not an endpoint of either."""
        return (self._ends_of(other) < 0) & (other._ends_of(self) < 0)

    def touches(self, other: Edge) -> Column:
        """Check whether the edges have any point in common."""
        bboxes_intersect = (
            (self.west <= other.east)
            & (other.west <= self.east)
            & (self.south <= other.north)
            & (other.south <= self.north)
        )
        return (
            bboxes_intersect & (self._ends_of(other) <= 0) & (other._ends_of(self) <= 0)
        )

    def _ends_of(self, other: Edge) -> Column:
        """Return a value that is negative when the endpoints of ``other`` are on opposite sides of this edge's line."""
        return self.side(other.x1, other.y1) * self.side(other.x2, other.y2)

"""The geometric median of each district's requests: the point that minimizes total distance to them.

Iterating over all points would take one scan per step. Instead, Spark aggregates them into polar cells
around the current estimate, with cell size growing with distance, and the solver runs on that bounded
summary. Replacing points with their centroid can only reduce total distance, so the summary's optimum
is a lower bound. One more scan computes the true mean distance, and the search repeats on progressively
finer cells until the two agree within tolerance.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from wardmark.functions.planar import METRES_PER_DEGREE_EAST, METRES_PER_DEGREE_NORTH
from wardmark.operators.requests import project_points
from wardmark.operators.skew import lookup_join
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.scratch import checkpoint, checkpoint_with_metrics

RELATIVE_TOLERANCE = 0.0005
ABSOLUTE_TOLERANCE_M = 0.25

# Sector count per pass. Cells are roughly square, so even the whole globe needs under 60,000 cells at the
# first sector count and under 4 million at the last.
_SECTOR_SCHEDULE = (128, 128, 128, 256, 256, 512, 512, 1024)
_INNERMOST_RADIUS_M = 0.05
_MAX_ITERATIONS = 2000


def district_median_point(requests: DataFrame, index: PolygonIndex) -> DataFrame:
    """Return the point count, geometric median and ``mean_distance_m`` to it for each district of one layer.

    Raises ArithmeticError if any median cannot be verified to be within tolerance.
    """
    points = index.tag(project_points(requests)).distinct()
    points_m = points.select(
        "geoid",
        (col("lon") * METRES_PER_DEGREE_EAST).alias("x"),
        (col("lat") * METRES_PER_DEGREE_NORTH).alias("y"),
    )
    weighted_points = checkpoint(
        points_m.groupBy("geoid", "x", "y").agg(count("*").alias("weight"))
    )

    estimates = _merged(weighted_points, "geoid").selectExpr(
        "geoid", "x AS best_x", "y AS best_y"
    )
    max_mean_distance_m = (
        col("lower_bound_m") * (1 + RELATIVE_TOLERANCE) + ABSOLUTE_TOLERANCE_M
    )
    for num_sectors in _SECTOR_SCHEDULE:
        medians = (
            _aggregate_polar_cells(
                weighted_points, estimates, num_sectors / (2 * math.pi)
            )
            .groupBy("geoid")
            .applyInPandas(
                _solve_geometric_median,
                "geoid string, best_x double, best_y double, lower_bound_m double",
            )
        )
        estimates, metrics = checkpoint_with_metrics(
            _compute_mean_distance(weighted_points, medians),
            unproven=count_if(col("mean_distance_m") > max_mean_distance_m),
        )
        if not metrics["unproven"]:
            break
    else:
        raise ArithmeticError(
            f"The median point of {metrics['unproven']} districts could not be proven"
        )
    return estimates.select(
        "geoid",
        "points",
        (col("best_x") / METRES_PER_DEGREE_EAST).alias("lon"),
        (col("best_y") / METRES_PER_DEGREE_NORTH).alias("lat"),
        "mean_distance_m",
    )


def _merged(weighted_points: DataFrame, *by: str) -> DataFrame:
    return weighted_points.groupBy(*by).agg(
        expr("sum(x * weight) / sum(weight) AS x"),
        expr("sum(y * weight) / sum(weight) AS y"),
        F.sum("weight").alias("weight"),
    )


def _aggregate_polar_cells(
    weighted_points: DataFrame, centres: DataFrame, cells_per_radian: float
) -> DataFrame:
    binned_points = lookup_join(
        weighted_points, centres.select("geoid", "best_x", "best_y"), ["geoid"]
    ).selectExpr(
        "*",
        f"floor(atan2(y - best_y, x - best_x) * {cells_per_radian}D) AS sector",
        f"floor(ln(hypot(x - best_x, y - best_y) + {_INNERMOST_RADIUS_M}D) * {cells_per_radian}D) AS ring",
    )
    return _merged(binned_points, "geoid", "sector", "ring")


def _compute_mean_distance(weighted_points: DataFrame, medians: DataFrame) -> DataFrame:
    return (
        lookup_join(weighted_points, medians, ["geoid"])
        .groupBy(*medians.columns)
        .agg(
            F.sum("weight").alias("points"),
            expr(
                "sum(hypot(x - best_x, y - best_y) * weight) / sum(weight) AS mean_distance_m"
            ),
        )
    )


def _solve_geometric_median(cells: pd.DataFrame) -> pd.DataFrame:
    """Compute the weighted geometric median with Weiszfeld's algorithm, representing points as complex numbers."""
    points = (cells.x + 1j * cells.y).to_numpy()
    weights = cells.weight.to_numpy()

    def mean_distance(candidate: complex) -> float:
        return np.average(np.abs(points - candidate), weights=weights)

    estimate = np.average(points, weights=weights)
    for _ in range(_MAX_ITERATIONS):
        offsets = points - estimate
        step = np.average(
            offsets, weights=weights / np.maximum(np.abs(offsets), _INNERMOST_RADIUS_M)
        )
        estimate += step
        if abs(step) < _INNERMOST_RADIUS_M * RELATIVE_TOLERANCE / 10:
            break
    # Convergence is slow when the optimum is one of the input points, so also try the nearest one.
    estimate = min(
        estimate, points[np.argmin(np.abs(points - estimate))], key=mean_distance
    )
    return pd.DataFrame(
        [(cells.geoid.iloc[0], estimate.real, estimate.imag, mean_distance(estimate))]
    )

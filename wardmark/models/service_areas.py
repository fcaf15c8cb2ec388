"""Cluster request locations into service areas, as an alternative to administrative districts.

Lloyd's algorithm runs on Spark over all points. It is initialized from the best clustering of a coarse grid
summary, so it usually converges in one or two scans.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, floor, lit

from wardmark.functions.planar import METRES_PER_DEGREE_EAST, METRES_PER_DEGREE_NORTH
from wardmark.models.kmeans import kmeans
from wardmark.operators.requests import project_points
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.scratch import checkpoint_with_metrics
from wardmark.sinks.warehouse import Warehouse

AREA_TYPE = "AREA"
AREA_TAGS_TABLE = "service_area_tags"
CONVERGENCE_TOLERANCE_M = 100

_METRES_PER_DEGREE = np.array([METRES_PER_DEGREE_EAST, METRES_PER_DEGREE_NORTH])
_SUMMARY_CELLS_PER_SIDE = 80
_RESTARTS = 8
_MAX_ITERATIONS = 200

Centroid = tuple[float, float]


def cluster_service_areas(
    warehouse: Warehouse,
    requests: DataFrame,
    land_index: PolygonIndex,
    num_clusters: int = 12,
) -> DataFrame:
    """Cluster the points covered by ``land_index`` and save each request's area as membership rows.

    Returns one row per area, numbered from west to east, with its centroid and point count.
    """
    points, extent = checkpoint_with_metrics(
        project_points(land_index.tag(project_points(requests))).distinct(),
        width=F.max("lon") - F.min("lon"),
        height=F.max("lat") - F.min("lat"),
    )
    centroids = (
        _run_lloyd(points, _init_centroids(points, extent, num_clusters), num_clusters)
        if extent["width"] is not None
        else [(0.0, 0.0)]
    )
    assigned = _assign_clusters(points, centroids)

    tags = assigned.select(
        "sr_number",
        lit(AREA_TYPE).alias("type"),
        col("area_no").cast("string").alias("geoid"),
    )
    warehouse.save(AREA_TAGS_TABLE, tags.distinct())
    centroid_lon, centroid_lat = (
        lit(list(values))[col("area_no") - 1] for values in zip(*centroids)
    )
    sizes = assigned.groupBy("area_no").agg(count("*").alias("points"))
    return sizes.select(
        "area_no", centroid_lon.alias("lon"), centroid_lat.alias("lat"), "points"
    )


def _init_centroids(
    points: DataFrame, extent: Mapping[str, float], num_clusters: int
) -> list[Centroid]:
    cell_size = max(extent["width"], extent["height"]) / _SUMMARY_CELLS_PER_SIDE or 1.0
    summary = (
        points.groupBy(floor(col("lon") / cell_size), floor(col("lat") / cell_size))
        .agg(avg("lon"), avg("lat"), count("*"))
        .collect()
    )
    cell_stats = np.array([row[2:] for row in sorted(summary)])
    centroids = (
        kmeans(
            cell_stats[:, :2] * _METRES_PER_DEGREE,
            cell_stats[:, 2],
            num_clusters,
            _RESTARTS,
        )
        / _METRES_PER_DEGREE
    )
    return sorted(map(tuple, centroids.tolist()))


def _run_lloyd(
    points: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Run Lloyd's algorithm, reseeding missing or empty clusters at the points farthest from any centroid."""
    for _ in range(_MAX_ITERATIONS):
        assigned = _assign_clusters(points, centroids)
        mean_rows = assigned.groupBy("area_no").agg(avg("lon"), avg("lat")).collect()
        means = {centroids[area_no - 1]: (lon, lat) for area_no, lon, lat in mean_rows}
        if any(
            math.dist(centroid * _METRES_PER_DEGREE, mean * _METRES_PER_DEGREE)
            > CONVERGENCE_TOLERANCE_M
            for centroid, mean in means.items()
        ):
            centroids = sorted(means.values())
            continue
        candidates = (
            assigned.filter("squared_m > 0")
            .select("squared_m", "lon", "lat")
            .distinct()
        )
        farthest_points = candidates.orderBy(desc("squared_m"), "lon", "lat").take(
            num_clusters - len(means)
        )
        centroids = sorted(
            [*means, *((point.lon, point.lat) for point in farthest_points)]
        )
        if not farthest_points:
            break
    return centroids


def _assign_clusters(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the nearest centroid's ``area_no`` and the squared distance to it. Ties go to the lowest ``area_no``."""
    offsets = (
        (
            f"((lon - {lon}D) * {METRES_PER_DEGREE_EAST}D)",
            f"((lat - {lat}D) * {METRES_PER_DEGREE_NORTH}D)",
        )
        for lon, lat in centroids
    )
    distances_sql = ", ".join(
        f"{east} * {east} + {north} * {north}" for east, north in offsets
    )
    return points.selectExpr("*", f"array({distances_sql}) AS distances").selectExpr(
        *points.columns,
        "array_min(distances) AS squared_m",
        "int(array_position(distances, array_min(distances))) AS area_no",
    )

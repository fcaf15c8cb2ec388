"""Recover points from coordinates entered in the wrong format.

Tagging never corrects coordinates. This job proposes corrections, which can be used as repair input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from wardmark.functions.projection import PROJECTED_SYSTEMS, STATE_PLANE
from wardmark.operators.requests import project_points
from wardmark.operators.spatial_join import PolygonIndex


def recover_coordinates(requests: DataFrame, land_index: PolygonIndex) -> DataFrame:
    """For each point outside ``land_index``, return the first correction that moves it inside, if any.

    ``mistake`` is the error type, ``lon`` and ``lat`` are the corrected point, and ``geoid`` is the
    smallest ID among the districts that cover it.
    """
    land_index = land_index.materialized()
    original_columns = ["sr_number", "given_lon", "given_lat"]
    unmatched_points = land_index.tag(
        project_points(requests).dropna(), keep_unmatched=True
    ).filter("geoid IS NULL")

    corrections = (
        struct(
            lit(rank).alias("rank"),
            lit(error_type).alias("mistake"),
            lon.alias("lon"),
            lat.alias("lat"),
        )
        for rank, (error_type, (lon, lat)) in enumerate(
            _candidate_corrections(col("given_lon"), col("given_lat")).items()
        )
    )
    candidates = (
        project_points(unmatched_points)
        .toDF(*original_columns)
        .select("*", inline(array(*corrections)))
    )
    return (
        land_index.tag(candidates)
        .groupBy(*original_columns)
        .agg(F.min(struct("rank", "mistake", "lon", "lat", "geoid")).alias("best"))
        .select(*original_columns, "best.mistake", "best.lon", "best.lat", "best.geoid")
    )


def _candidate_corrections(x: Column, y: Column) -> dict[str, tuple[Column, Column]]:
    """Map each error type to the corrected longitude and latitude, in priority order."""
    single_point_ring = array(struct(x.alias("x"), y.alias("y")))
    reprojected = PROJECTED_SYSTEMS[STATE_PLANE].ring_to_degrees(single_point_ring)[0]
    return {
        "unsigned": (-x, y),
        "swapped": (y, x),
        "swapped_unsigned": (-y, x),
        "in_feet": (reprojected["x"], reprojected["y"]),
    }

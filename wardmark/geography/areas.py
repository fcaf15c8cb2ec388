"""District areas and overlaps between districts of different layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, least, try_divide

from wardmark.functions.planar import (
    KM2_PER_SQUARE_DEGREE,
    explode_grid_indices,
    grid_index,
)
from wardmark.operators.grid import CELL_COLUMNS
from wardmark.operators.layers import CD, deduplicate_geometries
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.operators.tagging import build_membership_rows
from wardmark.operators.trapezoids import (
    area,
    compute_intersection_areas,
    decompose_into_trapezoids,
)
from wardmark.scratch import checkpoint
from wardmark.sources.schemas import DISTRICT_COLUMNS

# In square degrees (about 1 cm²). Rounding error makes adjacent districts overlap by less than this.
_NEGLIGIBLE_AREA = 1e-14

# Join grid cell size, in index cells. Cells are wide and short to match the shape of the trapezoids.
_CELL_WIDTH, _CELL_HEIGHT = 16, 0.5


def district_request_density(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Compute distinct requests per square kilometre for each district. Areas include islands and exclude holes."""
    index = PolygonIndex.build(deduplicate_geometries(features))
    areas = (
        decompose_into_trapezoids(index, ["feature_id", *DISTRICT_COLUMNS])
        .groupBy(*DISTRICT_COLUMNS)
        .agg(F.sum(area(col("piece"))).alias("area"))
        .filter(col("area") > _NEGLIGIBLE_AREA)
        .select(
            *DISTRICT_COLUMNS, (col("area") * KM2_PER_SQUARE_DEGREE).alias("area_km2")
        )
    )
    tags = build_membership_rows(requests, index)
    request_counts = tags.groupBy(*DISTRICT_COLUMNS).agg(
        count_distinct("sr_number").alias("requests")
    )
    return (
        index.districts()
        .join(areas, DISTRICT_COLUMNS, "left")
        .join(request_counts, DISTRICT_COLUMNS, "left")
        .fillna(0)
        .withColumn("per_km2", try_divide("requests", "area_km2"))
    )


def layer_overlap_areas(features: DataFrame) -> DataFrame:
    """Compute the exact ``share`` of each other district's area that lies in each community district."""
    index = PolygonIndex.build(deduplicate_geometries(features))
    trapezoids = checkpoint(decompose_into_trapezoids(index, DISTRICT_COLUMNS))
    is_cd = col("type") == CD.type
    other_trapezoids = trapezoids.filter(~is_cd)
    cd_trapezoids = trapezoids.filter(is_cd).selectExpr("geoid AS cd_geoid", "piece")

    total_areas = other_trapezoids.groupBy(*DISTRICT_COLUMNS).agg(
        F.sum(area(col("piece"))).alias("total")
    )
    return (
        compute_intersection_areas(
            _join_pieces_on_bbox(
                other_trapezoids, cd_trapezoids, index.cells_per_degree
            ),
            *DISTRICT_COLUMNS,
            "cd_geoid",
        )
        .groupBy(*DISTRICT_COLUMNS, "cd_geoid")
        .agg(F.sum("area").alias("area"))
        .filter(col("area") > _NEGLIGIBLE_AREA)
        .join(total_areas, DISTRICT_COLUMNS)
        .selectExpr(*DISTRICT_COLUMNS, "cd_geoid", "least(area / total, 1D) AS share")
    )


def _join_pieces_on_bbox(
    left: DataFrame, right: DataFrame, cells_per_degree: float
) -> DataFrame:
    """Join trapezoids whose bounding boxes overlap, returning each pair once as ``a`` and ``b``."""
    x_scale = cells_per_degree / _CELL_WIDTH
    y_scale = cells_per_degree / _CELL_HEIGHT

    def explode_to_cells(trapezoids: DataFrame, alias: str) -> DataFrame:
        west = least("piece.sw", "piece.nw")
        east = greatest("piece.se", "piece.ne")
        return (
            trapezoids.withColumns({f"{alias}_west": west, f"{alias}_east": east})
            .withColumn("cell_x", explode_grid_indices(west, east, x_scale))
            .withColumn(
                "cell_y",
                explode_grid_indices(col("piece.south"), col("piece.north"), y_scale),
            )
            .withColumnRenamed("piece", alias)
        )

    # Deduplicate by keeping a pair only in the cell containing the south-west corner of the boxes' intersection.
    return (
        explode_to_cells(left, "a")
        .join(explode_to_cells(right, "b"), CELL_COLUMNS)
        .filter(
            "a.south < b.north AND b.south < a.north AND a_west < b_east AND b_west < a_east"
        )
        .filter(grid_index(greatest("a_west", "b_west"), x_scale) == col("cell_x"))
        .filter(grid_index(greatest("a.south", "b.south"), y_scale) == col("cell_y"))
    )

"""Data quality checks for request table issues that cause incorrect or missing tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_distinct,
    desc,
    floor,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from wardmark.functions.planar import length_m
from wardmark.operators.ranking import compute_order_statistics
from wardmark.operators.requests import make_points, replace_nans_with_null
from wardmark.operators.skew import lookup_join, spread_join
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.operators.tagging import build_membership_rows
from wardmark.scratch import checkpoint


def non_null_profile(df: DataFrame) -> DataFrame:
    """Count the non-null, non-NaN values in each column in a single scan."""
    profiles = (
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            F.count(name).alias("non_null"),
        )
        for position, name in enumerate(df.columns)
    )
    return (
        replace_nans_with_null(df)
        .agg(array(*profiles).alias("profiles"), F.count("*").alias("total_rows"))
        .select(inline("profiles"), "total_rows")
    )


def board_versus_polygon(requests: DataFrame, index: PolygonIndex) -> DataFrame:
    """Return the distribution of requests over one layer's districts for each community board recorded at intake."""
    requests_with_board = requests.filter("community_board IS NOT NULL")
    board_window = Window.partitionBy("community_board")
    return (
        build_membership_rows(requests_with_board, index, "community_board")
        .groupBy("community_board", "geoid")
        .agg(count_distinct("sr_number").alias("requests"))
        .withColumn("share", col("requests") / F.sum("requests").over(board_window))
        .withColumn(
            "is_main",
            row_number().over(board_window.orderBy(desc("requests"), "geoid")) == 1,
        )
    )


def misplaced_points(
    requests: DataFrame, threshold_m: float = 500, min_points: int = 3
) -> DataFrame:
    """Return the requests located more than ``threshold_m`` from the median point of their lot."""
    lot_points = make_points(requests, "bbl").filter("bbl IS NOT NULL")
    # The median lies within a lot's bounding box, so most lots can be pruned by box size alone.
    diagonal = length_m(F.max("lon") - F.min("lon"), F.max("lat") - F.min("lat"))
    candidate_lots = (
        lot_points.groupBy("bbl")
        .agg(diagonal.alias("diagonal"))
        .filter(col("diagonal") > threshold_m)
    )
    candidate_points = checkpoint(
        lookup_join(lot_points, candidate_lots, ["bbl"], "left_semi").distinct()
    )

    median_bounds = compute_order_statistics(
        candidate_points.unpivot("bbl", ["lon", "lat"], "axis", "degrees"),
        ["bbl", "axis"],
        "degrees",
        lower=lambda count: floor((count + 1) / 2),
        upper=lambda count: ceil((count + 1) / 2),
    )
    median = (col("lower") + col("upper")) / 2
    lot_medians = (
        median_bounds.filter(col("count") >= min_points)
        .groupBy("bbl")
        .agg(
            *(
                F.max(when(col("axis") == axis, median)).alias(f"usual_{axis}")
                for axis in ("lon", "lat")
            )
        )
    )
    distance = length_m(col("lon") - col("usual_lon"), col("lat") - col("usual_lat"))
    return (
        spread_join(candidate_points, lot_medians, ["bbl"])
        .filter(distance > threshold_m)
        .groupBy("sr_number", "bbl", "usual_lon", "usual_lat")
        .agg(F.max(distance).alias("distance_m"))
        .select("sr_number", "bbl", "distance_m", "usual_lon", "usual_lat")
    )


def frequent_lots(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return exact counts for lots that account for at least ``min_share`` of the rows with a non-null ``bbl``."""
    with_bbl = requests.filter("bbl IS NOT NULL")
    threshold = with_bbl.agg(F.count("*") * min_share).scalar()
    return (
        with_bbl.groupBy("bbl")
        .agg(F.count("*").alias("request_rows"))
        .filter(col("request_rows") >= threshold)
    )

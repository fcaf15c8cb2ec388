"""Common projections and aggregations of the request table, which can have several rows per request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from wardmark.functions.planar import has_valid_coordinates, nan_to_null

DELETE_OP = "D"


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: nan_to_null(col(name)) for name in float_columns})


def project_points(requests: DataFrame, *keep_columns: str) -> DataFrame:
    """Select the id, coordinates and ``keep_columns``, so that column pruning skips the PII columns."""
    return requests.select("sr_number", "lon", "lat", *keep_columns)


def make_points(requests: DataFrame, *keep_columns: str) -> DataFrame:
    """Select the id and coordinates of rows with a valid point. Coordinates are assumed to be NAD83 degrees."""
    return project_points(requests, *keep_columns).filter(has_valid_coordinates())


def project_dates_and_point(requests: DataFrame) -> DataFrame:
    """Select the five columns used by tagging and its audits, replacing NaN with null."""
    return replace_nans_with_null(
        requests.select("sr_number", "created_date", "closed_date", "lat", "lon")
    )


def get_request_lifetimes(requests: DataFrame) -> DataFrame:
    """Return one row per request, with its earliest ``created_date`` and latest ``closed_date``."""
    return requests.groupBy("sr_number").agg(
        F.min("created_date").alias("created_date"),
        F.max("closed_date").alias("closed_date"),
    )


def get_change_states(changes: DataFrame) -> DataFrame:
    """Return the request's state after each change. Deleted requests get null coordinates."""
    is_not_deleted = col("op") != DELETE_OP
    return changes.withColumns(
        {name: when(is_not_deleted, col(name)) for name in ("lon", "lat")}
    )


def get_latest_states(changes: DataFrame, *keep_columns: str) -> DataFrame:
    """Return each request's ``change_id``, ``lon``, ``lat`` and ``keep_columns`` as of its latest change."""
    state = struct("change_id", "lon", "lat", *keep_columns)
    return (
        get_change_states(changes)
        .groupBy("sr_number")
        .agg(max_by(state, "change_id").alias("state"))
        .select("sr_number", "state.*")
    )

"""Spatially join requests to layers to produce membership rows: ``sr_number``, ``type`` and ``geoid``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from wardmark.operators.layers import LayerSpec, stack_layers
from wardmark.operators.requests import project_points
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.sources.schemas import TAG_COLUMNS


def build_membership_rows(
    requests: DataFrame, index: PolygonIndex, *extra_cols: str
) -> DataFrame:
    """Return one row per request row and feature covering its point, including the request's ``extra_cols``."""
    return index.tag(project_points(requests, *extra_cols)).select(
        *TAG_COLUMNS, *extra_cols
    )


def tag_all_layers(
    requests: DataFrame, layers: Iterable[tuple[LayerSpec, DataFrame]]
) -> DataFrame:
    """Tag requests with any number of layers, each in its own coordinate system, in one scan."""
    return build_membership_rows(requests, PolygonIndex.build(stack_layers(layers)))

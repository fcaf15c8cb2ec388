"""Polygon layers and their common schema: ``type``, ``geoid``, ``crs`` and ``rings``."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, posexplode, to_json

from wardmark.functions.projection import NAD83, rings_to_degrees
from wardmark.functions.text import geoid_checked


@dataclass(frozen=True)
class LayerSpec:
    """A layer's type code and the columns that hold its feature ids and names."""

    type: str
    id_column: str
    numeric_id: bool = True
    name_column: str | None = None

    def geoid(self, raw_id: Column) -> Column:
        """Convert numeric ids to integer strings. String ids are left unchanged, including whitespace."""
        return geoid_checked(raw_id) if self.numeric_id else raw_id


BID = LayerSpec("BID", "bidid", name_column="bid")
CBD = LayerSpec("CBD", "sdlbl", numeric_id=False, name_column="sdname")
CD = LayerSpec("CD", "boro_cd")
PD = LayerSpec("PD", "precinct")
EBC = LayerSpec("EBC", "objectid")
LOT = LayerSpec("LOT", "bbl", numeric_id=False)

DISTRICT_LAYERS = (BID, CBD, CD, PD, EBC)
DISTRICT_TYPES = [spec.type for spec in DISTRICT_LAYERS]


def project_layer(spec: LayerSpec, layer: DataFrame) -> DataFrame:
    """Select a layer's geometry, id and name into the common layer schema."""
    name = (
        col(spec.name_column)
        if spec.name_column in layer.columns
        else lit(None).cast("string")
    )
    return layer.select(
        lit(spec.type).alias("type"),
        spec.geoid(col(spec.id_column)).alias("geoid"),
        name.alias("name"),
        "crs",
        "rings",
    )


def union_layers(layer_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union per-layer DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, layer_dfs)


def stack_layers(layers: Iterable[tuple[LayerSpec, DataFrame]]) -> DataFrame:
    """Combine the features of several layers into one DataFrame, so that a single join covers them all."""
    return union_layers(project_layer(spec, layer) for spec, layer in layers)


def deduplicate_geometries(features: DataFrame) -> DataFrame:
    """Return each district's distinct geometries, for computations that must not count duplicate features."""
    return features.select("type", "geoid", "crs", "rings").distinct()


def reproject_layer(features: DataFrame) -> DataFrame:
    """Bring every feature from its own coordinate system to NAD83 degrees."""
    return features.withColumns(
        {"rings": rings_to_degrees(col("rings"), col("crs")), "crs": lit(NAD83)}
    )


def vertices(features: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per stored vertex, with 1-based ``ring_no`` and ``vertex_no``, ``x`` and ``y``."""
    return (
        features.select(*keep_columns, posexplode("rings").alias("ring_index", "ring"))
        .select(
            *keep_columns,
            "ring_index",
            posexplode("ring").alias("vertex_index", "vertex"),
        )
        .selectExpr(
            *keep_columns,
            "ring_index + 1 AS ring_no",
            "vertex_index + 1 AS vertex_no",
            "vertex.*",
        )
    )


def edges(features: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per edge, from (``x1``, ``y1``) to (``x2``, ``y2``). Open rings are closed implicitly."""
    endpoints = (
        features.select(*keep_columns, explode("rings").alias("ring"))
        .select(*keep_columns, "ring", posexplode("ring").alias("position", "tail"))
        .withColumn("head", expr("ring[(position + 1) % size(ring)]"))
    )
    is_closing_vertex = expr(
        "position > 0 AND position = size(ring) - 1 AND tail = head"
    )
    return endpoints.filter(~is_closing_vertex).selectExpr(
        *keep_columns, "tail.x AS x1", "tail.y AS y1", "head.x AS x2", "head.y AS y2"
    )


def with_extent(features: DataFrame) -> DataFrame:
    """Add ``vertex_count``, the bounding box, and ``outline``, the total Manhattan length of the edges."""
    next_vertex_sql = "ring[(i + 1) % size(ring)]"
    edge_length_sql = (
        f"abs({next_vertex_sql}.x - vertex.x) + abs({next_vertex_sql}.y - vertex.y)"
    )
    edge_lengths_sql = f"flatten(transform(rings, ring -> transform(ring, (vertex, i) -> {edge_length_sql})))"
    return features.selectExpr(
        "*", "flatten(rings).x AS xs", "flatten(rings).y AS ys"
    ).selectExpr(
        *features.columns,
        "size(xs) AS vertex_count",
        "array_min(xs) AS min_x",
        "array_min(ys) AS min_y",
        "array_max(xs) AS max_x",
        "array_max(ys) AS max_y",
        f"aggregate({edge_lengths_sql}, 0D, (total, step) -> total + step) AS outline",
    )


def with_rings_as_json(features: DataFrame) -> DataFrame:
    """Serialize ``rings`` to JSON, for listings and file formats that support only flat columns."""
    return features.withColumn("rings", to_json("rings"))

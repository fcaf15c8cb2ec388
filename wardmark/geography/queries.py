"""Entry points that run each geographic analysis on the dataset in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardmark.geography import (
    areas,
    coordinates,
    density,
    incidents,
    lots,
    median_point,
    proximity,
    topology,
    validation,
)
from wardmark.operators.layers import (
    BID,
    CD,
    DISTRICT_LAYERS,
    EBC,
    LOT,
    PD,
    with_rings_as_json,
)
from wardmark.sinks.warehouse import Warehouse
from wardmark.sources.dataset import Dataset


def validate_layer_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report geometry errors in the polygons of all six layers."""
    return validation.validate_layer_geometry(
        Dataset(spark, data_dir).features(*DISTRICT_LAYERS, LOT)
    )


def repair_layer_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return repaired versions of the lot, community district and precinct layers."""
    repaired_layers = topology.repair_layer_topology(
        Dataset(spark, data_dir).features(LOT, CD, PD)
    )
    return with_rings_as_json(
        Warehouse.trial(spark).save("mended_layers", repaired_layers)
    )


def district_request_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per square kilometre in each community district and precinct."""
    dataset = Dataset(spark, data_dir)
    return areas.district_request_density(dataset.requests, dataset.features(CD, PD))


def layer_overlap_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each district in the other layers that lies in each community district."""
    return areas.layer_overlap_areas(Dataset(spark, data_dir).features())


def tag_large_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the land lots that cover each request."""
    dataset = Dataset(spark, data_dir)
    return Warehouse.trial(spark).save(
        "lot_tags", lots.tag_large_layer(dataset.requests, dataset.features(LOT))
    )


def lots_to_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every district that each land lot intersects."""
    dataset = Dataset(spark, data_dir)
    return lots.lots_to_districts(dataset.features(LOT), dataset.index())


def tag_by_known_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign districts to requests without coordinates using the most frequent location for their lot."""
    dataset = Dataset(spark, data_dir)
    return lots.tag_by_known_lot(dataset.requests, dataset.index())


def lot_versus_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests whose coordinates fall outside the lot recorded at intake."""
    dataset = Dataset(spark, data_dir)
    return lots.lot_versus_polygon(dataset.requests, dataset.features(LOT))


def dissolve_lots_to_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each land lot with its city block and that block's lot and request counts."""
    dataset = Dataset(spark, data_dir)
    return lots.dissolve_lots_to_blocks(dataset.features(LOT), dataset.requests)


def nearest_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest community district for each request that is outside all of them."""
    dataset = Dataset(spark, data_dir)
    return proximity.nearest_district(dataset.requests, dataset.index(CD))


def requests_near_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests inside and just outside each business improvement district and block programme area."""
    dataset = Dataset(spark, data_dir)
    return proximity.requests_near_districts(dataset.requests, dataset.index(BID, EBC))


def border_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each community district's requests that lie within 25 m of each neighbour."""
    dataset = Dataset(spark, data_dir)
    return proximity.border_requests(dataset.requests, dataset.index(CD))


def recover_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected points for requests whose coordinates are unsigned, swapped or in feet."""
    dataset = Dataset(spark, data_dir)
    return coordinates.recover_coordinates(dataset.requests, dataset.index(CD))


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request to the incident that it reports."""
    return incidents.incident_groups(Dataset(spark, data_dir).requests)


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of high request density."""
    return density.hotspot_regions(Dataset(spark, data_dir).requests)


def adaptive_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map with fine cells where requests are dense and coarse cells where they are sparse."""
    return density.adaptive_heat_map(Dataset(spark, data_dir).requests)


def district_median_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best crew location in each community district: the geometric median of its requests."""
    dataset = Dataset(spark, data_dir)
    return median_point.district_median_point(dataset.requests, dataset.index(CD))

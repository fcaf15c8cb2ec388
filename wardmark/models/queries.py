"""Entry points that train each model on the dataset in ``data_dir`` and apply it to that dataset."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardmark.models import (
    missing_district,
    peer_groups,
    rebalancing,
    resolution_time,
    section_boundaries,
    service_areas,
    volume_forecast,
)
from wardmark.operators.layers import CD, with_rings_as_json
from wardmark.sinks.warehouse import Warehouse
from wardmark.sources.dataset import Dataset

DEFAULT_TRAIN_BEFORE = datetime(2024, 10, 1)
DEFAULT_FORECAST_START = datetime(2024, 12, 30)


def predict_missing_district(
    spark: SparkSession, data_dir: str, train_before: datetime = DEFAULT_TRAIN_BEFORE
) -> DataFrame:
    """Predict the community district of each request outside the training set, using only address fields."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    result = missing_district.predict_missing_district(
        warehouse, dataset.requests, dataset.index(CD), train_before
    )
    return result.predictions


def predict_resolution_time(
    spark: SparkSession, data_dir: str, train_before: datetime = DEFAULT_TRAIN_BEFORE
) -> DataFrame:
    """Return the predicted and actual resolution time, in hours, for each new request."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    result = resolution_time.predict_resolution_time(
        warehouse, dataset.requests, dataset.index(CD), train_before
    )
    return result.predictions


def forecast_district_volume(
    spark: SparkSession, data_dir: str, start: datetime = DEFAULT_FORECAST_START
) -> DataFrame:
    """Return two weeks of forecast and actual daily request counts for each community district."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    return volume_forecast.forecast_district_volume(
        warehouse, dataset.requests, dataset.index(CD), start
    ).predictions


def cluster_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster requests into twelve service areas and return their centroids and sizes."""
    dataset = Dataset(spark, data_dir)
    return service_areas.cluster_service_areas(
        Warehouse.trial(spark), dataset.requests, dataset.index(CD)
    )


def cluster_districts_by_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each community district to a peer group."""
    dataset = Dataset(spark, data_dir)
    return peer_groups.cluster_districts_by_complaints(
        dataset.requests, dataset.index(CD)
    )


def infer_section_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer, save and return a polygon layer of sanitation sections."""
    sections = section_boundaries.infer_section_boundaries(
        Dataset(spark, data_dir).requests
    )
    return with_rings_as_json(Warehouse.trial(spark).save("section_layer", sections))


def rebalance_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return proposed community districts, with request counts before and after rebalancing."""
    dataset = Dataset(spark, data_dir)
    proposal = rebalancing.rebalance_districts(dataset.requests, dataset.index(CD))
    return with_rings_as_json(
        Warehouse.trial(spark).save("proposed_districts", proposal)
    )

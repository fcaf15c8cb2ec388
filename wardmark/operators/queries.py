"""Queries that each apply one core operator to the dataset in ``data_dir``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardmark.operators import filters, layers, membership, requests, tagging
from wardmark.operators.layers import CD, DISTRICT_LAYERS, LOT
from wardmark.sinks.warehouse import Warehouse
from wardmark.sources.dataset import DEFAULT_AS_OF, Dataset


def tag_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request row to every feature in the five district layers that covers its point."""
    dataset = Dataset(spark, data_dir)
    return tagging.tag_all_layers(dataset.requests, dataset.layers())


def spatial_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request point to every community district feature that covers it."""
    dataset = Dataset(spark, data_dir)
    return dataset.index(CD).tag(requests.project_points(dataset.requests))


def reproject_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject all six layers to NAD83 degrees, save them, and return the stored vertices."""
    reprojected_layers = layers.reproject_layer(
        Dataset(spark, data_dir).features(*DISTRICT_LAYERS, LOT)
    )
    stored_layers = Warehouse.trial(spark).save("layers", reprojected_layers)
    return layers.vertices(stored_layers, "type", "geoid").withColumnsRenamed(
        {"x": "lon", "y": "lat"}
    )


def sort_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the globally sorted membership table with each row's position."""
    return membership.sort_membership(Dataset(spark, data_dir).tags)


def make_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and point of every request row with valid coordinates."""
    return requests.make_points(Dataset(spark, data_dir).requests)


def closed_since(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the request rows that the nightly job processes."""
    filtered_requests = filters.closed_since(Dataset(spark, data_dir).requests, as_of)
    return requests.project_dates_and_point(filtered_requests)


def closed_in_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 3
) -> DataFrame:
    """Return the request rows that a monthly refresh processes."""
    filtered_requests = filters.closed_in_month(
        Dataset(spark, data_dir).requests, year, month
    )
    return requests.project_dates_and_point(filtered_requests)


def created_on_day(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the request rows created on the dashboard's reporting day."""
    filtered_requests = filters.created_on_day(Dataset(spark, data_dir).requests, as_of)
    return requests.project_dates_and_point(filtered_requests)


def has_latitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request rows that the coverage audits expect to be tagged."""
    return requests.project_dates_and_point(
        filters.has_latitude(Dataset(spark, data_dir).requests)
    )

"""CSV exports published by the batch jobs."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, url_encode

from wardmark.filesystem import FileSystem
from wardmark.functions.clock import format_period, period_label
from wardmark.functions.text import empty_to_null
from wardmark.operators.filters import closed_in_month
from wardmark.operators.layers import EBC
from wardmark.operators.membership import filter_tags_by_type, with_stored_districts
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.operators.tagging import build_membership_rows
from wardmark.reports import dashboard
from wardmark.sinks.csv_files import (
    read_csv,
    write_csv,
    write_csv_file,
    write_csv_partitions,
)
from wardmark.sinks.warehouse import Warehouse
from wardmark.sources import schemas
from wardmark.sources.schemas import TAG_COLUMNS

DAILY_COUNTS_FILE = "exports/daily_district_counts.csv"
EXTRACTS_FOLDER = "exports/district_extracts"

# Column allowlist for district extracts. Names, emails, comments and addresses are never read.
EXTRACT_TIMESTAMP_COLUMNS = ("created_date", "closed_date")
EXTRACT_STRING_COLUMNS = (
    "agency",
    "customer_ct",
    "customer_descriptor",
    "resolution_desc",
)


def export_daily_counts(
    warehouse: Warehouse, requests: DataFrame, tags: DataFrame, as_of: datetime
) -> DataFrame:
    """Overwrite the dashboard CSV with the daily aggregate view and return the saved rows."""
    counts = dashboard.register_view(dashboard.COUNTS_VIEW, requests, tags, as_of)
    path = warehouse.path(DAILY_COUNTS_FILE)
    write_csv_file(counts, path)
    return read_csv(warehouse.spark, path, counts.schema)


def export_layer_tags(
    warehouse: Warehouse,
    tags: DataFrame,
    reprocessed_periods: Collection[str] = (),
    layer_type: str = EBC.type,
) -> None:
    """Export one layer's tags, partitioned by ``period``.

    An existing partition with no rows in ``tags`` is left unchanged, or emptied if it is in ``reprocessed_periods``.
    """
    layer_tags = filter_tags_by_type(tags, layer_type).select(*TAG_COLUMNS, "period")
    folder = _layer_folder(warehouse, layer_type)
    existing_periods = {
        name.removeprefix("period=")
        for name in FileSystem(warehouse.spark, folder).names(folder)
    }
    if periods_to_overwrite := existing_periods.intersection(reprocessed_periods):
        periods_with_tags = (
            layer_tags.select("period")
            .filter(col("period").isin(*periods_to_overwrite))
            .distinct()
        )
        for period in periods_to_overwrite - {
            row.period for row in periods_with_tags.collect()
        }:
            export_period(warehouse, layer_tags.limit(0), period, layer_type)
    write_csv_partitions(layer_tags, folder, ["period"], keep_others=True)


def export_period(
    warehouse: Warehouse, tags: DataFrame, period: str, layer_type: str = EBC.type
) -> None:
    """Overwrite one period's partition of a layer's export, even if there are no tags to write."""
    layer_tags = (
        filter_tags_by_type(tags, layer_type).select(*TAG_COLUMNS).hint("rebalance")
    )
    write_csv(layer_tags, f"{_layer_folder(warehouse, layer_type)}/period={period}")


def export_closing_months(
    warehouse: Warehouse, requests: DataFrame, index: PolygonIndex
) -> None:
    """Tag all closed requests and export the block programme tags by closing month, without merging them."""
    closed_requests = requests.filter("closed_date IS NOT NULL").withColumn(
        "period", format_period(col("closed_date"))
    )
    export_layer_tags(
        warehouse, build_membership_rows(closed_requests, index, "period")
    )


def export_closing_month(
    warehouse: Warehouse,
    requests: DataFrame,
    index: PolygonIndex,
    year: int,
    month: int,
) -> None:
    """Regenerate the export for one closing month."""
    tags = build_membership_rows(closed_in_month(requests, year, month), index)
    export_period(warehouse, tags, period_label(year, month))


def read_layer_tags(warehouse: Warehouse, layer_type: str = EBC.type) -> DataFrame:
    """Read all exported tags of a layer, including the ``period`` partition column."""
    spark = warehouse.spark
    folder = _layer_folder(warehouse, layer_type)
    folders = [folder] if FileSystem(spark, folder).exists(folder) else []
    return read_csv(spark, folders, f"{schemas.TAGS_SCHEMA}, period string").select(
        "period", *TAG_COLUMNS
    )


def export_district_extracts(
    warehouse: Warehouse, requests: DataFrame, tags: DataFrame
) -> DataFrame:
    """Overwrite the per-district request extracts and return all saved rows.

    A geoid can contain any character, so partition values are URL-encoded and the files keep the original values.
    """
    public_requests = requests.select(
        "sr_number",
        *EXTRACT_TIMESTAMP_COLUMNS,
        *(empty_to_null(col(name)).alias(name) for name in EXTRACT_STRING_COLUMNS),
    )
    extracts = (
        with_stored_districts(public_requests, tags)
        .select("type", "geoid", *public_requests.columns)
        .distinct()
    )
    with_partition_cols = extracts.withColumns(
        {"layer": url_encode("type"), "district": url_encode("geoid")}
    )

    folder = warehouse.path(EXTRACTS_FOLDER)
    write_csv_partitions(
        with_partition_cols, folder, ["layer", "district"], keep_others=False
    )
    return read_csv(warehouse.spark, folder, with_partition_cols.schema).select(
        *extracts.columns
    )


def _layer_folder(warehouse: Warehouse, layer_type: str) -> str:
    return warehouse.path(f"exports/{layer_type.lower()}_tags")

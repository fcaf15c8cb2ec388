"""Rebuild the district dimension tables after a boundary delivery."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardmark.functions.text import geoid_truncated, strip_text
from wardmark.operators.layers import BID, CBD, CD, PD, LayerSpec
from wardmark.sinks.warehouse import Warehouse
from wardmark.sources.boundaries import (
    get_attribute,
    raw_id,
    read_boundary_records,
    filter_records_by_layer,
    require_valid_sets,
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition: ``geoid`` plus ``columns``, each mapped to its source attribute."""

    table: str
    layer: LayerSpec
    columns: Mapping[str, str] = field(default_factory=dict)

    def rows(self, records: DataFrame) -> DataFrame:
        """Return one row of strings per boundary record of the layer. Duplicates are kept and blanks stay null."""
        geoid = (
            geoid_truncated(raw_id(self.layer))
            if self.layer.numeric_id
            else raw_id(self.layer)
        )
        return (
            filter_records_by_layer(records, [self.layer])
            .filter("record_no IS NOT NULL")
            .select(
                strip_text(geoid).alias("geoid"),
                *(
                    get_attribute(source).alias(name)
                    for name, source in self.columns.items()
                ),
            )
        )


# The dimension tables and their source shapefile attributes. Block programme areas have no dimension table.
DIMENSIONS = (
    Dimension(
        "business_improvement_district",
        BID,
        {
            "name": "BID",
            "boro": "borough",
            "created": "created",
            "modified": "modified",
        },
    ),
    Dimension("central_business_district", CBD, {"name": "sdname"}),
    Dimension("community_district", CD),
    Dimension("police_precinct", PD),
)


def refresh_dimensions(
    warehouse: Warehouse,
    boundary_folder: str,
    layer_files: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the dimension tables from the shapefiles in a folder and return the saved tables.

    All ids are validated before the first write, so a missing id leaves every table unchanged.
    """
    layers = [dimension.layer for dimension in DIMENSIONS]
    records = filter_records_by_layer(
        read_boundary_records(warehouse.spark, boundary_folder, layer_files), layers
    )
    # Dimension tables store no geometry and truncate fractional ids, so both errors can be tolerated.
    require_valid_sets(records, layers, tolerated=("unknown_crs", "bad_id"))

    tables = {dimension.table: dimension.rows(records) for dimension in DIMENSIONS}
    stack_dimensions(tables).select("geoid").write.format("noop").mode("append").save()
    return {name: write_dimension(warehouse, name, df) for name, df in tables.items()}


def write_dimension(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite one dimension table, casting every column to string."""
    return warehouse.save(f"dimensions/{name}", stringify_columns(df))


def stack_dimensions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the dimension tables, with the table name in a ``dimension`` column. Missing columns are null."""
    labelled_dfs = [
        df.select(lit(name).alias("dimension"), "*") for name, df in tables.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def stringify_columns(df: DataFrame) -> DataFrame:
    """Cast every column to string, preserving nulls."""
    return df.select(*(col(name).cast("string") for name in df.columns))

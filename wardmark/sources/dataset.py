"""Read input tables from a dataset folder, which stores each table as ``<name>.parquet``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardmark.operators.layers import (
    BID,
    CBD,
    CD,
    DISTRICT_LAYERS,
    EBC,
    LOT,
    PD,
    LayerSpec,
    stack_layers,
)
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.session import overridden
from wardmark.sources import schemas

# Default as-of timestamp for dataset queries. It is fixed so that results are reproducible.
DEFAULT_AS_OF = datetime(2025, 1, 20, 12)

LAYER_TABLES = {
    BID: "layer_bid",
    CBD: "layer_cbd",
    CD: "layer_cd",
    PD: "layer_pd",
    EBC: "layer_ebc",
    LOT: "layer_lots",
}

_TAGS_VIEW_SETTING = "spark.wardmark.tagsView"


@contextmanager
def using_tags(tags: DataFrame) -> Iterator[None]:
    """Temporarily override ``district_tags`` with ``tags`` for all datasets in the session."""
    view_name = f"tags_{uuid.uuid4().hex}"
    tags.createTempView(view_name)
    with overridden(tags.sparkSession, {_TAGS_VIEW_SETTING: view_name}):
        yield


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def requests(self) -> DataFrame:
        return self.table("service_requests")

    @property
    def changes(self) -> DataFrame:
        return self.table("request_changes")

    @property
    def tags(self) -> DataFrame:
        view_name = self.spark.conf.get(_TAGS_VIEW_SETTING, None)
        return self.spark.table(view_name) if view_name else self.table("district_tags")

    @property
    def staged(self) -> DataFrame:
        return self.table("staged_tags")

    def layers(self, *specs: LayerSpec) -> list[tuple[LayerSpec, DataFrame]]:
        """Return each layer spec with its stored table. Defaults to the five district layers."""
        return [
            (spec, self.table(LAYER_TABLES[spec])) for spec in specs or DISTRICT_LAYERS
        ]

    def features(self, *specs: LayerSpec) -> DataFrame:
        """The features of those layers as one frame, still in their own coordinate systems."""
        return stack_layers(self.layers(*specs))

    def index(self, *specs: LayerSpec) -> PolygonIndex:
        """Build a polygon index over the given layers for tagging points."""
        return PolygonIndex.build(self.features(*specs))

"""Routine refresh jobs: tag a window of closed requests, merge the tags and publish the exports."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from wardmark.functions.clock import period_label
from wardmark.operators.filters import LOOKBACK_DAYS, closed_in_month, closed_since
from wardmark.operators.requests import make_points, project_points
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.operators.tagging import build_membership_rows
from wardmark.plans.exports import export_daily_counts, export_period
from wardmark.plans.merge import upsert_membership
from wardmark.sinks.database import DatabaseMembership
from wardmark.sinks.warehouse import Warehouse
from wardmark.sources.boundaries import read_layers

log = logging.getLogger(__name__)

ROLLING_PERIOD = "rolling"


@dataclass(frozen=True)
class StagedRun:
    """A run's staged tags, with counts of its input request rows and of those that had a point."""

    tags: DataFrame
    request_rows: int
    point_rows: int


def refresh_rolling(
    warehouse: Warehouse,
    requests: DataFrame,
    features: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    database: DatabaseMembership | None = None,
) -> StagedRun:
    """Run the nightly job. The lookback window of ``days`` also picks up late-arriving and updated rows.

    If ``database`` is given, the tags are also upserted there, and the daily counts are computed from that table.
    """
    run = tag_and_merge(
        warehouse,
        closed_since(requests, as_of, days),
        features,
        ROLLING_PERIOD,
        database,
    )
    export_daily_counts(
        warehouse, requests, (database or warehouse.membership()).read(), as_of
    )
    export_period(warehouse, run.tags, ROLLING_PERIOD)
    return run


def refresh_from_boundary_files(
    warehouse: Warehouse, requests: DataFrame, boundary_folder: str, as_of: datetime
) -> StagedRun:
    """Run the nightly job from delivered shapefiles. An invalid delivery fails before anything is written."""
    return refresh_rolling(
        warehouse, requests, read_layers(warehouse.spark, boundary_folder), as_of
    )


def refresh_month(
    warehouse: Warehouse,
    requests: DataFrame,
    features: DataFrame,
    year: int,
    month: int,
    database: DatabaseMembership | None = None,
) -> StagedRun:
    """Tag, merge and export the requests closed in one month. The dashboard's daily counts are not updated."""
    if not year or not month:
        raise ValueError("A monthly refresh needs both a year and a month")
    period = period_label(year, month)
    run = tag_and_merge(
        warehouse, closed_in_month(requests, year, month), features, period, database
    )
    export_period(warehouse, run.tags, period)
    return run


def tag_and_merge(
    warehouse: Warehouse,
    requests: DataFrame,
    features: DataFrame,
    run_name: str,
    database: DatabaseMembership | None = None,
) -> StagedRun:
    """Stage the tags of ``requests`` and upsert them into the membership table, and into ``database`` if given."""
    run = stage_tags(warehouse, requests, PolygonIndex.build(features), run_name)
    upsert_membership(warehouse, run.tags)
    if database:
        database.upsert(run.tags)
    return run


def stage_tags(
    warehouse: Warehouse, requests: DataFrame, index: PolygonIndex, run_name: str
) -> StagedRun:
    """Overwrite the run's staging table, collecting row counts as observed metrics during the write."""
    request_metrics = Observation()
    point_metrics = Observation()
    row_count = count("*").alias("rows")
    points = make_points(
        project_points(requests).observe(request_metrics, row_count)
    ).observe(point_metrics, row_count)
    tags = warehouse.save(f"staging/{run_name}", build_membership_rows(points, index))
    run = StagedRun(tags, request_metrics.get["rows"], point_metrics.get["rows"])
    log.info(
        "Run %s took %d request rows, %d with a point",
        run_name,
        run.request_rows,
        run.point_rows,
    )
    return run

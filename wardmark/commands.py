"""CLI command handlers. Each connects a job to the sources and sinks specified by its options."""

from __future__ import annotations

import inspect
import os
from argparse import Namespace
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardmark.audits import coverage, reconciliation
from wardmark.catalog import dataset_queries
from wardmark.functions.clock import days_before, month_bounds
from wardmark.operators.filters import LOOKBACK_DAYS
from wardmark.operators.layers import CD, DISTRICT_LAYERS, LayerSpec
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.plans import backfill as backfill_job
from wardmark.plans.change_feed import retag_changed_requests
from wardmark.plans.dimensions import refresh_dimensions
from wardmark.plans.merge import replay_staged_runs
from wardmark.plans.refresh import refresh_month, refresh_rolling
from wardmark.plans.repair import audit_repair_audit, repair_from_file
from wardmark.plans.upkeep import clean_membership
from wardmark.sinks.database import DatabaseMembership, replace_table
from wardmark.sinks.warehouse import Warehouse
from wardmark.sources import boundaries
from wardmark.sources.database import Database, request_table
from wardmark.sources.dataset import Dataset, using_tags
from wardmark.sources.streams import stream_table
from wardmark.streaming import arrivals, changes, episodes, freshness, repair_folder

# Connection details are read from environment variables to keep them out of command lines and logs.
JDBC_URL = "WARDMARK_JDBC_URL"
JDBC_USER = "WARDMARK_JDBC_USER"
JDBC_PASSWORD = "WARDMARK_JDBC_PASSWORD"


@dataclass
class Context:
    """A command's SparkSession and parsed options, with accessors for the configured sources and sinks."""

    spark: SparkSession
    options: Namespace

    @cached_property
    def as_of(self) -> datetime:
        """The job's reference time, cached so that every step uses the same value."""
        return self.options.as_of or datetime.now()

    @property
    def data(self) -> Dataset:
        return Dataset(self.spark, self.options.data)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    def database(self) -> Database:
        url, user, password = map(os.environ.get, (JDBC_URL, JDBC_USER, JDBC_PASSWORD))
        if not url:
            raise SystemExit(f"{JDBC_URL} is not set")
        return Database(url, user, password)

    def database_membership(self, table: str | None) -> DatabaseMembership | None:
        return (
            DatabaseMembership(
                self.spark, self.database(), table, self.options.run.__name__
            )
            if table
            else None
        )

    def live_tags(self) -> DataFrame:
        return (
            self.database_membership(self.options.tag_table)
            or self.warehouse.membership()
        ).read()

    @property
    def layer_files(self) -> dict[str, str]:
        return dict(self.options.layer)

    def requests(self, closed_from: datetime, closed_until: datetime) -> DataFrame:
        if table := self.options.request_table:
            return request_table(
                self.spark, self.database(), table, closed_from, closed_until
            )
        return self.data.requests

    def features(self, *specs: LayerSpec) -> DataFrame:
        if folder := self.options.boundaries:
            return boundaries.read_layers(
                self.spark, folder, specs or DISTRICT_LAYERS, self.layer_files
            )
        return self.data.features(*specs)

    def index(self, *specs: LayerSpec) -> PolygonIndex:
        return PolygonIndex.build(self.features(*specs))

    def stream(self, table: str) -> DataFrame:
        return stream_table(
            self.spark, table, self.options.folder, self.options.files_per_batch
        )


def refresh(context: Context) -> None:
    """Tag requests closed recently or in a given month, merge the tags and write the exports."""
    options = context.options
    warehouse = context.warehouse
    database = context.database_membership(options.merge_into)
    if options.year is None:
        requests = context.requests(
            days_before(context.as_of, options.days), context.as_of
        )
        refresh_rolling(
            warehouse,
            requests,
            context.features(),
            context.as_of,
            options.days,
            database,
        )
    else:
        requests = context.requests(*month_bounds(options.year, options.month))
        refresh_month(
            warehouse,
            requests,
            context.features(),
            options.year,
            options.month,
            database,
        )


def backfill(context: Context) -> None:
    """Tag requests closed in a range of months. Rerun to resume an interrupted backfill."""
    first = context.options.first_month
    last = context.options.last_month
    requests = context.requests(
        month_bounds(first.year, first.month)[0], month_bounds(last.year, last.month)[1]
    )
    kwargs = {
        "resume": not context.options.redo,
        "database": context.database_membership(context.options.merge_into),
    }
    backfill_job.backfill(
        context.warehouse, requests, context.features(), first, last, **kwargs
    )


def repair(context: Context) -> None:
    """Tag and merge the requests listed in manually prepared CSV files."""
    database = context.database_membership(context.options.merge_into)
    repair_from_file(
        context.warehouse, context.options.path, context.features(), database
    )


def repair_untagged(context: Context) -> None:
    """Find the untagged requests, repair them and show how many are left."""
    result = audit_repair_audit(
        context.warehouse, context.data.requests, context.features()
    )
    result.groupBy("still_untagged").count().show()


def dimensions(context: Context) -> None:
    """Rebuild the district lookup tables from shapefiles."""
    database = context.database() if context.options.to_database else None
    tables = refresh_dimensions(
        context.warehouse, context.options.folder, context.layer_files
    )
    if database:
        for name, df in tables.items():
            replace_table(df, database, name)


def check_boundaries(context: Context) -> None:
    """Validate every shapefile set in a folder, and fail if any is invalid."""
    records = boundaries.read_boundary_records(
        context.spark, context.options.folder, context.layer_files
    )
    boundaries.validate_shapefile_sets(records).orderBy("set_name").show(
        1000, truncate=False
    )
    boundaries.require_valid_sets(records)


def audit(context: Context) -> None:
    """Show the untagged count, the daily reconciliation and the freshness of the membership table."""
    requests = context.requests(
        days_before(context.as_of, LOOKBACK_DAYS), context.as_of
    )
    tags = context.live_tags()
    coverage.count_untagged(requests, tags).show()
    reconciliation.reconcile_day(requests, tags, context.as_of).show()
    reconciliation.freshness_report(requests, tags, context.as_of).show()


def replay(context: Context) -> None:
    """Merge the pending staged runs."""
    replay_staged_runs(context.warehouse, context.data.staged)


def apply_changes(context: Context) -> None:
    """Retag the requests in the change feed, and remove the tags of deleted requests."""
    retag_changed_requests(context.warehouse, context.data.changes, context.index())


def clean(context: Context) -> None:
    """Move duplicates, orphaned tags and tags with unknown districts out of the membership table."""
    warehouse = context.warehouse
    classified = clean_membership(
        warehouse,
        warehouse.membership().read(),
        context.data.requests,
        context.features(),
    )
    classified.groupBy("verdict").count().show()


def import_membership(context: Context) -> None:
    """Overwrite the warehouse's membership table with the dataset's district_tags."""
    context.warehouse.membership().replace(context.data.tags)


def export_membership(context: Context) -> None:
    """Write the membership table as plain Parquet."""
    context.warehouse.membership().read().write.parquet(context.options.path)


STREAMING_JOBS = (
    "tags",
    "counts",
    "freshness",
    "episodes",
    "membership",
    "backlog",
    "repairs",
)


def watch(context: Context) -> None:
    """Run a streaming job on the files that land in a folder."""
    options = context.options
    warehouse = context.warehouse
    interval = context.options.every
    match options.job:
        case "tags":
            job = arrivals.stream_tag_requests(
                warehouse, context.stream("service_requests"), context.index(), interval
            )
        case "counts":
            requests = context.stream("service_requests")
            job = arrivals.stream_daily_district_counts(
                warehouse, requests, context.index(), interval
            )
        case "freshness":
            requests = context.stream("service_requests")
            tags = warehouse.membership().read()
            job = freshness.stream_sliding_freshness(
                warehouse, requests, tags, interval
            )
        case "episodes":
            job = episodes.stream_lot_episodes(
                warehouse, context.stream("service_requests"), interval
            )
        case "membership":
            change_feed = context.stream("request_changes")
            job = changes.stream_upsert_membership(
                warehouse, change_feed, context.index(), interval
            )
        case "backlog":
            job = changes.stream_open_backlog(
                warehouse,
                context.stream("request_changes"),
                context.index(CD),
                interval,
            )
        case _:
            folder = options.folder
            files_per_batch = options.files_per_batch
            job = repair_folder.stream_repair_folder(
                warehouse, folder, context.index(), files_per_batch, interval
            )
    job.awaitTermination()


def watch_staging(context: Context) -> None:
    """Match the streams of closed requests and staged tags, and maintain a table of overdue requests."""
    options = context.options
    requests = context.stream("service_requests")
    staged_tags = stream_table(
        context.spark, "staged_tags", options.staged_folder, options.files_per_batch
    )
    watch_from = options.watch_from
    as_of = options.as_of
    job = freshness.stream_staging_delay(
        context.warehouse, requests, staged_tags, watch_from, as_of, options.every
    )
    job.awaitTermination()


def query(context: Context) -> None:
    """Run an audit, report, analysis or job dry run on a dataset, optionally using the live tags."""
    query_fn = dataset_queries()[context.options.name]
    kwargs = (
        {"as_of": context.as_of}
        if "as_of" in inspect.signature(query_fn).parameters
        else {}
    )
    use_live_tags = context.options.warehouse or context.options.tag_table
    with using_tags(context.live_tags()) if use_live_tags else nullcontext():
        result = query_fn(context.spark, context.options.data, **kwargs)
    if context.options.out:
        result.write.parquet(context.options.out)
    else:
        result.show(truncate=40)

"""Incremental batch jobs that consume the request change feed instead of rescanning a window of closed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardmark.operators.requests import get_latest_states, project_points
from wardmark.operators.skew import lookup_join
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.operators.tagging import build_membership_rows
from wardmark.reports.timelines import count_requests_per_day
from wardmark.scratch import checkpoint, checkpoint_with_count
from wardmark.sinks.table import StoredTable
from wardmark.sinks.warehouse import Warehouse

_APPLIED_CHANGES_KEY = "applied_changes"


def retag_changed_requests(
    warehouse: Warehouse, changes: DataFrame, index: PolygonIndex
) -> StoredTable:
    """Atomically replace each changed request's tags with those of its latest change.

    Unlike a regular upsert, this also removes the tags of a request that was deleted or moved out of a layer.
    The last change id applied to each request is committed with the write. Only changes with a higher id are
    tagged, however late they arrive. If there are none, nothing is written.
    """
    table = warehouse.membership()
    applied_changes = table.noted_rows(
        _APPLIED_CHANGES_KEY, "sr_number string, applied_id bigint"
    )
    latest_states = (
        get_latest_states(changes)
        .filter("sr_number IS NOT NULL")
        .join(applied_changes, "sr_number", "left")
    )
    pending, pending_count = checkpoint_with_count(
        latest_states.filter("applied_id IS NULL OR change_id > applied_id")
    )
    if pending_count:
        unchanged = lookup_join(
            table.read_with_origins(),
            pending.select("sr_number"),
            ["sr_number"],
            "left_anti",
        )
        applied_changes = applied_changes.join(pending, "sr_number", "left_anti").union(
            pending.select("sr_number", "change_id")
        )
        retagged = build_membership_rows(pending, index).distinct()
        table.replace(
            unchanged.unionByName(retagged, allowMissingColumns=True),
            {_APPLIED_CHANGES_KEY: applied_changes},
        )
    return table


def store_daily_counts(
    warehouse: Warehouse, requests: DataFrame, index: PolygonIndex
) -> None:
    """Store the snapshot's distinct request counts per creation day and district of one layer."""
    _daily_counts_table(warehouse).replace(count_requests_per_day(requests, index))


def update_daily_counts(
    warehouse: Warehouse, requests: DataFrame, changes: DataFrame, index: PolygonIndex
) -> None:
    """Recompute counts only for the current and previous creation days of changed requests.

    ``changes`` is the full feed since the ``requests`` snapshot, so the update is idempotent.
    """
    created_day = col("created_date").cast("date").alias("created_day")
    snapshot = project_points(requests, "created_date").select("*", created_day)
    changed_ids = _get_changed_ids(changes)
    previous_days = lookup_join(
        snapshot, changed_ids, ["sr_number"], "left_semi"
    ).select("created_day")
    affected_days = checkpoint(
        previous_days.union(changes.select(created_day)).dropna().distinct()
    )

    affected_requests = lookup_join(
        snapshot, affected_days, ["created_day"], "left_semi"
    )
    unchanged = lookup_join(affected_requests, changed_ids, ["sr_number"], "left_anti")
    current_requests = unchanged.unionByName(
        get_latest_states(changes, "created_date"), allowMissingColumns=True
    )
    # A day with no remaining counts gets a tombstone row with a null geoid, which replaces its old counts.
    updated_counts = affected_days.join(
        count_requests_per_day(current_requests, index), "created_day", "left"
    )
    _daily_counts_table(warehouse).upsert(checkpoint(updated_counts))


def read_daily_counts(warehouse: Warehouse) -> DataFrame:
    return _daily_counts_table(warehouse).read().filter("geoid IS NOT NULL")


def _daily_counts_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table(
        "daily_counts",
        "created_day date, geoid string, requests bigint",
        ["created_day"],
    )


def _get_changed_ids(changes: DataFrame) -> DataFrame:
    return changes.select("sr_number").distinct()

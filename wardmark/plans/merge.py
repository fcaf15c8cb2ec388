"""Merge staged tags into the membership table. Every merge is atomic and idempotent."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardmark.operators.membership import (
    deduplicate_tags,
    get_latest_tags,
    find_missing_tags,
    drop_superseded_tags,
)
from wardmark.scratch import checkpoint
from wardmark.sinks.membership_table import APPLIED_RUNS_KEY
from wardmark.sinks.table import StoredTable
from wardmark.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


def upsert_membership(warehouse: Warehouse, staged_tags: DataFrame) -> StoredTable:
    """Upsert the staged tags, replacing stored tags with the same request and layer.

    Staged rows containing a null are ignored. A request keeps its stored tags for layers with no staged rows.
    """
    table = warehouse.membership()
    table.upsert(deduplicate_tags(staged_tags))
    return table


def insert_missing_tags(warehouse: Warehouse, staged_tags: DataFrame) -> StoredTable:
    """Append the staged tags that are not yet stored, flagged as ``inserted``. Existing rows are kept."""
    table = warehouse.membership("inserted")
    table.append(
        find_missing_tags(table.read(), staged_tags).withColumn("inserted", lit(True))
    )
    return table


def replay_staged_runs(
    warehouse: Warehouse, staged_tags: DataFrame, runs_per_merge: int = 100
) -> StoredTable:
    """Apply the pending runs in ``staged_tags`` in ``run_id`` order, recording the ``run_id`` on each new row.

    Up to ``runs_per_merge`` runs are batched into one merge, which is committed together with their ids.
    After an interruption, each run is therefore either fully applied or still pending.
    """
    table = warehouse.membership("run_id")
    staged_runs = checkpoint(staged_tags.select("run_id").dropna().distinct())
    while True:
        applied_runs = table.noted_rows(APPLIED_RUNS_KEY, "run_id bigint")
        pending_runs = (
            staged_runs.join(applied_runs, "run_id", "left_anti")
            .orderBy("run_id")
            .take(runs_per_merge)
        )
        if not (run_ids := [row.run_id for row in pending_runs]):
            return table
        in_batch = col("run_id").isin(run_ids)
        tags = get_latest_tags(staged_tags.filter(in_batch), "run_id")
        if not applied_runs.filter(col("run_id") > run_ids[0]).isEmpty():
            tags = drop_superseded_tags(tags, table.read(), "run_id")
        table.upsert(
            tags,
            {
                APPLIED_RUNS_KEY: applied_runs.union(staged_runs.filter(in_batch)).hint(
                    "rebalance"
                )
            },
        )
        log.info(
            "Applied %d staged runs, %d to %d", len(run_ids), run_ids[0], run_ids[-1]
        )

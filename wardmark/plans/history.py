"""Build the history of when each changed request entered and left each district.

A request's changes are bucketed into blocks by change id. Window functions run within a block, or over
one summary row per block, so even a request with a very long history is never sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
)

from wardmark.operators.requests import get_change_states
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.scratch import checkpoint
from wardmark.sinks.warehouse import Warehouse
from wardmark.sources.schemas import TAG_COLUMNS

IDS_PER_BLOCK = 1 << 20


def write_membership_history(
    warehouse: Warehouse, changes: DataFrame, index: PolygonIndex
) -> DataFrame:
    """Overwrite the history table and return the saved rows."""
    return warehouse.save(
        "membership_history", build_membership_intervals(changes, index)
    )


def build_membership_intervals(
    changes: DataFrame, index: PolygonIndex, ids_per_block: int = IDS_PER_BLOCK
) -> DataFrame:
    """Return one row per membership interval: a maximal run of a request's consecutive changes in one district.

    ``valid_to`` is the timestamp of the change that closed the interval, or null if it is still open.
    """
    tagged_changes = (
        index.tag(_sequence_changes(changes, ids_per_block))
        .drop("lon", "lat")
        .distinct()
    )
    block_runs = checkpoint(
        _merge_consecutive_runs(
            tagged_changes.withColumn("length", lit(1)), "block"
        ).drop("block")
    )
    cross_block_runs = _merge_consecutive_runs(block_runs.filter("at_block_edge"))
    return (
        block_runs.filter("NOT at_block_edge")
        .unionByName(cross_block_runs)
        .select(*TAG_COLUMNS, "from_change_id", "valid_from", "valid_to")
    )


def _sequence_changes(changes: DataFrame, ids_per_block: int) -> DataFrame:
    """Return each distinct change with its per-request sequence number (``step``) and validity interval."""
    states = (
        get_change_states(changes)
        .select("sr_number", "change_id", "changed_at", "lon", "lat")
        .distinct()
    )
    bucketed_states = checkpoint(
        states.withColumn("block", expr(f"change_id div {ids_per_block}"))
    )

    request_window = Window.partitionBy("sr_number").orderBy("block")
    block_summaries = (
        bucketed_states.groupBy("sr_number", "block")
        .agg(
            count("*").alias("size"),
            min_by("changed_at", "change_id").alias("starts_at"),
        )
        .withColumn("steps_before", F.sum("size").over(request_window) - col("size"))
        .withColumn("next_block_at", lead("starts_at").over(request_window))
    )

    block_window = Window.partitionBy("sr_number", "block").orderBy("change_id")
    row_num = row_number().over(block_window)
    borders_previous_block = (row_num == 1) & (col("steps_before") > 0)
    borders_next_block = (row_num == col("size")) & col("next_block_at").isNotNull()
    return bucketed_states.join(block_summaries, ["sr_number", "block"]).select(
        "sr_number",
        "block",
        "lon",
        "lat",
        (col("steps_before") + row_num).alias("step"),
        (borders_previous_block | borders_next_block).alias("at_block_edge"),
        col("change_id").alias("from_change_id"),
        col("changed_at").alias("valid_from"),
        coalesce(lead("changed_at").over(block_window), "next_block_at").alias(
            "valid_to"
        ),
    )


def _merge_consecutive_runs(runs: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge consecutive runs of the same tag (gaps and islands). Each run has a ``length`` and ends at ``step``."""
    cumulative_length = F.sum("length").over(
        Window.partitionBy(*TAG_COLUMNS, *partition_cols).orderBy("step")
    )
    return (
        runs.withColumn("steps_away", col("step") - cumulative_length)
        .groupBy(*TAG_COLUMNS, *partition_cols, "steps_away")
        .agg(
            F.max("step").alias("step"),
            F.sum("length").alias("length"),
            F.max("at_block_edge").alias("at_block_edge"),
            F.min("from_change_id").alias("from_change_id"),
            min_by("valid_from", "step").alias("valid_from"),
            max_by("valid_to", "step").alias("valid_to"),
        )
        .drop("steps_away")
    )

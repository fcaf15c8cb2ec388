"""Materialize the intermediate results of long jobs in the shared directory."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from wardmark.scratch import checkpoint, checkpoint_with_metrics
from wardmark.session import overridden

# A step's shuffle files are not read again once its result is materialized. Cleaning them up immediately
# limits a job's peak disk usage to that of its largest step rather than the sum of all steps.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and clean up the upstream shuffle files."""
    with overridden(rows.sparkSession, _RELEASE_SHUFFLES):
        # The setting only applies to DataFrames created while it is enabled.
        return checkpoint(rows.select("*"))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also compute the given aggregates in the same pass."""
    with overridden(rows.sparkSession, _RELEASE_SHUFFLES):
        return checkpoint_with_metrics(rows, **metrics)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(rows, count=count("*"))
    return materialized, metrics["count"]


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row. ``rows`` is read twice, and its keys must not be null.

    A window function would send each group to a single task. Here the totals are partially aggregated before the
    shuffle and then materialized, so both sides of the join read directly from a shuffle and Spark splits hot keys.
    """
    group_totals = rows.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return rows.join(materialize(group_totals), list(keys))

"""Tagging years of closed requests in a few large steps."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardmark.functions.clock import (
    format_period,
    month_bounds,
    month_start,
    months_in_range,
    period_label,
)
from wardmark.operators.filters import filter_closed_between
from wardmark.operators.membership import get_latest_tags
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.operators.tagging import build_membership_rows
from wardmark.plans.exports import export_layer_tags
from wardmark.sinks.database import DatabaseMembership
from wardmark.sinks.membership_table import limit_scan_partition_size
from wardmark.sinks.table import StoredTable
from wardmark.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


def backfill(
    warehouse: Warehouse,
    requests: DataFrame,
    features: DataFrame,
    first_month: date,
    last_month: date,
    months_per_step: int = 120,
    resume: bool = True,
    database: DatabaseMembership | None = None,
) -> StoredTable:
    """Tag, merge and export every closing month from ``first_month`` to ``last_month``.

    The outcome equals running the months one by one, and each new row notes its ``period``. The
    requests are scanned once. A step's exports, and its merge into any ``database``, come first, and its
    merge into the warehouse records it as done, so a stopped run merges at most one step again. Pass
    ``resume=False`` to do a finished range again, such as after a boundary change.
    """
    months = months_in_range(first_month, last_month)
    if not months or months_per_step < 1:
        raise ValueError(
            "A backfill needs at least one month, and steps of at least one month"
        )

    index = PolygonIndex.build(features)
    table = warehouse.membership("period")
    job = f"months backfilled of {first_month:%Y-%m} to {last_month:%Y-%m}"
    job += f" into {database.table}" if database else ""
    done = table.progress().get(job, 0) if resume else 0
    if done == len(months):
        return table

    (start, _), (_, end) = month_bounds(*months[done]), month_bounds(*months[-1])
    closed = filter_closed_between(requests, start, end).withColumn(
        "month", month_start(col("closed_date"))
    )
    staged = warehouse.save(
        "staging/backfill", build_membership_rows(closed, index, "month")
    )
    period = format_period(col("month"))
    while step := months[done : done + months_per_step]:
        tags = staged.filter(
            col("month").between(date(*step[0], 1), date(*step[-1], 1))
        )
        with limit_scan_partition_size(staged):
            export_layer_tags(
                warehouse,
                tags.withColumn("period", period),
                [period_label(*month) for month in step],
            )
            latest = get_latest_tags(tags, "month").withColumn("period", period)
            if database:
                database.upsert(latest)
            done += len(step)
            # Judged by their compressed size, millions of tags would pass for few enough to broadcast.
            table.upsert(latest.hint("merge"), {job: done})
        log.info("Backfilled %d of %d months", done, len(months))
    return table

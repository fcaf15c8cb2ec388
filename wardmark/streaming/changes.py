"""Maintain tables from the request change feed, handling location updates, deletes and out-of-order events.

Spark's state store holds the latest change per request, so an older change that arrives late is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wardmark.operators.requests import get_latest_states
from wardmark.operators.skew import lookup_join
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.scratch import checkpoint
from wardmark.sinks.batch_log import BatchLog
from wardmark.sinks.table import StoredTable
from wardmark.sinks.warehouse import Warehouse
from wardmark.sources import schemas
from wardmark.streaming.runner import start

_MEMBERSHIP_TABLE = "live_membership"
_BACKLOG_TABLE = "live_backlog"
_BACKLOG_COUNTS_SCHEMA = (
    "open_requests bigint, closed_requests bigint, oldest_open timestamp_ntz"
)
_BUCKET_KEY = ["geoid", "day"]


def stream_upsert_membership(
    warehouse: Warehouse,
    changes: DataFrame,
    index: PolygonIndex,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert district membership so that each request has exactly the tags of its latest change."""
    index, membership_log = index.materialized(), _get_membership_log(warehouse)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # An unmatched request gets a tombstone row with a null geoid, which supersedes its earlier rows.
        membership_log.append(
            index.tag(batch_df, keep_unmatched=True).drop("lon", "lat").distinct()
        )

    writer = (
        get_latest_states(changes)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    return start(writer, warehouse, _MEMBERSHIP_TABLE, trigger_interval)


def read_live_membership(warehouse: Warehouse) -> DataFrame:
    return _get_membership_log(warehouse).latest().filter("geoid IS NOT NULL")


def stream_open_backlog(
    warehouse: Warehouse,
    changes: DataFrame,
    index: PolygonIndex,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts of open and closed requests per district of one layer.

    Each micro-batch logs deltas for the district assignments it adds and retracts. When the oldest open request
    closes, the next oldest cannot be derived from the batch's deltas alone, so counts are bucketed by district
    and creation day, and only the affected buckets are recomputed.
    """
    index, backlog_table = index.materialized(), _get_backlog_table(warehouse)
    assignment_columns = ["sr_number", *_BUCKET_KEY, "is_open", "open_since"]
    deltas_log = warehouse.log(
        f"{_BACKLOG_TABLE}_moves",
        "sr_number string, geoid string, day date, is_open boolean, open_since timestamp_ntz, change bigint",
    )
    buckets_table = warehouse.table(
        f"{_BACKLOG_TABLE}_days",
        f"geoid string, day date, {_BACKLOG_COUNTS_SCHEMA}",
        _BUCKET_KEY,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        states = checkpoint(batch_df)
        additions = (
            index.tag(states)
            .distinct()
            .selectExpr(
                "sr_number",
                "geoid",
                "coalesce(date(created_date), DATE '1970-01-01') AS day",
                "closed_date IS NULL AS is_open",
                "if(closed_date IS NULL, created_date, NULL) AS open_since",
                "1L AS change",
            )
        )
        previous_deltas = lookup_join(
            deltas_log.history(), states.select("sr_number"), ["sr_number"], "left_semi"
        )
        batch_deltas = additions.union(
            previous_deltas.select(*assignment_columns, -col("change"))
        )
        deltas_log.append(
            _sum_deltas(batch_deltas, *assignment_columns).filter("change != 0"),
            batch_id,
        )

        all_deltas = deltas_log.history()
        affected_buckets = (
            all_deltas.filter(col("batch") == batch_id).select(*_BUCKET_KEY).distinct()
        )
        recomputed_counts = _sum_deltas(
            lookup_join(all_deltas, affected_buckets, _BUCKET_KEY, "left_semi"),
            *assignment_columns[1:],
        ).selectExpr(
            *_BUCKET_KEY,
            "if(is_open, change, 0) AS open_requests",
            "if(is_open, 0, change) AS closed_requests",
            "if(change > 0, open_since, NULL) AS oldest_open",
        )
        buckets_table.upsert(
            checkpoint(_aggregate_backlog_counts(recomputed_counts, *_BUCKET_KEY))
        )
        backlog_table.replace(
            _aggregate_backlog_counts(buckets_table.read(), "geoid").filter(
                "open_requests + closed_requests > 0"
            )
        )

    states = get_latest_states(changes, "created_date", "closed_date")
    return start(
        states.writeStream.outputMode("update").foreachBatch(process_batch),
        warehouse,
        _BACKLOG_TABLE,
        trigger_interval,
    )


def read_live_backlog(warehouse: Warehouse) -> DataFrame:
    return _get_backlog_table(warehouse).read()


def _sum_deltas(deltas: DataFrame, *group_columns: str) -> DataFrame:
    return deltas.groupBy(*group_columns).agg(F.sum("change").alias("change"))


def _aggregate_backlog_counts(counts: DataFrame, *group_columns: str) -> DataFrame:
    return counts.groupBy(*group_columns).agg(
        F.sum("open_requests").alias("open_requests"),
        F.sum("closed_requests").alias("closed_requests"),
        F.min("oldest_open").alias("oldest_open"),
    )


def _get_membership_log(warehouse: Warehouse) -> BatchLog:
    return warehouse.log(
        _MEMBERSHIP_TABLE, f"{schemas.TAGS_SCHEMA}, change_id bigint", ["sr_number"]
    )


def _get_backlog_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table(_BACKLOG_TABLE, f"geoid string, {_BACKLOG_COUNTS_SCHEMA}")

"""Sessionize each lot's requests into episodes, split by gaps longer than ``MAX_EPISODE_GAP``.

Without a watermark, Spark's session windows re-emit every session in every micro-batch, and they sort
all of a lot's rows in one task. Instead, time is bucketed into slots as long as the maximum gap. Requests
in the same slot always share an episode, so only one span per slot is sorted, even for a skewed lot, and
each micro-batch writes only the affected episodes.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from wardmark.functions.clock import epoch_micros, time_bucket
from wardmark.operators.skew import lookup_join
from wardmark.scratch import checkpoint_with_metrics
from wardmark.sinks.batch_log import BatchLog
from wardmark.sinks.warehouse import Warehouse
from wardmark.streaming.runner import start

MAX_EPISODE_GAP = timedelta(hours=6)

_EPISODES_TABLE = "lot_episodes"
_SLOTS_PER_BLOCK = 128
_SPAN_COLUMNS = ["bbl", "first_created", "last_created"]


def stream_lot_episodes(
    warehouse: Warehouse, requests: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each lot's episodes. A late-arriving request can extend an episode or merge two into one."""
    episodes_log = _get_episodes_log(warehouse)
    requests_log = warehouse.log(
        "lot_visits", "bbl string, slot bigint, block bigint, sr_number string"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        requests_log.append(
            batch_df.select("bbl", "slot", "block", "sr_number").distinct()
        )
        spans, metrics = checkpoint_with_metrics(
            _find_affected_spans(
                batch_df,
                episodes_log.latest(batch_df.select("bbl")).filter(
                    "requests IS NOT NULL"
                ),
            ),
            blocks=collect_set(struct(_block(col("start")), _block(col("end")))),
        )
        # This set is bounded by the date range, and filtering on it lets the scan skip all other 32-day blocks.
        affected_blocks = {
            block
            for first, last in metrics["blocks"]
            for block in range(first, last + 1)
        }
        candidate_requests = requests_log.history().filter(
            col("block").isin(sorted(affected_blocks))
        )
        # A row with a null count is a tombstone for an episode that was merged into an earlier one.
        tombstones = spans.filter("NOT is_new AND first_created > start").select(
            *_SPAN_COLUMNS
        )
        episodes_log.append(
            _count_episode_requests(spans, candidate_requests).unionByName(
                tombstones, allowMissingColumns=True
            )
        )

    valid_requests = requests.select("bbl", "sr_number", "created_date").dropna()
    bucketed_requests = valid_requests.withColumns(
        {
            "slot": _to_time_slot(col("created_date")),
            "block": _block(col("created_date")),
        }
    )
    return start(
        bucketed_requests.writeStream.foreachBatch(process_batch),
        warehouse,
        _EPISODES_TABLE,
        trigger_interval,
    )


def read_lot_episodes(warehouse: Warehouse) -> DataFrame:
    return _get_episodes_log(warehouse).latest().filter("requests IS NOT NULL")


def _find_affected_spans(batch_df: DataFrame, stored_episodes: DataFrame) -> DataFrame:
    """Return new slot spans and the stored episodes they merge with, plus the merged episode's ``start`` and ``end``."""
    new_spans = batch_df.groupBy("bbl", "slot").agg(
        F.min("created_date").alias("first_created"),
        F.max("created_date").alias("last_created"),
    )
    spans = stored_episodes.select(*_SPAN_COLUMNS, lit(False).alias("is_new")).union(
        new_spans.select(*_SPAN_COLUMNS, lit(True))
    )

    lot_window = Window.partitionBy("bbl").orderBy("first_created", "is_new")
    max_previous_end = F.max("last_created").over(
        lot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    episode_window = Window.partitionBy("bbl", "pauses")
    return (
        spans.withColumn(
            "after_pause",
            col("first_created") > max_previous_end + lit(MAX_EPISODE_GAP),
        )
        .withColumn("pauses", count_if("after_pause").over(lot_window))
        .withColumns(
            {
                "start": F.min("first_created").over(episode_window),
                "end": F.max("last_created").over(episode_window),
                "is_touched": bool_or("is_new").over(episode_window),
            }
        )
        .filter("is_touched")
    )


def _count_episode_requests(spans: DataFrame, requests: DataFrame) -> DataFrame:
    episodes = spans.select("bbl", "start", "end").distinct().toDF(*_SPAN_COLUMNS)
    exploded_slots = explode(
        sequence(
            _to_time_slot(col("first_created")), _to_time_slot(col("last_created"))
        )
    )
    return (
        lookup_join(
            requests, episodes.withColumn("slot", exploded_slots), ["bbl", "slot"]
        )
        .groupBy(*_SPAN_COLUMNS)
        .agg(count_distinct("sr_number").alias("requests"))
    )


def _to_time_slot(timestamp: Column) -> Column:
    return time_bucket(epoch_micros(timestamp), MAX_EPISODE_GAP)


def _block(timestamp: Column) -> Column:
    return time_bucket(epoch_micros(timestamp), _SLOTS_PER_BLOCK * MAX_EPISODE_GAP)


def _get_episodes_log(warehouse: Warehouse) -> BatchLog:
    schema = "bbl string, first_created timestamp_ntz, last_created timestamp_ntz, requests bigint"
    return warehouse.log(_EPISODES_TABLE, schema, ["bbl", "first_created"])

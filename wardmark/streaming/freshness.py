"""Streaming checks on tagging: sliding-window freshness and staging delay."""

from __future__ import annotations

from datetime import datetime, timedelta
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from wardmark import tuning
from wardmark.functions.clock import (
    EPOCH,
    epoch_micros,
    timestamp_ntz_literal,
    time_bucket,
)
from wardmark.operators.filters import RECENT_HOURS
from wardmark.operators.skew import lookup_join
from wardmark.reports.dashboard import count_request_tag_pairs
from wardmark.scratch import checkpoint, checkpoint_with_count
from wardmark.sinks.batch_log import BatchLog
from wardmark.sinks.warehouse import Warehouse
from wardmark.streaming.runner import start

WINDOW_DURATION = timedelta(hours=RECENT_HOURS)
SLIDE_DURATION = timedelta(hours=12)
STAGING_DEADLINE = timedelta(hours=48)

_WINDOWS_TABLE = "sliding_freshness"
_WINDOW_KEY = ["window_end", "geoid"]
_DELAYS_TABLE = "staging_delay"
_CLOSING_KEY = ["sr_number", "closed_date"]
_STAGING_EVENTS_SCHEMA = (
    "sr_number string, closed_date timestamp_ntz, first_staged_at timestamp_ntz"
)


def stream_sliding_freshness(
    warehouse: Warehouse,
    requests_df: DataFrame,
    tags_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each district's request count and time span over 48-hour windows ending at midnight and noon.

    Each micro-batch is pre-aggregated per request before the join with ``tags_df``. A small batch is broadcast to
    avoid shuffling the membership table. A large one is shuffled, so a backlog never passes through a single process.
    """
    windows_log = _get_windows_log(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows_log.append(_compute_window_counts(batch_df, tags_df), batch_id)

    valid_df = requests_df.select("sr_number", "created_date").dropna()
    return start(
        valid_df.writeStream.foreachBatch(process_batch),
        warehouse,
        _WINDOWS_TABLE,
        trigger_interval,
    )


def read_sliding_freshness(warehouse: Warehouse) -> DataFrame:
    return _aggregate_freshness_counts(
        _get_windows_log(warehouse).history(), *_WINDOW_KEY
    )


def stream_staging_delay(
    warehouse: Warehouse,
    requests_df: DataFrame,
    staged_df: DataFrame,
    start_time: datetime,
    as_of: datetime | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join request closings to staged tags and flag for repair the requests not staged by the deadline.

    All closings from ``start_time`` onward are monitored. An unmatched closing is overdue once its deadline
    has passed at ``as_of``, which defaults to the current local time. Closings that are not yet due are
    retained and evaluated when their deadline passes, in this run or a later one.
    """
    closed_date = col("closed_date")
    staged_at = col("staged_at")
    deadline = lit(STAGING_DEADLINE)
    closings_df = requests_df.filter(
        closed_date >= timestamp_ntz_literal(start_time)
    ).select(*_CLOSING_KEY)
    stagings_df = (
        staged_df.filter(staged_at >= timestamp_ntz_literal(start_time))
        .select("sr_number", "staged_at")
        .dropna()
    )

    # Add the closing day to the join key to reduce skew: a request with many closings is spread across tasks.
    candidate_days = explode(
        sequence((staged_at - deadline).cast("date"), staged_at.cast("date"))
    )
    matched_df = (
        closings_df.dropDuplicates()
        .withColumn("day", closed_date.cast("date"))
        .join(
            stagings_df.dropDuplicates().withColumn("day", candidate_days),
            ["sr_number", "day"],
        )
        .filter(staged_at.between(closed_date, closed_date + deadline))
        .select(*_CLOSING_KEY, staged_at.alias("first_staged_at"))
    )
    monitor = _OverdueMonitor(warehouse, as_of)
    events_df = matched_df.unionByName(closings_df, allowMissingColumns=True)
    return start(
        events_df.writeStream.foreachBatch(monitor.take),
        warehouse,
        _DELAYS_TABLE,
        trigger_interval,
        monitor.advance_clock,
    )


def read_staging_delays(warehouse: Warehouse) -> DataFrame:
    """Return the closings due as of the monitor's last recorded cutoff, with an ``overdue`` flag."""
    monitor = _OverdueMonitor(warehouse)
    delays_df = _aggregate_first_staged(
        monitor.sightings.history().filter(monitor.is_due())
    )
    return delays_df.withColumn("overdue", col("first_staged_at").isNull())


def read_overdue_requests(warehouse: Warehouse) -> DataFrame:
    """Return the overdue closings that are waiting for the repair job."""
    return (
        _OverdueMonitor(warehouse)
        .verdicts.latest()
        .filter("first_staged_at IS NULL")
        .select(*_CLOSING_KEY)
    )


class _OverdueMonitor:
    """Records a closing's staging status when it becomes due, and again whenever a later batch has events for it."""

    def __init__(self, warehouse: Warehouse, as_of: datetime | None = None) -> None:
        self.sightings = warehouse.log(_DELAYS_TABLE, _STAGING_EVENTS_SCHEMA)
        self.verdicts = warehouse.log(
            "overdue_requests", _STAGING_EVENTS_SCHEMA, _CLOSING_KEY
        )
        self._clock = warehouse.table(
            f"{_DELAYS_TABLE}_clock", "due_until timestamp_ntz"
        )
        self._as_of, self._turn = as_of, Lock()

    def is_due(self) -> Column:
        cutoff = self._clock.progress().get("due_until")
        return (
            col("closed_date") <= timestamp_ntz_literal(datetime.fromisoformat(cutoff))
            if cutoff
            else lit(False)
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint(_aggregate_first_staged(batch_df))
        with self._turn:
            self.sightings.append(updates_df, batch_id)
            due_df = self.sightings.history().filter(self.is_due())
            self._judge(
                lookup_join(
                    due_df, updates_df.select(*_CLOSING_KEY), _CLOSING_KEY, "left_semi"
                )
            )

    def advance_clock(self) -> None:
        cutoff = (self._as_of or datetime.now()) - STAGING_DEADLINE
        with self._turn:
            self._judge(
                self.sightings.history().filter(
                    ~self.is_due()
                    & (col("closed_date") <= timestamp_ntz_literal(cutoff))
                )
            )
            self._clock.note({"due_until": cutoff.isoformat()})

    def _judge(self, events_df: DataFrame) -> None:
        status_df, row_count = checkpoint_with_count(_aggregate_first_staged(events_df))
        if row_count:
            self.verdicts.append(status_df)


def _aggregate_first_staged(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy(*_CLOSING_KEY).agg(
        F.min("first_staged_at").alias("first_staged_at")
    )


def _compute_window_counts(requests_df: DataFrame, tags_df: DataFrame) -> DataFrame:
    # Windows are start-exclusive and end-inclusive, so subtract one microsecond before bucketing.
    bucketed_df = requests_df.withColumn(
        "slot", time_bucket(epoch_micros(col("created_date")) - 1, SLIDE_DURATION)
    )
    pair_counts_df = count_request_tag_pairs(
        bucketed_df,
        tags_df.filter("geoid IS NOT NULL"),
        "slot",
        limit=tuning.BATCH_BROADCAST_BYTES,
    )
    windowed_df = (
        _aggregate_freshness_counts(
            pair_counts_df.withColumnRenamed("pairs", "sr_count"), "slot", "geoid"
        )
        .withColumn(
            "end_slot",
            explode(
                sequence(
                    col("slot") + 1, col("slot") + WINDOW_DURATION // SLIDE_DURATION
                )
            ),
        )
        .withColumn(
            "window_end",
            timestamp_ntz_literal(EPOCH) + lit(SLIDE_DURATION) * col("end_slot"),
        )
    )
    return _aggregate_freshness_counts(windowed_df, *_WINDOW_KEY)


def _aggregate_freshness_counts(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    return counts_df.groupBy(*group_cols).agg(
        F.sum("sr_count").alias("sr_count"),
        F.min("earliest_created").alias("earliest_created"),
        F.max("latest_created").alias("latest_created"),
    )


def _get_windows_log(warehouse: Warehouse) -> BatchLog:
    """Return the log of per-batch partial counts, which are summed on read to get the totals."""
    metrics_schema = (
        "sr_count bigint, earliest_created timestamp_ntz, latest_created timestamp_ntz"
    )
    return warehouse.log(
        _WINDOWS_TABLE, f"window_end timestamp_ntz, geoid string, {metrics_schema}"
    )

"""Start streaming jobs that can be stopped and resumed from a checkpoint.

No job uses a watermark, because rows can arrive arbitrarily late and none may be dropped. State
therefore grows without bound, and is kept in RocksDB unless the session configures another state store.
Writes are idempotent: a micro-batch replayed after a restart leaves the tables as if it had run once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from threading import Thread
from time import sleep

from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardmark.session import overridden
from wardmark.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The progress metric ``numRowsTotal`` costs an extra lookup for every state row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    job_name: str,
    trigger_interval: str | None,
    chore: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start a streaming job from its checkpoint in the warehouse.

    With a ``trigger_interval`` such as ``"1 minute"``, the job keeps running. Without one, it processes all
    available data in as many micro-batches as needed and stops. ``chore`` is an optional callback for work that
    must run even if no rows arrive. It is called before the first batch and then once per interval.
    """
    spark = warehouse.spark
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    if chore:
        chore()
    with overridden(
        spark,
        {
            key: value
            for key, value in STATE_STORE_CONFIG.items()
            if spark.conf.get(key, None) is None
        },
    ):
        job = (
            writer.option(
                "checkpointLocation", warehouse.path(f"checkpoints/{job_name}")
            )
            .trigger(**trigger)
            .start()
        )
    if chore and trigger_interval:
        interval_seconds = (
            spark.range(1)
            .select(expr(f"INTERVAL '{trigger_interval}'"))
            .first()[0]
            .total_seconds()
        )
        Thread(
            target=_run_periodically,
            args=(chore, interval_seconds, job),
            name=f"{job_name} chore",
            daemon=True,
        ).start()
    return job


def _run_periodically(
    chore: Callable[[], None], pause: float, job: StreamingQuery
) -> None:
    sleep(pause)
    while job.isActive:
        try:
            chore()
        except Exception:
            log.exception(
                "A periodic step of streaming job %s failed and will be tried again",
                job.id,
            )
        sleep(pause)

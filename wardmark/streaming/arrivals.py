"""Tag and count requests as they arrive, including open requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from wardmark.operators.spatial_join import PolygonIndex
from wardmark.operators.tagging import build_membership_rows
from wardmark.sinks.batch_log import BatchLog
from wardmark.sinks.warehouse import Warehouse
from wardmark.sources import schemas
from wardmark.streaming.runner import start

_TAGS_TABLE = "arrival_tags"
_COUNTS_TABLE = "arrival_counts"
_COUNT_KEY = ["created_day", "type", "geoid"]


def stream_tag_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    index: PolygonIndex,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each new tag once, using Spark's state store to deduplicate across micro-batches."""
    tags = build_membership_rows(requests, index.materialized()).dropDuplicates()
    return start(
        tags.writeStream.format("parquet").option("path", warehouse.path(_TAGS_TABLE)),
        warehouse,
        _TAGS_TABLE,
        trigger_interval,
    )


def read_arrival_tags(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.read.schema(schemas.TAGS_SCHEMA).parquet(
        warehouse.path(_TAGS_TABLE)
    )


def stream_daily_district_counts(
    warehouse: Warehouse,
    requests: DataFrame,
    index: PolygonIndex,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Count distinct requests per creation day and district. Each micro-batch writes only the updated counts."""
    dated_requests = requests.filter("created_date IS NOT NULL").withColumn(
        "created_day", col("created_date").cast("date")
    )
    counts = (
        build_membership_rows(dated_requests, index.materialized(), "created_day")
        .dropDuplicates()
        .groupBy(*_COUNT_KEY)
        .agg(count("*").alias("requests"))
    )
    counts_log = _get_counts_log(warehouse)
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: counts_log.append(batch_df)
    )
    return start(writer, warehouse, _COUNTS_TABLE, trigger_interval)


def read_arrival_counts(warehouse: Warehouse) -> DataFrame:
    return _get_counts_log(warehouse).latest()


def _get_counts_log(warehouse: Warehouse) -> BatchLog:
    return warehouse.log(
        _COUNTS_TABLE,
        "created_day date, type string, geoid string, requests bigint",
        _COUNT_KEY,
    )

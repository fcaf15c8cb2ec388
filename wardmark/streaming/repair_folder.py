"""Streaming repair job that tags and merges each CSV file as it arrives in a landing directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardmark.operators.membership import get_latest_tags
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.operators.tagging import build_membership_rows
from wardmark.plans.repair import quarantine_invalid_records
from wardmark.sinks.membership_table import MembershipTable
from wardmark.sinks.warehouse import Warehouse
from wardmark.sources.folders import copy_overlooked_files, stream_files
from wardmark.sources.repair_csv import parse_repair_files
from wardmark.streaming.runner import start

QUARANTINE_TABLE = "quarantine/dropped_files"


def stream_repair_folder(
    warehouse: Warehouse,
    input_dir: str,
    index: PolygonIndex,
    files_per_batch: int = 1000,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge new repair files into the membership table. Rejected files are quarantined and skipped.

    Merged rows keep their ``file_name``, so the name that sorts last takes precedence regardless of arrival
    order. Each micro-batch writes only its own tags. Files are ingested whatever their name, so write them
    elsewhere and move them into ``input_dir`` atomically.
    """
    index, table = index.materialized(), get_repaired_membership_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = quarantine_invalid_records(
            warehouse, batch_df, f"{QUARANTINE_TABLE}/batch_id={batch_id}"
        )
        tags_df = get_latest_tags(
            build_membership_rows(
                records_df.filter("verdict = 'ok'"), index, "file_name"
            ),
            "file_name",
        )
        table.repairs.append(tags_df)

    spark = warehouse.spark
    staging_dir = warehouse.path("staging/overlooked_files")
    writer = parse_repair_files(
        stream_files(spark, input_dir, staging_dir, files_per_batch)
    ).writeStream.foreachBatch(process_batch)
    return start(
        writer,
        warehouse,
        "repair_folder",
        trigger_interval,
        partial(copy_overlooked_files, spark, input_dir, staging_dir),
    )


def get_repaired_membership_table(warehouse: Warehouse) -> MembershipTable:
    """Return the membership table, including the name of each row's source repair file."""
    return warehouse.membership("file_name")

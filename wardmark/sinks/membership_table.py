"""The membership table, which all jobs write to with a shared schema."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from wardmark import tuning
from wardmark.operators.membership import (
    MERGE_KEY,
    get_latest_tags,
    drop_superseded_tags,
)
from wardmark.operators.skew import spread_join
from wardmark.scratch import estimate_size_bytes
from wardmark.session import overridden
from wardmark.sinks.batch_log import BatchLog
from wardmark.sinks.table import StoredTable
from wardmark.sources.schemas import TAG_COLUMNS, TAGS_SCHEMA

SCHEMA = (
    f"{TAGS_SCHEMA}, run_id bigint, file_name string, period string, inserted boolean"
)
LINEAGE_COLUMNS = ("run_id", "file_name", "period", "inserted")
APPLIED_RUNS_KEY = "applied_runs"

# These lineage columns determine whether a late-arriving run or file is applied, so upserts carry them forward.
_PRECEDENCE_COLUMNS = ("run_id", "file_name")
_MERGED_REPAIRS_KEY = "merged_repair_batches"
# As partition values, these types would read back as null, so they are stored in the unfiled_type column.
_INVALID_PARTITION_VALUES = ("", "__HIVE_DEFAULT_PARTITION__")
# Approximate compressed size of one tag.
_STORED_TAG_BYTES = 4
_SHUFFLED_TAG_BYTES = 12


def limit_scan_partition_size(scan_df: DataFrame) -> AbstractContextManager[None]:
    """Cap partition sizes within the block, so a larger Parquet scan of tags yields more tasks, not larger ones.

    Spark sizes partitions by compressed bytes. A tag takes a few bytes compressed but over a hundred in each
    sort, so the default sizes would assign tens of millions of tags to one task.
    """
    spark = scan_df.sparkSession
    rows_per_task = tuning.MERGE_TASK_ROWS.get(spark)
    scan_bytes = rows_per_task * _STORED_TAG_BYTES
    shuffle_bytes = rows_per_task * _SHUFFLED_TAG_BYTES
    settings = {
        "spark.sql.files.maxRecordsPerFile": rows_per_task,
        "spark.sql.files.maxPartitionBytes": scan_bytes,
        "spark.sql.files.openCostInBytes": math.ceil(scan_bytes / 32),
        "spark.sql.shuffle.partitions": max(
            tuning.get_shuffle_partitions(spark),
            math.ceil(estimate_size_bytes(scan_df) / scan_bytes),
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": shuffle_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": shuffle_bytes // 6,
    }
    return overridden(spark, settings)


class MembershipTable(StoredTable):
    """A table of tags, partitioned by ``type``, with lineage columns that record each row's source.

    Batch jobs commit merged versions. The drop folder stream only appends to ``repairs``, which are merged
    on read and compacted into the next version.
    """

    def __init__(
        self, spark: SparkSession, path: str, lineage_cols: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path, SCHEMA, MERGE_KEY)
        self.repairs = BatchLog(
            spark, f"{path}/repairs", f"{TAGS_SCHEMA}, file_name string"
        )
        self._shown = [*TAG_COLUMNS, *lineage_cols]

    def read(self) -> DataFrame:
        return self.read_with_origins().select(*self._shown)

    def read_with_origins(self) -> DataFrame:
        version = self._current()
        scan_df = self._scan(version.folder, f"{SCHEMA}, unfiled_type string")
        default_partition_df = scan_df.filter("type IS NULL").withColumn(
            "type", col("unfiled_type")
        )
        stored_df = (
            scan_df.filter("type IS NOT NULL")
            .union(default_partition_df)
            .select(*self.schema.names)
        )

        merged_batch_count = version.progress.get(_MERGED_REPAIRS_KEY, 0)
        if merged_batch_count == self.repairs.batches():
            return stored_df
        pending_repairs_df = get_latest_tags(
            self.repairs.history().filter(col("batch") >= merged_batch_count),
            "file_name",
        )
        return self._merged(
            stored_df, drop_superseded_tags(pending_repairs_df, stored_df, "file_name")
        )

    def replace(self, df: DataFrame, progress: Mapping[str, Any] | None = None) -> None:
        """Overwrite the table with ``df``. Missing lineage columns are set to null."""
        version = self._current()
        updated_progress = {
            **(progress or {}),
            _MERGED_REPAIRS_KEY: self.repairs.batches(),
        }
        invalid_partition_value = when(
            col("type").isin(*_INVALID_PARTITION_VALUES), col("type")
        )
        output_df = self._complete(df).withColumns(
            {
                "type": when(invalid_partition_value.isNull(), col("type")),
                "unfiled_type": invalid_partition_value,
            }
        )
        with limit_scan_partition_size(self._scan(version.folder, SCHEMA)):
            data_dir = self._write(output_df, "type")
        self._publish(version, data_dir, updated_progress)

    def append(self, df: DataFrame, progress: Mapping[str, Any] | None = None) -> None:
        """Append ``df``, keeping all existing rows."""
        self.replace(self.read_with_origins().union(self._complete(df)), progress)

    def _upserted(self, updates_df: DataFrame) -> DataFrame:
        return self._merged(self.read_with_origins(), updates_df)

    def _merged(self, stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = spread_join(
            stored_df, updates_df.select(*self.key), self.key, "left_anti"
        )
        updates_df = self._complete(updates_df)
        if APPLIED_RUNS_KEY in self.progress() or self.repairs.batches():
            precedence_aggs = (
                F.max(name).alias(f"earlier_{name}") for name in _PRECEDENCE_COLUMNS
            )
            high_water_marks_df = (
                stored_df.dropna("all", subset=_PRECEDENCE_COLUMNS)
                .groupBy(*self.key)
                .agg(*precedence_aggs)
            )
            inherited_cols = {
                name: coalesce(name, f"earlier_{name}") for name in _PRECEDENCE_COLUMNS
            }
            updates_df = (
                updates_df.join(high_water_marks_df, self.key, "left")
                .withColumns(inherited_cols)
                .select(*self.schema.names)
            )
        return updates_df.unionByName(unchanged_df)

    def _complete(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: lit(None) for name in LINEAGE_COLUMNS if name not in df.columns}
        ).to(self.schema)

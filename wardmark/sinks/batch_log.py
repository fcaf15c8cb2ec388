"""Append-only streaming output with one Parquet directory per batch, so earlier batches are never modified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardmark.filesystem import FileSystem
from wardmark.operators.ranking import keep_latest
from wardmark.operators.skew import lookup_join


class BatchLog:
    """A plain Parquet table at ``path``, partitioned by ``batch``. Batches are numbered from 0."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._files = FileSystem(spark, path)

    def batches(self) -> int:
        return self._files.count_numbered(self._folder)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch atomically. Idempotent when ``batch_id`` is given: an existing batch is skipped."""
        batch_dir = self._folder(self.batches() if batch_id is None else batch_id)
        if not self._files.exists(batch_dir):
            self._files.replace_folder(
                batch_dir, df.to(StructType.fromDDL(self.schema)).write.parquet
            )

    def history(self) -> DataFrame:
        """Return all appended rows, including the ``batch`` column."""
        paths = [self.path] if self._files.exists(self._folder(0)) else []
        return self.spark.read.schema(f"{self.schema}, batch bigint").parquet(*paths)

    def latest(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return each key's rows from the latest batch that contains it.

        ``keys_df`` holds values for some of the key columns. If given, the scan is filtered to matching rows first.
        """
        df = self.history()
        data_cols = [name for name in df.columns if name != "batch"]
        if keys_df is not None:
            df = lookup_join(df, keys_df.distinct(), keys_df.columns, "left_semi")
        return keep_latest(df, self.key, "batch").select(*data_cols)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

"""The warehouse directory, where jobs store their tables and exports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardmark import tuning
from wardmark.filesystem import FileSystem
from wardmark.scratch import make_scratch_path
from wardmark.sinks.batch_log import BatchLog
from wardmark.sinks.membership_table import MembershipTable
from wardmark.sinks.table import StoredTable


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        if not self.folder:
            raise ValueError("The warehouse folder is not set")

    @classmethod
    def trial(cls, spark: SparkSession, tags: DataFrame | None = None) -> Warehouse:
        """Create a scratch warehouse on shared storage, seeding its membership table with ``tags`` if given."""
        warehouse = cls(spark, make_scratch_path(spark, "warehouse"))
        if tags is not None:
            warehouse.membership().replace(tags)
        return warehouse

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: str, key: Sequence[str] = ()) -> StoredTable:
        return StoredTable(self.spark, self.path(name), schema, key)

    def log(self, name: str, schema: str, key: Sequence[str] = ()) -> BatchLog:
        return BatchLog(self.spark, self.path(name), schema, key)

    def membership(self, *lineage_cols: str) -> MembershipTable:
        """Return the membership table. Its ``read`` selects the tag columns plus ``lineage_cols``, such as ``run_id``."""
        return MembershipTable(self.spark, self.path("membership"), lineage_cols)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a full refresh of a plain Parquet table, swap it in and read it back."""
        writer = df.write.option(
            "maxRecordsPerFile", tuning.MERGE_TASK_ROWS.get(self.spark)
        )
        FileSystem(self.spark, self.folder).replace_folder(
            self.path(name), writer.parquet
        )
        return self.spark.read.schema(df.schema).parquet(self.path(name))

"""Atomic writes to a versioned Parquet table.

Plain Parquet has no ``MERGE``, and a directory cannot be overwritten while it is being read. Each
version is therefore written in full to a new directory and committed by a numbered pointer file.
A failed or cancelled job leaves the table unchanged, and a read is a plain scan. The pointer file also
stores the job's progress metadata, so progress is always consistent with the data.

Concurrent writers are not supported. Cleanup of old versions is left to the storage retention policy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardmark.filesystem import FileSystem
from wardmark.operators.skew import spread_join


@dataclass
class Version:
    number: int = 0
    folder: str | None = None
    progress: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """A versioned table at ``path`` that reads as empty until the first write. ``key`` is the upsert key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self._files = FileSystem(spark, path)

    def read(self) -> DataFrame:
        """Return a snapshot of the current version. Later writes do not affect the returned DataFrame."""
        return self._scan(self._current().folder, self.schema)

    def progress(self) -> dict[str, Any]:
        """Return the committed progress metadata, with the latest value for each entry."""
        return self._current().progress

    def note(self, progress: Mapping[str, Any]) -> None:
        """Commit progress metadata without changing the data."""
        version = self._current()
        self._publish(version, version.folder, progress)

    def noted_rows(self, name: str, schema: str) -> DataFrame:
        """Read a progress entry committed as a DataFrame, used for state too large for the pointer file."""
        return self._scan(self.progress().get(name), schema)

    def replace(self, df: DataFrame, progress: Mapping[str, Any] | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._publish(self._current(), self._write(df.to(self.schema)), progress or {})

    def upsert(
        self, updates_df: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Upsert ``updates_df``, replacing all existing rows with a matching key."""
        self.replace(self._upserted(updates_df), progress)

    def _upserted(self, updates_df: DataFrame) -> DataFrame:
        return spread_join(
            self.read(), updates_df.select(*self.key), self.key, "left_anti"
        ).unionByName(updates_df.to(self.schema))

    def _scan(self, data_dir: str | None, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *([f"{self.path}/{data_dir}"] if data_dir else [])
        )

    def _write(self, df: DataFrame, *partition_cols: str) -> str:
        data_dir = f"data/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_cols).parquet(f"{self.path}/{data_dir}")
        return data_dir

    def _current(self) -> Version:
        version_count = self._files.count_numbered(
            lambda i: f"{self.path}/{_version_file_path(i + 1)}"
        )
        return (
            Version(
                **json.loads(
                    self._files.read_text(
                        f"{self.path}/{_version_file_path(version_count)}"
                    )
                )
            )
            if version_count
            else Version()
        )

    def _publish(
        self,
        previous_version: Version,
        data_dir: str | None,
        progress: Mapping[str, Any],
    ) -> None:
        progress_updates = {
            name: self._write(value) if isinstance(value, DataFrame) else value
            for name, value in progress.items()
        }
        version = Version(
            previous_version.number + 1,
            data_dir,
            previous_version.progress | progress_updates,
        )
        self._files.create_text(
            self.path, _version_file_path(version.number), json.dumps(asdict(version))
        )


def _version_file_path(version_number: int) -> str:
    return f"versions/{version_number:012d}.json"

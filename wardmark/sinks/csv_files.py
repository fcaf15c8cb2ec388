"""CSV exports that have a header row and round-trip every value losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from wardmark.filesystem import FileSystem
from wardmark.scratch import make_scratch_path
from wardmark.session import SMALL_FILE_SETTINGS, overridden

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Multiline CSV files are not splittable on read, so cap the number of records per file.
_MAX_RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` as CSV and swap it in as ``output_dir``, replacing any previous export."""
    FileSystem(df.sparkSession, output_dir).replace_folder(
        output_dir, _build_csv_writer(df).csv
    )


def write_csv_partitions(
    df: DataFrame, output_dir: str, partition_cols: Sequence[str], keep_others: bool
) -> None:
    """Write CSV partitioned by ``partition_cols``. With ``keep_others``, overwrite only the partitions in ``df``.

    The rebalance hint writes a small partition as a single file and splits a large one across tasks.
    """
    writer = _build_csv_writer(df.hint("rebalance", *partition_cols)).partitionBy(
        *partition_cols
    )
    # Opening files dominates the cost, so stop AQE from coalescing small partitions into a single task.
    with overridden(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        writer.option(
            "partitionOverwriteMode", "dynamic" if keep_others else "static"
        ).csv(output_dir)


def write_csv_file(summary_df: DataFrame, path: str) -> None:
    """Atomically replace the single CSV file at ``path``. Intended for summaries, such as one row per district."""
    spark = summary_df.sparkSession
    staging_dir = make_scratch_path(spark, "csv")
    _build_csv_writer(summary_df.repartition(1)).option("maxRecordsPerFile", 0).csv(
        staging_dir
    )
    [part_file] = FileSystem(spark, staging_dir).names(staging_dir)
    FileSystem(spark, path).copy_file(f"{staging_dir}/{part_file}", path)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read a CSV export. Partition columns must come last in ``schema``."""
    # Nulls are written as empty fields and empty strings as "". The reader substitutes nullValue for unquoted empty
    # fields and also parses any matching string as null, so use a random sentinel that no existing export contains.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    with overridden(spark, SMALL_FILE_SETTINGS):
        return reader.csv(path)


def _build_csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        timestampNTZFormat=_TIME_FORMAT,
        maxRecordsPerFile=_MAX_RECORDS_PER_FILE,
    )

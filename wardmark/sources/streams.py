"""Streaming readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardmark.sources import schemas
from wardmark.sources.folders import file_stream_options


def stream_table(
    spark: SparkSession, table: str, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(schemas.TABLE_SCHEMAS[table])
        .options(**file_stream_options(files_per_batch))
        .parquet(folder)
    )

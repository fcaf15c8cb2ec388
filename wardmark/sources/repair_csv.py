"""Parse manually created CSV files that list requests to retag.

Column order varies by file, whereas Spark's CSV reader applies one header to all files. The files
are therefore parsed with regular expressions, which run in the JVM and need only one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    concat,
    expr,
    get,
    lit,
    ltrim,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from wardmark.sources.folders import read_files

REQUIRED_COLUMNS = ("SR_NUMBER", "LAT", "LON")
MISSING_VALUES = ("", "NULL", "NaN")

# Possessive quantifiers never backtrack, so a field of any length matches in linear time without a stack overflow.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_PLAIN_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++) *+\z"
_BYTE_ORDER_MARK = "\ufeff"

_TASKS_PER_CORE = 2
_RECORDS_PER_CHUNK = 10_000


def scan_requests_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a repair file, or a folder of them, and parse the records with ``parse_repair_files``."""
    return parse_repair_files(read_files(spark, path))


def parse_repair_files(files: DataFrame) -> DataFrame:
    """Parse rows of ``file_name`` and ``content`` into one row per record, with a validation ``verdict``.

    Verdicts in order of precedence: ``no_id``, ``bad_number``, ``no_point``, ``ok``. IDs are kept as
    untrimmed strings. A file missing a required column yields one ``bad_header`` row with ``record_no`` 0.
    """
    raw_id, raw_lat, raw_lon = (
        _unquote_field(get("fields", col("places")[i])) for i in range(3)
    )
    parsed = (
        _split_records(files)
        .withColumn("fields", _split_fields(col("record")))
        .withColumns({"raw_id": raw_id, "raw_lat": raw_lat, "raw_lon": raw_lon})
        .withColumns(
            {
                "sr_number": _null_if_missing("raw_id"),
                "lat": _parse_number("raw_lat"),
                "lon": _parse_number("raw_lon"),
            }
        )
    )
    lat_is_null = col("lat").isNull()
    lon_is_null = col("lon").isNull()
    is_malformed = (lat_is_null & _null_if_missing("raw_lat").isNotNull()) | (
        lon_is_null & _null_if_missing("raw_lon").isNotNull()
    )
    verdict = (
        when(col("record_no") == 0, "bad_header")
        .when(col("sr_number").isNull(), "no_id")
        .when(is_malformed, "bad_number")
        .when(lat_is_null | lon_is_null, "no_point")
        .otherwise("ok")
    )
    return parsed.select(
        "file_name", "record_no", "sr_number", "lat", "lon", verdict.alias("verdict")
    )


def _split_records(files: DataFrame) -> DataFrame:
    """Split files into one row per ``record``, with the header indices of the required columns in ``places``."""
    text = ltrim(col("content").cast("string"), lit(_BYTE_ORDER_MARK))
    column_indices = array(
        *(array_position("header", name).cast("int") - 1 for name in REQUIRED_COLUMNS)
    )
    parseable_records = when(array_min("places") >= 0, col("records"))

    # By default Spark would launch a task for every few dozen small files and process a large file in a single task.
    num_partitions = (
        _TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
    )
    return (
        files.coalesce(num_partitions)
        .select(
            "file_name",
            regexp_extract_all(text, lit(_RECORD_PATTERN), 0).alias("records"),
        )
        .withColumn(
            "header", transform(_split_fields(get("records", 0)), _unquote_field)
        )
        .withColumn("places", column_indices)
        .select(
            "file_name",
            "places",
            posexplode_outer(parseable_records).alias("position", "record"),
        )
        .filter("position IS NULL OR position > 0")
        .withColumn("record_no", expr("bigint(coalesce(position, 0))"))
        .repartition("file_name", expr(f"record_no div {_RECORDS_PER_CHUNK}"))
    )


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def _null_if_missing(column: str) -> Column:
    return when(~col(column).isin(*MISSING_VALUES), col(column))


def _parse_number(column: str) -> Column:
    return when(
        col(column).rlike(_PLAIN_DECIMAL_PATTERN), col(column).try_cast("double")
    )

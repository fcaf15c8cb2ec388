"""Read a folder as one row per file, for non-splittable formats.

Spark's file sources skip empty files and names that start with ``_`` or ``.``. A delivery may contain
either, and neither should be silently dropped, so such files are read through renamed copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, lit, regexp_replace, substr

from wardmark.filesystem import FileSystem, escape_glob
from wardmark.scratch import make_scratch_path

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SCHEME_AND_HOST_PATTERN = r"^[^/]*:(//[^/]*)?"
_COPY_PREFIX = "copy-"
_SUCCESS_MARKER = "/_SUCCESS"


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read every file at ``path`` as ``file_name`` (relative to the folder) and ``content``."""
    binary_files = _read_binary_files(spark, path)
    files = binary_files.select(_relative_file_name(spark, path), "content")
    files = files.union(
        _find_empty_files(binary_files, path).withColumn("content", lit(b""))
    )
    if _copy_hidden_files(
        spark, path, copies := make_scratch_path(spark, "hidden-files")
    ):
        return files.union(
            _read_binary_files(spark, copies).select(
                _original_file_name(spark, copies), "content"
            )
        )
    return files


def stream_files(
    spark: SparkSession, folder: str, copies: str, files_per_batch: int
) -> DataFrame:
    """Streaming version of ``read_files``. Hidden and empty files appear once they are copied to ``copies``."""
    FileSystem(spark, copies).create_folder(copies)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**file_stream_options(files_per_batch))
    )
    files = reader.load(escape_glob(folder)).select(
        _relative_file_name(spark, folder), "content"
    )
    return files.union(
        reader.load(copies).select(_original_file_name(spark, copies), "content")
    )


def copy_overlooked_files(spark: SparkSession, folder: str, copies: str) -> None:
    """Copy new hidden files from ``folder`` to ``copies``, and write a blank-line placeholder for each new empty file."""
    _copy_hidden_files(spark, folder, copies)
    target_fs = FileSystem(spark, copies)
    for (file_name,) in _find_empty_files(
        _read_binary_files(spark, folder), folder
    ).collect():
        if not target_fs.exists(f"{copies}/{_build_copy_name(file_name)}"):
            target_fs.create_text(copies, _build_copy_name(file_name), "\n")


def file_stream_options(files_per_batch: int) -> dict[str, object]:
    """Return file stream source options. ``maxFileAge`` is raised because Spark skips week-old files by default."""
    return {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(path))
    )


def _find_empty_files(files: DataFrame, path: str) -> DataFrame:
    """Return the ``file_name`` of each file that Spark lists but does not scan. The listing stays in the JVM."""
    spark = files.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    listed_uris = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    listed_paths = listed_uris.selectExpr(
        "url_decode(replace(value, '+', '%2B')) AS path"
    )
    file_name = _relative_file_name(spark, path)
    scanned_names = files.select(file_name).coalesce(
        spark.sparkContext.defaultParallelism
    )
    return listed_paths.select(file_name).join(scanned_names, "file_name", "left_anti")


def _copy_hidden_files(spark: SparkSession, path: str, copies: str) -> int:
    """Copy new hidden files to ``copies`` and return the number copied. Skips Spark's empty ``_SUCCESS`` markers."""
    source_fs = FileSystem(spark, path)
    target_fs = FileSystem(spark, copies)
    num_copied = 0
    for file in source_fs.hidden_files(path):
        copy_name = _build_copy_name(
            file.removeprefix(source_fs.folder_of(path)).lstrip("/")
        )
        is_empty = not source_fs.size(file)
        if target_fs.exists(f"{copies}/{copy_name}") or (
            is_empty and file.endswith(_SUCCESS_MARKER)
        ):
            continue
        if is_empty:
            target_fs.create_text(copies, copy_name, "\n")
        else:
            target_fs.copy_file(file, f"{copies}/{copy_name}")
        num_copied += 1
    return num_copied


def _build_copy_name(file_name: str) -> str:
    return "/".join(_COPY_PREFIX + part for part in file_name.split("/"))


def _original_file_name(spark: SparkSession, copies: str) -> Column:
    return regexp_replace(
        _relative_file_name(spark, copies), f"(^|/){_COPY_PREFIX}", "$1"
    ).alias("file_name")


def _relative_file_name(spark: SparkSession, path: str) -> Column:
    root = regexp_replace(
        lit(FileSystem(spark, path).folder_of(path).rstrip("/")),
        _SCHEME_AND_HOST_PATTERN,
        "",
    )
    return substr(
        regexp_replace("path", _SCHEME_AND_HOST_PATTERN, ""), length(root) + 2
    ).alias("file_name")

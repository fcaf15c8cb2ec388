"""File utilities for any storage that Spark supports, built on the Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark._jsc.hadoopConfiguration()
        self._client = self._path(path).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._client.exists(self._path(path))

    def count_numbered(self, path_fn: Callable[[int], str]) -> int:
        """Count paths numbered consecutively from 0, using exponential search to avoid a directory listing."""
        bound = 1
        while self.exists(path_fn(bound - 1)):
            bound *= 2
        return bisect_left(
            range(bound - 1),
            True,
            lo=bound // 2,
            key=lambda n: not self.exists(path_fn(n)),
        )

    def folder_of(self, path: str) -> str:
        """Return the full URI of ``path`` if it is a directory, or of its parent if it is a file."""
        status = self._client.getFileStatus(self._path(path))
        return (
            status.getPath() if status.isDirectory() else status.getPath().getParent()
        ).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._client.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def hidden_files(self, path: str) -> Iterator[str]:
        """Yield the URIs of files at or below ``path`` whose name or directory starts with ``_`` or ``.``."""
        root_status = self._client.getFileStatus(self._path(path))
        if root_status.isFile() and root_status.getPath().getName().startswith(
            ("_", ".")
        ):
            yield root_status.getPath().toString()
        pattern = escape_glob(root_status.getPath().toString())
        while self._client.globStatus(self._path(f"{pattern}/*")):
            for status in self._client.globStatus(self._path(f"{pattern}/[_.]*")):
                yield from self._files_in(status)
            pattern += "/*"

    def size(self, path: str) -> int:
        return self._client.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._client.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self, path: str) -> None:
        self._client.mkdirs(self._path(path))

    def create_text(self, directory: str, name: str, text: str) -> None:
        """Atomically create a text file. Raises FileExistsError if it already exists."""
        temp_path = self.draft_beside(f"{directory}/{name}")
        stream = self._client.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_path, f"{directory}/{name}")

    def draft_beside(self, path: str) -> str:
        """Return a unique temporary path in the same directory, with a name that Spark's readers ignore."""
        return f"{self._path(path).getParent().toString()}/_{uuid.uuid4().hex}"

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. Raises FileExistsError if ``target`` already exists."""
        if self.exists(target) or not self._client.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    def replace_folder(self, directory: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` on a temporary directory, then swap it in. A failed write leaves ``directory`` unchanged.

        The previous version is kept alongside it under a hidden name, subject to the storage's retention policy.
        """
        temp_path = self.draft_beside(directory)
        write_fn(temp_path)
        if self.exists(directory):
            self.rename(directory, f"{temp_path}-previous")
        self.rename(temp_path, directory)

    def copy_file(self, source: str, target: str) -> None:
        """Copy a file from any file system to ``target`` on this one. Readers never see a partial file."""
        source_path = self._path(source)
        temp_path = self._path(self.draft_beside(target))
        source_fs = source_path.getFileSystem(self._settings)
        self._hadoop.FileUtil.copy(
            source_fs, source_path, self._client, temp_path, False, self._settings
        )
        rename_enum = getattr(self._hadoop, "Options$Rename")
        overwrite = self._gateway.new_array(rename_enum, 1)
        overwrite[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._client.getUri(), self._settings
        )
        context.rename(
            self._client.makeQualified(temp_path),
            self._client.makeQualified(self._path(target)),
            overwrite,
        )

    def _files_in(self, status) -> Iterator[str]:
        if status.isFile():
            yield status.getPath().toString()
        else:
            for child in self._client.listStatus(status.getPath()):
                yield from self._files_in(child)

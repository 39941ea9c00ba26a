"""Path utilities for any file system that Spark can access (local, HDFS, object stores)."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


class StoragePath:
    """A Hadoop ``FileSystem`` wrapper for the operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, so that it resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        return self._fs.makeQualified(self._path).depth()

    def child_names(self) -> Iterator[str]:
        """The names in this folder, fetched lazily; none if it does not exist."""
        if self.exists():
            statuses = self._fs.listStatusIterator(self._path)
            while statuses.hasNext():
                yield statuses.next().getPath().getName()

    def file_count(self) -> int:
        """Count the files at or under this path, recursively."""
        return self._fs.getContentSummary(self._path).getFileCount()

    def contains(self, other: "StoragePath") -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        self_uri, other_uri = (
            path.qualified().rstrip("/") + "/" for path in (self, other)
        )
        return other_uri.startswith(self_uri)

    def probe(self) -> None:
        """Open and close the file, which raises if it cannot be read."""
        self._fs.open(self._path).close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def copy_to(self, target: "StoragePath") -> None:
        """Stream this file's contents to a new file at ``target``."""
        hadoop_conf = self._spark._jsc.hadoopConfiguration()
        self._hadoop.FileUtil.copy(
            self._fs, self._path, target._fs, target._path, False, hadoop_conf
        )

    def rename_if_absent(self, target: "StoragePath") -> bool:
        """Rename this file to ``target`` unless it already exists, and return whether the rename succeeded."""
        return not target.exists() and self._fs.rename(self._path, target._path)

    def make_temporary_folder(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Immediately delete a directory created by :meth:`make_temporary_folder`. No-op for any other path."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)

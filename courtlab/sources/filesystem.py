"""File system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self, path: str) -> bool:
        """Return True if the path exists and is a file."""
        return self._system.isFile(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return True if the path exists and is a directory."""
        return self._system.isDirectory(self._path(path))

    def names_in(self, path: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        if not self.is_folder(path):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(path))
        ]

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, including the scheme that other libraries require."""
        return self._system.makeQualified(self._path(path)).toUri().toString()

    @contextmanager
    def temporary_folder(self, path: str) -> Iterator[str]:
        """Create a temporary directory and delete it on exit. The path must not already exist."""
        if self._system.exists(self._path(path)):
            raise FileExistsError(path)
        self.make_folder(path)
        try:
            yield path
        finally:
            self._system.delete(self._path(path), True)

    def make_folder(self, path: str) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path(path))

    def make_empty_file(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path(path), False).close()

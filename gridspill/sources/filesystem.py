"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``: HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def modified_at(self, path: str) -> datetime:
        return datetime.fromtimestamp(
            self._files.getFileStatus(self._path(path)).getModificationTime() / 1000,
            UTC,
        )

    def names(self, path: str) -> list[str]:
        """List the names of a directory's entries in sorted order."""
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(path))
        )

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file; fail if it exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_absent(self, source: str, target: str) -> bool:
        """Rename a file unless ``target`` already exists, and return whether the rename succeeded."""
        return not self.exists(target) and self._files.rename(
            self._path(source), self._path(target)
        )

    def delete(self, path: str) -> None:
        """Recursively delete a directory. Use only on uniquely named directories that the caller created."""
        self._files.delete(self._path(path), True)

    def delete_on_exit(self, path: str) -> None:
        """Like ``delete``, but deferred until the application exits."""
        self._files.deleteOnExit(self._path(path))

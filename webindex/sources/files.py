"""File utilities for any Hadoop-compatible file system: HDFS, object stores or local disk."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self, pattern: str = "*") -> Iterator[str]:
        """Yield entry names matching a glob. A file lists itself; a missing path yields nothing.

        Names are filtered in the JVM and fetched lazily, since a table may have a million files.
        """
        if self.exists():
            glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
                pattern
            )
            for entry in self._fs.listStatus(self._path, glob_filter):
                yield entry.getPath().getName()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create the file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.partial")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")


class ManagedFolder(Location):
    """A directory with a new random name. This is the only location type that supports deletion."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(
            parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex[:12]}"
        )

    def remove(self, starting_with: str | None = None) -> None:
        """Delete the directory recursively, removing the ``starting_with`` file first if present."""
        if starting_with:
            self._fs.delete((self / starting_with)._path, False)
        self._fs.delete(self._path, True)

"""Path operations for any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self, pattern: str = "*") -> dict[str, float]:
        """Map each child name matching the glob pattern to its modification time in seconds."""
        entries = self._fs.globStatus((self / pattern)._path) or ()
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def touch(self) -> None:
        """Write an empty file at this path."""
        self._fs.create(self._path).close()

    def write_text(self, text: str) -> None:
        """Write a small text file at this path."""
        with closing(self._fs.create(self._path)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read a small text file into memory."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to `target`, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}")

    def child_until_exit(self, prefix: str) -> HadoopPath:
        """Create a unique subfolder that is deleted when the application exits."""
        child = self / f"{prefix}{uuid.uuid4().hex}"
        self._fs.mkdirs(child._path)
        self._fs.deleteOnExit(child._path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[HadoopPath]:
        """Yield a unique child path without creating it, and delete it recursively on exit."""
        child = self / f"{prefix}{uuid.uuid4().hex}"
        try:
            yield child
        finally:
            self._fs.delete(child._path, True)

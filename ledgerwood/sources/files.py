"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def literal(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``directory`` that match ``pattern``."""
        statuses = (
            self._system.globStatus(self._path(f"{literal(directory)}/{pattern}")) or []
        )
        return sorted(status.getPath().toString() for status in statuses)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, directory: str) -> None:
        """Recursively delete a directory. Only use on one that the caller created in this run."""
        self._system.delete(self._path(directory), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = f"{path}.partial"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_temporary_folder(self, parent: str) -> tuple[str, Callable[[], None]]:
        """Create a uniquely named directory that is deleted when the application exits.

        Returns its path and a cleanup callback that deletes it earlier.
        """
        path = f"{parent.rstrip('/')}/ledgerwood-{uuid4().hex}"
        hadoop_path = self._path(path)
        self._system.mkdirs(hadoop_path)
        self._system.deleteOnExit(hadoop_path)

        def cleanup() -> None:
            self._system.delete(hadoop_path, True)
            self._system.cancelDeleteOnExit(hadoop_path)

        return path, cleanup

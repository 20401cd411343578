"""File system operations that Spark's readers and writers do not provide."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_MOVE_LOCK = threading.Lock()


class FileSystem:
    """The Hadoop file system for ``path``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system: JavaObject = self._path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def last_match(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches a glob pattern, or None."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def read_text(self, path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists."""
        if self.exists(path):
            return False
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents."""
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> bool:
        """Rename a file or folder. Return False if the target exists.

        This is thread-safe within one application on any file system. Across applications, it is
        safe only if the file system's rename fails on an existing target, as it does on HDFS.
        """
        with _MOVE_LOCK:
            if not self.exists(target) and self._system.rename(
                *map(self._path, (source, target))
            ):
                return True
        if self.exists(target):
            return False
        raise OSError(f"cannot rename {source} to {target}")

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Yield a new folder named ``prefix`` plus a unique suffix, and delete it on exit."""
        folder = f"{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)

"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def holds(self, name: str) -> bool:
        """Return whether an entry with the given name exists."""
        return self._files.exists(self._make_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._make_path(self._path, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> bool:
        """Create a file atomically. Return ``False`` if it already exists."""
        temp_path = self._make_path(self._path, f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self.holds(name) and self._files.rename(
            temp_path, self._make_path(self._path, name)
        )

    def subfolder_until_exit(self) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        subdir = self._new_subfolder()
        self._files.deleteOnExit(subdir)
        return subdir.toString()

    @contextmanager
    def subfolder_for_block(self) -> Iterator[str]:
        """Create a temporary subdirectory that is deleted when the ``with`` block exits."""
        subdir = self._new_subfolder()
        try:
            yield subdir.toString()
        finally:
            self._files.delete(subdir, True)

    def _new_subfolder(self) -> JavaObject:
        subdir = self._files.makeQualified(
            self._make_path(self._path, f"starloom-{uuid4().hex}")
        )
        self._files.mkdirs(subdir)
        return subdir

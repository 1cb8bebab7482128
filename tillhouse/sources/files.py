"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Container, Iterator, Sequence
from functools import cached_property
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

LISTING_SCHEMA = "file_path string, length bigint"

# Names that Spark ignores when listing a directory.
_HIDDEN_FILE_PATTERN = re.compile(r"^\.|^_[^=]*\Z|\._COPYING_\Z")
_HIDDEN_DIR_PATTERN = re.compile(r"^\.|^_(?!(common_)?metadata)[^=]*\Z|\._COPYING_\Z")


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def absolute_path(self) -> str:
        return self._system.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, including the scheme."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def last_match(self, pattern: str) -> Location | None:
        """Return the lexicographically last child matching a glob pattern, or None if none match."""
        matches = self._system.globStatus((self / pattern)._path)
        return self / matches[-1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def passed_over(self, read_paths: Container[str] = ()) -> Iterator[tuple[str, int]]:
        """Recursively yield the URI and size of each empty or hidden file that Spark's readers skip.

        Inspecting a file takes several JVM calls, so the already-read ``read_paths`` are not checked.
        """
        pending_dirs = [(self._path, False)]
        while pending_dirs:
            directory, in_hidden_dir = pending_dirs.pop()
            for status in self._statuses_except(directory, read_paths):
                path = status.getPath()
                name = path.getName()
                if status.isDirectory():
                    pending_dirs.append(
                        (path, in_hidden_dir or _HIDDEN_DIR_PATTERN.search(name))
                    )
                elif (
                    not (size := status.getLen())
                    or in_hidden_dir
                    or _HIDDEN_FILE_PATTERN.search(name)
                ):
                    yield path.toUri().toString(), size

    def _statuses_except(
        self, directory: JavaObject, excluded_paths: Container[str]
    ) -> Iterator[JavaObject]:
        statuses = self._system.listStatus(directory)
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return (
            statuses[i]
            for i, path in enumerate(joined_paths.split("\0"))
            if path and path not in excluded_paths
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary_folder(self) -> Callable[[], None]:
        """Create this directory, which must not already exist, and return a callback that deletes it.

        If the callback is never called, the directory is deleted on application exit.
        """
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._system.deleteOnExit(self._path)

        def cleanup() -> None:
            self._system.delete(self._path, True)
            self._system.cancelDeleteOnExit(self._path)

        return cleanup

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"Could not move {self.path} to {target.path}")


def resolve_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path for use in Python tasks."""
    # Hadoop's s3a scheme is called s3 in Arrow.
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", quote(uri, safe="%/:@")))


def find_first_existing_path(
    spark: SparkSession, candidates: Sequence[str] | str
) -> str:
    """Return the first candidate input path that exists."""
    candidates = (
        [candidates]
        if isinstance(candidates, str)
        else [str(path) for path in candidates]
    )
    for candidate in candidates:
        if Location(spark, candidate).exists():
            return candidate
    raise FileNotFoundError(
        f"None of the input locations exists: {', '.join(candidates)}"
    )

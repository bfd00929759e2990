"""Folder and small-file operations on any file system that Spark can access."""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from functools import cached_property
from typing import Any
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# A location with this prefix refers to a catalog database rather than a folder.
CATALOG_PREFIX = "catalog:"


def is_hidden(name: str) -> bool:
    """Return whether Spark ignores a file or subfolder with this name."""
    return name.startswith(".") or name.startswith("_") and "=" not in name


class Location:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike[str]) -> None:
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark readers treat every path as a glob."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)

    @cached_property
    def uri(self) -> str:
        """The absolute, percent-encoded URI."""
        java_uri = self._file_system.makeQualified(self._hadoop_path).toUri()
        return f"{java_uri.getScheme()}://{java_uri.getAuthority() or ''}{quote(java_uri.getPath())}"

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def entry(self, name: str) -> Location:
        """Return the direct child for an untrusted name, rejecting path traversal."""
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"{name!r} cannot name a file or folder")
        return self / name

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.isFile(self._hadoop_path)

    def children(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        listing = self._file_system.listStatus(self._hadoop_path)
        return sorted(status.getPath().getName() for status in listing)

    def iter_children(self) -> Iterator[Location]:
        """Lazily yield this folder's entries in arbitrary order."""
        listing = self._file_system.listStatusIterator(self._hadoop_path)
        while listing.hasNext():
            yield self / listing.next().getPath().getName()

    def last_child(self, pattern: str) -> Location | None:
        """Return the last glob match in name order, if any, without fetching every name."""
        glob = Location(self.spark, f"{self.pattern}/{pattern}")
        matches = self._file_system.globStatus(glob._hadoop_path)
        return self / matches[-1].getPath().getName() if matches else None

    def size_bytes(self) -> int:
        """Return the total size of all files at or below this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def modified_at(self) -> datetime:
        """Return the modification time in UTC."""
        millis = self._file_system.getFileStatus(
            self._hadoop_path
        ).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, timezone.utc)

    def rename_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot rename {self} to {target}")

    def rotate(self, timestamp: datetime) -> None:
        """Rename with a ``-yyyyMMdd-HHmmss`` suffix, advancing one second on each name collision."""
        while (
            target := Location(self.spark, f"{self}-{timestamp:%Y%m%d-%H%M%S}")
        ).exists():
            timestamp += timedelta(seconds=1)
        self.rename_to(target)

    def read_bytes(self, last: int | None = None) -> bytes:
        """Read a small file in full, or only the final ``last`` bytes of a file of any size."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            if last is not None:
                stream.seek(max(0, self.size_bytes() - last))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.rename_to(self)

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_bytes())

    def write_json(self, content: Any) -> None:
        """Serialize ``content`` as JSON and write it with :meth:`write_bytes`."""
        self.write_bytes(json.dumps(content, indent=1).encode())

    @contextmanager
    def new_folder(self, prefix: str, *, keep: bool = True) -> Iterator[Location]:
        """Create a uniquely named subfolder; remove it if the block fails or ``keep`` is false.

        This is the only place where the library deletes anything.
        """
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            created = folder._file_system.mkdirs(folder._hadoop_path)
        except Py4JJavaError as error:
            raise PermissionError(f"cannot write to {self}") from error
        if not created:
            raise PermissionError(f"cannot write to {self}")
        completed = False
        try:
            yield folder
            completed = True
        finally:
            if not (completed and keep):
                folder._file_system.delete(folder._hadoop_path, True)

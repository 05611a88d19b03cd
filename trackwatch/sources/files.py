"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape wildcard characters in ``path`` for readers that expand glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on any Hadoop file system, resolved from its path. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._java_class = partial(getattr, spark._jvm)
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    @property
    def uri(self) -> str:
        """The fully qualified URI, for tools that do not know Hadoop's default file system."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path)).toUri().toString()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._files.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        # Fetch the paths from the JVM in bulk; a Py4J call per path would take far longer than the listing.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        root = statuses[0].getPath().toString().rsplit("/", pattern.count("/") + 1)[0]
        return sorted(f",{joined_paths[1:-1]}".split(f",{root}/")[1:])

    def last_name(self, pattern: str) -> str | None:
        return max(self.names(pattern), default=None)

    def size(self, name: str = "") -> int:
        """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._at(name)).getLength()
            if self.exists(name)
            else 0
        )

    def make(self, name: str) -> None:
        self._files.mkdirs(self._at(name))

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or directory that the caller has just written to its final path."""
        source = self._at(name)
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.exists(target) and self._files.rename(source, target):
            # Race condition: if the target directory appeared after the check, Hadoop moves the source inside it.
            nested_path = self._hadoop_path(target, source.getName())
            if not self._files.exists(nested_path):
                self._own.add(new_name)
                return
            self._files.rename(nested_path, source)
        error_class = FileExistsError if self._files.exists(target) else OSError
        raise error_class(f"could not rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Delete a file or directory. Callers must only pass paths that they created in this run."""
        self._files.delete(self._at(name), True)

    def remove_own(self, names: Iterable[str]) -> None:
        """Delete the given paths, skipping any that this instance did not commit."""
        for name in self._own.intersection(names):
            self.remove(name)
            self._own.remove(name)

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a staging name to write to, and rename it to ``name`` only if the block succeeds."""
        staging_name = f"draft-{uuid.uuid4().hex}"
        yield staging_name
        self.rename(staging_name, name)

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        stream = self._files.create(self._at(name), True)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wraps the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def qualify(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def children(self, folder: str) -> list[str]:
        """List the entries in ``folder``, skipping hidden ones as Spark's readers do."""
        return [
            status.getPath().toString() for status in self._matches(folder, "[!_.]*")
        ]

    def count(self, folder: str, pattern: str) -> int:
        """Count the entries in ``folder`` that match the glob ``pattern``."""
        return len(self._matches(folder, pattern))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def _matches(self, folder: str, pattern: str):
        return (
            self._system.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
            or []
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def unescape_glob(pattern: str) -> str:
    """Reverse ``escape_glob`` and return the original path."""
    return re.sub(r"\\(.)", r"\1", pattern)

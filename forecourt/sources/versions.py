"""Commit log that records which Parquet folders make up each version of a table."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from forecourt.sources.files import HadoopFileSystem


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table while this job was writing to it."""


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table.

    ``steps`` maps each job that uses idempotent writes to its last step included in this version.
    """

    number: int
    operation: str
    published_at: str
    paths: list[str]
    steps: dict[str, int]


UNPUBLISHED = Version(number=-1, operation="", published_at="", paths=[], steps={})


class VersionLog:
    """A table's version history, stored in ``folder`` as one small JSON file per version."""

    def __init__(self, fs: HadoopFileSystem, folder: str):
        self._files = fs
        self._folder = folder
        self._known = 0

    def count(self) -> int:
        """Count the versions. After the initial listing, only check for newer version numbers."""
        count = self._known or self._files.count(self._folder, "*.json")
        while self._files.exists(self._record(count)):
            count += 1
        self._known = count
        return count

    def get(self, number: int) -> Version:
        """Return the given version. Version -1 represents the table before its first write."""
        if number == UNPUBLISHED.number:
            return UNPUBLISHED
        if not self._files.exists(self._record(number)):
            raise LookupError(f"{self._folder} has no version {number}")
        return Version(**json.loads(self._files.read_text(self._record(number))))

    def add(self, version: Version) -> None:
        """Commit a version, raising ``ConcurrentWriteError`` if its number already exists."""
        try:
            self._files.create_text(
                self._record(version.number), json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(f"another job has published {error}") from error

    def _record(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"

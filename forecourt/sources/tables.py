"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a folder while reading it, and a failed overwrite loses the old rows. Each
write therefore goes to a new folder under ``data/`` and is committed by a numbered log entry under
``_versions/`` that lists the table's folders. Until that entry exists, readers see the previous
version. Data files are never modified or deleted, so every version stays readable.

A table expects a single writer. A write that conflicts with a concurrent commit fails and leaves
the table unchanged.
"""

from __future__ import annotations

import copy
import dataclasses
import logging
import posixpath
from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from forecourt.schemas import conform_to_schema, build_schema
from forecourt.session import unsorted_writes
from forecourt.sources import catalog
from forecourt.sources.files import HadoopFileSystem, escape_glob, unescape_glob
from forecourt.sources.versions import Version, VersionLog

log = logging.getLogger(__name__)


class Table:
    """A versioned table at ``path``, also registered in Spark's catalog if ``name`` is given."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        name: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.name = name
        self._files = HadoopFileSystem(spark, path)
        self.path = self._files.qualify(path)
        self._versions = VersionLog(self._files, f"{self.path}/_versions")
        self._catalog = name and catalog.Name(spark, name, schema, self.path)
        self._step: dict[str, int] = {}
        self._subfolders: list[str] = []
        self._arrange: Callable[[DataFrame], DataFrame] = lambda df: df
        self._unsorted = False

    # Versions

    def exists(self) -> bool:
        return self._versions.count() > 0

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the current version by default."""
        return self._versions.get(
            self._versions.count() - 1 if number is None else number
        )

    def history(self) -> list[Version]:
        return [self._versions.get(number) for number in range(self._versions.count())]

    def location(self) -> str:
        """Return the single Parquet folder that holds the table after a full overwrite."""
        paths = self._collapse(self.version().paths)
        if len(paths) != 1:
            raise LookupError(f"{self.path} is spread over {len(paths)} folders")
        return paths[0]

    def obsolete_folders(self, keep: int = 1) -> list[str]:
        """List the data folders that are not referenced by the last ``keep`` versions.

        They are safe to delete only while no job is writing to the table.
        """
        if keep < 1:
            raise ValueError("the current version must be kept")
        referenced_paths = {
            path for version in self.history()[-keep:] for path in version.paths
        }

        def find_unreferenced(folder: str) -> Iterable[str]:
            if any(path.startswith(f"{folder}/") for path in referenced_paths):
                return chain.from_iterable(
                    map(find_unreferenced, self._files.children(folder))
                )
            return [] if folder in referenced_paths else [folder]

        return [
            path
            for data_folder in self._files.children(f"{self.path}/data")
            for path in find_unreferenced(data_folder)
        ]

    # Reading

    def read(self, version: int | None = None, **audit_columns: DataType) -> DataFrame:
        """Read a version of the table. The result is empty if the table does not exist yet.

        Jobs may store columns outside the table's schema, such as each row's merge action. Pass
        their names and types to read them too; they are null where they were not written.
        """
        return self.read_paths(self.version(version).paths, **audit_columns)

    def read_paths(self, paths: Iterable[str], **audit_columns: DataType) -> DataFrame:
        """Read a subset of the table's folders."""
        schema = build_schema(self.schema, **audit_columns)
        patterns = sorted(map(escape_glob, paths))
        if not patterns:
            return self.spark.range(0).select().to(schema)
        return self.spark.read.schema(schema).parquet(
            *patterns, recursiveFileLookup=True
        )

    def read_by_name(self) -> DataFrame:
        """Read the current rows through the catalog if the table is registered, else by path."""
        return (
            self.spark.table(self.name) if self.name and self.exists() else self.read()
        )

    def folders_holding(
        self,
        filter_rows: Callable[[DataFrame], DataFrame],
        candidates: Sequence[str] | None = None,
    ) -> list[str]:
        """List the folders with at least one row that passes ``filter_rows``.

        Searches ``candidates``, which defaults to the folders of the current version.
        """
        folders = self.version().paths if candidates is None else candidates
        if not folders:
            return []
        # Avoid a regex here: evaluated per row, it would cost far more than the scan itself.
        file_path = F.col("_metadata.file_path")
        parent_folder = F.left(
            file_path,
            F.length(file_path) - F.length(F.substring_index(file_path, "/", -1)),
        )
        matched_df = filter_rows(
            self.read_paths(folders).withColumn("_folder", parent_folder)
        ).select("_folder")
        matched_folders = {
            unquote(uri).replace(":///", ":/", 1)
            for (uri,) in matched_df.distinct().collect()
        }

        def has_matching_rows(path: str) -> bool:
            # Adopted data may be a single file or contain nested folders.
            is_file = f"{posixpath.dirname(path)}/" in matched_folders
            return is_file or any(
                folder.startswith(f"{path}/") for folder in matched_folders
            )

        return list(filter(has_matching_rows, folders))

    # Writing

    def replace(self, df: DataFrame, operation: str = "replace") -> None:
        """Overwrite the table with ``df``."""
        self._change(operation, lambda _: self.stage(df))

    def append(self, df: DataFrame, operation: str = "append") -> None:
        """Append ``df`` without rewriting existing folders."""
        self.replace_folders([], df, operation)

    def replace_folders(
        self, folders: Sequence[str], df: DataFrame, operation: str
    ) -> None:
        """Replace the data in ``folders`` with ``df``, leaving the other folders unchanged."""

        def stage_replacement(paths: list[str]) -> list[str]:
            if not set(folders) <= set(paths):
                raise LookupError(
                    f"some folders to replace are not part of {self.path}"
                )
            return [*(path for path in paths if path not in folders), *self.stage(df)]

        self._change(operation, stage_replacement)

    def adopt(self, path: str) -> Table:
        """Publish existing Parquet data as the table's content, without copying or modifying it."""
        self.publish([HadoopFileSystem(self.spark, path).qualify(path)], "create")
        return self

    def adopt_catalog_entry(self) -> None:
        """Take over an external table that another program registered under this table's name.

        Its files are never modified, and are copied only if its column names or types differ. Does
        nothing if there is no such table, and raises an error if another warehouse owns it.
        """
        entry = self._catalog.adoptable_entry()
        if not entry or entry.owner:
            return
        df, paths = self.spark.table(self.name), [unescape_glob(entry.location)]
        if {(name.lower(), dtype) for name, dtype in df.dtypes} != set(
            self.read_paths([]).dtypes
        ):
            paths = self.stage(conform_to_schema(df, self.schema))
        self._record(
            [self._files.qualify(path) for path in paths],
            "adopt",
            self.version(),
            entry,
        )

    def restore(self, number: int) -> None:
        """Restore an earlier version by publishing it as a new one. No data is copied.

        Job steps committed since that version are rolled back too, so jobs will run them again.
        """
        if number < 0:
            raise LookupError(f"{self.path} has no version {number}")
        target_version = self.version(number)
        base = dataclasses.replace(self.version(), steps=target_version.steps)
        self.publish(target_version.paths, "restore", base)

    def write_split(
        self,
        df: DataFrame,
        condition: Column,
        side_table: Table,
        operation: str,
        append: bool = False,
    ) -> None:
        """In one pass, write rows matching ``condition`` to ``side_table`` and the rest here.

        Both tables are overwritten, or appended to if ``append`` is set. This table commits last,
        so once its write is visible, the side table's rows are already committed.
        """

        def resolve_paths(existing_paths: list[str], folder: str) -> list[str]:
            retained_paths = existing_paths if append else []
            return (
                [*retained_paths, *self._parts_of(folder)]
                if self._files.exists(folder)
                else retained_paths
            )

        def write_both(paths: list[str]) -> list[str]:
            flagged_df = self._arrange(df).withColumn(
                "aside", condition.eqNullSafe(True)
            )
            # Null out the partition columns for side table rows so they share one partition.
            partition_values = {
                name: F.when(~F.col("aside"), F.col(name)) for name in self._subfolders
            }
            staging_folder = self._write_folder(
                flagged_df.withColumns(partition_values), ["aside", *self._subfolders]
            )
            side_folder = side_table._new_folder()
            if self._files.exists(f"{staging_folder}/aside=true"):
                self._files.move(f"{staging_folder}/aside=true", side_folder)
            side_table._change(
                operation,
                lambda existing_paths: resolve_paths(existing_paths, side_folder),
            )
            return resolve_paths(paths, f"{staging_folder}/aside=false")

        self._change(operation, write_both)

    def stage(self, df: DataFrame) -> list[str]:
        """Write ``df`` to new, uncommitted folders so it can be validated before publishing."""
        return self._parts_of(self._write_folder(self._arrange(df), self._subfolders))

    def publish(
        self, paths: Sequence[str], operation: str, base: Version | None = None
    ) -> None:
        """Atomically commit ``paths`` as the table's content.

        If they were derived from an existing version, pass it as ``base`` to prevent lost updates.
        Nothing is committed if another warehouse or program owns the catalog name.
        """
        base = base or self.version()
        if self._includes_step(base):
            return
        entry = self._catalog and self._catalog.own_entry()
        # Readers need at least one file to infer the schema from, even if it has no rows.
        self._record(
            paths or [self._write_folder(self.read_paths([]), [])],
            operation,
            base,
            entry,
        )

    def register(self) -> None:
        """Repair the table's catalog entry if it is missing, or stale after an interrupted write.

        A name owned by another warehouse or program raises an error and is never repointed.
        """
        version = self.version()
        if self._catalog and version.paths:
            is_adopted = version.operation == "adopt"
            entry = (
                self._catalog.adoptable_entry()
                if is_adopted
                else self._catalog.own_entry()
            )
            self._catalog.point_at(self._collapse(version.paths), entry)

    # Handles for partitioned and idempotent writes

    def partitioned_by(
        self,
        column: str,
        partitioner: Callable[[DataFrame], DataFrame],
        unsorted: bool = False,
    ) -> Table:
        """Return a table handle that partitions its writes by ``column``.

        ``partitioner`` adds that column and distributes the rows across tasks. Set ``unsorted`` if
        it does not sort within tasks, to use concurrent file writers; see ``unsorted_writes``.
        """
        handle = copy.copy(self)
        handle._subfolders, handle._arrange, handle._unsorted = (
            [column],
            partitioner,
            unsorted,
        )
        return handle

    def at_step(self, job: str, step: int) -> Table:
        """Return a table handle whose write is idempotent for the given ``job`` and ``step``.

        The step number is committed atomically with the data, so a restarted job or a replayed
        micro-batch is never applied twice.
        """
        handle = copy.copy(self)
        handle._step = {job: step}
        return handle

    def last_step(self, job: str) -> int:
        """Return the last committed step of ``job``, or -1 if there is none."""
        return self.version().steps.get(job, -1)

    def step_is_done(self) -> bool:
        """Return whether this handle's step has already been committed."""
        return self._includes_step(self.version())

    def _includes_step(self, version: Version) -> bool:
        return any(
            version.steps.get(job, -1) >= step for job, step in self._step.items()
        )

    def _change(
        self, operation: str, update_paths: Callable[[list[str]], list[str]]
    ) -> None:
        """Apply ``update_paths`` to the current paths and publish, unless the step is committed."""
        base = self.version()
        if not self._includes_step(base):
            self.publish(update_paths(base.paths), operation, base)

    def _record(
        self,
        paths: Sequence[str],
        operation: str,
        base: Version,
        entry: catalog.CatalogEntry | None,
    ) -> None:
        now = datetime.now(timezone.utc).isoformat(timespec="seconds")
        version = Version(
            base.number + 1, operation, now, list(paths), base.steps | self._step
        )
        self._versions.add(version)
        log.info(
            "published version %d of %s (%s)", version.number, self.path, operation
        )
        if self._catalog:
            self._catalog.point_at(self._collapse(paths), entry)

    def _write_folder(self, df: DataFrame, partition_columns: Sequence[str]) -> str:
        dtypes = dict(df.dtypes)
        for field in self.schema:
            if dtypes.get(field.name) != field.dataType.simpleString():
                raise TypeError(f"{self.path} needs the column {field.simpleString()}")
        folder = self._new_folder()
        with unsorted_writes(df.sparkSession) if self._unsorted else nullcontext():
            df.write.parquet(
                folder, partitionBy=partition_columns or None, compression="snappy"
            )
        return folder

    def _new_folder(self) -> str:
        return f"{self.path}/data/{uuid4().hex}"

    def _parts_of(self, folder: str) -> list[str]:
        return sorted(self._files.children(folder)) if self._subfolders else [folder]

    def _collapse(self, paths: Sequence[str]) -> list[str]:
        """Collapse ``paths`` to their parent if they are exactly the partitions of one write."""
        parent, *other_parents = {posixpath.dirname(path) for path in paths} or [""]
        is_single_write = not other_parents and parent.startswith(f"{self.path}/data/")
        has_all_partitions = is_single_write and self._files.count(
            parent, "*=*"
        ) == len(paths)
        return [parent] if has_all_partitions else list(paths)

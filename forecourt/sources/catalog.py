"""Spark catalog namespaces and tables, and SQL access to Parquet folders.

Tables are always registered as external and switch to new folders in a single statement. A table
property records the owner, so a warehouse cannot take over a name that another program relies on.
"""

from __future__ import annotations

import json
import posixpath
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.sources.files import escape_glob

OWNER_PROPERTY = "forecourt.table"
_RECURSIVE_LOOKUP_OPTIONS = "('recursiveFileLookup' = 'true')"


class CatalogNameConflictError(RuntimeError):
    """A catalog name belongs to another warehouse or program."""


@dataclass(frozen=True)
class CatalogEntry:
    """Metadata for a catalog entry. ``owner`` is the path of the table that maintains it."""

    is_external_parquet: bool
    location: str
    columns: list[str]
    owner: str | None


class Name:
    """Manages the catalog entry ``namespace.table`` for the table at the path ``owner``."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType, owner: str):
        self._spark = spark
        self._name = name
        self._schema = schema
        self._owner = owner
        self._target = _quote_qualified_name(name)

    def entry(self) -> CatalogEntry | None:
        if not self._spark.catalog.tableExists(self._target):
            return None
        (row,) = self._spark.sql(f"DESCRIBE EXTENDED {self._target} AS JSON").collect()
        metadata = json.loads(row[0])
        return CatalogEntry(
            (metadata["type"], metadata.get("provider", "").lower())
            == ("EXTERNAL", "parquet"),
            metadata.get("location", ""),
            [column["name"].lower() for column in metadata["columns"]],
            metadata.get("table_properties", {}).get(OWNER_PROPERTY),
        )

    def own_entry(self) -> CatalogEntry | None:
        """Return the entry, if any. Raise an error if another warehouse or program owns it."""
        entry = self.adoptable_entry()
        owner_prefix = f"{escape_glob(self._owner)}/"
        if entry and not entry.owner and not entry.location.startswith(owner_prefix):
            raise CatalogNameConflictError(
                f"another program made {self._name}; adopt it, or use a prefix"
            )
        return entry

    def adoptable_entry(self) -> CatalogEntry | None:
        """Like ``own_entry``, but also accept an external Parquet table that no warehouse owns."""
        entry = self.entry()
        if entry and not entry.is_external_parquet:
            raise CatalogNameConflictError(
                f"{self._name} owns its data, or is no external Parquet table"
            )
        if entry and entry.owner not in (None, self._owner):
            raise CatalogNameConflictError(
                f"{self._name} belongs to {entry.owner}; use a prefix"
            )
        return entry

    def point_at(self, folders: Sequence[str], entry: CatalogEntry | None) -> None:
        """Create or update the catalog table to read ``folders``, given its current ``entry``.

        The table is dropped and recreated only if it was adopted with different column names.
        """
        location = _build_glob_pattern(folders)
        properties = f"({_quote_string_literal(OWNER_PROPERTY)} = {_quote_string_literal(self._owner)})"
        if entry and set(entry.columns) != set(self._schema.names):
            self._spark.sql(f"DROP TABLE {self._target}")
            entry = None
        if not entry:
            self._spark.sql(
                f"CREATE TABLE {self._target} ({self._schema.toDDL()}) USING parquet "
                f"OPTIONS {_RECURSIVE_LOOKUP_OPTIONS} LOCATION {_quote_string_literal(location)} TBLPROPERTIES {properties}"
            )
            return
        if not entry.owner:
            self._spark.sql(
                f"ALTER TABLE {self._target} SET SERDEPROPERTIES {_RECURSIVE_LOOKUP_OPTIONS}"
            )
            self._spark.sql(
                f"ALTER TABLE {self._target} SET TBLPROPERTIES {properties}"
            )
        if entry.location != location:
            self._spark.sql(
                f"ALTER TABLE {self._target} SET LOCATION {_quote_string_literal(location)}"
            )


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {_quote_string_literal(location)}"
    )


def drop_namespace(spark: SparkSession, name: str) -> None:
    """Drop a namespace, including its catalog tables and its folder."""
    spark.sql(f"DROP DATABASE IF EXISTS {_quote_identifier(name)} CASCADE")


def select_by_path(spark: SparkSession, folder: str) -> DataFrame:
    """Read a Parquet folder recursively by querying its path directly in SQL."""
    path = _quote_identifier(escape_glob(folder))
    return spark.sql(f"SELECT * FROM parquet.{path} WITH {_RECURSIVE_LOOKUP_OPTIONS}")


def _build_glob_pattern(folders: Sequence[str]) -> str:
    """Build a single glob that matches all ``folders``, such as ``data/{a/{x,y},b/z}``."""
    children_by_parent = defaultdict(list)
    for folder in folders:
        parent, _, child = escape_glob(folder).rpartition("/")
        children_by_parent[f"{parent}/"].append(child)
    common_prefix = "".join(
        posixpath.commonprefix(list(children_by_parent)).rpartition("/")[:2]
    )
    if not common_prefix or common_prefix.endswith("://"):
        raise ValueError(
            "a catalog table cannot span file systems; rewrite it as a whole"
        )
    return common_prefix + _glob_alternation(
        [
            p.removeprefix(common_prefix) + _glob_alternation(children_by_parent[p])
            for p in children_by_parent
        ]
    )


def _glob_alternation(patterns: Sequence[str]) -> str:
    return patterns[0] if len(patterns) == 1 else "{" + ",".join(patterns) + "}"


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(_quote_identifier, name.split(".")))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

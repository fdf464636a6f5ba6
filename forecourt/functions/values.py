"""General-purpose column expressions shared across jobs."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def overflow_safe_sum(column: str) -> Column:
    """Sum integers, failing only if the final total, not a partial sum, overflows 64 bits."""
    return F.sum(F.col(column).cast("decimal(28, 0)")).cast("bigint")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that no column is null. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return all_of(map(F.isnotnull, columns))


def nested_literal(value: list | dict, data_type: DataType) -> Column:
    """Convert a Python list or dict to a single literal of type ``data_type``.

    ``lit`` builds one expression per element, which is slow for thousands of elements.
    """
    return F.from_json(
        F.lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def row_hash(columns: Iterable[str]) -> Column:
    """Compute a 64-bit hash of the columns. Unlike plain ``xxhash64``, it encodes which are null."""
    return F.xxhash64(
        *(expr for column in columns for expr in (F.isnull(column), F.col(column)))
    )


def checksum(hashes: Column) -> Column:
    """Aggregate row hashes into an order-independent checksum that is sensitive to duplicates."""
    return F.sum(hashes.cast("decimal(28, 0)"))

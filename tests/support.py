"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.queries.dataset import SCHEMAS
from forecourt.schemas import BRONZE, HEADER_NAMES
from forecourt.sources.tables import Table

MONDAY = datetime(2024, 1, 8, 2, 0)
HEADER = ",".join(HEADER_NAMES.values())

# Disable automatic broadcast joins so operators use the same plans as on large data.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Prevent AQE from coalescing a small shuffle into a single partition.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_sale(**changes) -> dict:
    """Return a default bronze row with the given column overrides."""
    return {
        "branch_id": "B1",
        "dealer_id": "D1",
        "model_id": "Van-1",
        "revenue": 100,
        "units_sold": 1,
        "date_id": "DT20240101",
        "sale_day": 1,
        "sale_month": 1,
        "sale_year": 2024,
        "branch_name": "North",
        "dealer_name": "Acme",
        "loaded_at": MONDAY,
    } | changes


def record(revenue: object) -> str:
    """Return a sale as a CSV line, in the column order of the standard header."""
    return ",".join(str(make_sale(revenue=revenue)[column]) for column in HEADER_NAMES)


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def sales(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, rows, BRONZE)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, or of scalars if exactly one column is given."""
    selected_df = df.select(*columns) if columns else df
    return Counter(
        row[0] if len(columns) == 1 else tuple(row) for row in selected_df.collect()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def write_dataset(folder: Path, **tables: Iterable) -> str:
    """Write a Parquet dataset, creating empty tables for any that are omitted."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(folder: str | Path, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL against a dataset's tables and any ``extra_tables``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for index, (actual_value, expected_value) in enumerate(pairs):
            assert _is_close(
                actual_value, expected_value
            ), f"{actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
    return actual == expected


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


@contextmanager
def stopping_before_publish(*tables: Table):
    """Simulate a crash after a job writes files for ``tables`` but before it publishes any."""
    original_publish = Table.publish

    def crash_or_publish(self: Table, *args) -> None:
        if any(self.path == table.path for table in tables):
            raise SimulatedCrash
        original_publish(self, *args)

    with mock.patch.object(Table, "publish", crash_or_publish):
        yield


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)

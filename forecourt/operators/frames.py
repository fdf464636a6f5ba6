"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from forecourt.functions.values import all_of, nested_literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, preserving the column order and key columns of ``left``."""

    def keys_equal(left_key: Column, right_key: Column) -> Column:
        return left_key.eqNullSafe(right_key) if null_safe else left_key == right_key

    aliases = {key: f"_their_{key}" for key in keys}
    condition = all_of(
        keys_equal(F.col(key), F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_source_position(df: DataFrame, output_col: str) -> DataFrame:
    """Add an integer derived from each row's partition id and, if available, Parquet row index.

    Shuffling by this column distributes even exact duplicates. Unlike a random number, it does not
    depend on row order, so a retried task sends each row to the same partition as before.
    """
    try:
        row_index_hash = F.hash(df.metadataColumn("_metadata").row_index)
        return df.withColumn(
            output_col, F.spark_partition_id().bitwiseXOR(row_index_hash)
        )
    except AnalysisException:
        return df.withColumn(output_col, F.spark_partition_id())


def max_value(df: DataFrame, column: str) -> Any:
    """Return the maximum value of a column, or None if it has no non-null values."""
    return df.agg(F.max(column)).first()[0]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literals, so evaluating it requires no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(F.inline(nested_literal(records, ArrayType(schema))))

"""Surrogate keys for new rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import repeat

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.values import any_of
from forecourt.operators.frames import max_value, union_all
from forecourt.schemas import Dimension

BUCKET_HEX_DIGITS = 3
NUM_KEY_BUCKETS = 16**BUCKET_HEX_DIGITS


def get_max_key(key: str, *tables: DataFrame) -> int:
    """The greatest value of ``key`` in any of the tables, but at least 0."""
    if not tables:
        return 0
    found = max_value(union_all(table.select(key) for table in tables), key)
    return max(found or 0, 0)


def get_max_keys(
    dimensions: Mapping[Dimension, DataFrame], facts: DataFrame
) -> dict[Dimension, int]:
    """For each dimension the greatest key that a member or a fact has, but at least 0.

    The facts are scanned once for all dimensions, and only for keys beyond those of the members, so
    Parquet's statistics skip every row group without a dangling key.
    """

    def greatest_in(rows: DataFrame, floors: Iterable[int]) -> dict[Dimension, int]:
        found = rows.agg(*(F.max(dimension.key) for dimension in dimensions)).first()
        return {
            d: max(key or 0, floor) for d, key, floor in zip(dimensions, found, floors)
        }

    stored = greatest_in(
        union_all(rows.select(d.key) for d, rows in dimensions.items()), repeat(0)
    )
    is_beyond = any_of(F.col(dimension.key) > key for dimension, key in stored.items())
    return greatest_in(facts.filter(is_beyond), stored.values())


def generate_surrogate_key(identity: Sequence[str], above: int) -> Column:
    """Distinct keys greater than ``above``, for rows that differ in the text columns ``identity``.

    Rows are hashed into lanes that are numbered in parallel; lane ``n`` hands out ``n + 1``,
    ``n + 1 + LANES`` and so on. The keys depend on the rows alone, so a retried task or a cluster
    of another size assigns the same ones, and a large load leaves few gaps in the key range. MD5 is
    the hash because its values are the same in every version of every engine.
    """
    digest = F.md5(F.concat_ws("|", *identity))
    lane = F.conv(digest.substr(1, BUCKET_HEX_DIGITS), 16, 10).cast("bigint")
    turn = (
        F.row_number().over(Window.partitionBy(lane).orderBy(*identity)).cast("bigint")
        - 1
    )
    return turn * NUM_KEY_BUCKETS + lane + 1 + above

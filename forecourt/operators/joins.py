"""Skew-aware joins between a large DataFrame and lookup tables with few rows per key."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from forecourt.functions.values import nested_literal, row_hash
from forecourt.operators.frames import join_on, with_source_position
from forecourt.operators.sizes import fits_broadcast
from forecourt.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_in_sample,
    materialize_sample,
)
from forecourt.schemas import BIGINT, INT

# Salts are hash-partitioned, so with only one per task some tasks would get several and others none.
SALTS_PER_TASK = 16


class _JoinStep(NamedTuple):
    """A single join in a chain: its lookup table, join keys and the hot keys to salt."""

    table: DataFrame
    keys: list[str]
    hot: HotKeys


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` by broadcast if it fits, or by shuffle with salted hot keys.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. For semi and anti joins, the lookup table
    may contain any number of duplicate keys. With ``null_safe``, null keys match each other.
    """
    return lookup_join_all(df, [(lookup_df, on)], how, null_safe)


def lookup_join_all(
    df: DataFrame,
    lookups: Iterable[tuple[DataFrame, str | Sequence[str]]],
    how: str = "left",
    null_safe: bool = False,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Apply ``lookup_join`` for each (lookup table, join keys) pair, in order.

    All hot keys are detected from one sample of the original ``df``, so detection takes a single
    pass and never recomputes an earlier join. Pass ``sample`` to reuse an existing result of
    ``materialize_sample``.
    """
    join_specs = [
        (lookup_df, [on] if isinstance(on, str) else list(on))
        for lookup_df, on in lookups
    ]
    shuffle_keys = [
        keys for lookup_df, keys in join_specs if not fits_broadcast(lookup_df)
    ]
    if sample is None and len(shuffle_keys) > 1:
        sample = materialize_sample(
            df, dict.fromkeys(chain.from_iterable(shuffle_keys))
        )
    steps = [
        _plan_join_step(df, lookup_df, keys, how, sample)
        for lookup_df, keys in join_specs
    ]
    return _apply_join_steps(df, steps, how, null_safe)


def lookup_join_with_hot_keys(
    df: DataFrame, lookup_df: DataFrame, on: str, hot_keys: HotKeys, how: str
) -> DataFrame:
    """Run a shuffle-based ``lookup_join`` with precomputed ``hot_keys`` to avoid sampling."""
    return _apply_join_steps(
        df, [_JoinStep(lookup_df, [on], hot_keys)], how, null_safe=False
    )


def _apply_join_steps(
    df: DataFrame, steps: list[_JoinStep], how: str, null_safe: bool
) -> DataFrame:
    joined = (
        with_source_position(df, "_origin") if any(step.hot for step in steps) else df
    )
    for step in steps:
        if step.hot:
            joined = _salted_join(joined, step, how, null_safe)
        else:
            joined = join_on(joined, step.table, step.keys, how, null_safe)
    return joined.drop("_origin")


def _plan_join_step(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    sample: DataFrame | None,
) -> _JoinStep:
    if fits_broadcast(lookup_df):
        return _JoinStep(F.broadcast(lookup_df), keys, hot={})
    if how in ("semi", "anti"):
        lookup_df = lookup_df.select(*keys).distinct()
    hot_keys = (
        find_hot_keys(df, keys)
        if sample is None
        else find_hot_keys_in_sample(sample, keys)
    )
    return _JoinStep(lookup_df, keys, hot_keys)


def _salted_join(
    df: DataFrame, step: _JoinStep, how: str, null_safe: bool
) -> DataFrame:
    """Join with salted hot keys, replicating each hot key's lookup rows once per salt."""
    lookup_df, keys, hot_keys = step
    if any(df.schema[key].dataType != lookup_df.schema[key].dataType for key in keys):
        raise TypeError(f"both sides need the same types for {', '.join(keys)}")
    num_salts = _salt_count(row_hash(keys), hot_keys)
    salted = df.withColumn("_salt", F.pmod("_origin", num_salts))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_on(salted, replicated, [*keys, "_salt"], how, null_safe).drop("_salt")


def _salt_count(key_hash: Column, hot_keys: HotKeys) -> Column:
    """Return a salt count proportional to key frequency, adding only a few lookup rows per task."""
    # Spark map lookups are linear scans, so put the hottest keys first and skip non-hot keys.
    hashes = sorted(hot_keys, key=hot_keys.get, reverse=True)
    counts = [math.ceil(hot_keys[hot_hash] * SALTS_PER_TASK) for hot_hash in hashes]
    counts_by_hash = F.map_from_arrays(
        nested_literal(hashes, ArrayType(BIGINT)),
        nested_literal(counts, ArrayType(INT)),
    )
    return F.when(key_hash.isin(hashes), counts_by_hash[key_hash]).otherwise(1)

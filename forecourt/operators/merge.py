"""Upsert one DataFrame into another by updating matched rows and inserting the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.values import all_not_null
from forecourt.operators.skew import HotKeys, with_group_totals

MATCHED = "matched"
CONFLICT = "conflict"
SET_ASIDE = "set_aside"
UNTOUCHED = "untouched"
INSERTED = "inserted"


def merge_rows(
    stored: DataFrame,
    incoming: DataFrame,
    on: Sequence[str],
    null_safe: bool = False,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` on the given key columns, adding each row's ``outcome``.

    A stored row is ``matched`` and updated if all incoming rows with its key have the same values.
    If they differ, the stored row is left unchanged and marked ``conflict``, and the incoming rows
    are returned as ``set_aside``. Unmatched stored rows are ``untouched``, and unmatched incoming
    rows are ``inserted``, including duplicates. Null keys never match unless ``null_safe`` is set.

    Both inputs are unioned, shuffled once and compared using per-key aggregates, so duplicate keys
    do not fan out as they would in a join. Rows that cannot match are salted across all tasks, so
    their null keys cause no skew. See ``with_group_totals`` for details on ``hot_keys``.
    """
    value_cols = [name for name in stored.columns if name not in on]
    is_stored = F.col("is_stored")
    incoming_values = F.when(~is_stored, F.struct(*value_cols))
    can_match = F.lit(null_safe) | all_not_null(on)
    null_key_salt = F.when(~can_match, F.hash(F.spark_partition_id(), *value_cols))
    compared = with_group_totals(
        union_stored_and_incoming(stored, incoming).withColumn("_stray", null_key_salt),
        on,
        {
            "_has_stored": F.max(is_stored),
            "_offer": F.min(incoming_values),
            "_other_offer": F.max(incoming_values),
        },
        hot_keys,
        apart=["_stray"],
    )

    has_key_match = F.col("_has_stored") & F.isnotnull("_offer") & can_match
    outcome = (
        F.when(~has_key_match, F.when(is_stored, UNTOUCHED).otherwise(INSERTED))
        .when(F.col("_offer") == F.col("_other_offer"), MATCHED)
        .otherwise(F.when(is_stored, CONFLICT).otherwise(SET_ASIDE))
    )
    is_matched = F.col("outcome") == MATCHED
    updates = {
        name: F.when(is_matched, F.col("_offer")[name]).otherwise(F.col(name))
        for name in value_cols
    }
    return (
        compared.withColumn("outcome", outcome)
        .filter(is_stored | ~is_matched)
        .withColumns(updates)
        .select(*stored.columns, "outcome")
    )


def union_stored_and_incoming(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union two DataFrames with the same columns, flagging each row's source with ``is_stored``."""
    return stored.withColumn("is_stored", F.lit(True)).unionByName(
        incoming.withColumn("is_stored", F.lit(False))
    )

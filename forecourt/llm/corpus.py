"""Shared helpers for reading, sampling and sharding documents.

A document is a row with an integer ``doc_id`` and a ``text``. Both are nullable, and duplicate ids
and rows are allowed. Null text is treated as empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.arrays import lengths_to_offsets
from forecourt.llm.runtime import stored
from forecourt.operators.joins import lookup_join

DOCUMENT_KEY_COLUMNS = ["id_order", "text_hash"]
_MAX_ID = 2**63 - 1


def sanitized_text() -> Column:
    """Return ``text`` with nulls coalesced to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_bytes() -> Column:
    """Return ``text`` as binary, with nulls coalesced to empty bytes."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> list[Column]:
    """Return a non-null, two-column composite key that identifies and orders documents.

    Null ids sort last, and ties on id are broken by text hash. Duplicate rows have the same
    key.
    """
    return [
        F.coalesce(document_id(), F.lit(_MAX_ID)).alias("id_order"),
        F.xxhash64(F.isnull("doc_id"), text_bytes()).alias("text_hash"),
    ]


def sample_per_label(df: DataFrame, label_col: str, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows per label, adding a 1-based ``draw`` row number.

    Selects the rows with the smallest hashes, so the result is independent of partitioning and row
    order. A counting pass limits the shuffle to about twice the sample size, even for skewed labels.
    """
    hashed_df = df.withColumn("_lot", F.xxhash64(*df.columns) / 2.0**64 + 0.5)
    counts_df = hashed_df.groupBy(label_col).agg(
        F.approx_count_distinct("_lot").alias("_count")
    )
    candidates_df = lookup_join(
        hashed_df, stored(counts_df), label_col, "inner"
    ).filter(F.col("_lot") * F.col("_count") <= 2 * size + 20)
    row_num = F.row_number().over(
        Window.partitionBy(label_col).orderBy("_lot", *df.columns)
    )
    return (
        candidates_df.distinct()
        .select(*df.columns, row_num.alias("draw"))
        .filter(F.col("draw") <= size)
    )


def with_shard(
    df: DataFrame, group_col: str, sizes: np.ndarray, row_hash: Column, shard_size: int
) -> DataFrame:
    """Add a ``shard`` column that assigns rows to shards of about ``shard_size``.

    Small groups share a shard and large groups span several. Groups are numbered from 0 and occupy
    consecutive ranges with the given ``sizes``; ``row_hash`` sets each row's offset within its
    group. ``sizes`` is broadcast, so the number of groups must not grow with the data volume.
    """
    layout = pa.table(
        {
            group_col: np.arange(len(sizes)),
            "_first": lengths_to_offsets(sizes)[:-1],
            "_size": sizes,
        }
    )
    layout_df = F.broadcast(df.sparkSession.createDataFrame(layout.filter(sizes > 0)))
    shard = F.floor((F.col("_first") + F.pmod(row_hash, F.col("_size"))) / shard_size)
    return df.join(layout_df, group_col).select(*df.columns, shard.alias("shard"))

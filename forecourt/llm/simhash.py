"""Group near-duplicate documents by their SimHash fingerprints.

Distinct fingerprints are sharded so that every near-duplicate pair shares at least one shard. Each
shard is searched with a ``GrayIndex`` and emits a spanning forest rather than all pairs. The
forests are then merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forecourt.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_id,
    document_key,
    text_bytes,
)
from forecourt.llm.gray_index import GrayIndex
from forecourt.llm.runtime import stored, make_text_udf
from forecourt.operators.components import connected_components
from forecourt.operators.frames import union_all
from forecourt.operators.joins import lookup_join

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**15


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 2**16,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the smallest id in the connected component, or null if all
    its ids are null. ``shard_size`` limits the number of fingerprints searched as one group and
    does not affect the result.

    The fingerprint is a signed long. Null and blank texts have fingerprint 0 and are matched like
    any other text. Duplicate rows get the same result. Other columns are ignored.
    """
    groups = _with_canonical_document(docs, shingle_words, max_distance, shard_size)
    return groups.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 2**16,
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` component, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    groups = _with_canonical_document(docs, shingle_words, max_distance, shard_size)
    canonical_docs = groups.filter(F.col("document") == F.col("first")).select(
        "document.*"
    )
    rows = docs.select(*document_key(), F.struct("*").alias("row")).dropDuplicates(
        DOCUMENT_KEY_COLUMNS
    )
    return rows.join(
        canonical_docs.select(*DOCUMENT_KEY_COLUMNS).distinct(),
        DOCUMENT_KEY_COLUMNS,
        "semi",
    ).select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as the bitwise majority of the XXH64 hashes of the text's word shingles.

    A bit is set if it is set in more than half of the hashes. The text is ASCII-lowercased and
    split on ASCII whitespace. A text shorter than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _with_canonical_document(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each ``document`` with its component's canonical document in the ``first`` column."""
    if shingle_words < 1 or max_distance < 0 or shard_size < 2**max_distance:
        raise ValueError(
            "need shingle_words >= 1 and 1 <= 2 ** max_distance <= shard_size"
        )
    fingerprint_udf = make_text_udf(
        docs.sparkSession, partial(_compute_fingerprints, shingle_words), "long"
    )
    document = F.struct(*document_key(), document_id()).alias("document")
    hashed_docs = stored(
        docs.select(
            document_id(), document, fingerprint_udf(text_bytes()).alias("fingerprint")
        )
    )
    distinct_fingerprints = stored(
        hashed_docs.groupBy("fingerprint").agg(F.min("document").alias("document"))
    )

    edges = _find_near_duplicate_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, shard_size
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = stored(
        distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    canonical_docs = members.groupBy("root").agg(F.min("document").alias("first"))
    canonical_by_fingerprint = lookup_join(members, canonical_docs, "root").select(
        "fingerprint", "first"
    )
    return lookup_join(hashed_docs, canonical_by_fingerprint, "fingerprint")


def _find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    def build_spanning_forest(shard: pa.Table) -> pa.Table:
        index = GrayIndex(np.unique(shard["fingerprint"].to_numpy()).view(np.uint64))
        nodes = index.fingerprints.view(np.int64)
        roots = nodes[index.components(max_distance)]
        return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)

    shards = union_all(_shard_fingerprints(fingerprints, max_distance, shard_size))
    return shards.groupBy("level", "shard").applyInArrow(
        build_spanning_forest, "node long, root long"
    )


def _shard_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> Iterator[DataFrame]:
    """Assign fingerprints to shards by repeatedly splitting oversized buckets.

    All fingerprints start in one bucket. The bits that vary within an oversized bucket are split
    into ``max_distance + 1`` bands. A near-duplicate pair agrees on at least one band, so each band
    value defines a smaller bucket, which is split again if needed. Small buckets share shards.
    """
    fingerprint_col = F.col("fingerprint")
    members = fingerprints.withColumn("cell", F.lit(0).cast("long"))
    n_members = members.count()
    child_bucket = F.xxhash64("part", fingerprint_col.bitwiseAND(F.col("part")), "cell")
    for level in count():
        bucket_stats = members.groupBy("cell").agg(
            F.count("*").alias("size"),
            F.bit_or(fingerprint_col)
            .bitwiseXOR(F.bit_and(fingerprint_col))
            .alias("varying"),
        )
        band_masks = _split_bit_mask(F.col("varying"), max_distance + 1).alias("parts")
        oversized_buckets = stored(
            bucket_stats.filter(F.col("size") > shard_size).select(
                "cell", "size", band_masks
            )
        )
        n_shards = 1 + n_members // max(shard_size // 32, 1)
        yield lookup_join(members, oversized_buckets, "cell", "anti").select(
            F.lit(level).alias("level"),
            F.pmod("cell", n_shards).alias("shard"),
            fingerprint_col,
        )
        n_members = (oversized_buckets.agg(F.sum("size")).first()[0] or 0) * (
            max_distance + 1
        )
        if not n_members:
            return
        members = stored(
            lookup_join(members, oversized_buckets, "cell", "inner")
            .withColumn("part", F.explode("parts"))
            .select(fingerprint_col, child_bucket.alias("cell"))
        )


def _split_bit_mask(bits: Column, n_parts: int) -> Column:
    """Distribute the set bits round-robin across ``n_parts`` masks."""
    single_bit_masks = F.lit([1 << position for position in range(63)] + [-(1 << 63)])
    return F.aggregate(
        F.filter(single_bit_masks, lambda bit: bit.bitwiseAND(bits) != 0),
        F.array_repeat(F.lit(0).cast("long"), n_parts),
        lambda masks, bit: F.array_append(
            F.slice(masks, 2, n_parts), masks[0].bitwiseOR(bit)
        ),
    )

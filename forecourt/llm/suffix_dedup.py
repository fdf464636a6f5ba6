"""Exact substring deduplication across a corpus, using a sharded suffix array.

A *window* is the first ``min_length`` bytes of a suffix. Only suffixes with equal windows need to
be co-located, so the suffix array is sharded by a window's *anchor*: its minimizer, the smallest
hash of its k-grams. Adjacent windows usually share an anchor and are shuffled as one *segment*.

1. Count the anchors. Windows whose anchor occurs only once cannot be duplicates.
2. Extract the remaining candidate segments and deduplicate them before and during the shuffle.
3. Sort each shard's suffixes with the difference-cover algorithm, and compare adjacent prefixes to
   find the first occurrence of each window.
4. Remove from each document the candidate windows that are not first occurrences.

Hashes only determine where bytes are compared, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.values import row_hash
from forecourt.llm import arrays
from forecourt.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_id,
    document_key,
    text_bytes,
)
from forecourt.llm.runtime import map_batches, stored, make_text_udf, text_slices
from forecourt.llm.suffix_array import build_suffix_array
from forecourt.operators.joins import lookup_join_with_hot_keys, lookup_join
from forecourt.operators.skew import find_hot_keys_from_counts

# Hashing and sorting are several times faster on arrays that fit in the CPU cache.
TILE_WINDOWS = 2**15
SHARD_BYTES = 45_000
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_SCHEMA = "id_order long, text_hash long, start long"


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 100, anchor_bytes: int = 2**20
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs earlier.

    Occurrences are ordered by document id, then by start offset. Duplicates may overlap but never
    span documents. If an anchor's distinct segments exceed ``anchor_bytes`` in total, they are
    repartitioned by window, which bounds shard size without affecting the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as byte
    offsets ``start`` and ``end``, and the ``kept`` bytes, which may begin or end mid-character.
    Nothing is removed from null or short texts. Duplicate rows count as one document and get the
    same result. Null ids sort last, and ties are broken by text hash. Other columns are ignored.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = docs.select(document_id(), *document_key(), text_bytes().alias("bytes"))
    candidates = stored(_find_candidate_segments(texts.drop("doc_id"), min_length))
    segments = map_batches(
        _hash_join(texts.drop("doc_id"), candidates, "inner"),
        partial(_extract_segments, min_length),
        f"anchor long, bytes binary, {_POSITION_SCHEMA}",
    )
    shards = _split_skewed_anchors(
        stored(_deduplicate_segments(segments)), min_length, anchor_bytes
    )
    first_occurrences = map_batches(
        shards.repartition("anchor").sortWithinPartitions("anchor"),
        partial(_find_first_occurrences, min_length),
        f"{_POSITION_SCHEMA}, windows long",
    )
    runs = (
        candidates.select(*DOCUMENT_KEY_COLUMNS, F.inline("segments"))
        .drop("anchor")
        .unionByName(first_occurrences)
    )
    endpoints = F.array("start", F.col("start") + F.col("windows"))
    endpoints_by_doc = stored(
        runs.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            F.flatten(F.collect_list(endpoints)).alias("edges")
        )
    )
    deduplicate_udf = make_text_udf(
        docs.sparkSession,
        partial(_remove_duplicate_windows, min_length),
        "removed array<struct<start: long, end: long>>, kept binary",
    )
    return (
        _hash_join(texts, endpoints_by_doc, "left")
        .withColumn("result", deduplicate_udf("bytes", "edges"))
        .select("doc_id", F.length("bytes").cast("long").alias("n_bytes"), "result.*")
    )


def _hash_join(texts: DataFrame, doc_metadata: DataFrame, how: str) -> DataFrame:
    """Join on the document key, using a shuffle hash join to avoid sorting the texts."""
    return texts.join(doc_metadata.hint("shuffle_hash"), DOCUMENT_KEY_COLUMNS, how)


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's ``segments`` whose anchor occurs more than once in the corpus."""
    segments = map_batches(
        texts,
        partial(_find_segments, window),
        f"{_POSITION_SCHEMA}, windows long, anchor long, occurrences long",
    )
    anchor_counts = segments.groupBy("anchor").agg(F.sum("occurrences").alias("count"))
    repeated_anchors = stored(anchor_counts.filter("count > 1"))
    hot_keys = find_hot_keys_from_counts(
        repeated_anchors.withColumn("hash", row_hash(["anchor"]))
    )
    anchors = repeated_anchors.select("anchor").hint("shuffle_hash")
    candidates = lookup_join_with_hot_keys(
        segments, anchors, "anchor", hot_keys, "semi"
    )
    segment = F.struct("start", "windows", "anchor")
    distinct_candidates = candidates.select(
        *DOCUMENT_KEY_COLUMNS, segment.alias("segment")
    ).distinct()
    return distinct_candidates.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_list("segment").alias("segments")
    )


def _find_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["bytes"]):
            docs = batch[row_slice]
            data, offsets = arrays.flatten_bytes(docs["bytes"])
            if len(data) >= window:
                doc_indices, *columns = _segment_documents(data, offsets, window)
                names = [
                    *DOCUMENT_KEY_COLUMNS,
                    "start",
                    "windows",
                    "anchor",
                    "occurrences",
                ]
                yield pa.record_batch(
                    [
                        *docs.select(DOCUMENT_KEY_COLUMNS).take(doc_indices).columns,
                        *columns,
                    ],
                    names,
                )


def _segment_documents(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Split concatenated documents into segments, treating each document independently."""
    change_positions, anchors = _find_anchor_changes(data, window)
    ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.unique(
        np.concatenate(
            [change_positions[arrays.run_start_mask(anchors)], offsets, ends]
        )
    )
    doc_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    has_full_window = boundaries[:-1] < ends[doc_indices]
    # Cap segment length, since periodic text has the same anchor throughout.
    run_indices, starts, window_counts = arrays.split_runs(
        boundaries[:-1][has_full_window], np.diff(boundaries)[has_full_window], window
    )
    doc_indices = doc_indices[has_full_window][run_indices]
    change_indices = np.searchsorted(change_positions, starts, "right") - 1
    occurrences = (
        np.searchsorted(change_positions, starts + window_counts) - change_indices
    )
    return (
        doc_indices,
        starts - offsets[doc_indices],
        window_counts,
        anchors[change_indices],
        occurrences,
    )


def _find_anchor_changes(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor's position changes, and the anchor at each."""
    change_positions = []
    anchors = []
    prev_position = -1
    position_mask = 2 ** (TILE_WINDOWS + window).bit_length() - 1
    for tile_start in range(0, len(data) - window + 1, TILE_WINDOWS):
        hashes = data[tile_start : tile_start + TILE_WINDOWS + window - 1].astype(
            np.uint64
        )
        kgram_length = 1
        while 2 * kgram_length <= window // 3:
            hashes = (
                hashes[:-kgram_length] * pow(_HASH_MULTIPLIER, kgram_length, 2**64)
                + hashes[kgram_length:]
            )
            kgram_length *= 2
        hashes = (hashes * _HASH_MULTIPLIER).view(np.int64)
        minimizers = hashes & ~position_mask | np.arange(len(hashes))
        n_covered = 1
        while step := min(n_covered, window - kgram_length + 1 - n_covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered += step
        has_changed = arrays.run_start_mask(minimizers)
        has_changed[0] = tile_start + (minimizers[0] & position_mask) != prev_position
        prev_position = tile_start + (minimizers[-1] & position_mask)
        change_indices = np.flatnonzero(has_changed)
        change_positions.append(tile_start + change_indices)
        anchors.append(hashes[minimizers[change_indices] & position_mask])
    return np.concatenate(change_positions), np.concatenate(anchors)


def _extract_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = arrays.flatten_bytes(batch["bytes"])
        doc_indices = arrays.parent_indices(
            batch["segments"].value_lengths().to_numpy()
        )
        starts, window_counts, anchors = (
            field.to_numpy() for field in batch["segments"].flatten().flatten()
        )
        lengths = window_counts + window - 1
        for row_slice in arrays.batch_slices(arrays.lengths_to_offsets(lengths), 2**19):
            segment_bytes = data[
                arrays.concat_ranges(
                    offsets[doc_indices[row_slice]] + starts[row_slice],
                    lengths[row_slice],
                )
            ]
            segments = arrays.binary_column(
                segment_bytes, arrays.lengths_to_offsets(lengths[row_slice])
            )
            position_columns = [
                *batch.select(DOCUMENT_KEY_COLUMNS)
                .take(doc_indices[row_slice])
                .columns,
                starts[row_slice],
            ]
            names = ["anchor", "bytes", *DOCUMENT_KEY_COLUMNS, "start"]
            yield pa.record_batch(
                [anchors[row_slice], segments, *position_columns], names
            )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    first_position = F.min(F.struct(*DOCUMENT_KEY_COLUMNS, "start")).alias("place")
    return (
        segments.groupBy("anchor", "bytes")
        .agg(first_position)
        .select("anchor", "bytes", "place.*")
    )


def _split_skewed_anchors(
    segments: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Split the segments of skewed anchors into distinct windows, each keyed by its own hash."""
    anchor_sizes = segments.groupBy("anchor").agg(
        F.sum(F.length("bytes")).alias("size")
    )
    skewed_anchors = stored(
        anchor_sizes.filter(F.col("size") > anchor_bytes).select("anchor")
    )
    shifts = F.explode(F.sequence(F.lit(0), F.length("bytes") - window))
    windows = (
        lookup_join(segments, skewed_anchors, "anchor", "semi")
        .withColumn("shift", shifts)
        .withColumn("bytes", F.substring("bytes", F.col("shift") + 1, window))
        .withColumns(
            {"anchor": F.xxhash64("bytes"), "start": F.col("start") + F.col("shift")}
        )
    )
    return lookup_join(segments, skewed_anchors, "anchor", "anti").unionByName(
        _deduplicate_segments(windows)
    )


def _shard_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor into shards, without splitting an anchor across shards."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        anchor_offsets = np.append(
            np.flatnonzero(arrays.run_start_mask(rows["anchor"].to_numpy())), len(rows)
        )
        shard_slices = arrays.batch_slices(
            arrays.flatten_bytes(rows["bytes"])[1][anchor_offsets], SHARD_BYTES
        )
        shards = [
            rows[anchor_offsets[s.start] : anchor_offsets[s.stop]] for s in shard_slices
        ]
        yield from shards[:-1]
        pending = shards[-1:]
    yield from pending


def _find_first_occurrences(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows that have no earlier occurrence."""
    for shard in _shard_by_anchor(batches):
        shard = shard.sort_by(
            [(name, "ascending") for name in (*DOCUMENT_KEY_COLUMNS, "start")]
        )
        data, offsets = arrays.flatten_bytes(shard["bytes"])
        has_full_window = np.zeros(len(data), bool)
        has_full_window[
            arrays.concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
        ] = True

        suffixes = build_suffix_array(data)
        suffixes = suffixes.compress(has_full_window[suffixes])
        prefixes = sliding_window_view(data, window)[suffixes]
        is_new_prefix = np.append(True, (prefixes[1:] != prefixes[:-1]).any(axis=1))
        first_offsets = np.sort(
            np.minimum.reduceat(suffixes, np.flatnonzero(is_new_prefix))
        )

        segment_indices = np.searchsorted(offsets, first_offsets, "right") - 1
        run_starts = np.flatnonzero(
            arrays.run_start_mask(
                first_offsets - np.arange(len(first_offsets)) + segment_indices
            )
        )
        positions = shard.select([*DOCUMENT_KEY_COLUMNS, "start"]).take(
            segment_indices[run_starts]
        )
        starts = (
            positions["start"].to_numpy()
            + first_offsets[run_starts]
            - offsets[segment_indices[run_starts]]
        )
        columns = [
            *positions.select(DOCUMENT_KEY_COLUMNS).columns,
            starts,
            np.diff(run_starts, append=len(first_offsets)),
        ]
        yield pa.record_batch(columns, [*DOCUMENT_KEY_COLUMNS, "start", "windows"])


def _remove_duplicate_windows(
    window: int, texts: pa.Array, edges: pa.ListArray
) -> pa.StructArray:
    """Remove duplicate windows, given the endpoints of all candidate and first-occurrence runs."""
    data, offsets = arrays.flatten_bytes(texts)
    parent_indices = arrays.parent_indices(
        edges.value_lengths().fill_null(0).to_numpy()
    )
    # First-occurrence runs lie within candidate runs, so the endpoints that appear an odd number of
    # times delimit their set difference.
    stride = len(data) + 1
    endpoint_keys, counts = np.unique(
        parent_indices * stride + edges.flatten().to_numpy(), return_counts=True
    )
    parent_indices, endpoints = np.divmod(endpoint_keys[counts % 2 == 1], stride)
    doc_indices = parent_indices[::2]
    starts = offsets[doc_indices] + endpoints[::2]
    ends = offsets[doc_indices] + endpoints[1::2] + window - 1
    is_span_start = arrays.run_start_mask(doc_indices)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    doc_indices = doc_indices[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    cumulative_removed = arrays.lengths_to_offsets(ends - starts)[
        np.searchsorted(doc_indices, np.arange(len(offsets)))
    ]
    spans = arrays.struct_column(
        start=starts - offsets[doc_indices], end=ends - offsets[doc_indices]
    )
    return arrays.struct_column(
        removed=arrays.list_column(doc_indices, len(texts), spans),
        kept=arrays.binary_column(data[keep_mask], offsets - cumulative_removed),
    )

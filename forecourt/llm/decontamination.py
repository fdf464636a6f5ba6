"""Detect documents that contain benchmark items, using approximate string matching.

An item with a budget of k edits is split into k + 1 pieces, so any occurrence contains at least one
piece unchanged. An Aho-Corasick automaton finds all exact piece hits, and bit-parallel edit
distance verifies them in two stages. By the same pigeonhole argument, some group of g adjacent
pieces occurs with fewer than g edits, so each hit is first checked against its group, which fits in
one machine word. The few remaining candidates are checked against the full item. There are no false
negatives within the edit budget.

Items are broadcast in bounded blocks, one per pass over the documents. A single block needs no
shuffle. Additional passes materialize only their matches, which are added back in a single join.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain, islice, starmap

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm import arrays
from forecourt.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_id,
    document_key,
    sanitized_text,
)
from forecourt.llm.edit_distance import (
    min_edit_distance,
    min_edit_distances,
    build_match_masks,
)
from forecourt.llm.runtime import stored, make_text_udf
from forecourt.operators.frames import union_all
from forecourt.operators.joins import lookup_join
from forecourt.operators.running import running_sum, with_running_totals

PIECES_PER_GROUP = 3
HIT_BATCH_SIZE = 2**13
# The group filter compares code points modulo this value, which can only underestimate a distance.
SYMBOLS = 64
_MATCHES_SCHEMA = "array<struct<item_id: long, distance: long>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches`` (``item_id`` and minimum edit ``distance``).

    ``benchmark`` has the columns ``item_id`` and ``text``. Texts are compared after ``normalize``.
    The options are ``error_rate``, the edits allowed per item character (default 0.1);
    ``min_length``, below which items are skipped because they would match by chance (default 20);
    and ``block_length``, the item characters broadcast per pass (default one million; a longer
    item is still broadcast whole).

    Null and empty texts never match, and null and empty items are skipped. Items are deduplicated,
    but duplicate documents each produce a row. Null ids are passed through. Other columns are
    ignored.
    """
    matched_df = _with_matches(docs, F.struct(document_id()), benchmark, **options)
    return matched_df.select(
        "row.doc_id", F.array_sort(F.array_distinct("matches")).alias("matches")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, preserving all columns."""
    matched_df = _with_matches(docs, F.struct("*"), benchmark, **options)
    return matched_df.filter(F.size("matches") == 0).select("row.*")


def normalize(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse each run of whitespace and punctuation to a single space.

    Returns the concatenated code points, with a newline after each text, and the text offsets.
    """
    offsets = arrays.lengths_to_offsets([len(text) + 1 for text in texts])
    code_points = _build_normalization_table().take(
        arrays.to_code_points("\n".join([*texts, ""]))
    )
    code_points[offsets[1:] - 1] = ord("\n")
    keep_idx = np.flatnonzero(
        arrays.run_start_mask(code_points) | (code_points != ord(" "))
    )
    return code_points[keep_idx], np.searchsorted(keep_idx, offsets)


class ItemMatcher:
    """Approximate matcher that indexes pieces of normalized items and verifies their hits."""

    def __init__(self, item_ids: list[int | None], items: list[str], error_rate: float):
        self._item_ids = pa.array(item_ids, pa.int64())
        self._items = items
        self._budgets = np.array(
            [int(len(item) * error_rate) for item in items], np.int64
        )
        self._lengths = np.array([len(item) for item in items], np.int64)
        groups, postings = [], defaultdict(list)
        for idx, (item, budget) in enumerate(
            zip(items, self._budgets.tolist(), strict=True)
        ):
            offsets = _even_split_offsets(len(item), budget + 1)
            group_bounds = _even_split_offsets(
                budget + 1, max(1, (budget + 1) // PIECES_PER_GROUP)
            )
            for first, end in zip(group_bounds, group_bounds[1:]):
                for piece in range(first, end):
                    postings[item[offsets[piece] : offsets[piece + 1]]] += (
                        len(groups),
                        offsets[piece + 1] - 1,
                    )
                groups.append(
                    (
                        idx,
                        offsets[first],
                        min(offsets[end] - offsets[first], 64),
                        end - first - 1,
                    )
                )

        self._groups = np.array(groups, np.int64)
        self._masks = np.zeros((len(groups), SYMBOLS), np.uint64)
        for masks, (idx, start, length, _) in zip(self._masks, groups, strict=True):
            symbol_masks = build_match_masks(
                ord(char) % SYMBOLS for char in items[idx][start : start + length]
            )
            masks[list(symbol_masks)] = np.array(list(symbol_masks.values()), np.uint64)
        self._uses = np.fromiter(
            chain.from_iterable(postings.values()), np.int64
        ).reshape(-1, 2)
        self._n_uses = np.array(
            [len(pairs) // 2 for pairs in postings.values()], np.int64
        )
        self._first_use = arrays.lengths_to_offsets(self._n_uses)
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for idx, piece in enumerate(postings):
            self._pieces.add_word(piece, idx)
        self._pieces.make_automaton()

    def matches(self, texts: pa.Array) -> pa.ListArray:
        code_points, offsets = normalize(texts.to_pylist())
        text = arrays.from_code_points(code_points)
        min_distances: dict[tuple[int, int], int] = {}
        for doc, item, start, end in self._candidates(text, code_points, offsets):
            best = min_distances.get((doc, item), self._budgets[item] + 1)
            if (
                best
                and (distance := min_edit_distance(self._items[item], text[start:end]))
                < best
            ):
                min_distances[doc, item] = distance
        results = np.array(
            [(*pair, min_distances[pair]) for pair in sorted(min_distances)], np.int64
        ).reshape(-1, 3)
        entries = arrays.struct_column(
            item_id=self._item_ids.take(results[:, 1]), distance=results[:, 2]
        )
        return arrays.list_column(results[:, 0], len(texts), entries)

    def _candidates(
        self, text: str, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield ``[doc, item, start, end]`` for each span that may contain an item."""
        symbols = (code_points % SYMBOLS).astype(np.uint8)
        for hit_end, group, item_start in self._hits(text):
            item, start, length, budget = self._groups[group].T
            window_start, mask_offset = item_start + start - budget, group * SYMBOLS
            columns = (
                self._masks.take(
                    mask_offset + symbols.take(window_start + column, mode="clip")
                )
                for column in range((length + 2 * budget).max())
            )
            passed = np.flatnonzero(min_edit_distances(length, columns) <= budget)
            doc = np.searchsorted(offsets, hit_end[passed], "right") - 1
            item = item[passed]
            item_start = item_start[passed]
            start = np.maximum(item_start - self._budgets[item], offsets[doc])
            end = item_start + self._lengths[item] + self._budgets[item]
            spans = np.column_stack(
                [doc, item, start, np.minimum(end, offsets[doc + 1] - 1)]
            )
            yield from _merge_overlaps(sorted(spans.tolist()))

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of exact piece hits as (end positions, groups, implied item starts)."""
        hits = chain.from_iterable(self._pieces.iter(text) if self._items else ())
        while len(batch := np.fromiter(islice(hits, 2 * HIT_BATCH_SIZE), np.int64)):
            ends, pieces = batch.reshape(-1, 2).T
            n_postings = self._n_uses[pieces]
            for chunk in arrays.batch_slices(
                arrays.lengths_to_offsets(n_postings), 2 * HIT_BATCH_SIZE
            ):
                postings = self._uses[
                    arrays.concat_ranges(
                        self._first_use[pieces[chunk]], n_postings[chunk]
                    )
                ]
                hit_end = np.repeat(ends[chunk], n_postings[chunk])
                yield hit_end, postings[:, 0], hit_end - postings[:, 1]


def _with_matches(
    docs: DataFrame,
    row: Column,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_length: int = 20,
    block_length: int = 1_000_000,
) -> DataFrame:
    if not 0 <= error_rate < 1 or min(min_length, block_length) < 1:
        raise ValueError(
            "need 0 <= error_rate < 1, and a positive min_length and block_length"
        )
    spark = docs.sparkSession
    empty_matches = F.array().cast(_MATCHES_SCHEMA)

    def build_matches_column(item_ids: list[int | None], items: list[str]) -> Column:
        matcher = spark.sparkContext.broadcast(ItemMatcher(item_ids, items, error_rate))
        return make_text_udf(spark, partial(_matches, matcher), _MATCHES_SCHEMA)(
            sanitized_text()
        )

    def materialize_matches(matches: Column) -> DataFrame:
        matches_df = docs.select(*document_key(), matches.alias("matches"))
        return stored(
            matches_df.select(
                *DOCUMENT_KEY_COLUMNS, F.explode("matches").alias("match")
            ).distinct()
        )

    match_cols = starmap(
        build_matches_column,
        _iter_benchmark_blocks(benchmark, min_length, block_length),
    )
    df = docs.select(
        *document_key(),
        row.alias("row"),
        next(match_cols, empty_matches).alias("matches"),
    )
    if extra_dfs := list(map(materialize_matches, match_cols)):
        extra_matches_df = (
            union_all(extra_dfs)
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(F.collect_list("match").alias("more"))
        )
        all_matches = F.concat("matches", F.coalesce("more", empty_matches))
        df = lookup_join(df, stored(extra_matches_df), DOCUMENT_KEY_COLUMNS).withColumn(
            "matches", all_matches
        )
    return df.select("row", "matches")


def _iter_benchmark_blocks(
    benchmark: DataFrame, min_length: int, block_length: int
) -> Iterator[tuple[list[int | None], list[str]]]:
    """Yield item ids and normalized texts in blocks of bounded size."""
    items_df = benchmark.select(
        F.col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    offsets_df, totals = with_running_totals(
        items_df, items_df.columns, start=running_sum(F.length("text"))
    )
    for offset in range(0, totals["start"], block_length):
        rows = offsets_df.filter(
            F.col("start").between(offset, offset + block_length - 1)
        ).collect()
        lines = arrays.from_code_points(normalize([row.text for row in rows])[0]).split(
            "\n"
        )
        block = [(row, line.strip()) for row, line in zip(rows, lines)]
        if block := [
            (row.item_id, item) for row, item in block if len(item) >= min_length
        ]:
            yield [item_id for item_id, _ in block], [item for _, item in block]


def _matches(matcher: Broadcast, texts: pa.Array) -> pa.ListArray:
    return matcher.value.matches(texts)


def _even_split_offsets(length: int, n_parts: int) -> list[int]:
    return [length * part // n_parts for part in range(n_parts + 1)]


def _merge_overlaps(spans: list[list[int]]) -> list[list[int]]:
    """Merge overlapping spans of the same document and item. The input must be sorted."""
    merged: list[list[int]] = []
    for doc, item, start, end in spans:
        if merged and merged[-1][:2] == [doc, item] and start <= merged[-1][3]:
            merged[-1][3] = max(merged[-1][3], end)
        else:
            merged.append([doc, item, start, end])
    return merged


@cache
def _build_normalization_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        char.lower()[0] if unicodedata.category(char)[0] in "LMN" else " "
        for char in characters
    )
    return arrays.to_code_points("".join(normalized))

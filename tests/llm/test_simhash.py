from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64

from forecourt.llm.gray_index import GrayIndex, gray_rank
from forecourt.llm.queries import simhash_near_dedup
from forecourt.llm.simhash import drop_near_duplicates, simhash_groups
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import to_multiset


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force(rows: list[tuple]) -> Counter:
    simhashes = [reference_fingerprint(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (simhashes[i] ^ simhashes[j]).bit_count() <= 3 and labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids = [
        [n for (n, _), g in zip(rows, labels) if g == label and n is not None]
        for label in labels
    ]
    return Counter(
        (row[0], h, min(members, default=None))
        for row, h, members in zip(rows, simhashes, ids)
    )


def make_near_duplicate_chain(count: int) -> list[str]:
    """Generate texts by successive one-word edits, so distant texts match only transitively."""
    words, texts = generate_text(0, 400).split(), []
    for step in range(count):
        words[step * 5] = f"edit{step}"
        texts.append(" ".join(words))
    return texts


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 2**40, 2**63 - 1, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ ranks >> 1).tolist() == ranks.tolist()


@pytest.mark.parametrize(
    ("size", "distance"), [(1, 3), (2, 64), (301, 0), (301, 3), (700, 6)]
)
def test_index_finds_each_pair_within_hamming_distance_once(size, distance):
    rng = random.Random(size)
    centres = [rng.getrandbits(64) for _ in range(6)]
    masks = [
        sum(1 << bit for bit in rng.sample(range(3, 64, 4), n % 5)) for n in range(size)
    ]
    index = GrayIndex(
        np.unique(np.array([rng.choice(centres) ^ m for m in masks], np.uint64))
    )
    simhashes = index.fingerprints.tolist()
    actual = [pair for batch in index.close_pairs(distance) for pair in zip(*batch)]
    pairs = combinations(range(len(simhashes)), 2)
    assert sorted(actual) == [
        (a, b)
        for a, b in pairs
        if (simhashes[a] ^ simhashes[b]).bit_count() <= distance
    ]


@pytest.mark.parametrize("shard_size", [2**16, 12])
def test_groups_match_brute_force_regardless_of_shard_size(spark, shard_size):
    short_texts = ["One", "one", "one\x0btwo", "ONE  TWO ", "É", "é", "a a a a a b"]
    rows = [
        *enumerate([*make_near_duplicate_chain(70), *short_texts]),
        *make_edge_case_rows(40_000),
    ]
    actual = simhash_groups(documents(spark, rows), shard_size=shard_size).collect()
    unsigned = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    )
    assert unsigned == brute_force(rows)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    first, second, third = (generate_text(seed, 50) for seed in range(3))
    unique_rows = [(1, first), (3, second), (None, third), (3, "other text"), (7, None)]
    duplicates = [
        (2, first.upper()),
        (None, first),
        (3, second),
        (None, third),
        (8, " "),
    ]
    assert to_multiset(
        drop_near_duplicates(documents(spark, unique_rows + duplicates))
    ) == to_multiset(documents(spark, unique_rows))


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(documents(spark, [])).collect() == []


def test_simhash_query_matches_brute_force(spark, datasets):
    rows = pq.read_table(datasets / "sf0.001" / "documents.parquet").to_pylist()
    expected = brute_force([(row["doc_id"], row["text"]) for row in rows])
    actual = to_multiset(simhash_near_dedup(spark, str(datasets / "sf0.001")))
    assert actual == Counter(
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    )

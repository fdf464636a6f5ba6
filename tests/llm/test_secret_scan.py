"""Secret scanning tests. All credentials are fake, either handwritten or randomly generated."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.llm.automata import Automaton
from forecourt.llm.queries import secret_scan
from forecourt.llm.secret_scan import learn_secret_formats, redact_secrets, scan_secrets
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import to_multiset

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def key(
    seed: int,
    prefix: str = "fk_test_",
    alphabet: str = string.ascii_letters + string.digits,
):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=24))


def find_secrets_by_regex(text: str | None) -> list[tuple]:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def bits(automaton: Automaton, text: bytes) -> float:
    return automaton.bits(
        np.frombuffer(text, np.uint8), np.array([0]), np.array([len(text)])
    )[0]


@pytest.fixture(scope="module")
def formats(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 200, 'de')} api_key = '{key(n)}' {generate_text(n, 200)}",
        )
        for n in range(150)
    ]
    known_secrets = [
        ("ticket", key(n, "TKT-", string.digits + "XYZ")) for n in range(80)
    ]
    credentials_df = table(
        spark,
        [*known_secrets, (None, "x"), ("x", None)],
        kind=pa.string(),
        secret=pa.string(),
    )
    return learn_secret_formats(
        documents(spark, rows + make_edge_case_rows()), credentials_df
    )


def test_state_merging_generalizes_to_unseen_lengths():
    lengths = np.random.default_rng(0).geometric(0.3, 2000)
    automaton = Automaton.infer(b"K-" + b"7" * length for length in lengths)
    assert len(automaton.cost) <= 6
    extra_bits = bits(automaton, b"K-" + b"7" * 101) - bits(
        automaton, b"K-" + b"7" * 100
    )
    assert extra_bits == pytest.approx(-np.log2(0.7), abs=0.05)
    assert bits(automaton, b"K-7") + 10 < bits(automaton, b"J-7")
    assert np.exp2(-automaton.cost).sum(axis=1) == pytest.approx(1)


def test_pattern_findings_match_regex_reference(spark, formats):
    texts = [
        "🙂é PassWord\"  =  'abcdefghijkl' token:abcdefghijk",
        "secret=token=short apikey: 0123456789abcdef0123",
        "AKIA" + "Q" * 13 + " xAKIA" + "Q" * 14 + "q",
        "a" * 15 + " " + "a" * 16 + "G" + "0" * 700,
        "toKen=ghijghijghijghij ſecret=ghijghijghijghij token\n=ghijghijghijghij",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = Counter(
        (
            row.doc_id,
            *(tuple(finding) for finding in row.findings if finding.kind != "learned"),
        )
        for row in scan_secrets(documents(spark, rows), formats).collect()
    )
    assert actual == Counter(
        (doc_id, *find_secrets_by_regex(text)) for doc_id, text in rows
    )


def test_learned_formats_detect_bare_keys_and_ignore_other_long_tokens(spark, formats):
    secrets = [key(n) for n in range(500, 540)] + [key(1000, "TKT-", "0123XYZ")]
    benign_text = f"{generate_text(7, 3000, 'de')} 192.168.100.200 docs/user_guide/index.html getElementById"
    rows = [
        (-1, benign_text),
        *((n, f"Straße 🙂 {secret}.") for n, secret in enumerate(secrets)),
    ]
    results = collect_by_doc_id(scan_secrets(documents(spark, rows), formats))
    assert results[-1].findings == []
    for doc_id, secret in enumerate(secrets):
        assert list(map(tuple, results[doc_id].findings)) == [
            ("learned", 9, 9 + len(secret))
        ]


def test_redaction_merges_overlapping_findings_and_preserves_other_content(
    spark, formats
):
    secret_row = (1, f"a token={'0f' * 10} b {key(600)} c")
    redacted_df = redact_secrets(
        documents(spark, [secret_row, *make_edge_case_rows(100)]), formats
    )
    assert to_multiset(redacted_df) == to_multiset(
        documents(spark, [(1, "a [SECRET] b [SECRET] c"), *make_edge_case_rows(100)])
    )


def test_empty_training_set_uses_only_builtin_patterns(spark):
    empty_df = documents(spark, [])
    formats = learn_secret_formats(empty_df)
    assert scan_secrets(empty_df, formats).collect() == []
    results = collect_by_doc_id(
        scan_secrets(documents(spark, [(1, f"{'f' * 16} {key(1)}")]), formats)
    )
    assert list(map(tuple, results[1].findings)) == [("hex", 0, 16)]


def test_query_counts_and_hashes_pattern_findings_and_includes_them_in_spans(
    spark, datasets
):
    results = collect_by_doc_id(secret_scan(spark, str(datasets / "sf0.01")))
    for doc in pq.read_table(datasets / "sf0.01" / "documents.parquet").to_pylist():
        row, expected = results[doc["doc_id"]], find_secrets_by_regex(doc["text"])
        spans = [":".join(map(str, finding)) for finding in expected]
        kind_counts = Counter(finding[0] for finding in expected)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))

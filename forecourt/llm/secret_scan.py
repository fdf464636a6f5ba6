"""Detect credentials using regex patterns and formats learned from known credentials.

Three patterns match credential assignments, access keys and long hexadecimal strings. The matches
are used as labeled examples to train one probabilistic automaton per kind, and a background
automaton is trained on the corpus's ordinary long words. Every long token is then scored by all of
them. A token is a ``learned`` finding if it scores comparably to a format's training examples and
is far more likely under that format than under the background model. This detects keys that appear
without a prefix such as ``token =``.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from forecourt.llm import arrays
from forecourt.llm.automata import MAX_STRING_LENGTH, Automaton
from forecourt.llm.corpus import document_id, sanitized_text
from forecourt.llm.runtime import map_batches, stored, make_text_udf, text_slices

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
LEARNED = "learned"
KINDS = [*PATTERNS, LEARNED]
MIN_CANDIDATE_LENGTH = 12
# Maximum number of transitions between digits, uppercase and lowercase in an ordinary word.
ORDINARY_CHANGES = 2
TYPICAL_MARGIN = 1.25

_NON_SECRET_KIND = ""
_DOT, _SIGN = 1, 2
_BYTE_CLASS = np.zeros(256, np.uint8)
for _number, _members in enumerate(
    (rb"\.", rb"[+/_-]", rb"[0-9]", rb"[a-z]", rb"[A-Z]"), start=1
):
    _BYTE_CLASS[list(b"".join(re.findall(_members, bytes(range(256)))))] = _number


class Finding(NamedTuple):
    """A detected secret's kind and span in code points, with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretFormats:
    """Learned secret formats, each an automaton and its maximum cost in bits per character."""

    formats: list[tuple[Automaton, float]]
    ordinary: Automaton
    min_bits: float

    def find(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the findings for each text, sorted by start and then by ``KINDS`` order."""
        findings: list[list[Finding]] = [[] for _ in range(len(texts))]
        for row, kind, match in _iter_pattern_matches(texts):
            findings[row].append(Finding(kind, *match.span()))
        for row, spans in self._likely_spans(texts).items():
            is_matched = np.zeros(spans[-1][1], bool)
            for finding in findings[row]:
                is_matched[finding.start : finding.end] = True
            findings[row] += [
                Finding(LEARNED, *span)
                for span in spans
                if not is_matched[slice(*span)].all()
            ]
        return [
            sorted(row_findings, key=lambda f: (f.start, KINDS.index(f.kind)))
            for row_findings in findings
        ]

    def _likely_spans(self, texts: pa.Array) -> dict[int, list[tuple[int, int]]]:
        data, offsets = arrays.flatten_bytes(texts)
        starts, lengths = _candidates(data, offsets)
        max_bits = self.ordinary.bits(data, starts, lengths) - self.min_bits
        is_likely = np.zeros(len(starts), bool)
        for automaton, max_bits_per_char in self.formats:
            bits = automaton.bits(data, starts, lengths)
            is_likely |= bits <= np.minimum(max_bits, max_bits_per_char * lengths)
        spans = defaultdict(list)
        if is_likely.any():
            starts = starts[is_likely]
            lengths = lengths[is_likely]
            rows = np.searchsorted(offsets, starts, "right") - 1
            char_offsets = arrays.lengths_to_offsets(data & 0xC0 != 0x80)
            starts = char_offsets[starts] - char_offsets[offsets[rows]]
            for row, start, end in np.column_stack(
                [rows, starts, starts + lengths]
            ).tolist():
                spans[row].append((start, end))
        return spans


def learn_secret_formats(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    examples_per_kind: int = 500,
    min_bits: float = 20.0,
) -> SecretFormats:
    """Learn secret formats from the pattern matches in ``docs`` and optional ``credentials``.

    ``credentials`` has the columns ``kind`` and ``secret``. Each kind is trained on the
    ``examples_per_kind`` distinct examples with the smallest hashes. A learned finding must be
    ``2 ** min_bits`` times more likely under its format than as an ordinary word. If there are no
    examples, detection uses only the regex patterns.
    """
    schema = "kind string, lot long, example binary"
    texts = docs.select(sanitized_text().alias("text"))
    examples = map_batches(
        texts,
        partial(_sample_by_hash, examples_per_kind, _extract_document_examples),
        schema,
    )
    if credentials is not None:
        valid_credentials = (
            credentials.select("kind", "secret")
            .dropna()
            .filter(F.col("kind") != _NON_SECRET_KIND)
        )
        credential_examples = map_batches(
            valid_credentials,
            partial(_sample_by_hash, examples_per_kind, _extract_credential_examples),
            schema,
        )
        examples = examples.unionByName(credential_examples)
    examples = stored(examples.distinct())

    def collect_sample(kind: str) -> list[bytes]:
        sample = (
            examples.filter(F.col("kind") == kind)
            .orderBy("lot")
            .limit(examples_per_kind)
        )
        return [bytes(row.example) for row in sample.collect()]

    kinds = sorted(row.kind for row in examples.select("kind").distinct().collect())
    formats = [
        _infer_format(collect_sample(kind))
        for kind in kinds
        if kind != _NON_SECRET_KIND
    ]
    return SecretFormats(
        formats, Automaton.infer(collect_sample(_NON_SECRET_KIND)), min_bits
    )


def scan_secrets(docs: DataFrame, formats: SecretFormats) -> DataFrame:
    """Scan each row for secrets and return its ``doc_id`` and ``findings``.

    Each finding has a ``kind``, plus ``start`` and ``end`` offsets in code points. A regex finding
    spans the whole match. Matches of the same kind never overlap; matches of different kinds may.
    Null and empty texts have no findings. Rows are scanned independently, so null and duplicate
    ids pass through unchanged. Other columns are ignored.
    """
    findings_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )
    scan_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(formats.find(texts), findings_type),
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.select(document_id(), scan_udf(sanitized_text()).alias("findings"))


def redact_secrets(
    docs: DataFrame, formats: SecretFormats, mark: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mark``, merging overlapping findings.

    All rows and columns are preserved. Null texts stay null.
    """

    def redact(texts: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), formats.find(texts), strict=True)
        return pa.array(
            [
                mark.join(_iter_text_between_findings(text, findings))
                for text, findings in pairs
            ],
            pa.string(),
        )

    redacted = make_text_udf(docs.sparkSession, redact, "string")(sanitized_text())
    return docs.withColumn("text", F.when(F.isnotnull("text"), redacted))


def _iter_text_between_findings(text: str, findings: list[Finding]) -> Iterator[str]:
    cursor = 0
    for finding in findings:
        if finding.start >= cursor:
            yield text[cursor : finding.start]
        cursor = max(cursor, finding.end)
    yield text[cursor:]


def _iter_pattern_matches(texts: pa.Array) -> Iterator[tuple[int, str, re.Match]]:
    for kind, (pattern, min_length) in PATTERNS.items():
        # Prefilter with Arrow, which is much faster than Python but does not report match offsets.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(match[match.lastindex]) >= min_length:
                    yield row, kind, match


def _candidates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each long run of letters, digits, ``+/_-`` and inner dots."""
    separator_positions = offsets + np.arange(len(offsets))
    classes = np.insert(_BYTE_CLASS.take(data), offsets, 0)
    in_token = classes > _DOT
    in_token[1:-1] |= (classes[1:-1] == _DOT) & in_token[:-2] & in_token[2:]
    starts, ends = (np.flatnonzero(in_token[1:] != in_token[:-1]) + 1).reshape(-1, 2).T
    long_indices = np.flatnonzero(ends - starts >= MIN_CANDIDATE_LENGTH)
    return (
        starts[long_indices]
        - np.searchsorted(separator_positions, starts[long_indices]),
        ends[long_indices] - starts[long_indices],
    )


def _extract_document_examples(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, list[bytes]]]:
    """Yield regex matches as secret examples and word-like tokens as non-secret examples."""
    for row_slice in text_slices(batch["text"]):
        texts = batch["text"][row_slice]
        for _, kind, match in _iter_pattern_matches(texts):
            yield kind, [match[match.lastindex].encode().strip(b".=")]
        data, offsets = arrays.flatten_bytes(texts)
        starts, lengths = _candidates(data, offsets)
        token_bytes = data[arrays.concat_ranges(starts, lengths)]
        token_offsets = arrays.lengths_to_offsets(lengths)
        classes = _BYTE_CLASS.take(token_bytes)
        is_transition = (classes[1:] != classes[:-1]) & (
            np.minimum(classes[1:], classes[:-1]) > _SIGN
        )
        cumulative_transitions = arrays.lengths_to_offsets(is_transition)
        is_word = (
            cumulative_transitions[token_offsets[1:] - 1]
            - cumulative_transitions[token_offsets[:-1]]
            <= ORDINARY_CHANGES
        )
        words = (
            arrays.binary_column(token_bytes, token_offsets).filter(is_word).unique()
        )
        yield _NON_SECRET_KIND, words.to_numpy(zero_copy_only=False).tolist()


def _extract_credential_examples(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, list[bytes]]]:
    return (
        (row["kind"], [row["secret"].encode().strip(b".=")])
        for row in batch.to_pylist()
    )


def _sample_by_hash(
    size: int,
    examples_of: Callable[[pa.RecordBatch], Iterator[tuple[str, list[bytes]]]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's bottom-k sample: the ``size`` lowest-hash examples of each kind."""
    samples: dict[str, set[bytes]] = defaultdict(set)
    for batch in batches:
        for kind, examples in examples_of(batch):
            samples[kind].update(
                example for example in examples if 0 < len(example) <= MAX_STRING_LENGTH
            )
            if len(samples[kind]) > 2 * size:
                samples[kind] = set(
                    heapq.nsmallest(size, samples[kind], key=xxh3_64_intdigest)
                )
    for kind, examples in samples.items():
        if bottom_k := heapq.nsmallest(size, examples, key=xxh3_64_intdigest):
            hashes = [xxh3_64_intdigest(example) - 2**63 for example in bottom_k]
            yield pa.record_batch(
                [[kind] * len(bottom_k), hashes, bottom_k], ["kind", "lot", "example"]
            )


def _infer_format(examples: list[bytes]) -> tuple[Automaton, float]:
    """Infer an automaton and its bits-per-character threshold.

    The threshold is calibrated on held-out examples because an automaton overfits its training set.
    """
    data, offsets = arrays.flatten_bytes(pa.array(examples[::2], pa.binary()))
    lengths = np.diff(offsets)
    bits = Automaton.infer(examples[1::2] or examples).bits(data, offsets[:-1], lengths)
    return Automaton.infer(examples), TYPICAL_MARGIN * float(np.median(bits / lengths))

"""Test encoding, token files and packing against full-text output of the tokenizers library."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from forecourt.llm import stream_vbyte, tokens
from forecourt.llm.packing import (
    InvertedIndex,
    CorpusStatistics,
    assemble_sequences,
    pack_documents,
)
from forecourt.llm.queries import retrieval_packing, token_file_output
from forecourt.llm.token_files import (
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from forecourt.llm.tokens import Vocabulary, get_tokenizer_path
from tests import support
from tests.llm.support import SYLLABLES, documents, make_edge_case_rows, generate_text

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t  　\u0085\x1ć'sa1.,?Σİ東🙂<",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def expected_ids(name: str, text: str | None, end_id: int) -> tuple[int, ...]:
    return (*library(name).encode(text or "", add_special_tokens=False).ids, end_id)


def numbers(ids: bytes, dtype: str = "<u4") -> tuple[int, ...]:
    return tuple(np.frombuffer(ids, dtype).tolist())


def checksum(ids: tuple[int, ...]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module", params=[BYTES, WORDS])
def named_vocabulary(request, spark):
    return request.param, Vocabulary.load(
        spark, get_tokenizer_path(request.param), end_id=7
    )


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(named_vocabulary, texts):
    name, vocabulary = named_vocabulary
    actual = [
        numbers(ids, "<u2") for ids in vocabulary.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [expected_ids(name, text, 7) for text in texts]


def test_word_cache_eviction_does_not_change_encoding(named_vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    name, vocabulary = named_vocabulary
    for text in (generate_text(1, 600), generate_text(2, 600), generate_text(1, 600)):
        (ids,) = vocabulary.encode(pa.array([text])).to_pylist()
        assert numbers(ids, "<u2") == expected_ids(name, text, 7)


def test_encodes_full_text_when_tokenizer_merges_across_spaces(spark, tmp_path):
    Tokenizer(models.BPE({"f": 0, " ": 1, "f ": 70_000}, [("f", " ")])).save(
        f"{tmp_path}/t.json"
    )
    encoded = Vocabulary.load(spark, f"{tmp_path}/t.json", end_id=1).encode(
        pa.array(["f f"])
    )
    assert numbers(encoded[0].as_py()) == (70_000, 0, 1)


def test_stream_vbyte_stores_lengths_in_separate_control_bytes():
    control, data = stream_vbyte.encode(np.array([255, 256, 2**16, 2**24, 1]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [255, 0, 1, 0, 0, 1, 0, 0, 0, 1, 1]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1)))
def test_stream_vbyte_round_trip(values):
    encoded = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(*encoded, len(values)).tolist() == values


def test_corrupt_block_is_rejected():
    block = pack_block(pa.array([1]), np.array([2]), np.array([3, 400]))
    with pytest.raises(ValueError, match="damaged"):
        unpack_block(block[:-1] + b"\x07")


def test_token_files_store_all_rows_in_order_with_frequent_ids_in_one_byte(
    spark, tmp_path
):
    rows = [*((n, generate_text(n, n)) for n in range(60)), *make_edge_case_rows()]
    folder = tmp_path / "a b%20[1]"
    with support.settings(spark, support.NO_COALESCE_CONF):
        write_token_files(
            documents(spark, rows), str(folder), get_tokenizer_path(BYTES), end_id=0
        )
    (folder / "tokens" / "0-left-by-a-lost-task.svb").write_bytes(b"SVB1")
    actual = read_token_files(spark, str(folder)).orderBy("start").collect()

    expected = [(doc_id, expected_ids(BYTES, text, 0)) for doc_id, text in rows]
    assert Counter((row.doc_id, numbers(row.ids)) for row in actual) == Counter(
        expected
    )
    assert [row.doc_id for row in actual] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    counts = Counter(token for _, ids in expected for token in ids)
    counts_by_rank = [
        counts[token] for token in numbers((folder / "ranks.u32").read_bytes())
    ]
    assert counts_by_rank == sorted(counts_by_rank, reverse=True)
    index = pq.read_table(folder / "index").sort_by("start").to_pydict()
    assert index["file"] == sorted(index["file"]) and len(set(index["file"])) > 1
    assert sum(index["size"]) < 1.4 * counts.total()
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, rows), str(folder), get_tokenizer_path(BYTES), end_id=0
        )


def test_empty_input_produces_no_tokens_or_chunks(spark, tmp_path):
    write_token_files(
        documents(spark, []), f"{tmp_path}/out", get_tokenizer_path(BYTES), end_id=0
    )
    assert read_token_files(spark, f"{tmp_path}/out").collect() == []
    assert (
        pack_documents(
            documents(spark, []), get_tokenizer_path(WORDS), end_id=1
        ).collect()
        == []
    )


def test_inverted_index_scores_match_bm25():
    docs = [[0, 0, 1], [0, 2], [1, 1, 1, 3], [3]]
    idf = np.array([2.0, 0.5, 1.0, 1.0])
    ids = np.concatenate(docs).astype("<u2")
    offsets = np.array([0, 3, 5, 9, 10])

    def score_term(term: int, doc: list[int]) -> float:
        return (
            idf[term]
            * doc.count(term)
            * 2.2
            / (doc.count(term) + 0.3 + 0.9 * len(doc) / 4)
        )

    for terms in ([0], [0, 1]):
        scores = InvertedIndex(
            ids, offsets, CorpusStatistics(idf, 4.0), len(terms)
        ).scores(0)
        assert scores == pytest.approx(
            [sum(score_term(term, doc) for term in terms) for doc in docs]
        )


def test_packing_places_each_token_once_and_fills_all_but_last_sequence_per_shard(
    spark,
):
    rows = [
        *((n, generate_text(n % 40, n % 40)) for n in range(120)),
        *make_edge_case_rows(),
    ]
    chunks_df = pack_documents(
        documents(spark, rows), get_tokenizer_path(WORDS), 1, 64, shard_tokens=3000
    )
    actual, sequences = Counter(), defaultdict(tuple)
    for chunk in chunks_df.orderBy("offset").collect():
        assert chunk.offset == len(sequences[chunk.sequence_id])
        assert chunk.length == len(ids := numbers(chunk.ids)) > 0
        sequences[chunk.sequence_id] += ids
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *pair)
            for pair in enumerate(ids, chunk.start)
        )

    encoded = [(doc_id, expected_ids(WORDS, text, 1)) for doc_id, text in rows]
    assert actual == Counter(
        (n, len(ids), *pair) for n, ids in encoded for pair in enumerate(ids)
    )
    assert len({seq_id >> 32 for seq_id in sequences}) > 2
    assert max(map(len, sequences.values())) == 64
    assert all(
        len(ids) == 64 for seq_id, ids in sequences.items() if seq_id + 1 in sequences
    )
    assembled = assemble_sequences(chunks_df).collect()
    assert {row.sequence_id: numbers(row.ids) for row in assembled} == sequences


def test_documents_with_shared_terms_are_packed_together(spark):
    languages = [*SYLLABLES] * 30
    docs_df = documents(
        spark, [(n, generate_text(n, 40, lang)) for n, lang in enumerate(languages)]
    )
    packed = assemble_sequences(
        pack_documents(docs_df, get_tokenizer_path(WORDS), 1, 512)
    ).collect()
    multilingual = [
        row for row in packed if len({languages[doc_id] for doc_id in row.doc_ids}) > 1
    ]
    assert len(multilingual) <= 3 < 15 <= len(packed)


def test_query_checksums_match_reference_tokenizer(spark, datasets):
    folder = datasets / "sf0.001"
    texts = (
        pq.read_table(folder / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    encoded = [expected_ids(BYTES, text, 0) for text in texts]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (n, next(starts), len(ids), checksum(ids)) for n, ids in enumerate(encoded)
    ]
    assert (
        sorted(map(tuple, token_file_output(spark, str(folder)).collect())) == expected
    )

    encoded = [expected_ids(WORDS, text, 1) for text in texts]
    chunks = retrieval_packing(spark, str(folder)).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, encoded))
    for chunk in chunks:
        assert chunk.ids_crc32 == checksum(
            encoded[chunk.doc_id][chunk.start :][: chunk.length]
        )

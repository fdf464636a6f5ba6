from __future__ import annotations

from collections import Counter
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.llm.chain import LinearChain
from forecourt.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from forecourt.llm.queries import language_id
from tests.llm.support import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset

LABELLED = [
    (n, generate_text(n, 80, lang), lang) for n, lang in enumerate([*SYLLABLES] * 40)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "xx"), (2, "12 34", "yy"), (3, "words", None)]
    return train_language_model(documents(spark, LABELLED + invalid_rows))


@pytest.mark.parametrize("length", [1, 2, 4, 7])
def test_forward_backward_matches_sum_over_all_paths(length):
    rng = np.random.default_rng(length)
    emissions = rng.random((length, 3))
    transitions = rng.random((3, 3))
    state_weights = np.zeros((length, 3))
    pair_weights = np.zeros((3, 3))
    for path in product(range(3), repeat=length):
        weight = (
            emissions[range(length), path].prod()
            * transitions[path[:-1], path[1:]].prod()
        )
        state_weights[range(length), path] += weight
        for pair in pairwise(path):
            pair_weights[pair] += weight
    chain = LinearChain.solve(emissions, transitions)
    assert chain.marginals() == pytest.approx(state_weights / state_weights[0].sum())
    assert chain.expected_transitions() == pytest.approx(
        pair_weights / state_weights[0].sum()
    )


@pytest.mark.parametrize(
    ("n_states", "evidence", "switching"),
    [(60, 3.0, 1e-3), (4, 0.3, 1e-3), (4, 0.001, 1e-9)],
)
def test_chunked_solver_matches_sequential_at_any_mixing_rate(
    n_states, evidence, switching
):
    rng = np.random.default_rng(0)
    emissions = np.exp(evidence * rng.normal(size=(2000, n_states)))
    emissions[0, 0] = 100
    transitions = np.eye(n_states) + switching * rng.random((n_states, n_states))

    def run_sequential_pass(emission_matrix, transition_matrix):
        messages = [np.ones(n_states)]
        for emission in emission_matrix[:-1]:
            next_message = (messages[-1] * emission) @ transition_matrix
            messages.append(next_message / next_message.sum())
        return np.array(messages)

    chain = LinearChain.solve(emissions, transitions)
    expected_backward = run_sequential_pass(emissions[::-1], transitions.T)[::-1]
    np.testing.assert_allclose(
        chain.forward, run_sequential_pass(emissions, transitions), rtol=1e-9
    )
    np.testing.assert_allclose(chain.backward, expected_backward, rtol=1e-9)


def test_code_switched_text_is_labelled_word_by_word(spark, model):
    mixed_text = f"{generate_text(500, 30, 'en')} 42 {generate_text(501, 12, 'es')}\n{generate_text(502, 58, 'de')}"
    result = collect_by_doc_id(
        identify_languages(documents(spark, [(1, mixed_text)]), model)
    )[1]
    assert list(map(tuple, result.spans)) == [
        ("en", 0, 30),
        ("es", 30, 12),
        ("de", 42, 58),
    ]
    assert (result.lang, result.score) == ("de", pytest.approx(0.58, abs=0.02))


def test_unknown_word_inherits_surrounding_language(model):
    texts = [
        f"{generate_text(1, 9, lang)} xyx {generate_text(2, 9, lang)}"
        for lang in SYLLABLES
    ]
    spans = model.identify(pa.array(texts)).field("spans").to_pylist()
    assert spans == [
        [{"lang": lang, "first_word": 0, "n_words": 19}] for lang in SYLLABLES
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, "12 ?! 🙂"), (2, "東"), *make_edge_case_rows()]
    results = identify_languages(documents(spark, rows), model).collect()
    assert Counter((row.doc_id, row.lang == "und") for row in results) == Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert model.languages == ["de", "en", "es"]
    assert all(0 <= row.score <= 1 for row in results)
    assert [row.lang for row in results if row.doc_id in (905, 2**62)] == ["en"] * 3


def test_filter_drops_other_languages_mixed_and_non_alphabetic_texts(spark, model):
    english_row = (1, generate_text(600, 50), "de")
    mixed_text = " ".join(
        generate_text(601, 30 + (lang == "en"), lang) for lang in SYLLABLES
    )
    docs_df = documents(
        spark,
        [
            english_row,
            (2, generate_text(602, 50, "es")),
            (3, mixed_text),
            (4, "123"),
            (5, None),
        ],
    )
    assert to_multiset(filter_by_language(docs_df, model), "doc_id") == {1: 1, 2: 1}
    assert to_multiset(filter_by_language(docs_df, model, ["en"])) == to_multiset(
        documents(spark, [english_row])
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = documents(spark, [])
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert tuple(identify_languages(documents(spark, [(1, "a")]), model).first()) == (
        1,
        "und",
        0,
        [],
    )


def test_held_out_documents_are_identified_without_their_labels(
    spark, datasets, tmp_path
):
    source_rows = pq.read_table(datasets / "sf0.01" / "documents.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row["lang"]
        for row in source_rows
        if crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    masked_rows = [
        row | {"lang": "xx"} if row["doc_id"] in held_out else row
        for row in source_rows
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    results = collect_by_doc_id(language_id(spark, str(tmp_path)))
    assert {
        doc_id for doc_id, row in results.items() if row.held_out
    } == held_out.keys()
    assert "xx" not in {row.lang_pred for row in results.values()}
    assert (
        np.mean(
            [results[doc_id].lang_pred == lang for doc_id, lang in held_out.items()]
        )
        > 0.95
    )

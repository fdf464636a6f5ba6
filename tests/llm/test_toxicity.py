"""Tests for toxicity scoring. The insults and their misspellings are synthetic."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.llm.queries import toxicity_scores
from forecourt.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)

INSULTS = ["blockwomble", "muckpudding", "fumbleskull"]


def make_text_with_word(seed: int, word: str) -> str:
    return f"{generate_text(seed, 15)} {word}, {generate_text(seed + 5000, 15)} {word}!"


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_text_with_word(n, INSULTS[n % 3] if n % 4 == 0 else "then"))
        for n in range(240)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (777, 1),
    ]
    edge_case_labels = [(doc_id, 0) for doc_id, _ in make_edge_case_rows()]
    return train_toxicity_model(
        documents(spark, rows + make_edge_case_rows()),
        labels(spark, label_rows + edge_case_labels),
    )


def test_model_generalizes_to_unseen_misspellings(model):
    words = [
        "BLOCKWOMBLE",
        "bl0ckwomble",
        "muckpuddding",
        "fumbleskul",
        "harmless",
        "then",
    ]
    scores = model.score(
        pa.array([make_text_with_word(1000 + n, word) for n, word in enumerate(words)])
    )
    assert [score >= 0.7 for score in scores.to_pylist()] == [True] * 4 + [False] * 2


def test_embeddings_and_softmax_are_both_trained(model):
    untrained = ToxicityModel.fit(pa.array([], pa.string()), np.zeros(0, bool))
    assert model.embeddings.any()
    assert not np.allclose(model.softmax, untrained.softmax, atol=0.01)


def test_edge_case_rows_score_as_non_toxic(spark, model):
    actual = score_toxicity(documents(spark, make_edge_case_rows()), model).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(0 <= row.score < 0.7 for row in actual)


def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b")])
    empty_df = documents(spark, [])
    model = train_toxicity_model(docs_df, labels(spark, [(1, 0), (2, 0)]))
    assert score_toxicity(docs_df, model).first().score == pytest.approx(0.25)
    assert (
        score_toxicity(
            empty_df, train_toxicity_model(empty_df, labels(spark, []))
        ).collect()
        == []
    )


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        ToxicityModel, "fit", lambda texts, is_toxic: Counter(is_toxic.tolist())
    )
    docs_df = documents(spark, [(n, "x" * (100 if n % 2 else 1)) for n in range(200)])
    labels_df = labels(spark, [(n, n % 2) for n in range(200)])
    assert train_toxicity_model(docs_df, labels_df, 20, bytes_per_class=750) == {
        False: 20,
        True: 7,
    }


def test_held_out_documents_are_classified_without_label_leakage(
    spark, datasets, tmp_path
):
    label_rows = pq.read_table(datasets / "sf0.1" / "labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row["toxic"]
        for row in label_rows
        if crc32(b"%d" % row["doc_id"]) % 3 == 1
    }
    flipped = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out)}
        for row in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        datasets / "sf0.1" / "documents.parquet"
    )
    actual = collect_by_doc_id(toxicity_scores(spark, str(tmp_path)))
    assert all(actual[doc_id].held_out for doc_id in held_out)
    confusion = Counter(
        (toxic, actual[doc_id].predicted) for doc_id, toxic in held_out.items()
    )
    assert confusion[1, 1] > 10 * (confusion[1, 0] + confusion[0, 1])

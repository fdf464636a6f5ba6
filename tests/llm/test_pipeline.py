from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    SYLLABLES,
    collect_by_doc_id,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset

DOCUMENTS = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
# The benchmark item and the password are synthetic test data.
ITEM = generate_text(700, 30)
SECRET = "password=made-up-0123456789"


def write_dataset(folder, rows: list[tuple]) -> str:
    records = [
        dict(zip(DOCUMENTS.names, (*row, "web", len(row[1] or "")))) for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENTS), folder / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), folder / "benchmark.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 15)
    ]
    dirty_rows = [
        (100, "12 34 !!", "en"),
        (101, clean_rows[0][1].upper(), "en"),
        (102, f"{generate_text(102, 60)} {ITEM}", "en"),
        (103, f"{generate_text(103, 60)} {SECRET} end", "en"),
    ]
    edge_case_rows = [
        (*row, None) for row in make_edge_case_rows() if row[0] not in (-(2**63), 909)
    ]
    folder = write_dataset(tmp_path, clean_rows + dirty_rows + edge_case_rows)
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        output_df = spark.read.parquet(f"{folder}/{name}")
        assert output_df.schema == docs_df.schema
        docs_df, dropped_ids[name] = output_df, set(
            to_multiset(docs_df, "doc_id") - to_multiset(output_df, "doc_id")
        )

    assert list(dropped_ids.values()) == [
        {100, 901, 902, 903, None},
        {101, 905},
        {102},
        set(),
    ]
    redacted_row = collect_by_doc_id(docs_df)[103]
    assert redacted_row.text == f"{generate_text(103, 60)} [SECRET] end"
    assert redacted_row.n_chars == len(redacted_row.text)
    assert to_multiset(
        corpus_pipeline.run(spark, folder).filter("start = 0"), "doc_id"
    ) == to_multiset(docs_df, "doc_id")


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(tmp_path, [])).collect() == []

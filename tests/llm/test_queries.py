"""Test every predefined query against empty and all-null tables."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.llm import queries

TABLES = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}
PER_DOCUMENT_QUERIES = [
    queries.suffix_array_dedup,
    queries.benchmark_decontamination,
    queries.secret_scan,
    queries.language_id,
    queries.retrieval_packing,
    queries.token_file_output,
    queries.toxicity_scores,
    queries.license_scan,
    queries.simhash_near_dedup,
]


@pytest.mark.parametrize("n_rows", [0, 2])
@pytest.mark.parametrize("query", [*PER_DOCUMENT_QUERIES, queries.embedding_neighbours])
def test_query_row_count_on_empty_and_all_null_tables(spark, tmp_path, query, n_rows):
    for name, columns in TABLES.items():
        null_table = pa.Table.from_pylist([{}] * n_rows, pa.schema(columns))
        pq.write_table(null_table, tmp_path / f"{name}.parquet")
    assert len(query(spark, str(tmp_path)).collect()) == n_rows * (
        query in PER_DOCUMENT_QUERIES
    )

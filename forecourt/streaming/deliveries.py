"""Streaming ingestion of delivery files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forecourt.plans.deliveries import load_good_lines
from forecourt.sources.deliveries import add_file_metadata, add_line_numbers
from forecourt.sources.tables import Table
from forecourt.streaming.runs import StreamRun, read_text_stream


def ingest_file_stream(
    folder: str,
    target: Table,
    quarantine: Table,
    run: StreamRun,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest each text file moved into ``folder`` exactly once, quarantining invalid lines."""

    def load_batch(batch_df: DataFrame, *tables: Table) -> None:
        load_good_lines(add_line_numbers(batch_df), *tables)

    text_df = read_text_stream(target.spark, folder, files_per_batch)
    return run.each_batch(
        add_file_metadata(text_df, folder), load_batch, target, quarantine
    )


def ingest_line_stream(
    lines_df: DataFrame, target: Table, quarantine: Table, run: StreamRun
) -> StreamingQuery:
    """Like ``ingest_file_stream``, but for numbered lines. Each file must arrive in one batch."""
    return run.each_batch(lines_df, load_good_lines, target, quarantine)

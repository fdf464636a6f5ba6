"""Bronze-to-silver streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.silver import to_silver
from forecourt.operators.skew import count_occurrences
from forecourt.plans.by_date import filter_by_dates
from forecourt.schemas import SALE_COLUMNS, STREAMED_SILVER
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import Table
from forecourt.streaming.runs import StreamRun


def append_silver_continuously(
    bronze_df: DataFrame, folder: str, run: StreamRun
) -> StreamingQuery:
    """Convert all bronze rows, even late ones, to silver and append to Parquet exactly once."""
    silver_df = to_silver(bronze_df).select(*STREAMED_SILVER.names)
    return run.start(silver_df.writeStream.format("parquet").option("path", folder))


def deduplicate_sales_continuously(
    bronze_df: DataFrame, seen: Table, run: StreamRun
) -> StreamingQuery:
    """Append the first occurrence of each sale to ``seen`` and drop later duplicates.

    Duplicates can arrive years later, so streaming state would grow without bound. Instead, each
    batch is deduplicated against the output table, filtered to the dates in that batch.
    """
    return run.each_batch(bronze_df.select(*SALE_COLUMNS), _append_new_sales, seen)


def _append_new_sales(sales: DataFrame, seen: Table) -> None:
    if not seen.exists():
        seen.append(sales.distinct())
        return
    existing_df = filter_by_dates(
        seen.read(), materialize(sales.select("date_id").distinct())
    )
    counts_df = count_occurrences(SALE_COLUMNS, arrived=sales, known=existing_df)
    seen.append(counts_df.filter(F.col("known") == 0).select(*SALE_COLUMNS))

"""Repair jobs for the bronze layer. Readers see the previous version until a job completes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from forecourt.audits.bronze import find_drifted_dates, find_recopied_dates
from forecourt.operators.joins import lookup_join
from forecourt.operators.skew import repeat_rows
from forecourt.plans.by_date import filter_by_dates, replace_dates
from forecourt.plans.ingest import load_timestamp, read_watermark, utc_now
from forecourt.schemas import BRONZE, SALE_COLUMNS
from forecourt.sources.sales import SaleSource
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.sources.tables import Table


@scratch_scope()
def repair_retries(bronze: Table) -> None:
    """Remove duplicates caused by retried runs, preserving duplicates that came from the source.

    For each sale, keep the rows from the slice with the most occurrences, breaking ties by earliest
    ``loaded_at``. Only dates present in multiple slices can be affected, so only they are shuffled.
    """
    bronze_df = bronze.read()
    recopied_dates = materialize(find_recopied_dates(bronze_df))
    rank_window = Window.partitionBy(*SALE_COLUMNS).orderBy(
        F.desc("copies"), "loaded_at"
    )
    deduplicated_df = (
        lookup_join(bronze_df, recopied_dates, "date_id", "semi")
        .groupBy(*BRONZE.names)
        .agg(F.count("*").alias("copies"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") == 1)
        .drop("rank")
    )
    replace_dates(
        bronze, recopied_dates, repeat_rows(deduplicated_df, "copies"), "repair"
    )


@scratch_scope()
def resync(source: SaleSource, bronze: Table, control: Table) -> datetime:
    """Reload the dates at or below the watermark where bronze differs from the source.

    This picks up late-arriving rows, updates and deletes without advancing the watermark. Returns
    the ``loaded_at`` timestamp of the reloaded rows.
    """
    watermark = read_watermark(control)
    source_df = source.between(None, watermark)
    drifted_dates = materialize(find_drifted_dates(source_df, bronze.read(), watermark))
    loaded_at = utc_now()
    reloaded_df = filter_by_dates(source_df, drifted_dates).withColumn(
        "loaded_at", load_timestamp(loaded_at)
    )
    replace_dates(bronze, drifted_dates, reloaded_df, "resync")
    return loaded_at

"""Bronze consistency checks and reconciliation against the source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import is_at_or_below_watermark
from forecourt.functions.values import checksum, row_hash, sum_or_zero
from forecourt.operators.frames import union_all
from forecourt.operators.joins import lookup_join
from forecourt.operators.running import running_max, with_running_totals
from forecourt.operators.sizes import materialize_if_large
from forecourt.operators.skew import count_occurrences
from forecourt.schemas import BRONZE, ID_COLUMNS, SALE_COLUMNS
from forecourt.sources.scratch import materialize


def find_recopied_dates(bronze: DataFrame) -> DataFrame:
    """Return date ids found in multiple slices. Only their rows can have been ingested twice."""
    is_recopied = (F.min("loaded_at") < F.max("loaded_at")).alias("is_recopied")
    return (
        bronze.groupBy("date_id")
        .agg(is_recopied)
        .filter("is_recopied")
        .select("date_id")
    )


def find_drifted_dates(
    source: DataFrame,
    target: DataFrame,
    watermark: str | None,
    columns: Sequence[str] = SALE_COLUMNS,
) -> DataFrame:
    """Return date ids up to the watermark where source and target differ, counting duplicates.

    Each side is aggregated to a row count and a 64-bit checksum per date, so no sales rows are
    shuffled.
    """

    def summarize_by_date(sales: DataFrame, sign: int) -> DataFrame:
        return (
            sales.filter(is_at_or_below_watermark(watermark))
            .groupBy("date_id")
            .agg(
                (F.count("*") * sign).alias("rows"),
                (checksum(row_hash(columns)) * sign).alias("checksum"),
            )
        )

    has_drift = (F.sum("rows") != 0) | (F.sum("checksum") != 0)
    signed_totals = (
        summarize_by_date(source, 1)
        .union(summarize_by_date(target, -1))
        .groupBy("date_id")
    )
    return (
        signed_totals.agg(has_drift.alias("differs"))
        .filter("differs")
        .select("date_id")
    )


def find_missing_rows(
    source: DataFrame, bronze: DataFrame, watermark: str | None
) -> DataFrame:
    """Return distinct source rows missing from bronze that no later incremental load will ingest.

    ``cause`` is ``undated`` if the date id is null, ``differs`` if bronze has a row with the same
    four ids, and otherwise ``late`` (a late-arriving row).
    """
    is_skipped = F.isnull("date_id") | is_at_or_below_watermark(watermark)
    ingested = bronze.filter(is_skipped)
    row_counts = count_occurrences(
        SALE_COLUMNS, in_source=source.filter(is_skipped), in_bronze=ingested
    )
    missing_count = (F.col("in_source") - F.col("in_bronze")).alias("missing_copies")
    missing = materialize(
        row_counts.select(*SALE_COLUMNS, missing_count).filter("missing_copies > 0")
    )

    id_counts = count_occurrences(ID_COLUMNS, missing=missing, copied=ingested)
    matched_ids = id_counts.filter("missing > 0 AND copied > 0").select(*ID_COLUMNS)
    id_lookup = materialize_if_large(
        matched_ids.withColumn("has_namesake", F.lit(True))
    )
    cause = F.when(F.isnull("date_id"), "undated").when(
        F.col("has_namesake"), "differs"
    )
    return lookup_join(missing, id_lookup, ID_COLUMNS, null_safe=True).select(
        *missing.columns, cause.otherwise("late").alias("cause")
    )


def audit_slices(bronze: DataFrame, watermark: str | None) -> DataFrame:
    """Report each slice's date range, rows duplicated from earlier slices and completion status."""
    date_counts = materialize_if_large(
        bronze.groupBy("loaded_at", "date_id").agg(F.count("*").alias("rows"))
    )
    duplicate_candidates = lookup_join(
        bronze, find_recopied_dates(date_counts), "date_id", "semi"
    )
    slices = (
        union_all([date_counts, _count_duplicate_copies(duplicate_candidates)])
        .groupBy("loaded_at")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            F.min("date_id").alias("min_date_id"),
            F.max("date_id").alias("max_date_id"),
            sum_or_zero("copies").alias("recopied_rows"),
        )
    )
    with_prior_max, _ = with_running_totals(
        slices, ["loaded_at"], reached=running_max("max_date_id")
    )
    overlaps = F.coalesce(F.col("min_date_id") <= F.col("reached"), F.lit(False))
    is_unfinished = (
        F.lit(True) if watermark is None else F.col("max_date_id") > watermark
    )
    return with_prior_max.select(
        *slices.columns,
        overlaps.alias("overlaps_earlier"),
        is_unfinished.alias("is_unfinished"),
    )


def _count_duplicate_copies(bronze: DataFrame) -> DataFrame:
    """Count the ``copies`` of each sale per slice, excluding the first slice that contains it."""
    return (
        bronze.groupBy(*BRONZE.names)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "first_loaded_at",
            F.min("loaded_at").over(Window.partitionBy(*SALE_COLUMNS)),
        )
        .filter(F.col("loaded_at") > F.col("first_loaded_at"))
        .select("loaded_at", "copies")
    )

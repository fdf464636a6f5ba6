"""Incremental ingestion from the source into bronze.

The watermark is the highest date id considered ingested. A run copies the slice above it and then
commits by advancing it, so any bronze rows above the watermark are uncommitted rows from an
interrupted run. Date ids are compared as strings. Late-arriving rows at or below the watermark are
not copied; ``forecourt.plans.bronze.resync`` picks those up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import is_above_watermark, is_at_or_below_watermark
from forecourt.operators.frames import create_local_df, max_value
from forecourt.plans.by_date import find_folders_above_watermark
from forecourt.schemas import TIMESTAMP, WATERMARK
from forecourt.sources.sales import SaleSource
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import Table


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in ``loaded_at``."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def load_timestamp(loaded_at: datetime) -> Column:
    """Build a ``loaded_at`` literal that is independent of time zone settings."""
    return F.lit(loaded_at.isoformat()).cast(TIMESTAMP)


@dataclass(frozen=True)
class Slice:
    """The date id range copied by one run, from ``after`` (exclusive) to ``through`` (inclusive)."""

    after: str | None
    through: str
    loaded_at: datetime = field(default_factory=utc_now)

    def rows(self, source: SaleSource) -> DataFrame:
        """Read this slice from the source and add bronze's ``loaded_at`` column."""
        sales = source.between(self.after, self.through)
        return sales.withColumn("loaded_at", load_timestamp(self.loaded_at))


def get_watermark(control_df: DataFrame) -> str | None:
    """Return the maximum ``last_load``, or None (no lower bound) if there is none."""
    latest_row = control_df.orderBy(F.desc_nulls_last("last_load")).first()
    return latest_row.last_load if latest_row else None


def read_watermark(control: Table, version: int | None = None) -> str | None:
    """Read the watermark from the control table at ``version``, by default the current one."""
    return get_watermark(control.read(version))


def ingest(
    source: SaleSource, bronze: Table, control: Table, append_only: bool = False
) -> Slice | None:
    """Copy new source rows to bronze, advance the watermark and return the copied slice, if any.

    This is safe to retry after a failure at any point, because it overwrites uncommitted rows from
    interrupted runs. With ``append_only``, those rows are kept, so a retry can leave duplicates in
    bronze.
    """
    copied_slice = copy_new_rows(source, bronze, control, append_only)
    if copied_slice:
        _advance_watermark(control, copied_slice)
    return copied_slice


def copy_new_rows(
    source: SaleSource, bronze: Table, control: Table, append_only: bool = False
) -> Slice | None:
    """Run the first step of ``ingest``: write the slice without advancing the watermark.

    The upper bound is read once, before copying; rows that arrive above it wait for the next run.
    """
    watermark = read_watermark(control)
    return _copy(
        source, bronze, watermark, source.greatest_date_id(watermark), append_only
    )


def backfill(
    source: SaleSource, bronze: Table, control: Table, dates_per_run: int = 365
) -> Iterator[Slice]:
    """Backfill bronze in bounded runs, yielding each slice once its watermark is committed.

    An interruption during or between runs loses no data: the next call resumes from the watermark.
    """
    if dates_per_run < 1:
        raise ValueError("a run must take at least one date")
    watermark = read_watermark(control)
    backlog = source.between(watermark, source.greatest_date_id(watermark))
    dates = materialize(backlog.select("date_id").distinct())

    def copy_next_slice(after: str | None, append_only: bool) -> Slice | None:
        next_dates = (
            dates.filter(is_above_watermark(after))
            .orderBy("date_id")
            .limit(dates_per_run)
        )
        return _copy(
            source, bronze, after, max_value(next_dates, "date_id"), append_only
        )

    # Only the first run needs to check for uncommitted rows, since it removes them all.
    copied_slice = copy_next_slice(watermark, append_only=False)
    while copied_slice:
        _advance_watermark(control, copied_slice)
        yield copied_slice
        copied_slice = copy_next_slice(copied_slice.through, append_only=True)


def _copy(
    source: SaleSource,
    bronze: Table,
    after: str | None,
    through: str | None,
    append_only: bool,
) -> Slice | None:
    """Atomically write the slice, if any, and remove uncommitted rows unless ``append_only``."""
    new_slice = None if through is None else Slice(after, through)
    folders = [] if append_only else find_folders_above_watermark(bronze, after)
    df = bronze.read_paths(folders).filter(is_at_or_below_watermark(after))
    if new_slice:
        df = df.unionByName(new_slice.rows(source))
    if new_slice or folders:
        bronze.replace_folders(folders, df, "ingest")
    return new_slice


def _advance_watermark(control: Table, copied_slice: Slice) -> None:
    control.replace(
        create_local_df(control.spark, [[copied_slice.through]], WATERMARK), "advance"
    )

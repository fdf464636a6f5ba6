"""Monthly table partitioning, with selective reads and overwrites by date.

A ``dates`` filter always has one column of distinct date ids or date keys. Nulls match no rows.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import OTHER_PERIOD, is_above_watermark, period
from forecourt.operators.frames import union_all, with_source_position
from forecourt.operators.joins import lookup_join
from forecourt.operators.running import running_sum, with_running_totals
from forecourt.operators.sizes import fits_one_task, rebalance_by, is_plain_scan
from forecourt.schemas import INT, SALE_DATE, STRING, build_schema
from forecourt.session import MAX_OPEN_FILES
from forecourt.sources.files import escape_glob
from forecourt.sources.scratch import scratch_scope
from forecourt.sources.tables import Table

# Bounds on the rows per write task. The target shrinks toward the minimum to avoid idle cores.
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 10_000_000
FEW_FILES_PER_MONTH = 3


def partition_by_month(table: Table) -> Table:
    """Return a table handle that writes sales to one ``period`` partition per month.

    Input already clustered by month, such as another monthly partitioned table, is written without
    a shuffle. Other input is shuffled by month first, so that tasks do not each write a small file
    to every partition. Rows are not sorted, so large months need no extra memory.
    """

    def prepare_write(sales: DataFrame) -> DataFrame:
        with_period = sales.withColumn("period", period())
        return (
            with_period
            if _is_clustered_by_month(sales)
            else rebalance_by(with_period, "period")
        )

    return table.partitioned_by("period", prepare_write, unsorted=True)


def partition_facts_by_month(table: Table, date_dim: DataFrame) -> Table:
    """Like ``partition_by_month``, but for facts, looking up each month in ``date_dim``."""

    def prepare_write(facts: DataFrame) -> DataFrame:
        period_lookup = date_dim.select(SALE_DATE.key, period().alias("period"))
        with_period = lookup_join(facts, period_lookup, SALE_DATE.key).fillna(
            OTHER_PERIOD, "period"
        )
        return rebalance_by(with_period, "period")

    return table.partitioned_by("period", prepare_write, unsorted=True)


def period_of(folder: str) -> str | None:
    """Parse the period from a folder path, or return None if unpartitioned (e.g. adopted data)."""
    match = re.search(rf"/period=(\d{{4}}-\d\d|{OTHER_PERIOD})$", folder)
    return match and match[1]


@scratch_scope()
def compact(table: Table) -> None:
    """Compact a sales table into monthly partitions of large, date-sorted files."""
    base_version = table.version()
    df = table.read_paths(base_version.paths)
    staged_paths = table.partitioned_by("period", _repartition_by_date_range).stage(df)
    expected = df.count()
    written = table.read_paths(staged_paths).count()
    if written != expected:
        raise RuntimeError(
            f"compaction wrote {written} of {expected} rows; nothing was published"
        )
    table.publish(staged_paths, "compact", base_version)


def read_with_period(table: Table) -> DataFrame:
    """Read a freshly compacted table with its ``period`` column, enabling partition pruning."""
    reader = table.spark.read.schema(build_schema(table.schema, period=STRING))
    return reader.parquet(escape_glob(table.location()))


def filter_by_dates(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Filter ``df`` to ``dates``, skipping Parquet files outside their min/max range."""
    (date_col,) = dates.columns
    min_date, max_date = dates.agg(F.min(date_col), F.max(date_col)).first()
    return lookup_join(
        df.filter(F.col(date_col).between(min_date, max_date)), dates, date_col, "semi"
    )


def find_folders_for_dates(table: Table, dates: DataFrame) -> list[str]:
    """Return the table's folders that contain rows for any of ``dates``."""
    return table.folders_holding(lambda df: filter_by_dates(df, dates))


def find_folders_above_watermark(table: Table, watermark: str | None) -> list[str]:
    """Return the folders that contain sales above the watermark.

    Partitions entirely above or below it are classified by name, without listing their files.
    """
    paths = table.version().paths
    paths_above = []
    paths_to_scan = []
    for path in paths:
        month = (period_of(path) or OTHER_PERIOD).replace("-", "")
        if month == OTHER_PERIOD:
            paths_to_scan.append(path)
        elif watermark is None or f"DT{month}01" > watermark:
            paths_above.append(path)
        elif f"DT{month}31" > watermark:
            paths_to_scan.append(path)
    matching_paths = {
        *paths_above,
        *table.folders_holding(
            lambda sales: sales.filter(is_above_watermark(watermark)), paths_to_scan
        ),
    }
    return [path for path in paths if path in matching_paths]


def replace_dates(
    table: Table, dates: DataFrame, new_df: DataFrame, operation: str
) -> None:
    """Overwrite the rows for ``dates`` with ``new_df``, rewriting only the affected folders.

    If ``dates`` is empty, nothing is published.
    """
    folders = find_folders_for_dates(table, dates)
    if folders or not dates.isEmpty():
        unchanged_df = lookup_join(
            table.read_paths(folders), dates, dates.columns, "anti"
        )
        table.replace_folders(folders, union_all([unchanged_df, new_df]), operation)


def _is_clustered_by_month(sales: DataFrame) -> bool:
    """Return whether a write with no shuffle would produce few or large files, and few per task.

    This counts date ids per input partition, which is only worthwhile for a large, plain scan. The
    result only affects the write strategy: the table contents are the same either way.
    """
    if fits_one_task(sales) or not is_plain_scan(sales):
        return False
    by_task_and_date = sales.select(
        F.spark_partition_id().alias("task"), "date_id"
    ).groupBy("task", "date_id")
    file_stats = (
        by_task_and_date.count()
        .groupBy("task", period().alias("period"))
        .agg(F.sum("count").alias("rows"))
    )
    file_count, month_count, row_count, peak_open_files = (
        file_stats.withColumn("open", F.count("*").over(Window.partitionBy("task")))
        .agg(F.count("*"), F.count_distinct("period"), F.sum("rows"), F.max("open"))
        .first()
    )
    if not file_count or peak_open_files >= MAX_OPEN_FILES:
        return False
    return file_count <= max(
        FEW_FILES_PER_MONTH * month_count, row_count / MIN_ROWS_PER_TASK
    )


def _repartition_by_date_range(sales: DataFrame) -> DataFrame:
    """Add ``period`` and range-partition the sales by date into evenly sized, sorted partitions.

    Boundaries come from per-date row counts, which scan one column, whereas ``repartitionByRange``
    would scan all columns for its sample. A date with very many sales spans several partitions.
    """
    sort_cols = ["period", "date_id"]
    counts = sales.groupBy("date_id").agg(
        F.count("*").alias("_rows"), period().alias("period")
    )
    offsets, grand_totals = with_running_totals(
        counts, sort_cols, _start=running_sum("_rows")
    )
    row_count = grand_totals["_start"]
    cores = sales.sparkSession.sparkContext.defaultParallelism
    rows_per_task = min(
        max(math.ceil(row_count / cores), MIN_ROWS_PER_TASK), MAX_ROWS_PER_TASK
    )

    position = F.col("_start") + F.pmod(F.xxhash64("_place"), "_rows")
    # A live source may have gained dates since the count. Those rows go to the first partition.
    return (
        lookup_join(
            with_source_position(sales, "_place"), offsets, "date_id", null_safe=True
        )
        .repartitionById(
            math.ceil(row_count / rows_per_task) or 1,
            (position / rows_per_task).cast(INT),
        )
        .select(*sales.columns, F.coalesce("period", period()).alias("period"))
        .sortWithinPartitions(*sort_cols)
    )

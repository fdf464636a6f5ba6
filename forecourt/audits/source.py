"""Profiling and pre-load checks for the source table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import (
    calendar_date,
    is_above_watermark,
    is_at_or_below_watermark,
)
from forecourt.functions.values import all_not_null, sum_or_zero
from forecourt.operators.frames import create_local_df, union_all
from forecourt.schemas import (
    ID_COLUMNS,
    NUMERIC_COLUMNS,
    SALE,
    STRING,
    STRING_COLUMNS,
    build_schema,
)

# A frequent-items sketch tracking m ids has a maximum error of factor / m, as a fraction of rows.
SKETCH_ERROR_FACTOR = 3.5


def profile_columns(sales: DataFrame) -> DataFrame:
    """Profile each sales column: null, empty-string and exact distinct counts, plus min and max.

    String and numeric columns take one scan each, and only their distinct values are shuffled.
    """

    def count_values(columns: tuple[str, ...], value_column: str) -> DataFrame:
        unpivoted = sales.unpivot([], columns, "column_name", value_column)
        return unpivoted.groupBy("column_name", value_column).agg(
            F.count("*").alias("rows")
        )

    string_counts = count_values(STRING_COLUMNS, "text")
    numeric_counts = count_values(NUMERIC_COLUMNS, "number")
    # Placeholders don't affect the counts, but give each column a result even for an empty table.
    placeholders = create_local_df(
        sales.sparkSession, zip(SALE.names), build_schema(column_name=STRING)
    )
    has_value = F.isnotnull("text") | F.isnotnull("number")
    return (
        union_all([string_counts, numeric_counts, placeholders])
        .groupBy("column_name")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero(F.when(~has_value, F.col("rows"))).alias("null_count"),
            sum_or_zero(F.when(F.col("text") == "", F.col("rows"))).alias(
                "empty_count"
            ),
            F.count_if(has_value).alias("distinct_count"),
            F.coalesce(F.min("text"), F.min("number").cast(STRING)).alias("min_value"),
            F.coalesce(F.max("text"), F.max("number").cast(STRING)).alias("max_value"),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def date_ids(sales: DataFrame) -> DataFrame:
    """Parse each date id and count its rows with missing or mismatched date parts."""
    date_parts = ["sale_day", "sale_month", "sale_year"]
    date = F.col("calendar_date")
    row_count = F.col("rows")
    is_mismatch = F.array(*date_parts) != F.array(
        F.dayofmonth(date), F.month(date), F.year(date)
    )
    mismatch_count = sum_or_zero(
        F.when(all_not_null(date_parts) & is_mismatch, row_count)
    )
    return (
        sales.groupBy("date_id", *date_parts)
        .agg(F.count("*").alias("rows"))
        .withColumn("calendar_date", calendar_date())
        .groupBy("date_id", "calendar_date")
        .agg(
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(F.when(~all_not_null(date_parts), row_count)).alias(
                "incomplete_rows"
            ),
            F.when(date.isNotNull(), mismatch_count).alias("mismatch_rows"),
        )
    )


def get_load_status(
    source: DataFrame, bronze: DataFrame, watermark: str | None
) -> DataFrame:
    """Return a one-row summary of the incremental load's progress and backlog."""
    date_counts = source.groupBy("date_id").agg(F.count("*").alias("rows"))
    uncommitted = bronze.filter(is_above_watermark(watermark)).agg(
        F.count("*").alias("leftovers")
    )
    row_count = F.col("rows")
    return union_all([date_counts, uncommitted]).agg(
        F.lit(watermark).cast(STRING).alias("last_load"),
        F.max("date_id").alias("max_date"),
        sum_or_zero(F.when(is_above_watermark(watermark), row_count)).alias(
            "pending_rows"
        ),
        sum_or_zero(F.when(is_at_or_below_watermark(watermark), row_count)).alias(
            "covered_rows"
        ),
        sum_or_zero(F.when(F.isnull("date_id"), row_count)).alias("undated_rows"),
        F.count_if(is_above_watermark(watermark)).alias("pending_dates"),
        sum_or_zero("leftovers").alias("leftover_rows"),
    )


def find_skewed_keys(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return ids that occur in at least ``min_share`` of all rows, and possibly a few just below.

    A single scan builds a fixed-size frequent-items sketch per column, so the long tail of ids is
    never shuffled. A sketch may overestimate an id's share by less than ``min_share / 20``, but it
    never underestimates it.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(SKETCH_ERROR_FACTOR * 20 / min_share)
    sketches = (
        F.expr(f"approx_top_k({name}, {top_k}, {max_tracked})").alias(name)
        for name in ID_COLUMNS
    )
    is_skewed = F.try_divide("estimated_rows", "total_rows") >= min_share
    return (
        sales.agg(F.count("*").alias("total_rows"), *sketches)
        .unpivot("total_rows", list(ID_COLUMNS), "column_name", "top")
        .select(
            "column_name",
            F.inline("top").alias("id_value", "estimated_rows"),
            "total_rows",
        )
        .filter(F.isnotnull("id_value") & is_skewed)
    )

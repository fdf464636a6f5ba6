"""Expressions for date ids: strings like ``DT20240630``, which the source does not validate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER_PERIOD = "other"
# 0001-01-01. Spark would also accept year 0.
MIN_DATE_DIGITS = 1_01_01


def date_digits(column: str = "date_id") -> Column:
    """Extract a date id's digits as an integer; null unless it is ``DT`` plus exactly 8 digits."""
    date_id = F.col(column)
    # Pad both ends with a zero so that signs and whitespace fail the cast like other non-digits.
    padded = F.concat(F.lit("0"), date_id.substr(3, 8), F.lit("0")).try_cast("int")
    return F.when(
        date_id.startswith("DT") & (F.octet_length(date_id) == 10),
        (padded / 10).cast("int"),
    )


def date_id_from_digits(digits: Column) -> Column:
    """Format an integer as a date id. This is the inverse of ``date_digits``."""
    return F.concat(F.lit("DT"), F.lpad(digits.cast("string"), 8, "0"))


def calendar_date(column: str = "date_id") -> Column:
    """Parse a date id into a date; null unless it is exactly ``DT`` plus a valid yyyyMMdd."""
    date_id = F.col(column)
    iso_date = F.concat_ws(
        "-", date_id.substr(3, 4), date_id.substr(7, 2), date_id.substr(9, 2)
    )
    return F.when(date_digits(column) >= MIN_DATE_DIGITS, iso_date.try_cast("date"))


def date_id_from_date(date: Column) -> Column:
    """Format a date as a date id."""
    return F.concat(F.lit("DT"), F.translate(date.cast("string"), "-", ""))


def month_label(date: Column) -> Column:
    """Format a date as yyyy-MM."""
    return date.cast("string").substr(1, 7)


def period(column: str = "date_id") -> Column:
    """Return the month of a date id as yyyy-MM, or ``other`` if the id is invalid."""
    return F.coalesce(month_label(calendar_date(column)), F.lit(OTHER_PERIOD))


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return F.date_sub(date, F.weekday(date))


def month_number(date: Column) -> Column:
    """Return months since the start of year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def year_and_month(column: str) -> list[Column]:
    """Split a month number column into ``calendar_year`` and ``calendar_month``."""
    return [
        F.floor(F.col(column) / 12).cast("int").alias("calendar_year"),
        (F.col(column) % 12 + 1).cast("int").alias("calendar_month"),
    ]


def is_above_watermark(watermark: str | None) -> Column:
    """Check whether the date id is above the watermark. If there is none, any non-null id is."""
    return (
        F.col("date_id").isNotNull()
        if watermark is None
        else F.col("date_id") > watermark
    )


def is_at_or_below_watermark(watermark: str | None) -> Column:
    """Check whether the date id is at or below the watermark."""
    return F.lit(False) if watermark is None else F.col("date_id") <= watermark

"""Interface to the operational sales source for incremental loads."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import is_above_watermark, is_at_or_below_watermark
from forecourt.schemas import SALE, conform_to_schema


class SaleSource(Protocol):
    """A sales source that is read by date id range. A bound of None sorts before every string."""

    def greatest_date_id(self, after: str | None = None) -> str | None:
        """Return the maximum date id greater than ``after``, or None if there is none."""

    def between(self, after: str | None, through: str | None) -> DataFrame:
        """Return the sales where ``after < date_id <= through``."""


class DataFrameSource:
    """A ``SaleSource`` backed by any DataFrame with the sale columns.

    Both methods filter on the date id, so predicate pushdown skips older Parquet row groups.
    """

    def __init__(self, rows: DataFrame):
        self.rows = conform_to_schema(rows, SALE)

    def greatest_date_id(self, after: str | None = None) -> str | None:
        return (
            self.rows.filter(is_above_watermark(after)).agg(F.max("date_id")).first()[0]
        )

    def between(self, after: str | None, through: str | None) -> DataFrame:
        return self.rows.filter(
            is_above_watermark(after) & is_at_or_below_watermark(through)
        )

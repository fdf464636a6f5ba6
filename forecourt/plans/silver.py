"""Build and refresh the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.silver import validate_sales, to_silver
from forecourt.plans.by_date import replace_dates
from forecourt.schemas import SALE, conform_to_schema
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.sources.tables import Table


def bronze_to_silver(bronze_df: DataFrame) -> DataFrame:
    """Conform bronze rows to the sale schema and add the derived silver columns."""
    return to_silver(conform_to_schema(bronze_df, SALE))


def build_silver(bronze_df: DataFrame, silver: Table) -> None:
    """Overwrite silver with all bronze rows plus the derived columns."""
    silver.replace(bronze_to_silver(bronze_df), "build")


@scratch_scope()
def refresh_silver(sales: DataFrame, silver: Table) -> None:
    """Overwrite the silver rows for each date in ``sales``, leaving other dates unchanged.

    New rows record the published version number in the ``refreshed_in`` audit column.
    """
    dated_df = conform_to_schema(sales, SALE).filter(F.isnotnull("date_id"))
    dates_df = materialize(dated_df.select("date_id").distinct())
    refreshed_df = to_silver(dated_df).withColumn(
        "refreshed_in", F.lit(silver.version().number + 1)
    )
    replace_dates(silver, dates_df, refreshed_df, "refresh")


def clean_silver(bronze_df: DataFrame, target: Table, quarantine: Table) -> None:
    """Overwrite ``target`` with valid, deduplicated sales and ``quarantine`` with rejected rows."""
    validated_df = validate_sales(conform_to_schema(bronze_df, SALE))
    target.write_split(validated_df, F.isnotnull("reject_reason"), quarantine, "clean")

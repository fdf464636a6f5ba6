"""A container for the star schema's fact and dimension DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import calendar_date, month_number
from forecourt.functions.values import all_not_null
from forecourt.operators.dimensions import Dimensions
from forecourt.operators.facts import with_dimension_attributes
from forecourt.schemas import ADDITIVE_MEASURES, SALE_DATE, WIDE


@dataclass(frozen=True)
class StarSchema:
    """The fact table and its four dimensions."""

    facts: DataFrame
    dimensions: Dimensions

    def wide(self) -> DataFrame:
        """Denormalize the facts with dimension ids and attributes, null for unmatched keys."""
        lookups = {
            d: dim_df.select(*d.schema.names) for d, dim_df in self.dimensions.items()
        }
        return with_dimension_attributes(self.facts, lookups).select(*WIDE.names)

    def facts_by(
        self,
        attributes: Sequence[str],
        where: Column | None = None,
        keep_unlabelled: bool = False,
    ) -> DataFrame:
        """Return revenue, units and dimension ``attributes`` for the facts matching ``where``.

        Only dimensions containing the ``attributes`` are joined. Besides stored columns, attributes
        may be ``calendar_date``, ``calendar_year``, ``calendar_quarter`` and ``month_number``,
        which are derived once per date rather than per fact. Facts with a null attribute are
        dropped unless ``keep_unlabelled`` is set.
        """
        enriched_dims = self.dimensions | {
            SALE_DATE: _with_calendar_columns(self.dimensions[SALE_DATE])
        }
        lookups = {}
        for dimension, dim_df in enriched_dims.items():
            if columns := [name for name in attributes if name in dim_df.columns]:
                lookup_df = (
                    dim_df if keep_unlabelled else dim_df.filter(all_not_null(columns))
                )
                lookups[dimension] = lookup_df.select(dimension.key, *columns)
        facts = self.facts if where is None else self.facts.filter(where)
        how = "left" if keep_unlabelled else "inner"
        return with_dimension_attributes(facts, lookups, how).select(
            *attributes, *ADDITIVE_MEASURES
        )


def _with_calendar_columns(dates: DataFrame) -> DataFrame:
    date_col = F.col("calendar_date")
    return dates.withColumn("calendar_date", calendar_date()).withColumns(
        {
            "calendar_year": F.year(date_col),
            "calendar_quarter": F.quarter(date_col),
            "month_number": month_number(date_col),
        }
    )

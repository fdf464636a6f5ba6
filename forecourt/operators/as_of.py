"""As-of joins that match each sale to the dimension version in effect on the sale date.

A range join would pair every sale with all versions of its member. Instead, each member's versions
(at most one per date) are collected into a sorted array. Each sale joins to that single row and
binary searches the array, which avoids both sorting the sales and join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sales import revenue_per_unit
from forecourt.operators.dimensions import Dimensions
from forecourt.operators.frames import max_value
from forecourt.operators.joins import lookup_join_all
from forecourt.operators.sizes import fits_broadcast
from forecourt.operators.skew import materialize_sample
from forecourt.schemas import ADDITIVE_MEASURES, HISTORY_FACT, ID_COLUMNS, Dimension
from forecourt.sources.scratch import materialize


def with_versions_as_of(sales: DataFrame, histories: Dimensions) -> DataFrame:
    """Add the version in effect on the sale date and the latest version for each dimension.

    Each history contains the member id, ``valid_from`` and any other columns. All columns except
    the id are added as structs such as ``dealer_then`` and ``dealer_now``, which are null if no
    version matches.
    """
    timelines = {
        d: materialize(_build_timelines(versions, d))
        for d, versions in histories.items()
    }
    needs_shuffle = not all(map(fits_broadcast, timelines.values()))
    sample = (
        materialize_sample(sales, {d.id for d in timelines}) if needs_shuffle else None
    )
    # Search and drop each array right after its join, or the next shuffle would copy it per sale.
    for dimension, timeline_df in timelines.items():
        joined = lookup_join_all(
            sales, [(timeline_df.drop("length"), dimension.id)], sample=sample
        )
        sales = _binary_search_version(
            joined, dimension, longest=max_value(timeline_df, "length") or 0
        )
    return sales


def with_names_as_of(
    sales: DataFrame, versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add the name in effect on the sale date (``name_then``) and the latest one (``name_now``)."""
    names = versions.select(*dimension.member_columns, "valid_from")
    return with_versions_as_of(sales, {dimension: names}).select(
        *sales.columns,
        F.col(f"{dimension.name}_then")[dimension.attribute].alias("name_then"),
        F.col(f"{dimension.name}_now")[dimension.attribute].alias("name_now"),
    )


def build_history_facts(sales: DataFrame, histories: Dimensions) -> DataFrame:
    """Build one fact per sale, with the branch and dealer version keys as of the sale date."""
    version_keys = {
        d: df.select(d.id, "valid_from", "version_key") for d, df in histories.items()
    }
    return (
        with_versions_as_of(sales.select(*ID_COLUMNS, *ADDITIVE_MEASURES), version_keys)
        .withColumns(
            {
                f"{d.name}_version_key": F.col(f"{d.name}_then.version_key")
                for d in version_keys
            }
        )
        .withColumn("revenue_per_unit", revenue_per_unit())
        .select(*HISTORY_FACT.names)
    )


def _build_timelines(versions: DataFrame, dimension: Dimension) -> DataFrame:
    version = F.struct("valid_from", *versions.drop(dimension.id, "valid_from").columns)
    return versions.groupBy(dimension.id).agg(
        F.sort_array(F.collect_list(version)).alias(f"{dimension.name}_timeline"),
        F.count("*").alias("length"),
    )


def _binary_search_version(
    sales: DataFrame, dimension: Dimension, longest: int
) -> DataFrame:
    """Find the last version starting on or before the sale date, one index bit per iteration."""
    timeline_col = f"{dimension.name}_timeline"
    match_index = F.col("_found")
    sales = sales.withColumn("_found", F.lit(-1))
    for bit in reversed(range(longest.bit_length())):
        probe_index = match_index + 2**bit
        has_started = F.get(timeline_col, probe_index).valid_from <= F.col("date_id")
        sales = sales.withColumn(
            "_found", F.when(has_started, probe_index).otherwise(match_index)
        )
    return sales.withColumns(
        {
            f"{dimension.name}_then": F.get(timeline_col, match_index),
            f"{dimension.name}_now": F.element_at(timeline_col, -1),
        }
    ).drop(timeline_col, "_found")

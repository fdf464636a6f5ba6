"""Preview conflicts and changes before a dimension merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.values import sum_or_zero
from forecourt.operators.dimensions import (
    Dimensions,
    latest_members,
    aggregate_member_spans,
)
from forecourt.operators.frames import union_all
from forecourt.operators.sizes import materialize_if_large
from forecourt.operators.skew import with_group_totals
from forecourt.schemas import RENAMABLE_DIMENSIONS, STRING, Dimension

_MEMBER_KEY_COLUMNS = ("dimension", "member_id")


def find_name_conflicts(sales: DataFrame) -> DataFrame:
    """Find branch and dealer ids with multiple names, with each name's date range and row count."""
    name_stats = union_all(
        aggregate_member_spans(sales.filter(F.isnotnull(dimension.id)), dimension)
        .groupBy(
            *_member_key_columns(dimension),
            F.col(dimension.attribute).alias("member_name"),
        )
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.min("first_date_id").alias("first_date_id"),
            F.max("last_date_id").alias("last_date_id"),
        )
        for dimension in RENAMABLE_DIMENSIONS
    )
    with_counts = with_group_totals(
        materialize_if_large(name_stats),
        _MEMBER_KEY_COLUMNS,
        {"name_count": F.count("*")},
    )
    return with_counts.filter(F.col("name_count") > 1).select(
        *_MEMBER_KEY_COLUMNS,
        "member_name",
        "name_count",
        "sale_rows",
        "first_date_id",
        "last_date_id",
    )


def preview_dimension_changes(silver: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Classify each id as ``new``, ``changed``, ``unchanged`` or ``absent`` from the sales."""
    incoming = (
        latest_members(silver, d).select(
            *_member_key_columns(d), _attribute_struct(d).alias("latest"), "sale_rows"
        )
        for d in dimensions
    )
    existing = (
        dim_df.select(
            *_member_key_columns(d),
            _attribute_struct(d).alias("stored"),
            F.col(d.key).alias("key"),
        )
        for d, dim_df in dimensions.items()
    )
    latest = F.max("latest")
    change_type = (
        F.when(F.min("key").isNull(), "new")
        .when(latest.isNull(), "absent")
        .when((F.min("stored") == latest) & (F.max("stored") == latest), "unchanged")
        .otherwise("changed")
    )
    return (
        union_all([*incoming, *existing])
        .filter(F.isnotnull("member_id"))
        .groupBy(*_MEMBER_KEY_COLUMNS)
        .agg(
            change_type.alias("change_type"),
            latest["value"].alias("new_attribute"),
            F.min("key").alias("stored_key"),
            sum_or_zero("sale_rows").alias("sale_rows"),
        )
    )


def _member_key_columns(dimension: Dimension) -> list[Column]:
    return [
        F.lit(dimension.name).alias("dimension"),
        F.col(dimension.id).alias("member_id"),
    ]


def _attribute_struct(dimension: Dimension) -> Column:
    """Wrap the attribute in a struct so that aggregates and comparisons treat null as a value."""
    value = (
        F.col(dimension.attribute) if dimension.attribute else F.lit(None).cast(STRING)
    )
    return F.struct(value.alias("value"))

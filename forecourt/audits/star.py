"""Star schema integrity checks and cross-layer reconciliation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.values import all_not_null, any_of, sum_or_zero
from forecourt.operators.facts import facts_of, with_dimension_attributes
from forecourt.operators.frames import create_local_df, union_all
from forecourt.operators.sizes import materialize_if_large
from forecourt.operators.skew import count_occurrences
from forecourt.operators.star import StarSchema
from forecourt.schemas import (
    FACT_KEYS,
    ADDITIVE_MEASURES,
    SALE_DATE,
    STRING,
    build_schema,
)

_LAYERS = ("source", "bronze", "fact")
_RECONCILED_METRICS = ("rows", "revenue")


def describe_tables(spark: SparkSession, table_names: Iterable[str]) -> DataFrame:
    """Return the data type, row count and null count of each column in the given catalog tables."""

    def describe_table(table_name: str) -> DataFrame:
        table = spark.table(table_name)
        column_stats = (
            F.struct(
                F.lit(table_name.rpartition(".")[2]).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(column)).alias("null_count"),
            )
            for column, data_type in table.dtypes
        )
        return table.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(map(describe_table, table_names))


def check_referential_integrity(star: StarSchema) -> DataFrame:
    """Count duplicate and null ids, unused members and orphaned facts for each dimension."""
    id_counts = (
        union_all(
            dim_df.select(F.lit(d.name).alias("dimension"), F.col(d.id).alias("id"))
            for d, dim_df in star.dimensions.items()
        )
        .groupBy("dimension", "id")
        .agg(F.count("*").alias("id_rows"))
    )
    # Placeholders don't affect the counts, but give each dimension a result even for empty tables.
    names = [[dimension.name] for dimension in star.dimensions]
    placeholders = create_local_df(
        star.facts.sparkSession, names, build_schema(dimension=STRING)
    )

    fact_count = F.col("facts")
    member_count = F.col("members")
    id_rows = F.col("id_rows")
    return (
        union_all([_compute_key_usage(star), id_counts, placeholders])
        .groupBy("dimension")
        .agg(
            sum_or_zero(id_rows).alias("member_rows"),
            sum_or_zero(F.when(F.isnull("id"), id_rows)).alias("null_id_rows"),
            F.count_if(F.isnotnull("id") & (id_rows > 1)).alias("repeated_ids"),
            sum_or_zero(F.when(fact_count == 0, member_count)).alias("unused_rows"),
            sum_or_zero(F.when(F.isnull("key"), fact_count)).alias("null_key_facts"),
            sum_or_zero(
                F.when(F.isnotnull("key") & (member_count == 0), fact_count)
            ).alias("orphan_facts"),
            sum_or_zero(F.when(member_count == 0, F.col("revenue"))).alias(
                "unassigned_revenue"
            ),
        )
    )


def find_invalid_foreign_keys(star: StarSchema) -> DataFrame:
    """Return fact foreign keys, including null, that do not match exactly one dimension member."""
    return (
        _compute_key_usage(star)
        .filter((F.col("facts") > 0) & (F.col("members") != 1))
        .drop("revenue")
    )


def find_merge_conflicts(sales: DataFrame, star: StarSchema) -> DataFrame:
    """Return merge keys for which multiple incoming facts would update the same existing rows.

    ``distinct_figures`` is 1 when the incoming facts are exact duplicates, which a merge accepts.
    """
    fact_counts = count_occurrences(
        [*FACT_KEYS, *ADDITIVE_MEASURES],
        incoming=facts_of(sales, star.dimensions).filter(all_not_null(FACT_KEYS)),
        stored=star.facts.filter(all_not_null(FACT_KEYS)),
    )
    return (
        fact_counts.groupBy(*FACT_KEYS)
        .agg(
            sum_or_zero("incoming").alias("candidate_rows"),
            sum_or_zero("stored").alias("stored_rows"),
            F.count_if(F.col("incoming") > 0).alias("distinct_figures"),
        )
        .filter((F.col("candidate_rows") > 1) & (F.col("stored_rows") > 0))
    )


def reconcile_layers(
    source: DataFrame, bronze: DataFrame, facts: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Compare row counts and revenue per date across the source, bronze and fact layers.

    ``first_mismatch`` names the first layer that differs from its upstream layer.
    """

    def aggregate_layer(df: DataFrame, group_key: str, layer: str) -> DataFrame:
        return df.groupBy(group_key).agg(
            F.count("*").alias(f"{layer}_rows"),
            F.sum("revenue").alias(f"{layer}_revenue"),
        )

    def differs(layer: str, upstream: str) -> Column:
        return any_of(
            F.col(f"{layer}_{metric}") != F.col(f"{upstream}_{metric}")
            for metric in _RECONCILED_METRICS
        )

    fact_totals = materialize_if_large(aggregate_layer(facts, SALE_DATE.key, "fact"))
    layer_totals = [
        aggregate_layer(source, "date_id", "source"),
        aggregate_layer(bronze, "date_id", "bronze"),
        with_dimension_attributes(fact_totals, {SALE_DATE: dim_date}),
    ]
    metric_columns = [
        f"{layer}_{metric}" for metric in _RECONCILED_METRICS for layer in _LAYERS
    ]
    mismatch = F.when(differs("bronze", "source"), "bronze").when(
        differs("fact", "bronze"), "fact"
    )
    return (
        union_all(layer_totals)
        .groupBy("date_id")
        .agg(*(sum_or_zero(name).alias(name) for name in metric_columns))
        .withColumn("first_mismatch", mismatch)
    )


def _compute_key_usage(star: StarSchema) -> DataFrame:
    """Count ``members`` and ``facts`` and sum ``revenue`` per ``dimension`` and ``key``."""
    foreign_keys = [F.col(d.key).alias(d.name) for d in star.dimensions]
    fact_references = star.facts.unpivot("revenue", foreign_keys, "dimension", "key")
    members = (
        dim_df.select(
            F.lit(d.name).alias("dimension"),
            F.col(d.key).alias("key"),
            F.lit(1).alias("member"),
        )
        for d, dim_df in star.dimensions.items()
    )
    return (
        union_all([fact_references, *members])
        .groupBy("dimension", "key")
        .agg(
            F.count("member").alias("members"),
            F.count_if(F.isnull("member")).alias("facts"),
            F.sum("revenue").alias("revenue"),
        )
    )

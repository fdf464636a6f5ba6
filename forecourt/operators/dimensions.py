"""Extract dimension members from sales and upsert them into stored dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import date_digits, date_id_from_digits
from forecourt.operators.joins import lookup_join, lookup_join_all
from forecourt.operators.keys import generate_surrogate_key
from forecourt.operators.sizes import materialize_if_large
from forecourt.operators.skew import with_group_totals
from forecourt.schemas import Dimension

Dimensions = dict[Dimension, DataFrame]


def distinct_members(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct (id, attribute) pairs, treating null as a regular value."""
    return sales.select(*dimension.member_columns).distinct()


def aggregate_member_spans(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Pre-aggregate ``sale_rows``, ``first_date_id`` and ``last_date_id`` by id and attribute.

    Spark needs a sort aggregate for the maximum of a string, but can use a hash aggregate for a
    number. Date ids in the standard format are therefore compared numerically. The rare nonstandard
    date ids each get their own row, so an (id, attribute) pair may appear more than once.
    """
    nonstandard_date_id = F.when(F.isnull("digits"), F.col("date_id")).alias("odd_id")
    return (
        sales.withColumn("digits", date_digits())
        .groupBy(*dimension.member_columns, nonstandard_date_id)
        .agg(
            F.count("*").alias("sale_rows"),
            F.min("digits").alias("first_digits"),
            F.max("digits").alias("last_digits"),
        )
        .select(
            *dimension.member_columns,
            "sale_rows",
            F.coalesce("odd_id", date_id_from_digits(F.col("first_digits"))).alias(
                "first_date_id"
            ),
            F.coalesce("odd_id", date_id_from_digits(F.col("last_digits"))).alias(
                "last_date_id"
            ),
        )
    )


def latest_members(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per id, with its latest attribute and ``sale_rows`` count.

    A branch or dealer takes its name from the sale with the highest date id, returned as
    ``last_date_id``. Ties are broken by the greatest name. Sales with a null id are grouped into
    one member with a null attribute.
    """
    if dimension.is_renamable:
        return _get_latest_names(aggregate_member_spans(sales, dimension), dimension)
    return sales.groupBy(*dimension.member_columns).agg(F.count("*").alias("sale_rows"))


def build_initial_dimension(
    sales: DataFrame,
    dimension: Dimension,
    key_offset: int = 0,
    one_per_id: bool = False,
) -> DataFrame:
    """Build a dimension from ``sales`` with a row per (id, name), or per id if ``one_per_id``."""
    extract_members = latest_members if one_per_id else distinct_members
    return _assign_surrogate_keys(
        extract_members(sales, dimension), dimension, key_offset
    )


def merge_members(
    stored: DataFrame,
    sales: DataFrame,
    dimension: Dimension,
    key_offset: int,
    one_per_id: bool = False,
) -> DataFrame:
    """Upsert the members in ``sales`` into a dimension, overwriting attributes (SCD Type 1).

    All stored rows keep their keys, and those whose id appears in ``sales`` take the latest
    attribute. A new id gets one row per name, with keys greater than ``key_offset``, and a null id
    always counts as new. With ``one_per_id``, a new id gets a single row and matching is null-safe,
    which makes the merge idempotent and prevents a sale from being counted once per name.
    """
    if dimension.is_renamable:
        incoming = materialize_if_large(
            aggregate_member_spans(sales, dimension).drop("first_date_id")
        )
        latest = _get_latest_names(incoming, dimension)
    else:
        incoming = latest = materialize_if_large(distinct_members(sales, dimension))

    existing = (
        overwrite_attributes(stored, {dimension: latest})
        if dimension.attribute
        else stored
    )
    candidates = latest if one_per_id else incoming
    unmatched = lookup_join(
        candidates, stored.select(dimension.id), dimension.id, "anti", one_per_id
    )
    inserted = _assign_surrogate_keys(
        distinct_members(unmatched, dimension), dimension, key_offset
    )
    return existing.unionByName(inserted)


def merge_newer_members(
    stored: DataFrame, sales: DataFrame, dimension: Dimension, key_offset: int
) -> DataFrame:
    """Upsert the members in ``sales`` into a dimension that tracks each name's ``last_date_id``.

    A name is overwritten only by a more recent one, so merge order does not matter. A new id gets
    one row, with a key greater than ``key_offset``. Sales with a null id are ignored.
    """
    update_cols = ["last_date_id", dimension.attribute]
    latest = latest_members(sales.filter(F.isnotnull(dimension.id)), dimension)
    incoming = materialize_if_large(latest.select(dimension.id, *update_cols))

    updates = incoming.select(dimension.id, F.struct(*update_cols).alias("_offer"))
    latest_values = F.greatest("_offer", F.struct(*update_cols))
    existing = lookup_join(stored, updates, dimension.id).withColumns(
        {c: latest_values[c] for c in update_cols}
    )
    unmatched = lookup_join(incoming, stored.select(dimension.id), dimension.id, "anti")
    inserted = unmatched.withColumn(
        dimension.key, generate_surrogate_key([dimension.id], key_offset)
    )
    return existing.drop("_offer").unionByName(inserted)


def overwrite_attributes(df: DataFrame, latest: Dimensions) -> DataFrame:
    """Overwrite attributes with the values in ``latest`` for matching ids, including nulls."""
    lookups, attributes = [], {}
    for dimension, members in latest.items():
        name = dimension.attribute
        update_col = f"_{dimension.name}_offer"
        lookups.append(
            (
                members.select(dimension.id, F.struct(name).alias(update_col)),
                dimension.id,
            )
        )
        attributes[name] = F.coalesce(update_col, F.struct(name))[name]
    return lookup_join_all(df, lookups).withColumns(attributes).select(*df.columns)


def get_min_key_per_id(stored: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the minimum surrogate key for each id, including the null id."""
    return stored.groupBy(dimension.id).agg(F.min(dimension.key).alias(dimension.key))


def with_surviving_key(stored: DataFrame, dimension: Dimension) -> DataFrame:
    """Add ``surviving_key``: the minimum key for the row's id, or its own key if the id is null."""
    min_key_df = with_group_totals(
        stored, [dimension.id], {"surviving_key": F.min(dimension.key)}
    )
    key_if_null_id = F.when(F.isnull(dimension.id), F.col(dimension.key))
    return min_key_df.withColumn(
        "surviving_key", F.coalesce(key_if_null_id, "surviving_key")
    )


def _assign_surrogate_keys(
    members: DataFrame, dimension: Dimension, key_offset: int
) -> DataFrame:
    key = generate_surrogate_key(dimension.member_columns, key_offset)
    return members.select(key.alias(dimension.key), *dimension.member_columns)


def _get_latest_names(spans: DataFrame, dimension: Dimension) -> DataFrame:
    name = dimension.attribute
    latest = F.max(F.struct("last_date_id", name))
    return spans.groupBy(dimension.id).agg(
        F.when(F.isnotnull(dimension.id), latest[name]).alias(name),
        latest["last_date_id"].alias("last_date_id"),
        F.sum("sale_rows").alias("sale_rows"),
    )

"""Slowly changing dimensions (SCD Type 2), with a new version each time a member's name changes.

Sales are first aggregated to one row per member and date, so each window partition is bounded by
the number of dates, regardless of sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.values import all_not_null
from forecourt.operators.dimensions import aggregate_member_spans
from forecourt.operators.frames import union_all
from forecourt.operators.joins import lookup_join
from forecourt.operators.keys import generate_surrogate_key
from forecourt.operators.merge import INSERTED
from forecourt.schemas import Dimension
from forecourt.sources.scratch import materialize

KEPT = "kept"
CLOSED = "closed"
CORRECTED = "corrected"


def build_name_versions(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Build versions from ``sales``. ``valid_to`` is exclusive, and null for the current version.

    If a member has several names on one date, the greatest is used. Most members only ever have one
    name, so daily change detection is limited to those with more than one.
    """
    named_sales = _select_named_sales(sales, dimension)
    name_col = dimension.attribute
    members = materialize(
        aggregate_member_spans(named_sales, dimension)
        .groupBy(dimension.id)
        .agg(
            F.min("first_date_id").alias("valid_from"),
            F.max(name_col).alias(name_col),
            (F.min(name_col) < F.max(name_col)).alias("is_renamed"),
        )
    )
    unchanged_members = members.filter(~F.col("is_renamed")).drop("is_renamed")
    renamed_sales = lookup_join(
        named_sales,
        members.filter("is_renamed").select(dimension.id),
        dimension.id,
        "semi",
    )
    names = unchanged_members.unionByName(_get_daily_names(renamed_sales, dimension))
    return _versions(names.withColumn("version_no", F.lit(1)), dimension)


def with_version_keys(
    versions: DataFrame, dimension: Dimension, key_offset: int = 0
) -> DataFrame:
    """Assign each version a surrogate ``version_key`` greater than ``key_offset``."""
    return versions.withColumn(
        "version_key", generate_surrogate_key([dimension.id, "valid_from"], key_offset)
    )


def merge_versions(
    history: DataFrame, sales: DataFrame, dimension: Dimension, key_offset: int
) -> DataFrame:
    """Incrementally merge ``sales`` into ``history``, adding each version's ``outcome``.

    Versions are ``kept``, ``closed``, or ``inserted`` with a key greater than ``key_offset``. Only
    current versions are shuffled. Sales dated on or before the start of their member's current
    version are ignored, which makes the merge idempotent.
    """
    is_stored = F.isnotnull("version_key")
    member_window = Window.partitionBy(dimension.id)
    current_valid_from = F.max(F.when(is_stored, F.col("valid_from"))).over(
        member_window
    )
    names = (
        union_all(
            [
                history.filter("is_current"),
                _get_daily_names(_select_named_sales(sales, dimension), dimension),
            ]
        )
        .withColumn(
            "_is_later",
            F.coalesce(F.col("valid_from") > current_valid_from, F.lit(True)),
        )
        .filter(is_stored | F.col("_is_later"))
        .drop("_is_later")
    )
    versions = materialize(_versions(names, dimension))

    expired = history.filter(~F.col("is_current"))
    existing = versions.filter(is_stored)
    inserted = with_version_keys(versions.filter(~is_stored), dimension, key_offset)
    return union_all(
        [
            expired.withColumn("outcome", F.lit(KEPT)),
            existing.withColumn(
                "outcome", F.when(F.col("is_current"), KEPT).otherwise(CLOSED)
            ),
            inserted.withColumn("outcome", F.lit(INSERTED)),
        ]
    )


def rebuild_versions(
    history: DataFrame, sales: DataFrame, dimension: Dimension, key_offset: int
) -> DataFrame:
    """Rebuild ``history`` from the full set of ``sales``, adding each version's ``outcome``.

    Unlike ``merge_versions``, this handles late-arriving, updated and deleted sales. A version with
    an unchanged start date keeps its key and is ``kept``, or ``corrected`` if its name or end date
    changed. New versions are ``inserted`` with a key greater than ``key_offset``, and obsolete
    versions are dropped.
    """
    join_keys = [dimension.id, "valid_from"]
    tracked_values = F.struct(dimension.attribute, "valid_to")
    stored = history.select(*join_keys, "version_key", tracked_values.alias("_stored"))
    versions = materialize(
        build_name_versions(sales, dimension).join(stored, join_keys, "left")
    )

    is_stored = F.isnotnull("_stored")
    inserted = with_version_keys(versions.filter(~is_stored), dimension, key_offset)
    outcome = F.when(~is_stored, INSERTED).when(
        tracked_values == F.col("_stored"), KEPT
    )
    return (
        versions.filter(is_stored)
        .unionByName(inserted)
        .withColumn("outcome", outcome.otherwise(CORRECTED))
        .drop("_stored")
    )


def _select_named_sales(sales: DataFrame, dimension: Dimension) -> DataFrame:
    required_cols = [*dimension.member_columns, "date_id"]
    return sales.select(*required_cols).filter(all_not_null(required_cols))


def _get_daily_names(named_sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the greatest name per member and date, with the date aliased as ``valid_from``."""
    per_day = named_sales.groupBy(dimension.id, F.col("date_id").alias("valid_from"))
    return per_day.agg(F.max(dimension.attribute).alias(dimension.attribute))


def _versions(names: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a version per name change, numbered from the ``version_no`` of a member's first row."""
    window = Window.partitionBy(dimension.id).orderBy("valid_from")
    is_unchanged = (
        F.lag(dimension.attribute).over(window).eqNullSafe(F.col(dimension.attribute))
    )
    changes = (
        names.withColumn("_is_change", ~is_unchanged)
        .filter("_is_change")
        .drop("_is_change")
    )
    return changes.withColumns(
        {
            "version_no": F.first("version_no").over(window)
            + F.row_number().over(window)
            - 1,
            "valid_to": F.lead("valid_from").over(window),
        }
    ).withColumn("is_current", F.isnull("valid_to"))

"""Build and merge fact tables, in which surrogate keys replace the natural keys of each sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.sales import revenue_per_unit
from forecourt.functions.values import all_of, row_hash
from forecourt.operators.dimensions import Dimensions, get_min_key_per_id
from forecourt.operators.frames import join_on, union_all
from forecourt.operators.joins import lookup_join_all
from forecourt.operators.merge import INSERTED, union_stored_and_incoming
from forecourt.operators.skew import count_occurrences, find_hot_keys
from forecourt.schemas import FACT_KEYS, ADDITIVE_MEASURES, ID_COLUMNS

UPDATED = "updated"
UNCHANGED = "unchanged"
DELETED = "deleted"


def with_dimension_keys(
    sales: DataFrame,
    dimensions: Dimensions,
    null_safe: bool = False,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add each dimension's surrogate key. Unmatched ids get null; duplicate ids cause fan-out."""
    # Join dates and models first, so their ids are pruned before any branch or dealer shuffle.
    lookups = [(df.select(d.id, d.key), d.id) for d, df in reversed(dimensions.items())]
    return lookup_join_all(sales, lookups, null_safe=null_safe, sample=sample)


def with_min_dimension_keys(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add each dimension's surrogate key, using the minimum key per id to avoid fan-out."""
    return with_dimension_keys(
        sales, {d: get_min_key_per_id(df, d) for d, df in dimensions.items()}
    )


def with_dimension_attributes(
    facts: DataFrame, dimensions: Dimensions, how: str = "left"
) -> DataFrame:
    """Add each dimension's columns by joining on its surrogate key."""
    return lookup_join_all(facts, [(df, d.key) for d, df in dimensions.items()], how)


def facts_of(
    sales: DataFrame,
    dimensions: Dimensions,
    null_safe: bool = False,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Build one fact per sale and combination of matching dimension rows."""
    keyed_df = with_dimension_keys(
        sales.select(*ID_COLUMNS, *ADDITIVE_MEASURES), dimensions, null_safe, sample
    )
    return keyed_df.select(
        *FACT_KEYS, *ADDITIVE_MEASURES, revenue_per_unit().alias("revenue_per_unit")
    )


def sync_facts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Sum ``incoming`` to one fact per composite key and classify changes against ``stored``.

    ``outcome`` is ``inserted``, ``updated``, ``unchanged`` or ``deleted``. Deleted facts exist only
    in ``stored`` and are returned with null measures. Key comparison is null-safe.
    """
    is_stored = F.col("is_stored")
    aggregated = (
        union_stored_and_incoming(
            stored.select(*FACT_KEYS, *ADDITIVE_MEASURES),
            incoming.select(*FACT_KEYS, *ADDITIVE_MEASURES),
        )
        .groupBy(*FACT_KEYS)
        .agg(
            F.count_if(is_stored).alias("stored_rows"),
            F.count_if(~is_stored).alias("incoming_rows"),
            *(
                F.sum(F.when(~is_stored, F.col(name))).alias(name)
                for name in ADDITIVE_MEASURES
            ),
            *(
                F.max(F.when(is_stored, F.col(name))).alias(f"stored_{name}")
                for name in ADDITIVE_MEASURES
            ),
        )
    )
    measures_match = all_of(
        F.equal_null(name, f"stored_{name}") for name in ADDITIVE_MEASURES
    )
    outcome = (
        F.when(F.col("stored_rows") == 0, INSERTED)
        .when(F.col("incoming_rows") == 0, DELETED)
        .when((F.col("stored_rows") == 1) & measures_match, UNCHANGED)
        .otherwise(UPDATED)
    )
    return aggregated.select(
        *FACT_KEYS,
        *ADDITIVE_MEASURES,
        revenue_per_unit().alias("revenue_per_unit"),
        outcome.alias("outcome"),
    )


def upsert_latest_facts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert facts, replacing all rows for each composite key with the latest loaded record.

    The latest record has the greatest ``loaded_at``, with ties broken by revenue, then units.
    Stored facts with a null ``loaded_at`` are retained, including duplicates, until a timestamped
    record replaces them.

    Both inputs are unioned and shuffled once. Hot keys are aggregated map-side instead.
    """
    order_cols = ["loaded_at", *ADDITIVE_MEASURES]
    has_loaded_at = F.isnotnull("loaded_at")
    incoming = incoming.select(
        *FACT_KEYS, *order_cols, revenue_per_unit().alias("revenue_per_unit")
    )
    combined = stored.unionByName(incoming)
    hot_keys = find_hot_keys(combined, FACT_KEYS)
    is_hot = row_hash(FACT_KEYS).isin(*hot_keys)

    latest_first = Window.partitionBy(*FACT_KEYS).orderBy(*map(F.desc, order_cols))
    all_loaded_at_null = F.isnull(F.first("loaded_at").over(latest_first))
    should_keep = (F.row_number().over(latest_first) == 1) | all_loaded_at_null
    non_hot_facts = (
        combined.filter(~is_hot)
        .withColumn("_stays", should_keep)
        .filter("_stays")
        .drop("_stays")
    )
    if not hot_keys:
        return non_hot_facts
    latest_hot_facts = (
        combined.filter(is_hot & has_loaded_at)
        .groupBy(*FACT_KEYS)
        .agg(F.max(F.struct(*order_cols, "revenue_per_unit")).alias("winner"))
        .select(*FACT_KEYS, "winner.*")
    )
    replaced_keys = F.broadcast(latest_hot_facts.select(*FACT_KEYS))
    retained_hot_facts = join_on(
        stored.filter(is_hot & ~has_loaded_at), replaced_keys, FACT_KEYS, "anti"
    )
    return union_all([non_hot_facts, latest_hot_facts, retained_hot_facts])


def diff_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the key and measure combinations whose row counts differ between two fact tables."""
    counts = count_occurrences(
        [*FACT_KEYS, *ADDITIVE_MEASURES], copies_before=before, copies_after=after
    )
    return counts.filter(F.col("copies_before") != F.col("copies_after"))

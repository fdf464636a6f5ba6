"""Jobs that load the gold fact table and query its version history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.values import all_not_null, row_hash
from forecourt.operators.dimensions import Dimensions, get_min_key_per_id
from forecourt.operators.facts import (
    DELETED,
    diff_facts,
    facts_of,
    sync_facts,
    with_dimension_keys,
    with_min_dimension_keys,
    with_dimension_attributes,
)
from forecourt.operators.frames import join_on, union_all
from forecourt.operators.joins import lookup_join
from forecourt.operators.merge import SET_ASIDE, merge_rows
from forecourt.operators.sizes import materialize_if_large
from forecourt.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_in_sample,
    materialize_sample,
)
from forecourt.plans.by_date import partition_facts_by_month, replace_dates
from forecourt.schemas import (
    FACT_KEYS,
    ADDITIVE_MEASURES,
    ID_COLUMNS,
    SALE_DATE,
    STRING,
)
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.sources.tables import Table


class MergeConflictError(RuntimeError):
    """Raised when conflicting incoming facts match an existing one and no conflicts table is set."""


@scratch_scope()
def load_facts(
    sales: DataFrame,
    dimensions: Dimensions,
    fact: Table,
    conflicts: Table | None = None,
    null_safe: bool = False,
) -> None:
    """Create the fact table if it is missing, otherwise upsert sales on the four dimension keys.

    If conflicting incoming facts match an existing one, it is left unchanged and ``conflicts`` is
    overwritten with them. Without a ``conflicts`` table, the merge fails and nothing is published.
    Merged rows include the audit column ``outcome``; see ``merge_rows``.

    This rewrites the whole table and is intended for merging all sales. For a single slice, use
    ``refresh_fact_dates``.
    """
    fact = partition_facts_by_month(fact, dimensions[SALE_DATE])
    if not fact.exists():
        fact.replace(facts_of(sales, dimensions, null_safe), "create")
        return

    # Sales are scanned twice: once to sample for all hot keys, and once for the dimension lookups.
    # With hot keys the merge rescans its input, so materialize it in that case.
    existing_df = fact.read()
    sample = materialize_sample(sales, ID_COLUMNS)
    incoming_df = facts_of(sales, dimensions, null_safe, sample)
    hot_keys = _find_hot_fact_keys(existing_df, sample, dimensions, null_safe)
    if hot_keys:
        incoming_df = materialize(incoming_df)

    merged_df = merge_rows(existing_df, incoming_df, FACT_KEYS, null_safe, hot_keys)
    if conflicts:
        fact.write_split(merged_df, F.col("outcome") == SET_ASIDE, conflicts, "merge")
    else:
        _publish_if_no_conflicts(merged_df, fact)


@scratch_scope()
def refresh_fact_dates(
    sales: DataFrame,
    dimensions: Dimensions,
    fact: Table,
    date_ids: DataFrame | None = None,
    null_safe: bool = False,
) -> None:
    """Overwrite the facts for ``date_ids`` (default: those in ``sales``) with one fact per sale.

    An id with multiple surrogate keys resolves to the lowest. Other months are left unchanged.
    """
    if date_ids is None:
        date_ids = materialize_if_large(sales.select("date_id").distinct())
    date_dim = dimensions[SALE_DATE]
    date_keys = materialize(
        lookup_join(date_dim, date_ids, "date_id", "semi").select(SALE_DATE.key)
    )
    facts = facts_of(
        sales,
        {d: get_min_key_per_id(dim_df, d) for d, dim_df in dimensions.items()},
        null_safe,
    )
    replace_dates(partition_facts_by_month(fact, date_dim), date_keys, facts, "refresh")


@scratch_scope()
def set_aside_undated(fact: Table, dates: DataFrame, quarantine: Table) -> None:
    """Move any facts that do not resolve to a date id to ``quarantine``.

    A refresh by date can never replace them, so their sales would end up double-counted.
    """
    joined_df = with_dimension_attributes(fact.read(), {SALE_DATE: dates})
    if not joined_df.filter(F.isnull("date_id")).isEmpty():
        partition_facts_by_month(fact, dates).write_split(
            joined_df, F.isnull("date_id"), quarantine, "set aside"
        )


def sync_fact_grain(
    sales: DataFrame, dimensions: Dimensions, fact: Table, deletions: Table
) -> None:
    """Sync the fact table to one aggregated row per combination of dimension keys in ``sales``.

    Unlike a merge, this is idempotent and also deletes facts no longer in ``sales``. ``deletions``
    is overwritten with the deleted keys. Both tables include the audit column ``outcome``.
    """
    synced_df = sync_facts(fact.read(), with_min_dimension_keys(sales, dimensions))
    fact = partition_facts_by_month(fact, dimensions[SALE_DATE])
    fact.write_split(synced_df, F.col("outcome") == DELETED, deletions, "sync")


def diff_versions(fact: Table, before: int, after: int) -> DataFrame:
    """Return the changes that turn table version ``before`` into version ``after``."""
    return diff_facts(fact.read(before), fact.read(after))


def version_totals(fact: Table) -> DataFrame:
    """Return the table history with each version's operation, row count and measure totals."""
    history = fact.history()
    return union_all(
        fact.read_paths(version.paths).agg(
            F.lit(version.number).alias("table_version"),
            F.lit(version.operation).alias("operation"),
            F.lit(version is history[-1]).alias("is_current"),
            F.count("*").alias("row_count"),
            *(F.sum(name).alias(name) for name in ADDITIVE_MEASURES),
        )
        for version in history
    )


def _find_hot_fact_keys(
    existing_df: DataFrame, sample: DataFrame, dimensions: Dimensions, null_safe: bool
) -> HotKeys:
    """Find hot merge keys in existing facts or sampled sales, ignoring keys that cannot match."""
    can_match = F.lit(null_safe) | all_not_null(FACT_KEYS)
    hot_keys = find_hot_keys(existing_df.filter(can_match), FACT_KEYS)
    if hot_ids := find_hot_keys_in_sample(sample, ID_COLUMNS):
        hot_ids_df = sample.filter(row_hash(ID_COLUMNS).isin(*hot_ids)).distinct()
        lookups = {
            d: join_on(
                dim_df, F.broadcast(hot_ids_df.select(d.id)), [d.id], "semi", null_safe
            )
            for d, dim_df in dimensions.items()
        }
        keyed_df = with_dimension_keys(hot_ids_df, lookups, null_safe).filter(can_match)
        hashes = keyed_df.select(row_hash(FACT_KEYS), row_hash(ID_COLUMNS)).collect()
        hot_keys |= {key_hash: hot_ids[id_hash] for key_hash, id_hash in hashes}
    return hot_keys


def _publish_if_no_conflicts(merged_df: DataFrame, fact: Table) -> None:
    base_version = fact.version()
    staged_paths = fact.stage(merged_df)
    conflicts_df = fact.read_paths(staged_paths, outcome=STRING).filter(
        F.col("outcome") == SET_ASIDE
    )
    if example := conflicts_df.select(*FACT_KEYS).first():
        raise MergeConflictError(
            f"incoming facts disagree, for example on {example.asDict()}"
        )
    fact.publish(staged_paths, "merge", base_version)

"""Jobs that load the gold dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forecourt.operators.calendar import calendar
from forecourt.operators.dimensions import build_initial_dimension, merge_members
from forecourt.operators.history import (
    rebuild_versions,
    merge_versions,
    build_name_versions,
    with_version_keys,
)
from forecourt.operators.keys import get_max_key
from forecourt.schemas import SALE_DATE, Dimension
from forecourt.sources.scratch import scratch_scope
from forecourt.sources.tables import Table

_RESYNC = "resync"


@scratch_scope()
def load_dimension(
    silver: DataFrame,
    dimension: Dimension,
    table: Table,
    incremental: bool = False,
    fact: Table | None = None,
    one_per_id: bool = False,
    above: int | None = None,
) -> int:
    """Create the dimension if it does not exist, otherwise merge ``silver`` into it.

    An initial load fails if the table exists, because facts reference its surrogate keys. Pass the
    ``fact`` table so that a new member never reuses a key referenced by orphaned facts. See
    ``merge_members`` for ``one_per_id``. Returns the key offset, which all new keys exceed. If
    ``get_max_keys`` has already computed it, pass it as ``above`` instead of passing ``fact``.
    """
    exists = table.exists()
    if exists and not incremental:
        raise FileExistsError(
            f"{table.path} exists; load it incrementally or refresh the star"
        )
    if above is None:
        keyed_dfs = [tbl.read() for tbl in (table, fact) if tbl and tbl.exists()]
        above = get_max_key(dimension.key, *keyed_dfs)
    if exists:
        table.replace(
            merge_members(table.read(), silver, dimension, above, one_per_id), "merge"
        )
    else:
        table.replace(
            build_initial_dimension(silver, dimension, above, one_per_id), "create"
        )
    return above


@scratch_scope()
def load_history(sales: DataFrame, dimension: Dimension, table: Table) -> None:
    """Create the dimension's history table if it is missing, otherwise merge in newer ``sales``."""
    if table.exists():
        max_key = _get_max_version_key(table)
        table.replace(merge_versions(table.read(), sales, dimension, max_key), "merge")
    else:
        table.replace(
            with_version_keys(build_name_versions(sales, dimension), dimension),
            "create",
        )


@scratch_scope()
def resync_history(sales: DataFrame, dimension: Dimension, table: Table) -> None:
    """Rebuild the dimension's history from all ``sales`` to reflect late-arriving or updated rows.

    Versions may be split or removed, so facts that reference them must be rebuilt afterwards.
    """
    max_key = _get_max_version_key(table)
    table.replace(rebuild_versions(table.read(), sales, dimension, max_key), _RESYNC)


def load_calendar(sales: DataFrame, date_dim: DataFrame, table: Table) -> int:
    """Build and publish the calendar table that extends ``date_dim``.

    Returns the maximum existing date key. Added days get keys above it.
    """
    max_key = get_max_key(SALE_DATE.key, date_dim)
    table.replace(calendar(sales, date_dim, max_key), "build")
    return max_key


def _get_max_version_key(table: Table) -> int:
    """Return the maximum version key, including keys removed by resyncs, to prevent key reuse."""
    pre_resync_versions = (
        v.number - 1 for v in table.history() if v.operation == _RESYNC
    )
    return get_max_key(
        "version_key", table.read(), *map(table.read, pre_resync_versions)
    )

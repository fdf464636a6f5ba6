"""Running totals over a global ordering that is too large for a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from operator import add
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from forecourt.functions.values import nested_literal
from forecourt.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results can be accumulated across range partitions."""

    aggregate: Column
    start: Any
    combine_values: Callable[[Any, Any], Any]
    combine_columns: Callable[[Column, Column], Column]

    def carry(self, acc: Any, partial: Any) -> Any:
        if acc is None or partial is None:
            return partial if acc is None else acc
        return self.combine_values(acc, partial)


def running_sum(value: Column | str) -> RunningAggregate:
    """Build a running sum of the preceding values, which is 0 if there are none."""
    return RunningAggregate(
        F.sum(value), 0, add, lambda acc, partial: acc + F.coalesce(partial, F.lit(0))
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Build a running maximum of the preceding values, which is null if there are none."""
    return RunningAggregate(F.max(value), None, max, F.greatest)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **totals: RunningAggregate
) -> tuple[DataFrame, dict[str, Any]]:
    """Return ``df`` with ``totals`` over all preceding rows, along with the grand totals.

    An unpartitioned window would sort all rows in one task. Instead, this range-partitions by
    ``order_by``, applies a window per partition, and combines the result with the total of the
    preceding partitions. The partitioned data is materialized first because Spark determines range
    boundaries by sampling.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partials_df = partitioned_df.groupBy("_range").agg(
        *(total.aggregate.alias(name) for name, total in totals.items())
    )
    partials_by_id = {row["_range"]: row.asDict() for row in partials_df.collect()}
    partials = [
        partials_by_id.get(i, {}) for i in range(max(partials_by_id, default=0) + 1)
    ]
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    preceding = partition_window.rowsBetween(Window.unboundedPreceding, -1)

    columns, grand_totals = {}, {}
    for name, total in totals.items():
        partition_totals = [partial.get(name) for partial in partials]
        *offsets, grand_totals[name] = accumulate(
            [total.start, *partition_totals], total.carry
        )
        offsets_col = nested_literal(
            offsets, ArrayType(partials_df.schema[name].dataType)
        )
        columns[name] = total.combine_columns(
            offsets_col[F.col("_range")], total.aggregate.over(preceding)
        )
    return partitioned_df.withColumns(columns).drop("_range"), grand_totals

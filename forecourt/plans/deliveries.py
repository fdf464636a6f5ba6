"""Jobs that load delivered files into the source table, each handling invalid input differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.values import row_hash
from forecourt.operators.deliveries import (
    validate_lines,
    failed_files,
    drop_header_lines,
)
from forecourt.operators.frames import union_all
from forecourt.operators.joins import lookup_join
from forecourt.operators.sizes import materialize_if_large
from forecourt.schemas import REJECTED_LINE, SALE_COLUMNS
from forecourt.sources.relational import SqlTable
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.sources.tables import Table


@scratch_scope()
def load_whole_files(
    lines: DataFrame, target: Table | SqlTable, failures: Table
) -> None:
    """Append all records from files that pass validation. Any error rejects the entire file.

    ``failures`` is overwritten with one row per rejected file.
    """
    validated_df = materialize(validate_lines(lines).drop("line_text"))
    failures.replace(failed_files(validated_df))
    accepted_df = lookup_join(
        drop_header_lines(validated_df),
        failures.read().select("file_name"),
        "file_name",
        "anti",
    )
    target.append(accepted_df.select(*SALE_COLUMNS))


@scratch_scope()
def load_good_lines(lines: DataFrame, target: Table, quarantine: Table) -> None:
    """Append valid lines to ``target``, and invalid lines with a reject reason to ``quarantine``.

    Loaded sales include the audit columns ``file_name`` and ``line_no``.
    """
    validated_df = drop_header_lines(validate_lines(lines))
    target.write_split(
        validated_df, F.isnotnull("reject_reason"), quarantine, "append", append=True
    )


@scratch_scope()
def load_new_records(
    lines: DataFrame, target: Table | SqlTable, quarantine: Table
) -> None:
    """Append deduplicated valid records not already in ``target``, making redelivery idempotent.

    The audit column ``file_name`` is the minimum name among the files containing the record.
    ``quarantine`` is overwritten with the invalid lines. Only existing sales for the delivered
    dates are compared.
    """
    validated_df = materialize(drop_header_lines(validate_lines(lines)))
    quarantine.replace(
        validated_df.filter(F.isnotnull("reject_reason")).select(*REJECTED_LINE.names)
    )

    incoming_df = validated_df.filter(F.isnull("reject_reason")).select(
        *SALE_COLUMNS, "file_name"
    )
    dates = materialize_if_large(incoming_df.select("date_id").distinct())
    existing_df = lookup_join(target.read(), dates, "date_id", "semi", null_safe=True)
    # min() on strings forces a sort-based aggregation; a leading hash key makes that sort cheap.
    grouped = union_all([incoming_df, existing_df]).groupBy(
        row_hash(SALE_COLUMNS), *SALE_COLUMNS
    )
    deduplicated_df = grouped.agg(
        F.min("file_name").alias("file_name"),
        F.bool_or(F.isnull("file_name")).alias("is_stored"),
    )
    target.append(
        deduplicated_df.filter(~F.col("is_stored")).select(*SALE_COLUMNS, "file_name")
    )

"""Parse the raw lines of delivered files into typed sales records.

The input has one row per line: ``file_name``, ``line_no`` and ``line_text``. Parsing a line depends
only on its file's header, so a large file can be parsed by many tasks in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from forecourt.functions.delimited import split_fields, parse_integer
from forecourt.functions.values import any_of, nested_literal
from forecourt.operators.joins import lookup_join
from forecourt.operators.sizes import materialize_if_large, repartition_if_small
from forecourt.schemas import (
    DELIVERED_LINE,
    HEADER_NAMES,
    NUMERIC_COLUMNS,
    SALE,
    SALE_COLUMNS,
    STRING,
    STRING_COLUMNS,
)


def expected_header() -> Column:
    """Return the required header names as an array literal, in canonical order."""
    return nested_literal(list(HEADER_NAMES.values()), ArrayType(STRING))


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_line_no`` and ``header_names`` (null if quoting is malformed)."""
    return (
        _drop_empty_lines(lines)
        .groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_line_no"),
            split_fields(F.min_by("line_text", "line_no")).alias("header_names"),
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate non-empty lines, adding ``is_header``, ``reject_reason`` and the sale columns.

    The reject reason is the first check that fails:

    - ``header``: the file's header does not contain each expected name exactly once;
    - ``layout``: the quoting is malformed, or the field count differs from the header's;
    - ``number``: a number is malformed or overflows its column type.

    Rejected lines keep ``line_text`` and have null sale columns. Valid lines have the sale columns
    and a null ``line_text``.
    """
    numeric_cols = {
        name: parse_integer(F.col(name), SALE[name].dataType)
        for name in NUMERIC_COLUMNS
    }
    string_cols = {name: F.nullif(name, F.lit("")) for name in STRING_COLUMNS}
    presence_flags = {f"has_{name}": F.col(name) != "" for name in numeric_cols}
    typed_df = _parse_fields_by_name(lines).withColumns(
        string_cols | numeric_cols | presence_flags
    )

    has_invalid_number = any_of(
        F.col(f"has_{name}") & F.isnull(name) for name in numeric_cols
    )
    reject_reason = F.coalesce(
        "fault", F.when(has_invalid_number & ~F.col("is_header"), "number")
    )
    is_valid = F.isnull("reject_reason")
    return typed_df.withColumn("reject_reason", reject_reason).select(
        "file_name",
        "line_no",
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
        "is_header",
        "reject_reason",
        *(F.when(is_valid, F.col(name)).alias(name) for name in SALE_COLUMNS),
    )


def drop_header_lines(validated_lines: DataFrame) -> DataFrame:
    """Remove header rows and the ``is_header`` column from the output of ``validate_lines``."""
    return validated_lines.filter(~F.col("is_header")).drop("is_header")


def failed_files(validated_lines: DataFrame) -> DataFrame:
    """Return the rejected line count and first error for each file that failed validation."""
    # Aggregate before filtering: Spark would re-evaluate the parsing in an earlier filter.
    reason_counts = validated_lines.groupBy("file_name", "reject_reason").agg(
        F.count("reject_reason").alias("bad_lines"), F.min("line_no").alias("line_no")
    )
    return (
        reason_counts.filter(F.col("bad_lines") > 0)
        .groupBy("file_name")
        .agg(
            F.sum("bad_lines").alias("bad_lines"),
            F.min("line_no").alias("first_bad_line_no"),
            F.min_by("reject_reason", "line_no").alias("first_reject_reason"),
        )
    )


def _drop_empty_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_text") != "")


def _infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's ``field_count`` and sale column ``positions`` (null for a bad header)."""
    header = F.col("header_names")
    expected = expected_header()

    def occurs_once(name: Column) -> Column:
        return F.array_size(F.array_remove(header, name)) == F.array_size(header) - 1

    positions = F.transform(
        expected, lambda name: (F.array_position(header, name) - 1).cast("int")
    )
    return extract_headers(lines).select(
        "file_name",
        "header_line_no",
        F.array_size(header).alias("field_count"),
        F.when(F.forall(expected, occurs_once), positions).alias("positions"),
    )


def _parse_fields_by_name(lines: DataFrame) -> DataFrame:
    """Split non-empty lines into raw sale columns, with header or layout errors in ``fault``."""
    layouts = materialize_if_large(_infer_file_layouts(lines))
    joined = lookup_join(
        repartition_if_small(_drop_empty_lines(lines)), layouts, "file_name", "inner"
    )
    split_df = joined.withColumn("fields", split_fields(F.col("line_text")))
    field_count_matches = F.array_size("fields").eqNullSafe(F.col("field_count"))
    fields = F.col("fields")
    positions = F.col("positions")
    return split_df.select(
        *DELIVERED_LINE.names,
        (F.col("line_no") == F.col("header_line_no")).alias("is_header"),
        F.when(positions.isNull(), "header")
        .when(~field_count_matches, "layout")
        .alias("fault"),
        *(
            F.get(fields, positions[index]).alias(name)
            for index, name in enumerate(SALE_COLUMNS)
        ),
    )

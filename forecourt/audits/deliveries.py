"""Pre-load checks for delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.values import checksum
from forecourt.operators.deliveries import expected_header, extract_headers
from forecourt.operators.skew import with_group_totals
from forecourt.sources.scratch import materialize

LINES_PER_BLOCK = 16_384
_HASH_SEEDS = (1, 2)


def audit_deliveries(lines: DataFrame) -> DataFrame:
    """Report each file's data line count, header mismatches and whether it is a duplicate.

    ``copy_of`` is the lowest file name with the same sequence of non-empty lines, or null for that
    file itself.
    """
    files = materialize(
        _compute_file_checksums(lines).join(extract_headers(lines), "file_name", "left")
    )
    with_original = with_group_totals(
        files, ["lines", "checksums"], {"original": F.min("file_name")}
    )

    header = F.coalesce("header_names", F.array())
    expected = expected_header()
    extra_columns = F.filter(header, lambda name: ~F.array_contains(expected, name))
    return with_original.select(
        "file_name",
        F.greatest(F.col("lines") - 1, F.lit(0)).alias("data_lines"),
        F.array_size(F.array_except(expected, header)).alias("missing_columns"),
        F.array_size(extra_columns).alias("extra_columns"),
        (header == expected).alias("is_standard"),
        F.nullif("original", "file_name").alias("copy_of"),
    )


def _compute_file_checksums(lines: DataFrame) -> DataFrame:
    """Count each file's non-empty ``lines`` and compute 128 bits of order-sensitive ``checksums``.

    Each line is hashed with its position among the non-empty lines. Positions are computed per
    block and offset by the sizes of preceding blocks, so a large file is spread across many tasks.
    Only hashes are shuffled, never text.
    """
    hashed = lines.select(
        "file_name",
        "line_no",
        F.expr(f"line_no div {LINES_PER_BLOCK}").alias("block"),
        (F.col("line_text") != "").alias("has_text"),
        *(
            F.xxhash64(F.lit(seed), "line_text").alias(f"hash_{seed}")
            for seed in _HASH_SEEDS
        ),
    )
    block_keys = ["file_name", "block"]
    block_sizes = hashed.groupBy(*block_keys).agg(F.count_if("has_text").alias("size"))
    block_offset = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("size")
    position_in_block = F.count_if("has_text").over(
        Window.partitionBy(*block_keys).orderBy("line_no")
    )
    indexed = (
        hashed.withColumn("within", position_in_block)
        .join(block_sizes.select(*block_keys, block_offset.alias("before")), block_keys)
        .withColumn("position", F.col("before") + F.col("within"))
    )
    checksums = (
        checksum(F.when(F.col("has_text"), F.xxhash64(f"hash_{seed}", "position")))
        for seed in _HASH_SEEDS
    )
    return indexed.groupBy("file_name").agg(
        F.count_if("has_text").alias("lines"), F.array(*checksums).alias("checksums")
    )

"""Read delivery files as numbered lines, and write sales in the delivery format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.operators.sizes import materialize_if_large
from forecourt.schemas import HEADER_NAMES, SALE, STRING
from forecourt.sources.files import HadoopFileSystem, escape_glob
from forecourt.sources.scratch import materialize


def read_lines(spark: SparkSession, folder: str, file_name: str = "*") -> DataFrame:
    """Read the files in ``folder`` matching a glob as ``file_name``, ``line_no`` and ``line_text``.

    A glob may match no files, but a literal file name must refer to an existing, non-empty file.
    """
    text_df = spark.read.option("pathGlobFilter", file_name).text(escape_glob(folder))
    if file_name == escape_glob(file_name) and not text_df.inputFiles():
        raise FileNotFoundError(f"{folder} has no file {file_name} with any content")
    return add_line_numbers(add_file_metadata(text_df, folder))


def add_file_metadata(text_df: DataFrame, folder: str) -> DataFrame:
    """Add each line's source file path, relative to ``folder``, and its block offset."""
    prefix = (
        HadoopFileSystem(text_df.sparkSession, folder).qualify(folder).rstrip("/") + "/"
    )
    # A plus sign is literal in a file URI, but url_decode would turn it into a space.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return text_df.select(
        F.substr(path, F.lit(len(prefix) + 1)).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add 1-based, per-file line numbers to the output of ``add_file_metadata``.

    Large files are split into blocks across tasks. Each block is numbered independently and offset
    by the line count of the preceding blocks, which avoids sorting the lines. The numbered blocks
    are materialized first, because a second scan might split the files differently.
    """
    indexed_df = materialize(
        lines_df.withColumn("row", F.monotonically_increasing_id())
    )
    block_keys = ["file_name", "block"]
    block_sizes_df = indexed_df.groupBy(*block_keys).agg(
        F.count("*").alias("lines"), F.max("row").alias("last_row")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets_df = block_sizes_df.select(
        *block_keys, (last_line_no - F.col("last_row")).alias("shift")
    )
    return lookup_join(
        indexed_df, materialize_if_large(offsets_df), block_keys, "inner"
    ).select("file_name", (F.col("row") + F.col("shift")).alias("line_no"), "line_text")


def write_delivery(sales_df: DataFrame, folder: str) -> None:
    """Write sales as CSV files to a new ``folder``.

    Empty strings and nulls are both written as empty fields. The format does not support multiline
    values, so a value containing a line break fails the job.
    """
    fields = (
        _require_single_line(column).alias(header)
        for column, header in HEADER_NAMES.items()
    )
    sales_df.select(*fields).write.csv(
        folder,
        header=True,
        sep=",",
        quote='"',
        escape="\\",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _require_single_line(column: str) -> Column:
    value = F.col(column)
    if SALE[column].dataType != STRING:
        return value
    error = F.raise_error(f"a value of {column} holds a line break")
    return F.when(value.rlike(r"[\r\n]"), error).otherwise(value)

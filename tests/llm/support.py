"""Helpers for building small test corpora. All text is synthetic and meaningless."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row bytes anchor start score words matches findings found ids shard lot fingerprint document "
    "first id_order text_hash position draw toxic list rank query_id _lot _salt"
).split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ing ly ea".split(),
    "de": "sch ein ung keit lich ge be ver ü ß ach tz".split(),
    "es": "ción os as que ña ado ll ez ue rr ja mi".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    syllable_counts = rng.choices([1, 2, 3, 4], k=n_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )


def make_edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, duplicates, repeated or extreme IDs, and long or odd text."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n"),
        (None, None),
        (None, generate_text(904, 40)),
        (905, generate_text(905, 40)),
        (905, generate_text(905, 40)),
        (906, generate_text(906, 40)),
        (906, generate_text(907, 40)),
        (-(2**63), "\x00 naïve 東京 🙂 x  İK"),
        (2**62, generate_text(908, long_text_words)),
        (909, "x" * 5000),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    records = [dict(zip(types, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(types))
    ).repartition(3)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES if name not in types}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}

"""Predefined queries that run the operators on a dataset directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each as
``<name>.parquet``. Texts and token ids are returned as digests to keep results small enough to
store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import find_contamination
from forecourt.llm.language import identify_languages, train_language_model
from forecourt.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES
from forecourt.llm.licenses import scan_licenses
from forecourt.llm.neighbours import find_nearest_neighbours
from forecourt.llm.packing import pack_documents
from forecourt.llm.secret_scan import (
    LEARNED,
    PATTERNS,
    learn_secret_formats,
    scan_secrets,
)
from forecourt.llm.simhash import simhash_groups
from forecourt.llm.suffix_dedup import remove_duplicate_substrings
from forecourt.llm.token_files import read_token_files, write_token_files
from forecourt.llm.tokens import get_tokenizer_path
from forecourt.llm.toxicity import score_toxicity, train_toxicity_model
from forecourt.sources.files import escape_glob
from forecourt.sources.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{str(folder).rstrip('/')}/{name}.parquet"))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and return per-document statistics."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(
        read_table(spark, folder, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        _count(F.col("removed")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, match count, closest item and edit distance."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    closest_match = F.array_min(
        F.transform(
            "matches", lambda match: F.struct(match["distance"], match["item_id"])
        )
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        _count(F.col("matches")).alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["distance"].alias("edit_distance"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets, returning regex match counts and digest, plus all spans."""
    docs = read_table(spark, folder, "documents")

    def filter_by_kind(kind: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"] == kind)

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return F.array_join(spans, ",")

    regex_findings = F.filter("findings", lambda finding: finding["kind"] != LEARNED)
    return scan_secrets(docs, learn_secret_formats(docs)).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(format_spans(regex_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(2, of=4)
    return identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        _count(F.col("spans")).alias("n_spans"),
    )


def retrieval_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per piece."""
    return run_retrieval_packing(read_table(spark, folder, "documents"))


def run_retrieval_packing(docs: DataFrame) -> DataFrame:
    """Run the ``retrieval_packing`` query on a DataFrame of documents."""
    pieces_df = pack_documents(
        docs, get_tokenizer_path("word_bpe_49k.json"), end_id=1, sequence_length=2048
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_file_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files in shared scratch storage and summarize the contents."""
    docs = read_table(spark, folder, "documents")
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        docs, output_path, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    prediction = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence name positions and its matched name and notice labels."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    scanned_df = scan_licenses(
        read_table(spark, folder, "documents"), NAME_TEMPLATES + NOTICE_TEMPLATES
    )
    name_matches = F.filter(
        "matches", lambda match: match["template"] < len(NAME_TEMPLATES)
    )
    return scanned_df.withColumn("names", name_matches).select(
        "doc_id",
        "n_words",
        _count(F.col("names")).alias("n_base"),
        F.array_min("names.start").alias("first_word"),
        F.array_max("names.start").alias("last_word"),
        format_labels("names").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word-trigram SimHash and near-duplicate group (within 3 bits)."""
    groups_df = simhash_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a document hashes to ``fold``. Documents with a null id are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _count(array_col: Column) -> Column:
    return F.size(array_col).cast("long")

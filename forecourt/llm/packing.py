"""Pack related documents into training sequences using lexical retrieval.

Documents are sharded by a MinHash of their tokens, so similar documents tend to be co-located. Each
shard builds a BM25 inverted index over token ids using corpus-wide statistics. A sequence starts
with a seed document and is filled with its highest-scoring unused neighbours. A document that
overflows is split, and its remainder seeds the next sequence, so only the last sequence in a shard
can be partially filled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.values import row_hash
from forecourt.llm import arrays
from forecourt.llm.corpus import document_id, sanitized_text, with_shard
from forecourt.llm.runtime import stored, make_text_udf
from forecourt.llm.tokens import Vocabulary
from forecourt.operators.skew import find_hot_keys

# Standard values for the BM25 parameters k1 and b.
BM25_K1 = 1.2
BM25_B = 0.75
# Added to each document's token count when sizing shards, to limit the documents per shard.
DOCUMENT_OVERHEAD_TOKENS = 32

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics for BM25 scoring."""

    idf: np.ndarray
    mean_length: float


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_tokens: int = 2**20,
    max_query_terms: int = 32,
) -> DataFrame:
    """Assign every token of every document, including ``end_id``, to exactly one sequence.

    A seed's query is its top ``max_query_terms`` terms by weight; documents matching none rank
    last. Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``sequence_id``, ``offset`` within that sequence, and token ``ids`` as
    little-endian unsigned 32-bit integers. Sequence ids are consecutive only within a shard.

    All rows are packed, including those with null or duplicate ids. Null or empty text encodes to
    just ``end_id``, and long text spans multiple sequences. Ties are broken by the smaller id.
    Other columns are ignored.
    """
    if min(sequence_length, shard_tokens, max_query_terms) < 1:
        raise ValueError(
            "sequence_length, shard_tokens and query_terms must be positive"
        )
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(spark, tokenizer_path, end_id)
    encode_udf = make_text_udf(
        spark, partial(_encode, vocabulary), "ids binary, size long, topic long"
    )
    encoded_df = stored(
        docs.select(
            document_id(),
            F.xxhash64("doc_id", "text").alias("lot"),
            encode_udf(sanitized_text()).alias("encoded"),
        ).select(
            "doc_id", "lot", "encoded.*", F.monotonically_increasing_id().alias("row")
        )
    )
    topic_sizes = vocabulary.totals(encoded_df, "topic", "size")
    doc_freq = vocabulary.count(
        encoded_df, lambda ids, offsets: _build_postings(ids, offsets)[0]
    )
    n_docs = doc_freq[end_id]
    idf = np.log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    stats = CorpusStatistics(
        idf, topic_sizes.sum() / max(n_docs, 1) - DOCUMENT_OVERHEAD_TOKENS
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("lot", "ascending")])
        ids, offsets = vocabulary.unpack(shard["ids"])
        index = InvertedIndex(ids, offsets, stats, max_query_terms)
        order = np.fromiter(
            iter_packing_order(index, np.diff(offsets).tolist(), sequence_length),
            np.int64,
        )
        return _pieces(shard.take(order), vocabulary, sequence_length)

    # Duplicate rows share a ``lot`` hash, so distribute hot keys by row id to avoid skew.
    is_hot_key = row_hash(["lot"]).isin(*find_hot_keys(encoded_df, ["lot"]))
    distribution_key = F.when(is_hot_key, F.xxhash64("row")).otherwise(F.col("lot"))
    sharded_df = with_shard(
        encoded_df, "topic", topic_sizes, distribution_key, shard_tokens
    )
    return (
        sharded_df.drop("topic", "size", "row")
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return concatenated ``ids`` per ``sequence_id``, with piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        sorted_pieces["ids"],
        F.lit(b""),
        lambda ids, piece_ids: F.concat(ids, piece_ids),
    )
    return pieces_df.groupBy("sequence_id").agg(
        concatenated_ids.alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


class InvertedIndex:
    """Inverted index of BM25 weights for each (term, document) pair in a shard."""

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        stats: CorpusStatistics,
        max_query_terms: int,
    ):
        terms, self._doc, term_freq = _build_postings(ids, offsets)
        self._n_docs = len(offsets) - 1
        self._query_terms = max_query_terms
        relative_length = np.diff(offsets) / stats.mean_length
        length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
        self._weight = (
            stats.idf[terms]
            * term_freq
            * (BM25_K1 + 1)
            / (term_freq + length_norm[self._doc])
        )
        self._list_length = np.bincount(terms)
        self._list_start = arrays.lengths_to_offsets(self._list_length)
        self._terms_by_weight = terms[
            np.argsort(self._doc - self._weight / (self._weight.max() + 1))
        ]
        self._doc_start = arrays.lengths_to_offsets(np.bincount(self._doc)).tolist()

    def scores(self, seed_idx: int) -> np.ndarray:
        """Score every document against the seed document's highest-weighted terms."""
        terms = self._terms_by_weight[
            self._doc_start[seed_idx] : self._doc_start[seed_idx + 1]
        ]
        terms = terms[: self._query_terms]
        posting_idx = arrays.concat_ranges(
            self._list_start[terms], self._list_length[terms]
        )
        return np.bincount(
            self._doc[posting_idx], self._weight[posting_idx], self._n_docs
        )


def iter_packing_order(
    index: InvertedIndex, lengths: list[int], sequence_length: int
) -> Iterator[int]:
    """Yield the indices of all documents in a shard in greedy packing order."""
    penalty = np.zeros(len(lengths))
    scores, sequence_offset = penalty, 0
    for _ in lengths:
        doc_idx = int(scores.argmax())
        yield doc_idx
        scores[doc_idx] = penalty[doc_idx] = -np.inf
        starts_sequence = (
            sequence_offset == 0 or sequence_offset + lengths[doc_idx] > sequence_length
        )
        sequence_offset = (sequence_offset + lengths[doc_idx]) % sequence_length
        if starts_sequence:
            scores = index.scores(doc_idx) + penalty


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.StructArray:
    encoded = vocabulary.encode(texts)
    ids, offsets = vocabulary.unpack(encoded)
    permutation = (
        np.random.default_rng(0).permutation(vocabulary.size).astype(ids.dtype)
    )
    permutation[vocabulary.end_id] = vocabulary.size - 1
    minhash = np.minimum.reduceat(permutation.take(ids), offsets[:-1]).astype(np.int64)
    return arrays.struct_column(
        ids=encoded, size=np.diff(offsets) + DOCUMENT_OVERHEAD_TOKENS, topic=minhash
    )


def _build_postings(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (term, document) pairs and their term frequencies, sorted by term."""
    doc_bits = len(offsets).bit_length()
    key_dtype = np.uint32 if doc_bits + 8 * ids.itemsize <= 32 else np.int64
    doc_idx = np.repeat(np.arange(len(offsets) - 1, dtype=key_dtype), np.diff(offsets))
    keys = np.sort(ids.astype(key_dtype) << doc_bits | doc_idx)
    run_starts = np.flatnonzero(arrays.run_start_mask(keys))
    unique_keys = keys[run_starts].astype(np.int64)
    return (
        unique_keys >> doc_bits,
        unique_keys & (2**doc_bits - 1),
        np.diff(run_starts, append=len(keys)),
    )


def _pieces(docs: pa.Table, vocabulary: Vocabulary, sequence_length: int) -> pa.Table:
    """Concatenate a shard's documents and split them at document and sequence boundaries."""
    ids, offsets = vocabulary.unpack(docs["ids"])
    boundaries = np.union1d(offsets, np.arange(0, len(ids), sequence_length))
    doc_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    sequence_idx, sequence_offset = np.divmod(boundaries[:-1], sequence_length)
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": boundaries[:-1] - offsets[doc_idx],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(offsets)[doc_idx],
            "sequence_id": (docs["shard"][0].as_py() << 32) + sequence_idx,
            "offset": sequence_offset,
            "ids": arrays.binary_column(ids.astype("<u4"), boundaries),
        }
    )

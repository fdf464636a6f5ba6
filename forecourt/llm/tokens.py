"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct word.

The library spends most of its time re-encoding repeated words. Texts are therefore split at word
boundaries, and only the pieces missing from the worker's cache are passed to the library. The ids
match those of the full text as long as the tokenizer splits at the same boundaries, as byte-level
and word-level BPE do. Each split rule is validated against a probe text first; if none passes,
texts are encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm import arrays
from forecourt.llm.runtime import map_batches, text_slices

# Maximum number of cached words, about 110 MB per worker.
REMEMBERED_WORDS = 680_000
LONGEST_REMEMBERED = 64
WORDS_PER_CALL = 256
# Split rules: patterns for the byte before a split point and the two bytes after it. In UTF-8, all
# non-ASCII whitespace starts with C2 or E1 to E3.
_CUTS = (
    (rb".", rb" ", rb"[^\x00-\x20\xC2\xE1-\xE3]"),
    (rb"[A-Za-z]", rb"[.,;:!?]", rb"."),
    (rb"[!-~]", rb"\n", rb"."),
)
_PROBE = "It's one of  12,345 words,\n and (in part) état \t of the art.\nSo: yes; no! Why?\n\nOK\n"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer broadcast to executors. Each document's ids are packed into one binary value."""

    definition: Broadcast
    size: int
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> Vocabulary:
        """Load and broadcast a tokenizer file, which only needs to exist on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), max_id + 1, end_id)

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if self.size <= 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text and append ``end_id``, without adding any other special tokens."""
        ids, offsets = _get_encoder(self.definition.value, self.id_type).encode(texts)
        terminated_ids = np.insert(ids, offsets[1:], self.end_id)
        return arrays.binary_column(terminated_ids, offsets + np.arange(len(offsets)))

    def unpack(
        self, encoded: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids and document offsets of a column produced by ``encode``."""
        data, offsets = arrays.flatten_bytes(encoded)
        return data.view(self.id_type), offsets // self.id_type.itemsize

    def count(
        self,
        encoded_df: DataFrame,
        select_ids: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Count occurrences of each token id that ``select_ids`` takes from the ``ids`` column."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.size, np.int64)
            for batch in batches:
                for chunk in text_slices(batch["ids"]):
                    selected_ids = select_ids(*self.unpack(batch["ids"][chunk]))
                    counts += np.bincount(selected_ids, minlength=self.size)
            yield pa.record_batch(
                [np.flatnonzero(counts), counts[counts > 0]], ["id", "count"]
            )

        counts_df = map_batches(
            encoded_df.select("ids"), count_partition, "id long, count long"
        )
        return self.totals(counts_df, "id", "count")

    def totals(self, rows: DataFrame, token_col: str, value_col: str) -> np.ndarray:
        """Sum ``value_col`` by ``token_col`` into an array indexed by token id."""
        totals = np.zeros(self.size, np.int64)
        for token_id, total in rows.groupBy(token_col).agg(F.sum(value_col)).collect():
            totals[token_id] = total
        return totals


class _Encoder:
    def __init__(self, definition: str, id_type: np.dtype):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        self._known: dict[bytes, bytes] = {}

        self._after, self._before = np.zeros((2, 256, 256), bool)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not any(token.rstrip for token in added_tokens):
            for rule in _CUTS:
                self._try_cut(
                    *map(_build_byte_mask, rule),
                    [token.content.encode() for token in added_tokens],
                )

    def _try_cut(
        self,
        prev_mask: np.ndarray,
        sep_mask: np.ndarray,
        next_mask: np.ndarray,
        added_tokens: list[bytes],
    ) -> None:
        """Enable a split rule unless it affects an added token or changes the probe text's ids."""
        if any(sep_mask[list(token)].any() for token in added_tokens):
            return
        next_mask[[token[0] for token in added_tokens]] = False
        self._after[sep_mask], self._before[sep_mask] = prev_mask, next_mask
        expected_ids = self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE]))[0].tolist() != expected_ids:
            self._after[sep_mask] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.flatten_bytes(texts)
        candidates = np.flatnonzero(data[1:-1] <= ord("?")) + 1
        row_offsets = data[candidates].astype(np.int64) << 8
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = self._after.take(row_offsets + data[candidates - 1])
        is_boundary[candidates] &= self._before.take(row_offsets + data[candidates + 1])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.binary_column(data, boundaries).dictionary_encode()
        ids_by_word = self._ids_of(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, word_offsets = arrays.flatten_bytes(
            pa.array(ids_by_word, pa.binary()).take(words.indices)
        )
        text_offsets = word_offsets[np.searchsorted(boundaries, offsets)]
        return ids.view(self._id_type), text_offsets // self._id_type.itemsize

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        ids_by_word = list(map(cache.get, words))
        misses = [index for index, ids in enumerate(ids_by_word) if ids is None]
        # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
        for _ in range(min(len(cache), len(cache) + len(misses) - REMEMBERED_WORDS)):
            cache.popitem()
        for start in range(0, len(misses), WORDS_PER_CALL):
            indices = misses[start : start + WORDS_PER_CALL]
            batch = [words[index] for index in indices]
            for index, word, ids in zip(
                indices, batch, self._encode_words(batch), strict=True
            ):
                ids_by_word[index] = ids
                if len(word) <= LONGEST_REMEMBERED:
                    cache[word] = ids
        return ids_by_word

    def _encode_words(self, words: list[bytes]) -> np.ndarray:
        texts = [word.decode() for word in words]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        column = arrays.binary_column(np.array(encoding.ids, self._id_type), offsets)
        return column.to_numpy(zero_copy_only=False)


def _build_byte_mask(pattern: bytes) -> np.ndarray:
    return np.array(
        [bool(re.match(pattern, bytes([byte]), re.DOTALL)) for byte in range(256)]
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, id_type: np.dtype) -> _Encoder:
    """Return the worker's encoder, cached across tasks.

    Tokenizer parallelism is off by default because Spark already runs one worker per core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition, id_type)

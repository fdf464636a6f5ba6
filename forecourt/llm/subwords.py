"""Split texts into words and hash their character n-grams, once per distinct word in a batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm import arrays

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    ``sequence`` holds each word's dictionary index in text order, and ``counts`` holds the number
    of words per text. ``points`` holds the code points of each dictionary word, padded with a space
    on both sides, and ``offsets`` gives the start of each padded word in ``points``.
    """

    sequence: np.ndarray
    counts: np.ndarray
    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, clean: Callable[[pa.Array], pa.Array]) -> Words:
        """Split on whitespace and lowercase, dropping words that are empty after ``clean``."""
        tokens = pc.utf8_split_whitespace(texts)
        encoded_tokens = tokens.flatten().dictionary_encode()
        words = clean(pc.utf8_lower(encoded_tokens.dictionary)).dictionary_encode()
        sequence = words.indices.to_numpy()[encoded_tokens.indices.to_numpy()]
        lengths = pc.utf8_length(words.dictionary).to_numpy()
        is_word = (lengths > 0)[sequence]
        text_offsets = arrays.lengths_to_offsets(tokens.value_lengths().to_numpy())
        counts = np.diff(arrays.lengths_to_offsets(is_word)[text_offsets])
        padded_bytes, _ = arrays.flatten_bytes(
            pc.binary_join_element_wise("", words.dictionary, "", " ")
        )
        code_points = arrays.to_code_points(padded_bytes.tobytes().decode()).astype(
            np.uint64
        )
        return cls(
            sequence[is_word],
            counts,
            code_points,
            arrays.lengths_to_offsets(lengths + 2),
        )

    def ngram_hashes(self, lengths: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each length with the hashes of the n-grams starting at each code point.

        ``lengths`` must be ascending. The hash is 0 where an n-gram would extend past its word's
        trailing space.
        """
        remaining_chars = np.repeat(
            self.offsets[1:], np.diff(self.offsets)
        ) - np.arange(len(self.points))
        hashes = np.zeros_like(self.points)
        hashed_length = 0
        for length in lengths:
            for shift in range(hashed_length, length):
                hashes = _mix(hashes + np.roll(self.points, -shift))
            hashed_length = length
            yield length, hashes * (remaining_chars >= length)

    def word_hashes(self) -> np.ndarray:
        positions = arrays.concat_ranges(0, np.diff(self.offsets)).astype(np.uint64)
        return _mix(
            np.add.reduceat(
                _mix(_mix(self.points << 32 | positions)), self.offsets[:-1]
            )
        )

    def sum_by_word(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` for each dictionary word, given one value per code point."""
        return np.add.reduceat(values, self.offsets[:-1])


def hash_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** bits`` buckets. Missing features map to bucket 0."""
    return (hashes >> (64 - bits)).astype(np.int32)


def _mix(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 29) * _HASH_MULTIPLIER

"""Score toxicity with a linear softmax classifier over a bag of subword embeddings.

A word is represented by the sum of its own embedding and those of its character n-grams, and a text
by the mean over its words. Embeddings and softmax weights are trained jointly, as in Joulin et al.,
"Bag of Tricks for Efficient Text Classification" (2017). An unseen misspelling shares most of its
n-grams with the correct word, so it gets a similar vector.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm import arrays
from forecourt.llm.corpus import document_id, sample_per_label, sanitized_text
from forecourt.llm.runtime import stored, make_text_udf, text_slices
from forecourt.llm.subwords import Words, hash_bucket

NGRAM_LENGTHS = (3, 4, 5, 6, 7, 8)
TABLE_BITS = 20
EMBEDDING_DIM = 4
TRAINING_STEPS = 50
EMBEDDING_RATE = 2.0
SOFTMAX_RATE = 0.01
BIAS_RATE = 0.15
PRIOR_COUNT = 50
# Coefficients that convert the two logits to the log odds of the toxic class.
_CONTRAST = np.array([-1.0, 1.0], np.float32)
_PUNCTUATION = ".,;:!?\"'()[]{}<>«»„“”‘’¿¡…-–—"


@dataclass(frozen=True)
class _SubwordBags:
    """A linear map from per-subword values to per-text averages, and its transpose."""

    subwords: np.ndarray
    word_sizes: np.ndarray
    sequence: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _SubwordBags:
        words = Words.split(texts, lambda tokens: pc.utf8_trim(tokens, _PUNCTUATION))
        buckets = np.column_stack(
            [
                hash_bucket(hashes, TABLE_BITS)
                for _, hashes in words.ngram_hashes(NGRAM_LENGTHS)
            ]
        )
        # No n-gram starts at a word's trailing space, so reuse that slot for the whole-word hash.
        buckets[words.offsets[1:] - 1, 0] = np.maximum(
            hash_bucket(words.word_hashes(), TABLE_BITS), 1
        )
        used_slots = np.flatnonzero(buckets)
        word_sizes = np.diff(
            np.searchsorted(used_slots, words.offsets * len(NGRAM_LENGTHS))
        )
        return cls(buckets.take(used_slots), word_sizes, words.sequence, words.counts)

    def average(self, values: np.ndarray) -> np.ndarray:
        word_totals = np.add.reduceat(
            values.take(self.subwords), arrays.lengths_to_offsets(self.word_sizes)[:-1]
        )
        text_totals = np.bincount(
            arrays.parent_indices(self.counts),
            word_totals.take(self.sequence),
            len(self.counts),
        )
        return text_totals / np.maximum(self.counts, 1)

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        weights = np.repeat(text_values / np.maximum(self.counts, 1), self.counts)
        word_totals = np.bincount(self.sequence, weights, len(self.word_sizes))
        return np.bincount(
            self.subwords, np.repeat(word_totals, self.word_sizes), 2**TABLE_BITS
        )


class _Adam:
    """Adam-style gradient ascent on one parameter array, invariant to the gradient's scale."""

    def __init__(self, table: np.ndarray, learning_rate: float | np.ndarray):
        self.table = table.astype(np.float32)
        self._rate = np.float32(learning_rate)
        self._mean, self._square = np.zeros_like(self.table), np.zeros_like(self.table)

    def step(self, gradient: np.ndarray) -> None:
        self._mean += 0.2 * (gradient - self._mean)
        self._square += 0.1 * (gradient**2 - self._square)
        self.table += self._rate * self._mean / (np.sqrt(self._square) + 1e-12)


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed subword embeddings and a softmax layer with columns (non-toxic, toxic)."""

    embeddings: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
        """Train by minimising cross-entropy loss with balanced class weights."""
        initial_softmax = np.random.default_rng(0).normal(
            scale=1.5, size=(EMBEDDING_DIM, 2)
        )
        initial_embeddings = np.zeros((2**TABLE_BITS, EMBEDDING_DIM), np.float32)
        class_sizes = np.bincount(is_toxic, minlength=2)
        if not class_sizes.all():
            return cls(initial_embeddings, initial_softmax, np.log1p(class_sizes))

        batches = [
            (chunk, _SubwordBags.of(texts[chunk])) for chunk in text_slices(texts)
        ]
        embeddings = _Adam(
            initial_embeddings,
            EMBEDDING_RATE * _compute_class_skew(batches, is_toxic)[:, None],
        )
        softmax = _Adam(initial_softmax, SOFTMAX_RATE)
        bias = _Adam(np.zeros(2), BIAS_RATE)
        sample_weights = 0.5 / class_sizes[is_toxic.astype(int)]
        for _ in range(TRAINING_STEPS):
            model = cls(embeddings.table, softmax.table, bias.table)
            scores = np.concatenate([model._scores(bags) for _, bags in batches])
            errors = sample_weights * (is_toxic - scores)
            subword_grad = sum(
                bags.spread(errors[chunk]) for chunk, bags in batches
            ).astype(np.float32)
            softmax_grad = np.outer(subword_grad @ embeddings.table, _CONTRAST)
            embeddings.step(np.outer(subword_grad, softmax.table @ _CONTRAST))
            softmax.step(softmax_grad)
            bias.step(errors.sum() * _CONTRAST)
        return cls(embeddings.table, softmax.table, bias.table)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic, assuming equal class priors."""
        return pa.array(self._scores(_SubwordBags.of(texts)), pa.float64())

    def _scores(self, bags: _SubwordBags) -> np.ndarray:
        log_odds = bags.average(self._log_odds) + self.bias @ _CONTRAST
        return (1 + np.tanh(log_odds / 2)) / 2

    @cached_property
    def _log_odds(self) -> np.ndarray:
        """Project each subword embedding to its log-odds contribution.

        The model is linear, so projecting first leaves only one dimension to average.
        """
        return self.embeddings @ (self.softmax @ _CONTRAST)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 2000,
    bytes_per_class: int = 2**23,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 1 or 0 in ``labels``.

    Whole texts are sampled, capped by ``texts_per_class`` and ``bytes_per_class``. Null ids and
    labels are dropped. An id with conflicting labels is treated as toxic, and an id with several
    texts uses the lexicographically smallest. If either class is missing, the model predicts the
    smoothed fraction of toxic labels for every text.
    """
    valid_labels = (
        labels.filter(F.col("toxic").cast("int").isin(0, 1))
        .groupBy(document_id())
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select(document_id()).distinct(), "doc_id", "semi")
    )
    sampled_labels = F.broadcast(
        sample_per_label(stored(valid_labels), "toxic", texts_per_class)
    )
    num_bytes = F.octet_length("text")
    sample = (
        docs.select(document_id(), sanitized_text().alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy("toxic", "draw")
        .agg(F.min("text").alias("text"))
        .filter(num_bytes <= bytes_per_class)
        .withColumn(
            "so_far", F.sum(num_bytes).over(Window.partitionBy("toxic").orderBy("draw"))
        )
        .filter(F.col("so_far") <= bytes_per_class)
        .toArrow()
        .sort_by([("draw", "ascending"), ("toxic", "ascending")])
    )
    return ToxicityModel.fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` between 0 and 1.

    The score reflects the density of toxic words, so one insult in a long document has little
    effect. Null and empty texts are scored from the bias alone. Rows are scored independently, so
    null and duplicate ids pass through. Other columns are ignored.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        spark, lambda texts: broadcast_model.value.score(texts), "double"
    )
    return docs.select(document_id(), score_udf(sanitized_text()).alias("score"))


def _compute_class_skew(
    batches: list[tuple[slice, _SubwordBags]], is_toxic: np.ndarray
) -> np.ndarray:
    """Measure how strongly each subword is skewed towards one class, from 0 to 1.

    The result scales each subword's learning rate. With a uniform rate, the model would overfit to
    a text's many rare words long before learning its few toxic ones.
    """
    toxic_counts, nontoxic_counts = (
        sum(bags.spread(bags.counts * class_mask[chunk]) for chunk, bags in batches)
        for class_mask in (is_toxic, ~is_toxic)
    )
    toxic_share = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + nontoxic_counts.sum() + 2
    )
    log_ratio = np.log(
        (toxic_counts / toxic_share + PRIOR_COUNT)
        / (nontoxic_counts / (1 - toxic_share) + PRIOR_COUNT)
    )
    return (abs(log_ratio) / max(abs(log_ratio).max(), 1e-12)) ** 3

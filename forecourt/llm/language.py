"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are prefixes, suffixes, character n-grams and lexicon membership. Learned transition
weights penalize language switches, so words shared by several languages are resolved from context.
An extra boundary state separates texts, which lets a whole batch be processed as one chain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm import arrays
from forecourt.llm.chain import LinearChain
from forecourt.llm.corpus import document_id, sample_per_label, sanitized_text
from forecourt.llm.runtime import make_text_udf
from forecourt.llm.subwords import Words, hash_bucket

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)
TABLE_BITS = 16
LEXICON_WORDS = 2000
PASSAGES_PER_STEP = 64
EPOCHS = 3
MIN_STEPS = 60
LEARNING_RATE = 0.3
# Clip log-odds so that a single word cannot rule out a language or cause numerical underflow.
MAX_LOG_ODDS = 30.0

_RESULT_SCHEMA = "lang string, score double, spans array<struct<lang: string, first_word: long, n_words: long>>"


@dataclass(frozen=True)
class _Features:
    """Weight table indices for n-grams (per code point) and affixes (per word), plus lexicon flags."""

    words: Words
    ngrams: list[np.ndarray]
    affixes: list[np.ndarray]
    in_lexicon: np.ndarray

    @classmethod
    def of(cls, words: Words, lexicons: list[np.ndarray]) -> _Features:
        ngrams, affixes = [], []
        starts = words.offsets[:-1]
        ends = words.offsets[1:]
        for length, hashes in words.ngram_hashes(NGRAM_LENGTHS):
            ngrams.append(hash_bucket(hashes, TABLE_BITS))
            affixes += [
                ngrams[-1][starts],
                ngrams[-1][np.maximum(ends - length, starts)],
            ]
        hashes = pa.array(words.word_hashes())
        in_lexicon = [
            np.asarray(pc.is_in(hashes, pa.array(lexicon))) for lexicon in lexicons
        ]
        return cls(words, ngrams, affixes, np.array(in_lexicon, float).T)

    @property
    def ngram_scale(self) -> np.ndarray:
        return np.diff(self.words.offsets)[:, None] ** -0.5


@dataclass(frozen=True)
class LanguageModel:
    """CRF weights, one column per language. The last ``transitions`` state is the text boundary."""

    languages: list[str]
    lexicons: list[np.ndarray]
    ngram_weights: np.ndarray
    affix_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, passages: list[str], labels: list[str]) -> LanguageModel:
        """Fit the model by maximizing the conditional likelihood with AdaGrad.

        Each passage is monolingual. About half are concatenated with the previous passage to
        synthesize code-switched text with word-level labels.
        """
        languages, label_ids = np.unique(np.array(labels, object), return_inverse=True)
        texts = pa.array(passages, pa.string())
        n_langs = len(languages)
        lexicons = [
            _build_lexicon(texts.filter(label_ids == language))
            for language in range(n_langs)
        ]
        shapes = [(2**TABLE_BITS, n_langs)] * 2 + [
            (n_langs, n_langs),
            (n_langs + 1, n_langs + 1),
        ]
        weights = [np.zeros(shape) for shape in shapes]
        model = cls(languages.tolist(), lexicons, *weights)
        if not passages:
            return model

        rng = np.random.default_rng(0)
        batch_indices = np.array_split(
            rng.permutation(len(label_ids)), -(-len(label_ids) // PASSAGES_PER_STEP)
        )
        batches = [
            (_Features.of(_tokenize(texts.take(idx)), lexicons), label_ids[idx])
            for idx in batch_indices
        ]
        accumulators = [np.ones(shape) for shape in shapes]
        for step in range(max(EPOCHS * len(batches), MIN_STEPS)):
            features, batch_labels = batches[step % len(batches)]
            gradients = model._gradients(
                features, batch_labels, rng.random(len(batch_labels)) < 0.5
            )
            for table, accumulator, gradient in zip(
                weights, accumulators, gradients, strict=True
            ):
                accumulator += gradient**2
                table += LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's dominant language, its expected word fraction, and language spans."""
        words = _tokenize(
            texts if self.languages else pa.array([""] * len(texts), pa.string())
        )
        text_idx = arrays.parent_indices(words.counts)
        scores = np.zeros((len(self.languages) + 1, len(texts)))
        labels = np.zeros(0, np.int64)
        if len(text_idx):
            chain, positions = self._chain(_Features.of(words, self.lexicons), text_idx)
            marginals = chain.marginals()[positions, :-1]
            scores[1:] = [
                np.bincount(text_idx, column, len(texts)) for column in marginals.T
            ]
            labels = marginals.argmax(axis=1) + 1
        names = pa.array([UNDETERMINED, *self.languages])
        span_starts = np.flatnonzero(
            arrays.run_start_mask(labels) | arrays.run_start_mask(text_idx)
        )
        spans = arrays.struct_column(
            lang=names.take(labels[span_starts]),
            first_word=span_starts
            - arrays.lengths_to_offsets(words.counts)[text_idx[span_starts]],
            n_words=np.diff(span_starts, append=len(labels)),
        )
        # Round away floating-point noise that depends on the other texts in the batch.
        scores = (scores / np.maximum(words.counts, 1)).round(9)
        return arrays.struct_column(
            lang=names.take(scores.argmax(axis=0)),
            score=scores.max(axis=0),
            spans=arrays.list_column(text_idx[span_starts], len(texts), spans),
        )

    def _chain(
        self, features: _Features, text_idx: np.ndarray
    ) -> tuple[LinearChain, np.ndarray]:
        """Return the solved chain and each word's position in it, given each word's text index."""
        words = features.words
        ngram_scores = words.sum_by_word(
            sum(self.ngram_weights.take(rows, 0) for rows in features.ngrams)
        )
        scores = (
            ngram_scores * features.ngram_scale
            + sum(self.affix_weights.take(rows, 0) for rows in features.affixes)
            + features.in_lexicon @ self.lexicon_weights
        )
        potentials = np.zeros((len(scores) + 1, len(self.transitions)))
        log_odds = scores - scores.max(axis=1, keepdims=True)
        potentials[:-1, :-1], potentials[-1, -1] = (
            np.exp(np.maximum(log_odds, -MAX_LOG_ODDS)),
            1,
        )
        positions = np.arange(len(text_idx)) + np.cumsum(
            arrays.run_start_mask(text_idx)
        )
        steps = np.full(positions.max(initial=0) + 2, -1)
        steps[positions] = words.sequence
        return (
            LinearChain.solve(potentials.take(steps, 0), np.exp(self.transitions)),
            positions,
        )

    def _gradients(
        self, features: _Features, labels: np.ndarray, is_text_start: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradient of each weight table: observed minus expected feature counts."""
        words = features.words
        n_states = len(self.transitions)
        chain, positions = self._chain(
            features, np.repeat(np.cumsum(is_text_start), words.counts)
        )
        targets = np.full(len(chain.emissions), n_states - 1)
        targets[positions] = np.repeat(labels, words.counts)
        errors = (np.eye(n_states)[targets] - chain.marginals())[positions, :-1]
        word_grads = _sum_rows(words.sequence, errors, len(words.offsets) - 1)
        char_grads = np.repeat(
            word_grads * features.ngram_scale, np.diff(words.offsets), axis=0
        )
        ngram_grads = sum(
            _sum_rows(rows, char_grads, 2**TABLE_BITS) for rows in features.ngrams
        )
        affix_grads = sum(
            _sum_rows(rows, word_grads, 2**TABLE_BITS) for rows in features.affixes
        )
        ngram_grads[0] = affix_grads[0] = 0
        observed = np.bincount(
            targets[:-1] * n_states + targets[1:], minlength=n_states**2
        )
        transition_grads = (
            observed.reshape(n_states, n_states) - chain.expected_transitions()
        )
        return [
            ngram_grads,
            affix_grads,
            features.in_lexicon.T @ word_grads,
            transition_grads,
        ]


def train_language_model(
    labelled_df: DataFrame, passages_per_language: int = 1000, passage_length: int = 400
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with a null label or no letters.

    Samples at most ``passages_per_language`` distinct passages per language. Each passage is up to
    ``passage_length`` characters long and starts at an offset derived from the text's hash.
    """
    text = sanitized_text()
    start = (
        F.pmod(F.hash(text), F.greatest(F.length(text) - passage_length + 1, F.lit(1)))
        + 1
    )
    passages_df = labelled_df.select(
        F.col("lang").cast("string"),
        F.substring(text, start, passage_length).alias("passage"),
    ).filter(F.isnotnull("lang") & F.col("passage").rlike(r"\p{L}"))
    sample = sorted(
        sample_per_label(passages_df, "lang", passages_per_language).collect()
    )
    return LanguageModel.fit(
        [row.passage for row in sample], [row.lang for row in sample]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, dominant ``lang``, ``score`` and monolingual word ``spans``.

    Words are whitespace-delimited tokens with non-letters removed. The score is the expected
    fraction of words in the dominant language; ties are broken by language name. Null texts and
    texts without letters are ``und`` with score 0, as are all texts if the model has no languages.
    Predictions depend only on the text, so null and duplicate ids are passed through.
    """
    predictions_df = docs.select(
        document_id(), _predict_language(docs, model).alias("found")
    )
    return predictions_df.select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose dominant language is in ``languages`` (default: all) and meets ``min_score``."""
    allowed_languages = model.languages if languages is None else languages
    predictions_df = docs.select(
        F.struct("*").alias("row"), _predict_language(docs, model).alias("found")
    )
    condition = F.col("found.lang").isin(allowed_languages) & (
        F.col("found.score") >= min_score
    )
    return predictions_df.filter(condition).select("row.*")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_text_udf(
        spark, lambda texts: broadcast_model.value.identify(texts), _RESULT_SCHEMA
    )(sanitized_text())


def _tokenize(texts: pa.Array) -> Words:
    return Words.split(
        texts, lambda tokens: pc.replace_substring_regex(tokens, r"\PL+", "")
    )


def _build_lexicon(texts: pa.Array) -> np.ndarray:
    """Return the hashes of the most frequent words, excluding words that occur only once."""
    words = _tokenize(texts)
    counts = np.bincount(words.sequence, minlength=len(words.offsets) - 1)
    most_common = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
    return words.word_hashes()[most_common[counts[most_common] > 1]]


def _sum_rows(rows: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    return np.array([np.bincount(rows, column, n_rows) for column in values.T], float).T

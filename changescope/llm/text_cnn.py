"""A small convolutional network for binary text classification.

The design follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014): word embeddings, filters of
several widths, max pooling over the whole text, and a logistic output. Pooling keeps each filter's top k distinct
activations, which distinguishes an isolated word from sustained abuse. Feature hashing replaces a vocabulary: a word's
vector is the mean of the hashed embeddings of the word and its prefixes, so inflected forms share features and a single
hash collision cannot make two words indistinguishable.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changescope.llm.arrays import (
    EncodedWords,
    hash_strings,
    get_lengths,
    list_array,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)
from changescope.llm.optimize import Adagrad, sigmoid

_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Convolve this many positions at a time so that memory use does not grow with text length.
_POSITIONS_PER_PASS = 8192
_PADDING = -1


@dataclass(frozen=True)
class CnnSettings:
    """Model and training hyperparameters. Each step uses ``batch_size`` untruncated texts."""

    buckets: int = 1 << 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 4
    maxima_per_filter: int = 3
    steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.1
    embedding_rate: float = 0.05
    word_dropout: float = 0.2
    seed: int = 0


def _words(texts: pa.Array) -> EncodedWords:
    """Split texts into lowercase alphanumeric words."""
    chunks = EncodedWords.split(texts)
    parts = EncodedWords.from_lists(
        pc.split_pattern_regex(pc.utf8_lower(chunks.distinct), r"[^\pL\pM\pN]+")
    )
    codes = chunks.expand(list_array(parts.offsets, parts.codes))
    return EncodedWords(
        parts.distinct,
        codes.flatten().to_numpy(),
        lengths_to_offsets(get_lengths(codes)),
    )


def _buckets(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Hash each word to its embedding rows: one for the full word and one per stem length."""
    forms = [
        words,
        *(pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS),
    ]
    hashes = np.stack(
        [
            splitmix64(hash_strings(form) + np.uint64(salt))
            for salt, form in enumerate(forms)
        ],
        axis=1,
    )
    return (hashes % np.uint64(n_buckets)).astype(np.int32)


def _k_max_pool(activations: np.ndarray, starts: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` distinct activations per filter (rows) and text (column ranges beginning at ``starts``).

    The result has shape (text, filter, rank), padded with ``-inf`` where a text has too few distinct activations.
    """
    lengths = np.diff(starts, append=activations.shape[1])
    maxima = [np.maximum.reduceat(activations, starts, axis=1)]
    while len(maxima) < k:
        activations = np.where(
            activations < np.repeat(maxima[-1], lengths, axis=1), activations, -np.inf
        )
        maxima.append(np.maximum.reduceat(activations, starts, axis=1))
    return np.stack(maxima).T


@dataclass(frozen=True)
class TextCnn:
    """Model parameters. ``filters`` is (filter, offset, dim), zero beyond each width; ``weights`` is (filter, rank)."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def vectors(self, buckets: np.ndarray) -> np.ndarray:
        """Return one vector per word, followed by a zero vector for padding."""
        return np.vstack(
            [
                self.embeddings.take(buckets.T, axis=0).mean(axis=0),
                np.zeros_like(self.embeddings[:1]),
            ]
        )

    def convolve(self, inputs: np.ndarray) -> np.ndarray:
        """Return each filter's activation (rows) at each position (columns) that has a full window of ``inputs``."""
        n_windows = len(inputs) - self.filters.shape[1] + 1
        windows = np.hstack(
            [
                inputs[offset : offset + n_windows]
                for offset in range(self.filters.shape[1])
            ]
        )
        return self.filters.reshape(len(self.filters), -1) @ windows.T

    def output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the ReLU features and the probability of label 1 from each text's pooled activations."""
        features = np.maximum(pooled + self.filter_biases[:, None], 0)
        return features, sigmoid(
            (features * self.weights).sum(axis=(1, 2), dtype=np.float64) + self.bias
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Predict the probability of label 1 for each text, without truncation."""
        words = _words(texts)
        pad_width = self.filters.shape[1] - 1
        vectors = self.vectors(_buckets(words.distinct, len(self.embeddings)))
        padded_codes, _ = words.padded(words.codes, pad_width, _PADDING)
        text_indices = np.repeat(np.arange(len(texts)), words.counts + pad_width)
        pooled = np.full((len(texts), *self.weights.shape), -np.inf, np.float32)
        # Pad every chunk to the same shape so that a text's numerical result does not depend on the texts around it.
        padded_codes = np.concatenate(
            [
                padded_codes,
                np.full(_POSITIONS_PER_PASS + pad_width, _PADDING, padded_codes.dtype),
            ]
        )
        for start in range(0, len(text_indices), _POSITIONS_PER_PASS):
            codes = padded_codes[start : start + _POSITIONS_PER_PASS + pad_width]
            activations = self.convolve(vectors.take(codes, axis=0))
            activations[:, codes[:_POSITIONS_PER_PASS] == _PADDING] = -np.inf
            rows = text_indices[start : start + _POSITIONS_PER_PASS]
            text_starts = np.flatnonzero(np.diff(rows, prepend=-1))
            chunk_pooled = _k_max_pool(activations, text_starts, pooled.shape[2])
            # The first text in a chunk may have started in the previous chunk.
            chunk_pooled[0] = _k_max_pool(
                np.hstack([pooled[rows[0]], chunk_pooled[0]]),
                text_starts[:1],
                pooled.shape[2],
            )[0]
            pooled[rows[text_starts]] = chunk_pooled
        return pa.array(self.output(pooled)[1])


def _init_embeddings(
    rng: np.random.Generator, n_buckets: int, dimensions: int
) -> np.ndarray:
    return 0.01 * rng.standard_normal((n_buckets, dimensions), np.float32)


@dataclass(frozen=True)
class PackedCnn:
    """A compact model for serialisation between tasks. Untrained embeddings are omitted and rebuilt from the seed."""

    seed: int
    first_dimension: np.ndarray
    trained_rows: np.ndarray
    trained_embeddings: np.ndarray
    other_parts: list[np.ndarray]

    @staticmethod
    def of(network: TextCnn, seed: int) -> PackedCnn:
        embeddings, *dense_params = vars(network).values()
        initial_embeddings = _init_embeddings(
            np.random.default_rng(seed), *embeddings.shape
        )
        trained_rows = np.flatnonzero(
            (embeddings[:, 1:] != initial_embeddings[:, 1:]).any(axis=1)
        )
        return PackedCnn(
            seed,
            embeddings[:, 0].copy(),
            trained_rows,
            embeddings[trained_rows],
            dense_params,
        )

    @cached_property
    def network(self) -> TextCnn:
        shape = len(self.first_dimension), self.trained_embeddings.shape[1]
        embeddings = _init_embeddings(np.random.default_rng(self.seed), *shape)
        embeddings[:, 0], embeddings[self.trained_rows] = (
            self.first_dimension,
            self.trained_embeddings,
        )
        return TextCnn(embeddings, *self.other_parts)

    def score(self, texts: pa.Array) -> pa.Array:
        return self.network.score(texts)


def _wilson_lower_bounds(
    words: EncodedWords, buckets: np.ndarray, labels: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return a conservative estimate, from 0 to 1, of how strongly each bucket predicts label 1.

    This is the lower bound of the Wilson score interval for the proportion of label 1 among texts that use the bucket.
    """
    doc_counts = np.zeros((2, n_buckets), np.float32)
    for label, start, end in zip(labels, words.offsets, words.offsets[1:]):
        doc_counts[label, buckets[words.codes[start:end]]] += 1
    total, z = doc_counts.sum(axis=0), 3.0
    margin = z * np.sqrt(
        doc_counts[0] * doc_counts[1] / np.maximum(total, 1) + z * z / 4
    )
    return (doc_counts[1] + z * z / 2 - margin) / (total + z * z)


class _Trainer:
    """Minibatch gradient descent on the log loss. Gradients flow only through the windows selected by pooling."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, settings: CnnSettings):
        self._settings, self._labels = settings, labels
        self._random = np.random.default_rng(settings.seed)
        self._words = _words(texts)
        self._buckets = _buckets(self._words.distinct, settings.buckets)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._within_width = (np.arange(widths.max()) < widths[:, None])[:, :, None]
        self.model = model = self._initial_model(len(widths))
        self._embeddings = Adagrad(
            model.embeddings, settings.embedding_rate, damping=1e-2
        )
        dense_params = model.filters, model.filter_biases, model.weights, model.bias
        self._dense = [Adagrad(param, settings.learning_rate) for param in dense_params]

    def _noise(self, scale: float, *shape: int) -> np.ndarray:
        return scale * self._random.standard_normal(shape, np.float32)

    def _initial_model(self, n_filters: int) -> TextCnn:
        """Initialise randomly, except that dimension 0 holds Wilson lower bounds, weighted 1 by every second filter.

        With fully random initialisation, pooling selects arbitrary words in long texts and the model overfits to them.
        """
        settings = self._settings
        embeddings = _init_embeddings(
            self._random, settings.buckets, settings.dimensions
        )
        embeddings[:, 0] = _wilson_lower_bounds(
            self._words, self._buckets, self._labels, settings.buckets
        )
        filters = (
            self._noise(0.2, n_filters, max(settings.widths), settings.dimensions)
            * self._within_width
        )
        weights = self._noise(0.2, n_filters, settings.maxima_per_filter)
        filters[::2, 0, 0], weights[::2] = 1, 0.5
        log_odds = np.log(
            (np.sum(self._labels == 1) + 0.1) / (np.sum(self._labels == 0) + 0.9)
        )
        return TextCnn(
            embeddings,
            filters,
            np.zeros(n_filters, np.float32),
            weights,
            np.array([log_odds]),
        )

    def _batch(self, texts: np.ndarray) -> EncodedWords:
        """Return the words for the given text indices, with word dropout to avoid relying on any single word."""
        counts = self._words.counts[texts]
        codes = self._words.codes[concat_ranges(self._words.offsets[texts], counts)]
        codes[self._random.random(len(codes)) < self._settings.word_dropout] = _PADDING
        return EncodedWords(self._words.distinct, codes, lengths_to_offsets(counts))

    def step(self) -> None:
        rows, grad_embeddings, *dense_grads = self.gradients(
            self._random.integers(len(self._labels), size=self._settings.batch_size)
        )
        self._embeddings.step(grad_embeddings, rows)
        for optimizer, gradient in zip(self._dense, dense_grads):
            optimizer.step(gradient)

    def gradients(self, texts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the embedding rows that affect the batch's mean loss, their gradients and the dense gradients."""
        model = self.model
        width = self.model.filters.shape[1]
        batch = self._batch(texts)
        padded_codes, starts = batch.padded(batch.codes, width, _PADDING)
        is_word = padded_codes != _PADDING
        unique_codes, codes = np.unique(padded_codes, return_inverse=True)
        inputs = model.vectors(self._buckets[unique_codes]).take(
            np.where(is_word, codes, _PADDING), axis=0
        )
        activations = model.convolve(inputs)
        activations[:, ~is_word[: activations.shape[1]]] = -np.inf
        pooled = _k_max_pool(activations, starts, self._settings.maxima_per_filter)
        features, probabilities = model.output(pooled)

        grad_logits = (probabilities - self._labels[texts]) / len(texts)
        grad_pooled = grad_logits[:, None, None] * model.weights * (features > 0)
        spans = zip(starts, np.split(activations, starts[1:], axis=1), pooled)
        pool_indices = np.stack(
            [
                start + (span[:, None] == maxima[:, :, None]).argmax(axis=2)
                for start, span, maxima in spans
            ]
        )
        windows = pool_indices[..., None] + np.arange(width)
        grad_filters = (
            np.einsum("tfr,tfrod->fod", grad_pooled, inputs[windows])
            * self._within_width
        )
        grad_inputs = (grad_pooled[..., None, None] * model.filters[:, None])[
            is_word[windows]
        ]
        rows, inverse_indices = np.unique(
            self._buckets[padded_codes[windows][is_word[windows]]], return_inverse=True
        )
        grad_embeddings = np.zeros((len(rows), self._settings.dimensions))
        np.add.at(
            grad_embeddings,
            inverse_indices,
            grad_inputs[:, None] / self._buckets.shape[1],
        )
        return (
            rows,
            grad_embeddings,
            grad_filters,
            grad_pooled.sum(axis=(0, 2)),
            np.tensordot(grad_logits, features, 1),
            grad_logits.sum(),
        )


def train_cnn(
    texts: pa.Array, labels: np.ndarray, settings: CnnSettings = CnnSettings()
) -> TextCnn:
    """Train the network on 0/1 labels. Training is deterministic; with no examples, scores stay near 0.1."""
    trainer = _Trainer(texts, labels, settings)
    for _ in range(settings.steps if len(labels) else 0):
        trainer.step()
    return trainer.model

"""Document quality grading with ordinal regression on hashed text features.

This is the cumulative-link model of McCullagh, "Regression Models for Ordinal Data" (1980). One weight vector, shared
by all grades, maps a text to a latent score, and ordered thresholds divide that scale into grades:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.llm.arrays import (
    EncodedWords,
    hash_strings,
    hash_windows,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
    iter_slices,
)
from changescope.llm.frames import (
    SLICE_BYTES,
    fit_in_task,
    labelled_sample,
    map_slices,
    sanitize_utf8,
    with_struct_fields,
)
from changescope.llm.optimize import minimize, sigmoid

_BUCKET_BITS = 18
# A word shape keeps punctuation and collapses each run of uppercase letters, other letters or digits to one character.
_SHAPE_RUNS = {
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\p{N}+": "0",
}


@dataclass(frozen=True)
class _SparseFeatures:
    """A feature matrix with one row per text, in compressed sparse row form."""

    counts: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return sum_segments(
            weights[self.buckets] * self.values, lengths_to_offsets(self.counts)
        )

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.buckets,
            np.repeat(row_weights, self.counts) * self.values,
            1 << _BUCKET_BITS,
        )


def _compute_repetition_flags(
    words: EncodedWords, hashes: np.ndarray, owners: np.ndarray
) -> np.ndarray:
    """Return per-word flags: bit 0 if the next word is the same, bit 1 if its trigram occurred earlier in the text."""
    padded_hashes, starts = words.padded(hashes, gap=2)
    positions = concat_ranges(starts, words.counts)
    is_repeated_trigram = np.ones(len(positions), bool)
    is_repeated_trigram[
        np.unique(
            hash_windows(padded_hashes, 3)[positions] + splitmix64(owners),
            return_index=True,
        )[1]
    ] = False
    return (
        padded_hashes[positions] == padded_hashes[positions + 1]
    ) + 2 * is_repeated_trigram


def _extract_features(texts: pa.Array) -> _SparseFeatures:
    """Hash each word's lowercase form, shape and repetition flags into feature buckets.

    Values are square roots of relative frequencies, which normalizes for text length.
    """
    words = EncodedWords.split(texts)
    shapes = words.distinct
    for pattern, replacement in _SHAPE_RUNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    feature_hashes = (
        word_hashes,
        splitmix64(hash_strings(shapes))[words.codes],
        splitmix64(_compute_repetition_flags(words, word_hashes, text_indices)),
    )
    flat_indices = [
        text_indices << _BUCKET_BITS
        | (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
        for hashes in feature_hashes
    ]
    flat_indices, frequencies = np.unique(
        np.concatenate(flat_indices), return_counts=True
    )
    rows, buckets = np.divmod(flat_indices, 1 << _BUCKET_BITS)
    values = np.sqrt(frequencies / words.counts[rows])
    return _SparseFeatures(
        np.bincount(rows, minlength=len(texts)),
        buckets.astype(np.int32),
        values.astype(np.float32),
    )


@dataclass(frozen=True)
class QualityModel:
    """A weight for each feature bucket, and increasing thresholds between the grades ``0 ... len(thresholds)``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade > k)`` for each text and threshold. A text without words has grade 0 with probability 1."""
        features = _extract_features(texts)
        return (
            sigmoid(features.times(self.weights)[:, None] - self.thresholds)
            * (features.counts > 0)[:, None]
        )


def _params_to_thresholds(steps: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then the log of each gap) to increasing thresholds."""
    return np.cumsum(np.concatenate([steps[:1], np.exp(steps[1:])]))


def fit_ordinal(
    texts: pa.Array, grades: np.ndarray, n_grades: int, penalty: float
) -> QualityModel:
    """Maximize the log-likelihood of the grades minus an L2 term, ``penalty / 2`` times the sum of squared weights."""
    # Add one featureless example per grade to keep the thresholds finite when a grade is missing.
    chunks = [
        *map(_extract_features, iter_slices(texts, SLICE_BYTES)),
        _extract_features(pa.array([""] * n_grades)),
    ]
    features = _SparseFeatures(
        *map(
            np.concatenate,
            zip(*((chunk.counts, chunk.buckets, chunk.values) for chunk in chunks)),
        )
    )
    grades = np.concatenate([grades, np.arange(n_grades)])

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        steps, weights = np.split(parameters, [n_grades - 1])
        bounds = np.concatenate([[-np.inf], _params_to_thresholds(steps), [np.inf]])
        scores = features.times(weights)
        lower = bounds[grades] - scores
        upper = bounds[grades + 1] - scores
        gap = np.diff(bounds)[grades]
        # Use the product form to avoid catastrophic cancellation:
        # sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * (1 - exp(-gap)).
        losses = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(-np.expm1(-gap))
        )
        p_above = sigmoid(-upper)
        p_below = sigmoid(lower)
        gap_term = np.exp(-gap) / -np.expm1(-gap)
        threshold_grad = (
            np.bincount(grades, p_below + gap_term)[1:]
            - np.bincount(grades, p_above + gap_term)[:-1]
        )
        step_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
            [[1], np.exp(steps[1:])]
        )
        weight_grad = features.transposed_times(p_above - p_below) + penalty * weights
        return losses.sum() + penalty / 2 * weights @ weights, np.concatenate(
            [step_grad, weight_grad]
        )

    fitted_params = minimize(
        loss_and_gradient, np.zeros(n_grades - 1 + (1 << _BUCKET_BITS))
    )
    return QualityModel(
        fitted_params[n_grades - 1 :],
        _params_to_thresholds(fitted_params[: n_grades - 1]),
    )


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
    penalty: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
) -> QualityModel:
    """Fit a quality model on ``ratings``, which label document ids with a grade from 0 (worst) to ``n_grades - 1``.

    The model is fitted on a sample of at most ``max_rows`` full texts and ``max_bytes`` of text. Ratings with a null
    id or a null or out-of-range grade are ignored. Identical ratings are deduplicated, and conflicting ratings count
    once each. With no ratings, the model predicts a uniform grade distribution for every text that contains words.
    """
    if n_grades < 2:
        raise ValueError("a scale needs at least two grades")
    valid_ratings = ratings.filter(F.col(grade_col).between(0, n_grades - 1)).select(
        id_col, F.col(grade_col).cast("int")
    )
    sample = labelled_sample(docs, valid_ratings, max_rows, max_bytes, id_col, text_col)
    return QualityModel(
        **fit_in_task(
            sample, lambda texts, grades: fit_ordinal(texts, grades, n_grades, penalty)
        )
    )


def grade_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Score each full text, adding ``expected_grade``, ``tail_probability`` and ``selected``.

    The tail probability is ``P(grade >= min_grade)``, and a text is selected if that is at least
    ``min_probability``. There is no shuffle, and a task's memory is bounded by its longest text.

    A null, empty or blank text has expected grade 0 and tail probability 0. Identical texts get identical results.
    Every input row, including duplicates, produces one output row, and empty input produces empty output. Other columns
    pass through, including nulls, unless an output column of the same name overwrites them.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must lie between 1 and {len(model.thresholds)}")

    def grade_texts(texts: pa.Array) -> pa.StructArray:
        tail_probs = model.tail_probabilities(texts)
        results = [tail_probs.sum(axis=1), tail_probs[:, min_grade - 1]]
        return pa.StructArray.from_arrays(
            results, ["expected_grade", "tail_probability"]
        )

    grades = map_slices(
        sanitize_utf8(text_col),
        lambda: grade_texts,
        "struct<expected_grade: double, tail_probability: double>",
    )
    return with_struct_fields(docs, grades).withColumn(
        "selected", F.col("tail_probability") >= min_probability
    )

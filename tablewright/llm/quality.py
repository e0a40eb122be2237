"""Quality filtering with heuristic rules and a calibrated logistic regression on hashed n-grams.

Features are the relative frequencies of word unigrams, word bigrams and character trigrams, hashed
into a fixed number of buckets. The model is trained on a bounded sample of labelled rows and
calibrated by Platt scaling on a holdout set. All documents are then scored in Arrow batches,
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    segment_sums,
)
from tablewright.llm.frames import with_computed_columns
from tablewright.llm.text_statistics import STATISTICS, compute_text_statistics
from tablewright.llm.words import NgramHasher, Words
from tablewright.sources.scratch import materialize, scratch_scope

_BUCKET_BITS = 17
_WORD_NGRAM_SIZES = (1, 2)
_NUM_NGRAM_FAMILIES = len(_WORD_NGRAM_SIZES) + 1
_CALIBRATION_STRIDE = 4
_STEPS = 80
_LEARNING_RATE = 3.0
_MOMENTUM = 0.9
_L2 = 1e-7


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Calibrated linear model with one row of ``weights`` per n-gram family and a ``bias``."""

    weights: np.ndarray
    bias: float

    def probabilities(self, words: Words, hasher: NgramHasher) -> np.ndarray:
        logits = self.bias + sum(
            segment_sums(weights.take(buckets), offsets, float)
            / np.maximum(np.diff(offsets), 1)
            for weights, (buckets, offsets) in zip(
                self.weights, _hash_ngrams(words, hasher)
            )
        )
        return _sigmoid(logits)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_bytes: int = 2**23
) -> QualityModel:
    """Train on ``docs`` joined to ``labels`` on ``doc_id``, with ``quality`` (0 or 1) as target.

    Samples up to ``max_rows`` labelled ids with the lowest hashes, then takes as many complete
    texts as fit in ``max_bytes``. Features are collected to the driver; the texts are not. Null
    ids, texts and labels are skipped, and conflicting labels resolve to the minimum. With only one
    class, the model always predicts the smoothed class prior; with no labels, it predicts 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).dropna()
    labels_by_id = valid_labels.groupBy("doc_id", F.xxhash64("doc_id").alias("draw"))
    resolved_labels = labels_by_id.agg((F.min("quality") > 0).alias("good"))
    # Safe to broadcast because the limit caps the row count.
    sampled_labels = F.broadcast(resolved_labels.orderBy("draw").limit(max_rows))
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(sampled_labels, "doc_id")
        .groupBy("draw", "good")
    )
    with scratch_scope():
        sample = materialize(texts.agg(F.min("text").alias("text")))
        sizes = sample.select("draw", F.octet_length("text").alias("size"))
        selected_hashes = _select_within_budget(sorted(sizes.collect()), max_bytes)
        schema = "buckets array<int>, shares array<float>"
        train_df = sample.filter(
            f"draw IN ({', '.join(map(str, selected_hashes)) or 'NULL'})"
        )
        features = with_computed_columns(
            train_df, _extract_sparse_features, schema, ["draw", "good"]
        ).toArrow()
    return _fit_model(features.sort_by("draw"))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: Thresholds = Thresholds(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Score each full text, adding `STATISTICS`, ``base_failed``, ``kept`` and ``probability``.

    ``base_failed`` flags texts with too few words (including null or empty texts) or too much
    repetition. ``kept`` is true when a row passes these rules and its predicted probability meets
    the threshold. All rows are returned with the ``keep`` columns. Output columns overwrite
    existing columns of the same name.
    """

    def score_batch(texts: pa.Array) -> list:
        words = Words(texts)
        hasher = NgramHasher(words)
        stats = compute_text_statistics(texts, words, hasher)
        is_repetitive = (
            100 * stats["n_repeat_words"] > thresholds.max_repeat_percent * words.counts
        )
        fails_rules = (words.counts < thresholds.min_words) | is_repetitive
        probability = model.probabilities(words, hasher)
        passes_filter = ~fails_rules & (probability >= thresholds.min_probability)
        return [
            *(stats[name] for name in STATISTICS),
            fails_rules,
            passes_filter,
            probability,
        ]

    stats_schema = ", ".join(f"{name} long" for name in STATISTICS)
    schema = f"{stats_schema}, base_failed boolean, kept boolean, probability double"
    return with_computed_columns(docs, score_batch, schema, keep)


def _select_within_budget(
    sizes: Sequence[tuple[int, int]], byte_budget: int
) -> Iterator[int]:
    for id_hash, size in sizes:
        if size <= byte_budget:
            byte_budget -= size
            yield id_hash


def _hash_ngrams(
    words: Words, hasher: NgramHasher
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram bucket indices and per-text offsets for each n-gram family."""
    for ngram_size in _WORD_NGRAM_SIZES:
        starts, counts = words.windows(ngram_size)
        yield (hasher.at(starts, ngram_size) >> 64 - _BUCKET_BITS).view(
            np.int64
        ), lengths_to_offsets(counts)
    # Trigrams use UTF-8 bytes. Each text is left-padded with spaces, so none spans two texts.
    padded = np.concatenate([np.full(3, 32, np.uint8), words.data])
    trigrams = np.ndarray(len(words.data), "<u4", padded, strides=(1,)) >> 8
    yield (trigrams * 0x9E3779B1) >> 32 - _BUCKET_BITS, np.append(
        words.text_starts, len(trigrams)
    )


def _extract_sparse_features(texts: pa.Array) -> list:
    words = Words(texts)
    families = list(_hash_ngrams(words, NgramHasher(words)))
    buckets, frequencies = [], []
    for row in range(len(texts)):
        for family, (ngrams, offsets) in enumerate(families):
            row_buckets, counts = np.unique(
                ngrams[offsets[row] : offsets[row + 1]], return_counts=True
            )
            buckets.append(row_buckets.astype(np.int32) + (family << _BUCKET_BITS))
            frequencies.append((counts / max(counts.sum(), 1)).astype(np.float32))
    offsets = lengths_to_offsets(list(map(len, buckets)))[::_NUM_NGRAM_FAMILIES]
    return [
        to_list_array(np.concatenate(buckets), offsets),
        to_list_array(np.concatenate(frequencies), offsets),
    ]


class _Examples:
    """Labelled examples stored as a sparse feature matrix in CSR format."""

    def __init__(self, features: pa.Table) -> None:
        buckets, self._bounds = from_list_array(features["buckets"].combine_chunks())
        self._buckets = buckets.to_numpy().astype(np.intp)
        self._shares = features["shares"].combine_chunks().flatten().to_numpy()
        self.good = features["good"].to_numpy()

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(
            weights.take(self._buckets) * self._shares, self._bounds, np.float32
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        contributions = (
            np.repeat(errors / len(errors), np.diff(self._bounds)) * self._shares
        )
        return np.bincount(
            self._buckets, contributions, _NUM_NGRAM_FAMILIES << _BUCKET_BITS
        ).astype(np.float32)


def _fit_model(features: pa.Table) -> QualityModel:
    labels = features["good"].to_numpy()
    if labels.all() or not labels.any():
        odds = (labels.sum() + 1) / ((~labels).sum() + 1)
        return QualityModel(
            np.zeros((_NUM_NGRAM_FAMILIES, 1 << _BUCKET_BITS), np.float32), np.log(odds)
        )
    rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
    use_holdout = min(labels.sum(), (~labels).sum()) >= _CALIBRATION_STRIDE
    holdout_mask = use_holdout & (rank_in_class % _CALIBRATION_STRIDE == 0)
    weights = _logistic_regression(_Examples(features.filter(~holdout_mask)))
    calibration_set = _Examples(
        features.filter(holdout_mask) if use_holdout else features
    )
    slope, bias = _platt_scaling(calibration_set.scores(weights), calibration_set.good)
    return QualityModel((weights * slope).reshape(_NUM_NGRAM_FAMILIES, -1), bias)


def _logistic_regression(examples: _Examples) -> np.ndarray:
    """Minimize L2-regularized log loss using AdaGrad with momentum. Calibration sets the bias."""
    weights, velocity, grad_sq_sum = np.zeros(
        (3, _NUM_NGRAM_FAMILIES << _BUCKET_BITS), np.float32
    )
    bias = 0.0
    for _ in range(_STEPS):
        scores = examples.scores(weights)
        errors = _sigmoid(scores - scores.mean() + bias) - examples.good
        gradient = examples.gradient(errors - errors.mean()) + _L2 * weights
        grad_sq_sum += gradient**2
        velocity = _MOMENTUM * velocity + gradient / (np.sqrt(grad_sq_sum) + 1e-4)
        weights -= _LEARNING_RATE * velocity
        bias -= 4 * errors.mean()
    return weights


def _platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and bias that map scores to probabilities, using smoothed labels."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])
    # The Hessian is bounded by a quarter of this Gram matrix, so every step reduces the loss.
    step = 4 * np.linalg.pinv(design.T @ design) @ design.T
    coefficients = np.zeros(2)
    for _ in range(2000):
        coefficients += step @ (targets - _sigmoid(design @ coefficients))
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)

"""Impute missing labels from free text with a sparse naive Bayes model.

Most words are uninformative and would only add noise, so the model selects as features only those
that occur with a label far more often than expected by chance. The model is itself a DataFrame, so
neither the vocabulary size nor the number of labels is limited.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.skew import lookup, repartition_small_input
from tablewright.session import run_concurrently
from tablewright.sources.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++"


class FeatureThreshold(NamedTuple):
    """The ``factor`` and standard ``deviations`` by which a word must exceed its expected count."""

    factor: float
    deviations: float


# From lenient to strict.
FEATURE_THRESHOLD_GRID = (
    FeatureThreshold(1.25, 2),
    FeatureThreshold(2, 3),
    FeatureThreshold(4, 4),
)


def tune_feature_threshold(
    examples: DataFrame, fallback: str | None, num_folds: int = 4
) -> FeatureThreshold:
    """Return the most accurate threshold on one holdout fold of ``examples``, split by ``id``."""
    is_validation = F.pmod(F.xxhash64("id"), F.lit(num_folds)) == 0
    validation = examples.filter(is_validation)
    counts = _count_words_by_label(examples.filter(~is_validation))
    words = _tokenize_by_id(validation)
    labels = validation.select("id", F.col("label").alias("prediction")).distinct()

    def count_correct(threshold: FeatureThreshold) -> int:
        predictions = _predict(_select_features(counts, threshold), words, fallback)
        return predictions.join(labels, ["id", "prediction"]).count()

    scores = run_concurrently(
        examples.sparkSession,
        [partial(count_correct, candidate) for candidate in FEATURE_THRESHOLD_GRID],
    )
    return FEATURE_THRESHOLD_GRID[scores.index(max(scores))]


def predict_labels(
    examples: DataFrame,
    texts: DataFrame,
    fallback: str | None,
    threshold: FeatureThreshold,
) -> DataFrame:
    """Train on ``examples`` (``label``, ``text``) and return a ``prediction`` per id in ``texts``.

    An ``id`` may have any number of texts, whose scores are summed. An id that matches no feature
    gets ``fallback``.
    """
    return _predict(
        _select_features(_count_words_by_label(examples), threshold),
        _tokenize_by_id(texts),
        fallback,
    )


def _tokenize_by_id(texts: DataFrame) -> DataFrame:
    return materialize(_with_words(texts).select("id", "words"))


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    occurrences = _with_words(examples).select(
        "label", F.explode("words").alias("word")
    )
    return materialize(
        occurrences.groupBy("label", "word").agg(F.count("*").alias("found"))
    )


def _predict(features: DataFrame, words: DataFrame, fallback: str | None) -> DataFrame:
    features = materialize(features)
    lengths = words.groupBy("id").agg(F.sum(F.array_size("words")).alias("length"))
    label_weights = (
        lookup(words.select("id", F.explode("words").alias("word")), features, "word")
        .groupBy("id", "label", "prior", "cost")
        .agg(F.sum("weight").alias("weight"))
    )
    best_label = F.expr("min(struct(length * cost - prior - weight, label)).label")
    return (
        lengths.join(label_weights, "id", "left")
        .groupBy("id")
        .agg(F.coalesce(best_label, F.lit(fallback)).alias("prediction"))
    )


def _select_features(counts: DataFrame, threshold: FeatureThreshold) -> DataFrame:
    """Return each selected ``word`` with its ``label`` and log-odds ``weight``.

    Each row also has the label's log ``prior`` and ``cost``, a per-word penalty that accounts for
    the label's features making other words less probable. Weights are decimals so that their sums
    don't depend on row order.
    """

    def sum_counts_by(column: str) -> DataFrame:
        return counts.groupBy(column).agg(F.sum("found").alias(f"{column}_total"))

    features = (
        lookup(
            lookup(counts, sum_counts_by("word"), "word"),
            sum_counts_by("label"),
            "label",
            keys_like=counts,
        )
        .withColumn("share", F.col("word_total") / counts.agg(F.sum("found")).scalar())
        .withColumn("expected", F.expr("share * label_total"))
        .filter(f"found > {threshold.factor} * expected")
        .filter(f"found - expected > {threshold.deviations} * sqrt(expected + 1)")
        .withColumn("lift", F.expr("(found + 1) / (expected + 1)"))
    )
    costs = features.groupBy("label").agg(
        F.expr("log1p(sum(CAST((lift - 1) * share AS DECIMAL(18, 15)))) AS cost")
    )
    return lookup(features, costs, "label", keys_like=counts).selectExpr(
        "word",
        "label",
        "CAST(ln(lift) AS DECIMAL(8, 5)) AS weight",
        "ln(label_total) AS prior",
        "cost",
    )


def _with_words(texts: DataFrame) -> DataFrame:
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    )
    return repartition_small_input(texts).withColumn("words", words)

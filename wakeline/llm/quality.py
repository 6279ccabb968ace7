"""Score document quality with two heuristics and a calibrated logistic regression on hashed n-grams.

Training takes a single pass. A bounded sample of the labelled documents is hash-partitioned into
shards, each task cross-validates a regression on its shard, and the weights are averaged.
Probabilities are calibrated on the out-of-fold margins.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.batches import map_texts, iter_text_chunks
from wakeline.llm.columns import with_struct_fields
from wakeline.llm.ngram_features import N_FEATURES, NgramFeatures
from wakeline.llm.text_measures import TextMeasures, Words
from wakeline.llm.training import Calibration, fit_logistic, get_labelled_texts
from wakeline.scaling.workspace import materialize

# Features of short texts use many times more memory than the texts themselves.
FEATURE_CHUNK_BYTES = 384 << 10
SHARD_ROWS = 1_000
N_FOLDS = 4
FITTED_SHARD_SCHEMA = (
    "shard int, weights array<float>, margins array<double>, labels array<boolean>"
)
QUALITY_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, quality_score double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. All are inclusive, so a document exactly at a threshold passes."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Regression weights (one per hashed n-gram, followed by the intercept) and their calibration."""

    weights: np.ndarray
    calibration: Calibration

    def probabilities(self, features: NgramFeatures) -> np.ndarray:
        """Return the calibrated probability that each text is high quality."""
        return self.calibration.probabilities(
            _compute_margins([features], self.weights)
        )


def _compute_margins(chunks: list[NgramFeatures], weights: np.ndarray) -> np.ndarray:
    return (
        np.concatenate([[], *(chunk.times(weights) for chunk in chunks)]) + weights[-1]
    )


def _fit_weights(
    chunks: list[NgramFeatures], labels: np.ndarray, ridge: float
) -> np.ndarray:
    if not len(labels):
        return np.zeros(N_FEATURES + 1)
    chunk_ends = np.cumsum([len(chunk.words.features.lengths()) for chunk in chunks])

    def backward(errors: np.ndarray) -> np.ndarray:
        gradients = map(
            NgramFeatures.transposed_times, chunks, np.split(errors, chunk_ends)
        )
        return np.append(sum(gradients), errors.sum())

    return fit_logistic(
        lambda weights: _compute_margins(chunks, weights), backward, labels, ridge
    )


def _cross_validate(shard: pa.Table, ridge: float) -> pa.Table:
    """Run k-fold cross-validation on a shard. Sorting by label stratifies the folds."""
    shard = shard.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    folds = [
        shard.take(np.arange(fold, len(shard), N_FOLDS)) for fold in range(N_FOLDS)
    ]
    labels = [fold["label"].to_numpy() for fold in folds]
    features = [
        [NgramFeatures.of(texts, Words.of(texts)) for _, texts in chunks]
        for chunks in (
            iter_text_chunks(f["text"].combine_chunks(), FEATURE_CHUNK_BYTES)
            for f in folds
        )
    ]
    mean_weights = np.zeros(N_FEATURES + 1)
    margins = []
    for held_out in range(N_FOLDS):
        train_folds = [fold for fold in range(N_FOLDS) if fold != held_out]
        chunks = [chunk for fold in train_folds for chunk in features[fold]]
        weights = _fit_weights(
            chunks, np.concatenate([labels[fold] for fold in train_folds]), ridge
        )
        margins.append(_compute_margins(features[held_out], weights))
        mean_weights += weights / N_FOLDS
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "weights": [mean_weights.astype(np.float32)],
            "margins": [np.concatenate(margins)],
            "labels": [np.concatenate(labels)],
        }
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_training_rows: int = 6_000,
    ridge: float = 1e-4,
) -> QualityModel:
    """Train on the ``text`` of documents labelled by ``doc_id``: 1 for high quality, 0 for low.

    Uses at most ``max_training_rows`` documents, deduplicated and untruncated, and collects one
    megabyte to the driver per thousand documents. Null labels are ignored. With no labels, every
    text gets probability 0.5, so only the heuristic rules affect the result.
    """
    sample = get_labelled_texts(docs, labels, label, max_training_rows)
    sample = materialize(
        sample.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )
    n_shards = math.ceil(sample.count() / SHARD_ROWS)
    if not n_shards:
        return QualityModel(np.zeros(N_FEATURES + 1, np.float32), Calibration())
    fitted = (
        sample.withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(n_shards)))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _cross_validate(shard, ridge), FITTED_SHARD_SCHEMA)
        .toArrow()
        .sort_by("shard")
    )
    weights, margins, true_labels = (
        fitted[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in ("weights", "margins", "labels")
    )
    mean_weights = weights.reshape(len(fitted), -1).mean(axis=0)
    return QualityModel(mean_weights, Calibration.fit(margins, true_labels))


def _evaluate_quality(model: QualityModel, rules: QualityRules, text: str) -> Column:
    def score_batch(texts: pa.StringArray) -> list[np.ndarray]:
        words = Words.of(texts)
        measures = TextMeasures.of(texts, words)
        too_short = measures.n_words < rules.min_words
        too_repetitive = (
            100 * measures.n_repeat_words > rules.max_repeat_percent * measures.n_words
        )
        base_failed = too_short | too_repetitive
        scores = model.probabilities(NgramFeatures.of(texts, words))
        return [
            *measures,
            base_failed,
            ~base_failed & (scores >= rules.min_probability),
            scores,
        ]

    return map_texts(text, QUALITY_SCHEMA, score_batch, FEATURE_CHUNK_BYTES)


def with_quality(
    docs: DataFrame,
    model: QualityModel,
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Add the :class:`TextMeasures` and quality columns for each full text, without a shuffle.

    ``base_failed`` flags texts that are too short or too repetitive, ``quality_score`` is the
    model's probability, and ``kept`` is true when both checks pass. Null and empty texts have no
    words and fail. Duplicate rows are scored independently, empty input produces empty output, and
    existing columns with the same names are replaced.
    """
    return with_struct_fields(docs, _evaluate_quality(model, rules, text))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Filter to the rows that :func:`with_quality` marks as ``kept``, preserving the input schema."""
    return docs.where(_evaluate_quality(model, rules, text)["kept"])

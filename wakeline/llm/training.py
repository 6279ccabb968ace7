"""Shared training utilities for text classifiers: label joins, logistic regression, calibration."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.batches import sanitize_utf8
from wakeline.scaling.skew import Lookup
from wakeline.scaling.workspace import materialize

LinearMap = Callable[[np.ndarray], np.ndarray]

# Size, in 64-bit words, of the Bloom filter used when the labels are too large to broadcast.
SIEVE_WORDS = 500_000


def get_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int | None = None,
    stored: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for each labelled document.

    Null labels and ids are ignored, and conflicting labels resolve to true. ``max_rows`` samples
    up to that many labels by id hash, so the sample does not depend on partitioning.

    A small label table is broadcast. Otherwise a Bloom filter drops most unlabelled texts before
    the shuffle, and the result is materialized regardless of ``stored`` to avoid repeating the join.
    """
    doc_labels = labels.select(
        "doc_id", F.col(label).cast("boolean").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    if max_rows is not None:
        doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        doc_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", sanitize_utf8("text").alias("text"))
    lookup = Lookup.of(doc_labels, ["doc_id"])
    labelled = lookup.join(
        texts if lookup.is_small else _prefilter_by_id_hash(texts, lookup.table),
        "inner",
    )
    return materialize(labelled) if stored or not lookup.is_small else labelled


def _prefilter_by_id_hash(texts: DataFrame, doc_labels: DataFrame) -> DataFrame:
    """Keep all labelled texts, plus a few false positives, using a single-hash Bloom filter."""
    id_hash = F.xxhash64(F.col("doc_id").cast("string"))
    word = F.pmod(F.shiftright(id_hash, 6), F.lit(SIEVE_WORDS))
    bit = id_hash.bitwiseAND(63).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
    bitmap = F.broadcast(doc_labels.groupBy(word).agg(bits).toDF("word", "bits"))
    return texts.join(
        bitmap, (word == F.col("word")) & (F.getbit("bits", bit) == 1), "left_semi"
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -margins))


def fit_logistic(
    forward: LinearMap,
    backward: LinearMap,
    targets: np.ndarray,
    ridge: float,
    max_steps: int = 40,
) -> np.ndarray:
    """Fit weights with L-BFGS, minimizing the mean log loss plus a ridge penalty.

    ``forward`` maps weights to per-row margins, and ``backward`` is its transpose.
    """

    def loss(weights: np.ndarray, margins: np.ndarray) -> float:
        penalty = ridge / 2 * (weights @ weights)
        return np.mean(np.logaddexp(0.0, margins) - targets * margins) + penalty

    gradient = backward((0.5 - targets) / len(targets))
    weights, margins = np.zeros_like(gradient), np.zeros(len(targets))
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=6)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        if gradient @ step > -1e-10:
            break
        margin_delta = forward(step)
        current_loss = loss(weights, margins)
        while loss(weights + step, margins + margin_delta) > current_loss + 1e-4 * (
            gradient @ step
        ):
            step, margin_delta = step / 2, margin_delta / 2
        weights, margins, prev_gradient = (
            weights + step,
            margins + margin_delta,
            gradient,
        )
        gradient = (
            backward((sigmoid(margins) - targets) / len(targets)) + ridge * weights
        )
        if step @ (gradient - prev_gradient) > 0:
            history.append((step, gradient - prev_gradient))
    return weights


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over recent steps and their gradient differences."""
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append((step @ direction) / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        direction *= (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - (gradient_delta @ direction) / (step @ gradient_delta)
        ) * step
    return direction


@dataclass(frozen=True)
class Calibration:
    """Platt scaling, which maps a classifier's margins to probabilities."""

    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit to boolean labels, with label smoothing so separable classes give a finite slope.

        If the input is empty, every predicted probability is 0.5.
        """
        if not len(labels):
            return cls()
        n_true, n_false = labels.sum(), (~labels).sum()
        targets = np.where(labels, (n_true + 1) / (n_true + 2), 1 / (n_false + 2))
        mean = margins.mean()
        std = max(margins.std(), 1e-9)
        design = np.column_stack(((margins - mean) / std, np.ones(len(margins))))
        slope, intercept = fit_logistic(
            design.dot, design.T.dot, targets, 0.0, max_steps=200
        )
        return cls(float(slope / std), float(intercept - slope * mean / std))

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each margin."""
        return sigmoid(self.slope * margins + self.intercept)

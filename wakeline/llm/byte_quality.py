"""Byte-level text quality classifier that is language-agnostic and needs no tokenizer or vocabulary.

The network in :mod:`wakeline.llm.byte_network` is trained with local gradient descent and model
averaging. A bounded sample of the labelled documents is partitioned into shards once. In each sweep
(training round), one task per shard updates the current weights on its own documents, and the
results are averaged. Tasks return only weights, about 20 KB per shard. Scoring takes a single pass
with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.batches import RaggedArray, map_texts, iter_text_chunks
from wakeline.llm.byte_network import ByteNetwork
from wakeline.llm.columns import with_struct_fields
from wakeline.llm.training import get_labelled_texts
from wakeline.scaling.workspace import materialize, materialize_with_counts

THRESHOLD = 0.3
SCORES_SCHEMA = "score double, predicted int"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the network.

    Attributes:
        max_rows: Maximum number of labelled documents to sample. Texts are not truncated.
        shard_rows: Approximate number of documents per shard. Each shard is one task.
        n_sweeps: Number of training rounds. Shard weights are averaged after each one.
        n_steps: Number of Adam steps per shard in each sweep.
        batch_rows: Number of documents per mini-batch.
        learning_rate: Initial learning rate, decayed to zero by cosine annealing.
        seed: Random seed for weight initialization and mini-batch sampling.
    """

    max_rows: int = 6_000
    shard_rows: int = 1_500
    n_sweeps: int = 6
    n_steps: int = 80
    batch_rows: int = 16
    learning_rate: float = 0.01
    seed: int = 0

    def rate(self, sweep: int, step: int) -> float:
        """Return the cosine-annealed learning rate for the given sweep and step."""
        progress = (sweep + step / self.n_steps) / self.n_sweeps
        return self.learning_rate * (1 + math.cos(math.pi * progress)) / 2


def fit_byte_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Train on the ``text`` of documents whose ``doc_id`` has a label (1 for good, 0 for bad).

    Null labels and ids are ignored, null text is treated as empty, and duplicate ids count once.
    The result is independent of partitioning. With no labels, the model scores every text 0.5.
    """
    sample = get_labelled_texts(docs, labels, label_col, training.max_rows)
    sample = sample.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    sample, (n_rows,) = materialize_with_counts(sample, F.count("*"))
    network = ByteNetwork.initial(training.seed)
    if n_rows:
        n_shards = math.ceil(n_rows / training.shard_rows)
        sharded_sample = sample.withColumn(
            "shard", F.pmod(F.hash("doc_id"), F.lit(n_shards))
        )
        shards = materialize(sharded_sample.repartitionById(n_shards, "shard"))
        for sweep in range(training.n_sweeps):
            train_shard = partial(_train_on_shard, network, training, sweep)
            shard_results = shards.mapInArrow(
                train_shard, "shard int, weights array<float>"
            ).toArrow()
            weights = (
                shard_results.sort_by("shard")["weights"]
                .combine_chunks()
                .flatten()
                .to_numpy()
            )
            network = network.with_weights(
                weights.reshape(len(shard_results), -1).mean(axis=0)
            )
    return network.rounded()


def _train_on_shard(
    network: ByteNetwork,
    training: TrainingConfig,
    sweep: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if shard_batches := list(batches):
        shard = pa.Table.from_batches(shard_batches).sort_by("doc_id")
        shard_id = shard["shard"][:1].combine_chunks()
        weights = run_adam_sweep(network, shard, training, sweep)
        yield pa.record_batch({"shard": shard_id, "weights": [weights]})


def run_adam_sweep(
    network: ByteNetwork, examples: pa.Table, training: TrainingConfig, sweep: int
) -> np.ndarray:
    """Return the weights after one sweep of Adam on random mini-batches of ``text`` and ``label``."""
    rng = np.random.default_rng([training.seed, sweep])
    weights = network.flat()
    first_moment, second_moment = np.zeros((2, len(weights)))
    for step in range(training.n_steps):
        batch = examples.take(rng.integers(len(examples), size=training.batch_rows))
        network, labels = network.with_weights(weights), batch["label"].to_numpy()
        gradient = sum(
            network.gradient(RaggedArray.of_bytes(texts), labels[rows]).flat()
            * len(texts)
            / len(batch)
            for rows, texts in iter_text_chunks(batch["text"].combine_chunks())
        )
        first_moment += (gradient - first_moment) * max(0.1, 1 / (step + 1))
        second_moment += (gradient**2 - second_moment) * max(0.01, 1 / (step + 1))
        warmup_factor = min(1, (step + 1) / 10)
        weights -= (
            warmup_factor
            * training.rate(sweep, step)
            * first_moment
            / (np.sqrt(second_moment) + 1e-6)
        )
    return weights


def _scores(network: ByteNetwork, threshold: float, text_col: str) -> Column:
    def score_batch(texts: pa.StringArray) -> list[np.ndarray]:
        scores = network.probabilities(RaggedArray.of_bytes(texts))
        return [scores, (scores >= threshold).astype(np.int32)]

    return map_texts(text_col, SCORES_SCHEMA, score_batch)


def with_byte_quality(
    docs: DataFrame,
    network: ByteNetwork,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the text, which is never truncated, so identical texts score the same.
    Null or empty text is scored as one chunk of padding. Duplicate rows are each scored, empty
    input gives empty output, and existing ``score`` and ``predicted`` columns are replaced.
    """
    return with_struct_fields(docs, _scores(network, threshold, text_col))

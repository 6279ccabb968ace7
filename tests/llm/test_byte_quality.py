"""Test the byte network against reference loops and finite differences. Junk texts are synthetic."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)
from tests.support import frame, values
from wakeline.llm import jobs
from wakeline.llm.batches import RaggedArray
from wakeline.llm.byte_network import CHUNK_LENGTH, STRIDE, WIDTH, ByteNetwork, Chunks
from wakeline.llm.byte_quality import (
    TrainingConfig,
    fit_byte_classifier,
    with_byte_quality,
)

FAST_TRAINING_CONFIG = TrainingConfig(shard_rows=80, n_sweeps=3, n_steps=40)
LENGTHS = [
    0,
    1,
    WIDTH,
    CHUNK_LENGTH - 1,
    CHUNK_LENGTH,
    CHUNK_LENGTH + 1,
    CHUNK_LENGTH + STRIDE,
    CHUNK_LENGTH + STRIDE + 1,
    13_000,
]


def random_bytes(lengths):
    rng = np.random.default_rng(0)
    return [rng.integers(0, 255, length, np.uint8).tobytes() for length in lengths]


def to_ragged_array(texts):
    return RaggedArray.of_bytes(pa.array(texts))


def random_network():
    network = ByteNetwork.initial()
    noise = np.random.default_rng(1).normal(0, 0.05, len(network.flat()))
    return network.with_weights(network.flat() + noise)


def reference_probability(network, text):
    text = text.ljust(CHUNK_LENGTH, b"\xff")
    hidden = []
    for start in {
        *range(0, len(text) - CHUNK_LENGTH, STRIDE),
        len(text) - CHUNK_LENGTH,
    }:
        windows = (list(text[i : i + WIDTH]) for i in range(start, start + STRIDE))
        conv_outputs = [
            np.tensordot(network.embedding[w], network.filters) for w in windows
        ]
        features = np.max(conv_outputs, axis=0) + network.filter_bias
        hidden.append(np.maximum(features @ network.hidden + network.hidden_bias, 0))
    pooled = np.append(np.mean(hidden, axis=0), np.max(hidden, axis=0))
    return 1 / (1 + np.exp(-pooled @ network.output - network.output_bias[0]))


def test_chunks_cover_all_byte_ngrams_without_mixing_texts():
    def extract_ngrams(data):
        return {data[i : i + WIDTH] for i in range(len(data) - WIDTH + 1)}

    texts = random_bytes(LENGTHS)
    chunks = Chunks.of(to_ragged_array(texts))
    for text, text_chunks in zip(texts, np.split(chunks.data, chunks.bounds[1:-1])):
        actual = set().union(
            *(extract_ngrams(chunk.tobytes()) for chunk in text_chunks)
        )
        assert actual == extract_ngrams(text.ljust(CHUNK_LENGTH, b"\xff"))


def test_forward_pass_matches_reference_implementation():
    network = random_network()
    texts = random_bytes(LENGTHS)
    expected = [reference_probability(network, text) for text in texts]
    np.testing.assert_allclose(
        network.probabilities(to_ragged_array(texts)), expected, rtol=1e-9
    )


@pytest.mark.parametrize("layer", ByteNetwork._fields)
def test_gradient_matches_finite_differences(layer):
    network = random_network()
    texts = to_ragged_array(random_bytes([0, 40, 300, 700]))
    labels = np.array([True, False, True, False])
    weights = getattr(network, layer)
    step = np.random.default_rng(2).normal(0, 1e-7, weights.shape)

    def compute_loss(perturbed_weights):
        scores = network._replace(**{layer: perturbed_weights}).probabilities(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    analytic_delta = (getattr(network.gradient(texts, labels), layer) * step).sum()
    numerical_delta = (compute_loss(weights + step) - compute_loss(weights - step)) / 2
    assert numerical_delta == pytest.approx(analytic_delta, rel=1e-4, abs=0)


def junk(seed):
    words = generate_text(seed, 60).split()
    return ["!! ".join(words).upper(), " | ".join(words), "$$$ ".join(words)][seed % 3]


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, junk(n) if n % 4 == 0 else generate_text(n, 20 + n)) for n in range(160)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(160)] + [
        (None, 0),
        (3, None),
        (999, 0),
        (5, 1),
    ]
    docs = documents(spark, [*rows, rows[5], (None, "no id"), (200, None)])
    return docs, frame(spark, [*labels, (200, 0)], "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def trained(examples):
    return fit_byte_classifier(*examples, training=FAST_TRAINING_CONFIG)


def test_classifies_unseen_texts_and_scores_long_texts_without_truncation(
    spark, trained
):
    texts = [junk(n) if n % 2 else generate_text(n, 80) for n in range(1000, 1060)]
    texts += [generate_text(1, 20_000), generate_text(1, 20_000) + junk(1)]
    scored_df = with_byte_quality(documents(spark, list(enumerate(texts))), trained)
    *short_rows, (clean_score, _), (junk_score, _) = values(
        scored_df, "score", "predicted", by="doc_id"
    )
    assert [predicted for _, predicted in short_rows] == [1, 0] * 30
    assert 1 - junk_score > 10 * (1 - clean_score)
    assert "Exchange" not in get_physical_plan(scored_df)


def test_training_is_independent_of_partitioning(examples, trained):
    retrained = fit_byte_classifier(
        *(df.repartition(7) for df in examples), training=FAST_TRAINING_CONFIG
    )
    assert retrained.flat().tolist() == trained.flat().tolist()


def test_scores_edge_case_rows_independently_and_preserves_extra_columns(
    spark, trained
):
    scored_df = with_byte_quality(make_edge_case_documents(spark), trained)
    assert_extra_columns_preserved(scored_df, "score")
    expected = [
        trained.probabilities(to_ragged_array([text or ""]))[0]
        for _, text in EDGE_CASE_ROWS
    ]
    assert values(scored_df, "score") == sorted(expected)
    assert (
        with_byte_quality(make_edge_case_documents(spark, []), trained).collect() == []
    )


def test_scores_default_to_one_half_without_labels(spark, examples):
    docs, labels = examples
    network = fit_byte_classifier(docs, labels.limit(0))
    assert set(values(with_byte_quality(docs, network), "score", "predicted")) == {
        (0.5, 1)
    }


@pytest.mark.slow
def test_job_is_accurate_on_held_out_labels(spark, data_root):
    scores = jobs.byte_quality_scores(spark, str(data_root / "sf0.1")).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.3)).all()
    labels = pd.read_parquet(data_root / "sf0.1" / "labels.parquet")
    false_positive_rate, recall = (
        scores[scores.held_out].merge(labels).groupby("quality").predicted.mean()
    )
    assert false_positive_rate <= 0.07
    assert recall >= 0.99

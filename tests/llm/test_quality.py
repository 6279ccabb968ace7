"""Tests for text metrics against reference implementations, and the quality model on unseen data."""

import random
from collections import Counter
from functools import reduce
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    HYPOTHESIS_SETTINGS,
    EDGE_CASE_TEXTS,
    WORD,
    assert_extra_columns_preserved,
    documents,
    normalize_rows,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)
from tests.support import frame, values
from wakeline.llm.ngram_features import N_FEATURES, NgramFeatures
from wakeline.llm.quality import drop_low_quality, fit_quality_model, with_quality
from wakeline.llm.text_measures import TextMeasures, Words
from wakeline.llm.training import Calibration, sigmoid

LABELS_SCHEMA = "doc_id bigint, quality int"
REPETITIVE_TOKENS = st.lists(
    st.sampled_from(["a ", "a ", "a\n", "b ", "\n", " \n"]), max_size=60
)


def measures(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def reference_ngram_features(text):
    """Return the non-zero feature values of a text, hashing one n-gram at a time."""
    words, features = WORD.findall(text), {}
    pairs = zip(["", *words], words)
    word_hashes = [
        1 if word == prev else xxhash.xxh32_intdigest(word.encode())
        for prev, word in pairs
    ]
    for symbols, orders, offset in (
        (word_hashes, (1, 2), 0),
        ([*map(ord, text)], (3, 4), 2**17),
    ):
        ngrams = [
            symbols[i : i + n] for n in orders for i in range(len(symbols) - n + 1)
        ]
        hashes = (
            reduce(lambda acc, x: (acc + x) * 0x9E3779B1 % 2**32, ngram, 0)
            for ngram in ngrams
        )
        counts = Counter(offset + value // 2**15 for value in hashes)
        features |= {feature: (n / len(ngrams)) ** 0.5 for feature, n in counts.items()}
    return features


def reference_ridge_weights(design, targets, ridge=1e-4):
    """Solve L2-regularized logistic regression in dual form using Newton's method."""
    gram_matrix = design @ design.T
    dual_coefs = np.zeros(len(design))
    for _ in range(30):
        probs = sigmoid(gram_matrix @ dual_coefs)
        jacobian = (probs * (1 - probs))[:, None] * gram_matrix / len(design)
        residual = (probs - targets) / len(design) + ridge * dual_coefs
        dual_coefs -= np.linalg.solve(jacobian + ridge * np.eye(len(design)), residual)
    return design.T @ dual_coefs


def sample_text(doc_id):
    """Generate a text, corrupting every fourth one in a way that still passes the base rules."""
    text = generate_text(doc_id, random.Random(doc_id).randrange(25, 200))
    corrupted = [
        text.replace(" ", "$$ "),
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
    ]
    return text if doc_id % 4 else corrupted[doc_id % 3]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, sample_text(doc_id)) for doc_id in range(100, 300)]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in rows]
    labels += [(7, 0), (3, 0), (5, 1), (5, 1), (9, None), (None, 0), (4040, 1)]
    return fit_quality_model(
        make_edge_case_documents(spark, rows + EDGE_CASE_ROWS),
        frame(spark, labels, LABELS_SCHEMA),
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(EDGE_CASE_TEXTS | REPETITIVE_TOKENS.map("".join), min_size=1, max_size=4)
)
def test_text_measures_match_reference(texts):
    array = pa.array(texts, pa.string())
    assert list(zip(*TextMeasures.of(array, Words.of(array)))) == list(
        map(measures, texts)
    )


@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
@HYPOTHESIS_SETTINGS
def test_features_are_independent_of_batching(texts):
    def compute_margins(batch):
        array = pa.array(batch, pa.string())
        return (
            NgramFeatures.of(array, Words.of(array))
            .times(np.arange(N_FEATURES))
            .tolist()
        )

    assert compute_margins(texts) == pytest.approx(
        [compute_margins([text])[0] for text in texts]
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4), st.integers(1, 9))
def test_features_are_independent_of_window_size(texts, window_size):
    def compute_margins():
        array = pa.array(texts, pa.string())
        return (
            NgramFeatures.of(array, Words.of(array))
            .times(np.arange(N_FEATURES))
            .tolist()
        )

    expected = compute_margins()
    with patch("wakeline.llm.ngram_features.WINDOW_SYMBOLS", window_size):
        assert compute_margins() == expected


@HYPOTHESIS_SETTINGS
@given(
    st.lists(EDGE_CASE_TEXTS | REPETITIVE_TOKENS.map("".join), min_size=1, max_size=4)
)
def test_hashed_ngram_features_match_reference(texts):
    array = pa.array(texts, pa.string())
    actual = [{} for _ in texts]
    for features, feature_values in NgramFeatures.of(array, Words.of(array)):
        for row, feature, value in zip(
            features.row_numbers(), features.values.tolist(), feature_values
        ):
            actual[row][feature] = value
    assert actual == [pytest.approx(reference_ngram_features(text)) for text in texts]


def test_model_weights_equal_mean_of_exact_fold_weights(spark):
    ids = sorted(range(100, 140), key=lambda doc_id: doc_id % 4 > 0)
    rows = [
        reference_ngram_features(sample_text(doc_id)) | {N_FEATURES: 1.0}
        for doc_id in ids
    ]
    active_features = sorted(set().union(*rows))
    design = np.array(
        [[row.get(feature, 0.0) for feature in active_features] for row in rows]
    )
    labels = np.array(ids) % 4 > 0
    folds = np.arange(len(ids)) % 4
    fold_weights = np.array(
        [
            reference_ridge_weights(design[folds != n], labels[folds != n])
            for n in range(4)
        ]
    )
    expected_calibration = Calibration.fit(
        (design * fold_weights[folds]).sum(axis=1), labels
    )

    docs = documents(spark, [(doc_id, sample_text(doc_id)) for doc_id in ids])
    fitted = fit_quality_model(
        docs, frame(spark, list(zip(ids, map(int, labels))), LABELS_SCHEMA)
    )
    assert fitted.weights[active_features] == pytest.approx(
        fold_weights.mean(axis=0), abs=2e-3
    )
    assert not np.delete(fitted.weights, active_features).any()
    assert vars(fitted.calibration) == pytest.approx(
        vars(expected_calibration), abs=1e-2
    )


def test_hash_collisions_are_not_counted_as_repeats():
    texts = [
        generate_text(1, 200),
        f"{generate_text(2, 30)} {generate_text(1, 50)} {generate_text(2, 30)}",
    ]
    array = pa.array(texts)
    with patch("wakeline.llm.text_measures.MULTIPLIER", np.uint64(0)):
        assert list(zip(*TextMeasures.of(array, Words.of(array)))) == list(
            map(measures, texts)
        )


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    margins = rng.normal(5, 3, 50_000)
    fitted = Calibration.fit(
        margins, rng.random(len(margins)) < sigmoid(0.8 * margins - 3)
    )
    assert (fitted.slope, fitted.intercept) == pytest.approx((0.8, -3), rel=0.05)


def test_drops_only_low_quality_holdout_documents(spark, model):
    holdout_df = documents(
        spark, [(doc_id, sample_text(doc_id)) for doc_id in range(1000, 1200)]
    )
    filtered_df = drop_low_quality(holdout_df.coalesce(2), model)
    assert values(filtered_df, "doc_id") == [
        doc_id for doc_id in range(1000, 1200) if doc_id % 4
    ]
    assert filtered_df.columns == holdout_df.columns
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_with_quality_handles_edge_case_rows(spark, model):
    scored_df = with_quality(make_edge_case_documents(spark), model)
    rows = scored_df.select(
        "doc_id", *TextMeasures._fields, "kept", "quality_score"
    ).collect()
    expected = [(doc_id, *measures(text or "")) for doc_id, text in EDGE_CASE_ROWS]
    assert normalize_rows(row[:-2] for row in rows) == normalize_rows(expected)
    assert Counter(row.doc_id for row in rows if row.kept) == {
        5: 2,
        9: 1,
        None: 1,
        11: 1,
    }
    assert all(0 <= row.quality_score <= 1 for row in rows)
    assert_extra_columns_preserved(scored_df, "n_words", "kept")


def test_falls_back_to_base_rule_thresholds_without_labels(spark):
    def make_text(n_words, n_repeated):
        words = [f"w{i}" for i in range(n_words)]
        return " ".join(words[: n_words - n_repeated] + words[:n_repeated])

    docs = documents(
        spark,
        list(
            enumerate(
                [make_text(19, 0), make_text(20, 0), make_text(60, 9), make_text(59, 9)]
            )
        ),
    )
    untrained_model = fit_quality_model(docs, frame(spark, [], LABELS_SCHEMA))
    actual = values(
        with_quality(docs, untrained_model), "base_failed", "kept", by="doc_id"
    )
    assert actual == [(True, False), (False, True), (False, True), (True, False)]
    assert with_quality(documents(spark, []), untrained_model).collect() == []

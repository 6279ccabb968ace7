"""Test whitening against reference covariances computed with exact rational arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.support import get_physical_plan
from tests.support import frame, values
from wakeline.llm import jobs, whitening
from wakeline.llm.whitening import fit_whitening, with_whitened


def table(spark, vectors):
    return frame(
        spark, list(enumerate(vectors)), "vec_id bigint, embedding array<double>"
    )


def reference_fit(vectors):
    """Return the centred quantized vectors scaled by n, their distinct count n, and covariance."""
    quantized = [
        tuple(math.floor(256 * float(entry)) for entry in vector) for vector in vectors
    ]
    distinct = np.array(sorted(set(quantized)), dtype=object)
    n, sums = len(distinct), distinct.sum(axis=0)
    products = (n * distinct - sums).T @ (n * distinct - sums)
    covariance = [
        [float(Fraction(product, n**3)) for product in row] for row in products
    ]
    return n * np.array(quantized, dtype=object) - sums, n, np.array(covariance)


def reference_whiten(centred, n, covariance, n_components):
    variances, axes = np.linalg.eigh(covariance)
    variances = variances[::-1][:n_components]
    axes = axes[:, ::-1][:, :n_components]
    return (centred / n).astype(float) @ axes / np.sqrt(
        variances
    ), variances / covariance.trace()


def assert_same_up_to_signs(actual, expected):
    signs = np.sign((actual * expected).sum(axis=0))
    np.testing.assert_allclose(actual * signs, expected, atol=1e-7)


@pytest.mark.parametrize(
    ("spread", "offset"), [(0.2, 0), (0.2, 1e13), (1e6, -5), (1e15, 1e15)]
)
def test_covariance_is_exact_at_any_magnitude_and_ignores_duplicates(
    spark, spread, offset
):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(90, 6)) @ rng.normal(size=(6, 6)) * spread + offset
    ).tolist()
    vectors += [vectors[0]] * 60
    model = fit_whitening(table(spark, vectors).repartition(5), 4)
    centred, n, covariance = reference_fit(vectors)
    assert (model.n, model.covariance.tolist()) == (90, covariance.tolist())
    assert model.identity_error < 1e-9

    result = with_whitened(table(spark, vectors), model)
    whitened, deviations = zip(*values(result, "whitened", "deviation", by="vec_id"))
    expected, explained = reference_whiten(centred, n, covariance, 4)
    assert_same_up_to_signs(np.array(whitened), expected)
    np.testing.assert_allclose(model.explained, explained)
    assert list(deviations) == [
        d if d < 10**38 else None for d in (centred**2).sum(axis=1)
    ]
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("size", [2**14 - 1, 2**14, 2**30 - 1, 2**30])
def test_sums_do_not_overflow_at_int32_or_int64_boundaries(spark, size):
    model = fit_whitening(table(spark, [[size / 256] * 2, [-size / 256] * 2]))
    assert model.covariance.tolist() == [[float(size**2)] * 2] * 2


def test_high_dimensional_covariance_is_exact_across_blocks(spark):
    quantized = np.random.default_rng(2).integers(-900, 900, (4_000, 512))
    model = fit_whitening(table(spark, (quantized / 256).tolist()), 4)
    n, sums = len(quantized), quantized.sum(axis=0)
    assert (
        model.covariance
        == (n * (quantized.T @ quantized) - np.outer(sums, sums)) / n**2
    ).all()


def test_drops_invalid_vectors_pads_short_ones_and_preserves_other_columns(spark):
    valid = [[1.0, -0.0, 0.5], [0.0, 2.0, -0.001], [3.0], [], [1.001, 0.0, 0.5]]
    invalid = [None, [1.0, None, 1.0], [math.nan, 0.0, 0.0], [0.0, 0.0, 0.0, -math.inf]]
    conflicting_cols = dict.fromkeys(
        ["x", "WHITENED", "deviation", "_result", "a.b"], F.lit("mine")
    )
    df = table(spark, valid + invalid).withColumns(conflicting_cols)
    model = fit_whitening(df)
    padded = [vector + [0.0] * (3 - len(vector)) for vector in valid]
    assert (model.n, model.covariance.tolist()) == (
        4,
        reference_fit(padded)[2].tolist(),
    )
    result = with_whitened(df, model)
    assert result.columns == [
        "vec_id",
        "embedding",
        "x",
        "_result",
        "a.b",
        "whitened",
        "deviation",
    ]
    whitened = values(result, "whitened", by="vec_id")
    assert whitened[4] == pytest.approx(whitened[0])
    np.testing.assert_allclose(
        np.cov(np.array(whitened[:4]).T, ddof=0), np.eye(3), atol=1e-9
    )


@pytest.mark.parametrize(
    ("vectors", "n_components"),
    [
        ([], 0),
        ([[], None], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[k, 2.0 * k, 7.0] for k in range(5)], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
        ([[1e300, 0.0], [-1e300, 0.0]], 1),
    ],
    ids=[
        "no rows",
        "no entries",
        "all equal",
        "on a line",
        "tied variances",
        "beyond 64 bits",
    ],
)
def test_drops_zero_variance_components(spark, vectors, n_components):
    model = fit_whitening(table(spark, vectors), 4)
    whitened = values(with_whitened(table(spark, vectors), model), "whitened")
    assert list(map(len, whitened)) == [n_components for v in vectors if v is not None]
    assert model.identity_error < 1e-9


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="dimensions"):
        fit_whitening(table(spark, [[0.0] * (whitening.MAX_DIMENSIONS + 1)]))


@pytest.mark.slow
def test_job_whitens_sample_embeddings(spark, data_root):
    input_pdf = pd.read_parquet(
        data_root / "sf0.01" / "embeddings.parquet"
    ).sort_values("vec_id")
    centred, n, covariance = reference_fit(input_pdf.embedding)
    expected, explained = reference_whiten(centred, n, covariance, 4)
    result = jobs.whitened_embeddings(spark, str(data_root / "sf0.01")).toPandas()
    pivoted = result.pivot(index="vec_id", columns="component")
    assert (pivoted.index.tolist(), list(pivoted.whitened)) == (
        input_pdf.vec_id.tolist(),
        [1, 2, 3, 4],
    )
    assert_same_up_to_signs(pivoted.whitened.to_numpy(), expected)
    np.testing.assert_allclose(pivoted.explained, np.tile(explained, (len(pivoted), 1)))
    assert pivoted.deviation[4].tolist() == (centred**2).sum(axis=1).tolist()
    assert (set(result.n), result.identity_error.max() < 1e-9) == ({n}, True)

"""Embedding whitening with an exact covariance matrix computed from variances only.

Entries are quantised by rounding down to multiples of ``1 / scale``, and vectors are deduplicated
so that a heavily duplicated one does not become a principal axis. Spark then sums the squared
centred values of each dimension and of each pairwise sum of dimensions. The polarisation identity ::

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

gives the off-diagonal entries. In floating point this would suffer catastrophic cancellation, so
all sums are arbitrary-precision integers. The matrix is therefore exact up to the final division
and independent of partitioning. Each task emits one sum per pair of dimensions, regardless of how
many rows it reads.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.batches import RaggedArray
from wakeline.llm.columns import with_struct_fields
from wakeline.scaling.workspace import materialize_with_counts

SCALE = 256
MAX_DIMENSIONS = 4096
WHITENED = "whitened array<double>, deviation decimal(38, 0)"

_BLOCK_ENTRIES = 1 << 18
# Arbitrary-precision integers are summed as digits of this many bits. An int64 accumulator holds
# two billion blocks' digits without carrying, and Spark sums the per-task totals as decimals.
_DIGIT_BITS = 32


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform. Statistics refer to vectors quantised in units of ``1 / scale``.

    Attributes:
        n: Number of distinct training vectors.
        sums: Per-dimension sums, as Python integers.
        covariance: Population covariance matrix (divisor ``n``).
        variances: Leading eigenvalues, in descending order.
        axes: Unit eigenvectors as columns, each with its largest-magnitude entry positive.
        identity_error: Maximum absolute difference between the covariance of the whitened training
            vectors and the identity matrix.
    """

    scale: int
    n: int
    sums: np.ndarray
    covariance: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.covariance)


class _SplitMean:
    """The mean, split into the nearest integer ``point`` and a remainder ``rest / n``.

    Subtracting ``point`` keeps values small integers. The remainder is corrected for exactly later.
    """

    def __init__(self, n: int, sums: np.ndarray) -> None:
        self.n = max(n, 1)
        self.point = (2 * sums + self.n) // (2 * self.n)
        self.rest = sums - self.n * self.point

    def offsets(self, block: np.ndarray) -> np.ndarray:
        """Subtract ``point`` from each vector, using int64 if no sum of products can overflow."""
        extremes = np.stack((block.min(axis=0), block.max(axis=0))).astype(object)
        bound = 2 * np.abs(extremes - self.point).max(initial=0)
        dtype = (
            np.int64
            if bound * max(bound, self.n) * max(block.shape) < 1 << 63
            else object
        )
        return block.astype(dtype) - self.point.astype(dtype)

    def whiten(self, offsets: np.ndarray, projection: np.ndarray) -> np.ndarray:
        """Centre the offsets on the true mean and apply the projection matrix."""
        return (offsets.astype(float) - (self.rest / self.n).astype(float)) @ projection

    def deviations(self, offsets: np.ndarray) -> np.ndarray:
        """Return the sum of ``(n * x - sums) ** 2`` over the dimensions of each vector."""
        squares = (offsets**2).sum(axis=1)
        products = offsets @ self.rest.astype(offsets.dtype)
        offset_terms = self.n * squares.astype(object) - 2 * products.astype(object)
        return self.n * offset_terms + (self.rest**2).sum()


def fit_whitening(
    df: DataFrame,
    n_components: int | None = None,
    vector_col: str = "embedding",
    scale: int = SCALE,
) -> Whitening:
    """Fit a whitening transform to the distinct, non-null vectors whose entries are all finite.

    Shorter vectors are zero-padded to the longest, and quantised entries are clamped to the int64
    range. Zero-variance directions cannot be whitened and are dropped, so empty input or identical
    vectors yield no components.

    Raises:
        ValueError: A vector has more than ``MAX_DIMENSIONS`` entries.
    """
    quantised_df = df.where(_is_finite_vector(vector_col)).select(
        _quantise(vector_col, scale).alias("x")
    )
    distinct_df, (n, n_dims) = materialize_with_counts(
        quantised_df.distinct(), F.count("*"), F.max(F.size("x"))
    )
    if n_dims > MAX_DIMENSIONS:
        raise ValueError(
            f"cannot whiten {n_dims} dimensions; the limit is {MAX_DIMENSIONS}"
        )
    if not n_dims:
        empty_matrix = np.zeros((0, 0))
        return Whitening(
            scale, n, np.zeros(0, object), empty_matrix, np.zeros(0), empty_matrix
        )

    sums = _exact_totals(distinct_df, n_dims, n_dims, _column_sums)
    mean = _SplitMean(n, sums)
    covariance = _polarised_covariance(distinct_df, mean)
    variances, axes = _principal_axes(covariance, n_components)
    model = Whitening(scale, n, sums, covariance, variances, axes)
    return replace(
        model,
        identity_error=_whitening_error(distinct_df, mean, _projection_matrix(model)),
    )


def with_whitened(
    df: DataFrame, model: Whitening, vector_col: str = "embedding"
) -> DataFrame:
    """Add the ``whitened`` (one value per component) and ``deviation`` columns without a shuffle.

    ``deviation`` is the exact squared distance from the mean times ``n ** 2``, or null if it exceeds
    38 digits. Rows whose vector is null or has a null or non-finite entry are dropped. Vectors are
    zero-padded or truncated to the fitted dimensions. Duplicate rows are preserved, empty input
    gives empty output, and existing columns with either name are overwritten.
    """
    mean = _SplitMean(model.n, model.sums)
    projection = _projection_matrix(model)

    def whiten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for offsets in map(mean.offsets, _iter_blocks(batches, len(projection))):
            values = mean.whiten(offsets, projection)
            whitened = RaggedArray.of_lengths(
                values.ravel(), np.full(len(values), values.shape[1])
            )
            deviations = [
                value if value < 10**38 else None for value in mean.deviations(offsets)
            ]
            columns = [whitened.to_arrow(), pa.array(deviations, pa.decimal128(38, 0))]
            yield pa.StructArray.from_arrays(columns, ["whitened", "deviation"])

    # Mark the UDF nondeterministic so the optimizer does not copy it into every filter on its result.
    whiten_udf = F.arrow_udf(whiten, WHITENED).asNondeterministic()
    return with_struct_fields(
        df.where(_is_finite_vector(vector_col)),
        whiten_udf(_quantise(vector_col, model.scale)),
    )


def _is_finite_vector(vector_col: str) -> Column:
    return F.forall(vector_col, lambda entry: F.abs(entry) < float("inf"))


def _quantise(vector_col: str, scale: int) -> Column:
    return F.transform(vector_col, lambda entry: F.floor(entry.cast("double") * scale))


def _projection_matrix(model: Whitening) -> np.ndarray:
    return model.axes / np.sqrt(model.variances)


def _iter_blocks(batches: Iterator[pa.Array], n_dims: int) -> Iterator[np.ndarray]:
    """Yield bounded-size matrices of row vectors, truncated or zero-padded to ``n_dims``."""
    rows_per_block = _BLOCK_ENTRIES // max(n_dims, 1)
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            vectors = batch[start : start + rows_per_block]
            entries = RaggedArray.of_lengths(
                vectors.flatten().to_numpy(), vectors.value_lengths()
            )
            if (entries.lengths() == n_dims).all():
                yield entries.values.reshape(len(vectors), n_dims)
            else:
                yield np.stack(
                    [np.pad(row, (0, n_dims))[:n_dims] for row in entries.rows()]
                )


def _exact_totals(
    vectors_df: DataFrame,
    n_dims: int,
    n_totals: int,
    block_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum the integer arrays that ``block_fn`` returns for each block of vectors, without overflow."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums_by_shift = defaultdict(lambda: np.zeros(n_totals, np.int64))
        for block in _iter_blocks((batch["x"] for batch in batches), n_dims):
            for shift, digits in _split_digits(block_fn(block)):
                sums_by_shift[shift] += digits
        for shift, digits in sums_by_shift.items():
            key_columns = {
                "place": np.arange(n_totals),
                "shift": np.full(n_totals, shift),
            }
            yield pa.record_batch(key_columns | {"digit": digits})

    partial_sums_df = vectors_df.mapInArrow(
        sum_partition, "place bigint, shift bigint, digit bigint"
    )
    digit_sums_df = partial_sums_df.groupBy("place", "shift").agg(
        F.sum(F.col("digit").cast("decimal(28, 0)"))
    )
    totals = np.zeros(n_totals, dtype=object)
    for batch in digit_sums_df.toArrow().to_batches():
        for index, shift, digit in zip(*batch.to_pydict().values()):
            totals[index] += int(digit) << shift
    return totals


def _split_digits(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(shift, digits)`` pairs, least significant first. Only the last digits can be negative."""
    numbers = numbers.astype(np.result_type(numbers, np.int64))
    shift = 0
    base = 1 << _DIGIT_BITS
    while numbers.min() <= -base or numbers.max() >= base:
        yield shift, (numbers & (base - 1)).astype(np.int64)
        numbers = numbers >> _DIGIT_BITS
        shift = shift + _DIGIT_BITS
    yield shift, numbers.astype(np.int64)


def _column_sums(block: np.ndarray) -> np.ndarray:
    high, low = (half.sum(axis=0).astype(object) for half in np.divmod(block, 1 << 32))
    return (high << 32) + low


def _iter_probes(dimensions: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the dimensions (one per row), then their pairwise sums in upper-triangular order."""
    yield dimensions
    for i in range(len(dimensions) - 1):
        yield dimensions[i] + dimensions[i + 1 :]


def _polarised_covariance(vectors_df: DataFrame, mean: _SplitMean) -> np.ndarray:
    def sum_squares(block: np.ndarray) -> np.ndarray:
        offsets = mean.offsets(block)
        # Sums for typical embeddings fit in int32, which allows faster SIMD multiplication.
        upper_bound = len(offsets) * (2 * int(np.abs(offsets).max())) ** 2
        probes = _iter_probes(
            np.ascontiguousarray(offsets.T, np.int32 if upper_bound < 1 << 31 else None)
        )
        return np.concatenate([np.einsum("pv,pv->p", probe, probe) for probe in probes])

    n, n_dims = mean.n, len(mean.point)
    remainders = np.concatenate(list(_iter_probes(mean.rest)))
    # Each variance is scaled by n ** 2.
    scaled_variances = (
        n * _exact_totals(vectors_df, n_dims, len(remainders), sum_squares)
        - remainders**2
    )
    dim_variances = scaled_variances[:n_dims]
    pair_variances = scaled_variances[n_dims:]
    i, j = np.triu_indices(n_dims, 1)
    covariance = np.diag((dim_variances / n**2).astype(float))
    off_diagonal = (pair_variances - dim_variances[i] - dim_variances[j]) / (2 * n**2)
    covariance[i, j] = covariance[j, i] = off_diagonal.astype(float)
    return covariance


def _principal_axes(
    covariance: np.ndarray, n_components: int | None
) -> tuple[np.ndarray, np.ndarray]:
    variances, axes = np.linalg.eigh(covariance)
    tolerance = variances[-1] * len(variances) * np.finfo(float).eps
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:n_components]
    largest_entries = axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))]
    return variances[top_indices], (axes * np.sign(largest_entries))[:, top_indices]


def _whitening_error(
    vectors_df: DataFrame, mean: _SplitMean, projection: np.ndarray
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    Uses the same transform as :func:`with_whitened`. Its output is centred, so the mean products
    are the covariances.
    """
    n_dims, n_components = projection.shape

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((n_components, n_components))
        for block in _iter_blocks((batch["x"] for batch in batches), n_dims):
            whitened = mean.whiten(mean.offsets(block), projection)
            gram_matrix += whitened.T @ whitened
        i, j = np.triu_indices(n_components)
        yield pa.record_batch({"first": i, "second": j, "product": gram_matrix[i, j]})

    products_df = vectors_df.mapInArrow(
        sum_products, "first bigint, second bigint, product double"
    )
    identity = (F.col("first") == F.col("second")).cast("double")
    error = F.abs(F.sum("product") / mean.n - identity).alias("error")
    return (
        products_df.groupBy("first", "second").agg(error).agg(F.max("error")).first()[0]
        or 0.0
    )

"""Exact per-group quantiles that avoid loading a large group into a single task."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.skew import find_heavy_keys, join_lookup
from wakeline.scaling.workspace import materialize

LINEAR_BINS = 16_384
BINS_PER_LOG_UNIT = 32


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per group with the named quantiles of ``value_column`` and any ``aggregates``.

    Quantile ``p`` is interpolated at position ``p * (n - 1)`` of the sorted non-null values.
    Spark's ``percentile`` holds a group's values in memory, so only light groups use it. Keys must
    not be null and values must not be infinite. ``df`` is read several times, so materialize it
    first if it is expensive to compute.
    """
    heavy_keys = find_heavy_keys(df, keys)
    light, heavy = (df, None) if heavy_keys is None else heavy_keys.split(df)
    fractions = list(quantiles.values())
    result = light.groupBy(*keys).agg(
        *aggregates, F.percentile(value_column, fractions).alias("_found")
    )
    if heavy is not None:
        result = result.unionByName(
            _compute_histogram_quantiles(
                heavy, keys, value_column, fractions, aggregates
            )
        )
    quantile_columns = {
        name: F.col("_found")[index] for index, name in enumerate(quantiles)
    }
    return result.withColumns(quantile_columns).drop("_found")


def _compute_histogram_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    fractions: Sequence[float],
    aggregates: Sequence[Column],
) -> DataFrame:
    df = df.withColumn("_value", F.col(value_column).cast("double"))
    stat_exprs = (
        F.count("_value").alias("_n"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    aggregated = materialize(df.groupBy(*keys).agg(*aggregates, *stat_exprs))
    group_stats = aggregated.select(*keys, "_n", "_low", "_high")
    values = join_lookup(df.dropna(subset="_value"), group_stats, keys)
    group_quantiles = quantiles_in_two_passes(values, keys, fractions)
    return aggregated.drop("_n", "_low", "_high").join(
        group_quantiles, list(keys), "left"
    )


def quantiles_in_two_passes(
    df: DataFrame, keys: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Return each group's quantiles in the array column ``_found``.

    The first pass builds a histogram, and the second sorts only the bins containing a target rank.
    Each row must have a finite ``_value`` and its group's count, minimum and maximum in ``_n``,
    ``_low`` and ``_high``.
    """
    binned = df.withColumn("_bin", _bin())

    # This window is safe under skew: a group has fewer than 62,000 bins regardless of its values.
    cumulative_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_bin"))
    ranks = [
        round_fn(_quantile_position(fraction))
        for fraction in fractions
        for round_fn in (F.floor, F.ceil)
    ]
    target_bins = (
        binned.groupBy(*keys, "_n", "_bin")
        .agg(F.count("*").alias("_size"))
        .withColumn("_end", cumulative_count)
        .where(reduce(operator.or_, map(_contains_rank, ranks)))
        .select(*keys, "_bin", (F.col("_end") - F.col("_size")).alias("_below"))
    )
    value_counts = (
        join_lookup(binned, target_bins, [*keys, "_bin"], "inner")
        .groupBy(*keys, "_n", "_below", "_value")
        .agg(F.count("*").alias("_size"))
    )
    return (
        OrderedGroups.of(materialize(value_counts), [*keys, "_below"], ["_value"])
        .with_running_sums(_end=F.col("_size"))
        .with_columns(_end=F.col("_below") + F.col("_end"))
        .rows()
        .groupBy(*keys)
        .agg(F.array(*map(_interpolate_quantile, fractions)).alias("_found"))
    )


def _bin() -> Column:
    """Return a histogram bin index that is monotonically non-decreasing in ``_value``.

    The index is the sum of a linear term, which resolves narrow ranges such as timestamps, and a
    logarithmic term, which resolves long-tailed distributions such as speeds.
    """
    value, low, high = (F.col(name) / 2 for name in ("_value", "_low", "_high"))
    linear_term = F.when(
        high > low, (value - low) / (high - low) * LINEAR_BINS
    ).otherwise(0)
    return F.floor(
        linear_term + F.signum(value) * F.log1p(F.abs(value)) * BINS_PER_LOG_UNIT
    )


def _quantile_position(fraction: float) -> Column:
    return (F.col("_n") - 1) * fraction


def _contains_rank(rank: Column) -> Column:
    """Check whether the 0-based ``rank`` falls in the range ``[_end - _size, _end)``."""
    return rank.between(F.col("_end") - F.col("_size"), F.col("_end") - 1)


def _interpolate_quantile(fraction: float) -> Column:
    position = _quantile_position(fraction)
    lower, upper = (
        F.max(F.when(_contains_rank(round_fn(position)), F.col("_value")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))

"""Sharding with multi-column clustering, using only Spark SQL.

Rows are sorted along a Hilbert curve over their metadata columns and split into contiguous ranges.
The curve preserves locality, so each shard covers a narrow range of every column, and a filter on
any of them can skip most files based on file statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import count_at_most, let, restore_columns
from wakeline.scaling.ordered import with_offsets
from wakeline.scaling.workspace import materialize

MAX_DIMENSIONS = 7


def _gray_code(number: int) -> int:
    return number ^ (number >> 1)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates have ``bits`` bits each.

    Starting at the most significant bit, the sub-cube containing the point contributes one digit
    and determines how the curve is reflected and rotated inside it (Hamilton, "Compact Hilbert
    Indices", 2006).
    """
    n = len(coordinates)
    if not 1 <= n <= MAX_DIMENSIONS or not 1 <= n * bits <= 63:
        raise ValueError(
            f"the curve takes 1 to {MAX_DIMENSIONS} dimensions and 63 bits in all"
        )
    # Lookup tables indexed by sub-cube: visit order, entry corner and exit axis.
    digits = sorted(range(1 << n), key=_gray_code)
    corners = [_gray_code((digit - 1) & ~1) if digit else 0 for digit in digits]
    odd_digits = [(digit - 1) | 1 for digit in digits]
    axes = [(odd ^ (odd + 1)).bit_length() - 1 for odd in odd_digits]

    def rotate_right(value: Column, shift: Column) -> Column:
        doubled = value * ((1 << n) + 1)
        return F.call_function("shiftright", doubled, shift).bitwiseAND((1 << n) - 1)

    def make_state(index: Column, reflection: Column, rotation: Column) -> Column:
        return F.struct(
            index.alias("index"), reflection.alias("mirror"), rotation.alias("turn")
        )

    def encode_point(point: Column) -> Column:
        def descend(acc: Column, level: Column) -> Column:
            cube = sum(
                F.getbit(point[axis], level).cast("int") * (1 << axis)
                for axis in range(n)
            )
            canonical_cube = rotate_right(cube.bitwiseXOR(acc["mirror"]), acc["turn"])
            return let(
                canonical_cube,
                lambda cube: make_state(
                    F.shiftleft(acc["index"], n) + F.lit(digits)[cube],
                    acc["mirror"].bitwiseXOR(
                        rotate_right(F.lit(corners)[cube], n - acc["turn"])
                    ),
                    (acc["turn"] + F.lit(axes)[cube]) % n + 1,
                ),
            )

        levels = F.lit(list(reversed(range(bits))))
        initial_state = make_state(F.lit(0).cast("bigint"), F.lit(0), F.lit(1))
        return F.aggregate(levels, initial_state, descend, lambda acc: acc["index"])

    return let(F.array(*coordinates), encode_point)


def _quantize_by_rank(df: DataFrame, dimension: str, bits: int, n_rows: int) -> Column:
    """Quantize a column to ``bits`` bits by each value's global rank, with nulls first.

    Ranks are exact and work for any orderable type. At most ``2 ** bits`` values are collected to
    the driver.
    """
    counts = df.groupBy(F.col(dimension).alias("value")).agg(F.count("*").alias("n"))
    ranked = with_offsets(counts, ["value"], before=F.col("n")).where(
        F.col("value").isNotNull()
    )
    cell = F.floor((F.col("before") + F.col("n") / 2) * (1 << bits) / max(n_rows, 1))
    bins = sorted(
        ranked.groupBy(cell.alias("cell")).agg(F.min("value").alias("lowest")).collect()
    )
    lower_bounds = [
        F.lit(row.lowest).cast(counts.schema["value"].dataType) for row in bins
    ]
    return F.lit([0, *(row.cell for row in bins)])[
        count_at_most(lower_bounds, F.col(dimension))
    ]


def _hilbert_sort_key(
    df: DataFrame, dimensions: Sequence[str], ties: Sequence[str], bits: int
) -> Column:
    """Build a sort key: the Hilbert ``index`` of the rank-quantized dimensions, then ``ties``."""
    n_rows = df.count()
    index = hilbert_index(
        [_quantize_by_rank(df, name, bits, n_rows) for name in dimensions], bits
    )
    tie_breakers = (F.col(name).alias(f"tie{i}") for i, name in enumerate(ties))
    return F.struct(index.alias("index"), *tie_breakers)


def _cut(
    df: DataFrame, sort_key: Column, n_shards: int, weight: str | None
) -> DataFrame:
    """Split rows into key ranges, returning each ``row`` with ``key``, ``rank`` and ``shard``."""
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    row_weight = F.lit(1) if weight is None else F.greatest(F.col(weight), F.lit(1))
    keyed = df.select(
        F.struct("*").alias("row"),
        sort_key.alias("key"),
        row_weight.cast("bigint").alias("load"),
        F.monotonically_increasing_id().alias("copy"),
    )
    total_weight = keyed.agg(F.sum("load")).first()[0] or 1
    ranked = with_offsets(keyed, ["key", "copy"], rank=F.lit(1), before=F.col("load"))
    doubled_midpoint = (2 * F.col("before") + F.col("load")).cast("decimal(25)")
    shard = F.call_function("div", doubled_midpoint * n_shards, F.lit(2 * total_weight))
    return ranked.withColumn("shard", shard.cast("int"))


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    *,
    weight: str | None = None,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add or replace ``curve_index``, ``shard`` and ``slot`` (the 0-based position in the shard).

    Shard sizes differ by at most one row. With a ``weight`` column, each shard's total is instead
    within one row's weight of the mean; null weights and weights below 1 count as 1. Rows in the
    same curve cell are ordered by ``ties``, and duplicate rows get adjacent slots. A skewed cell is
    split like any other range, and no task processes a whole shard. Nulls sort first in each
    dimension. With fewer rows than shards, some shards are empty. Empty input yields empty output.

    All columns go through the sort, so drop text columns first or use :func:`write_shards`.
    """
    df = materialize(df)
    sharded = _cut(df, _hilbert_sort_key(df, dimensions, ties, bits), n_shards, weight)
    first_ranks = F.broadcast(
        sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    return restore_columns(
        sharded.join(first_ranks, "shard"),
        "row",
        curve_index=F.col("key.index"),
        shard=F.col("shard"),
        slot=F.col("rank") - F.col("first_rank"),
    )


def write_shards(
    df: DataFrame,
    path: str,
    dimensions: Sequence[str],
    n_shards: int,
    *,
    weight: str | None = None,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> None:
    """Shard as in :func:`assign_shards` and write a new Parquet dataset partitioned by ``shard``.

    Shard boundaries are computed from the named columns only, so the other columns are shuffled
    just once. A large shard spans several files, each a contiguous range of the curve. Rows with
    identical sort keys are never separated. Nulls sort first in each dimension, an existing
    ``shard`` column is replaced, and empty input produces a directory with no partitions.
    """
    required_cols = dict.fromkeys((*dimensions, *ties, *([weight] if weight else [])))
    projected = materialize(df.select(*required_cols))
    key = _hilbert_sort_key(projected, dimensions, ties, bits)
    starts = (
        _cut(projected, key, n_shards, weight)
        .groupBy("shard")
        .agg(F.min("key").alias("key"))
    )
    key_type = starts.schema["key"].dataType
    start_rows = sorted(starts.collect())
    boundaries = [F.struct(*map(F.lit, row.key)).cast(key_type) for row in start_rows]
    shard = F.lit([0, *(row.shard for row in start_rows)])[
        count_at_most(boundaries, F.col("key"))
    ]
    sorted_df = (
        df.select(F.struct("*").alias("row"), key.alias("key"))
        .repartitionByRange("key")
        .withColumn("shard", shard)
        .sortWithinPartitions("shard", "key")
    )
    restore_columns(sorted_df, "row", shard=F.col("shard")).write.partitionBy(
        "shard"
    ).parquet(path)

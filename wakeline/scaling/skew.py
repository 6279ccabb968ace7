"""Detection of heavy keys (too many rows for one task), and skew-aware joins."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from wakeline.scaling.workspace import (
    materialize,
    materialize_with_counts,
    get_observed_counts,
)

MAX_GROUP_ROWS = "spark.wakeline.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000
MAX_LISTED_KEYS = 2_000
# Keys ranked below thousands of larger ones already distribute evenly across tasks, so they are
# not split unless they exceed this multiple of the usual limit.
EVEN_LOAD_ALLOWANCE = 40
MAX_SLICES = 32_768

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 << 20
MAX_SALTED_KEYS = 500_000

SMALLEST_TASK_ROWS = 10_000
LARGEST_TASK_ROWS = 2_000_000
# A sort buffers its rows uncompressed and spills only when it cannot acquire more memory.
SORTED_TASK_ROWS = 500_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered heavy and split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows``: one per core, bounded by the task size limits."""
    min_tasks, max_tasks = (
        math.ceil(n_rows / size) for size in (LARGEST_TASK_ROWS, SMALLEST_TASK_ROWS)
    )
    return max(1, min_tasks, min(max_tasks, spark.sparkContext.defaultParallelism))


def get_sort_task_count(n_rows: int) -> int:
    """Return the minimum number of tasks needed to sort ``n_rows`` in bounded memory."""
    return math.ceil(n_rows / SORTED_TASK_ROWS)


def get_group_task_count(spark: SparkSession, n_rows: int | None) -> int | None:
    """Return the task count for sorting by key, or None if any count Spark may choose suffices."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_tasks = get_sort_task_count(n_rows or 0)
    if min_tasks <= min(n_partitions, spark.sparkContext.defaultParallelism):
        return None
    return max(min_tasks, n_partitions)


def get_slice_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of slices to split the rows of heavy keys into."""
    n_slices = max(
        math.ceil(n_rows / max_group_rows(spark)), spark.sparkContext.defaultParallelism
    )
    return min(n_slices, MAX_SLICES)


@dataclass(frozen=True)
class HeavyKeys:
    """The keys of a table that have more than :func:`max_group_rows` rows.

    Attributes:
        listed: A predicate matching the largest heavy keys, up to ``MAX_LISTED_KEYS`` of them.
        complete: Whether all unlisted keys are small enough not to need splitting.
        n_slices: The number of tasks to distribute the heavy keys' rows across.
    """

    listed: Column
    complete: bool
    n_slices: int

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those whose key is known not to be heavy, and the rest."""
        is_heavy = self.listed if self.complete else F.lit(True)
        return rows.where(~is_heavy), rows.where(is_heavy)


def count_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[int, HeavyKeys | None]:
    """Return the total row count and the heavy keys, if any. Only the key columns are read.

    Keys are compared by hash. A collision only causes a small key to be treated as heavy.
    """
    spark = rows.sparkSession
    threshold = max_group_rows(spark)
    key_hash = F.xxhash64(*keys)
    key_counts_df = rows.groupBy(key_hash.alias("key_hash")).agg(
        F.count("*").alias("n")
    )
    heavy_keys_df = key_counts_df.observe("all_rows", F.sum("n")).where(
        F.col("n") > threshold
    )
    heavy_keys_df = heavy_keys_df.orderBy(F.desc("n")).limit(MAX_LISTED_KEYS)
    top_keys = heavy_keys_df.collect()
    (n_rows,) = get_observed_counts(heavy_keys_df, "all_rows") or [rows.count()]
    if not top_keys:
        return n_rows, None
    is_complete = (
        len(top_keys) < MAX_LISTED_KEYS
        or top_keys[-1].n <= EVEN_LOAD_ALLOWANCE * threshold
    )
    n_heavy_rows = sum(key.n for key in top_keys) if is_complete else n_rows
    is_listed = key_hash.isin([key.key_hash for key in top_keys])
    return n_rows, HeavyKeys(
        is_listed, is_complete, get_slice_count(spark, n_heavy_rows)
    )


def find_heavy_keys(rows: DataFrame, keys: Sequence[str]) -> HeavyKeys | None:
    """Return the heavy keys found by :func:`count_keys`, if any."""
    return count_keys(rows, keys)[1]


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            F.lit(8),
        )
    if isinstance(kind, ArrayType | MapType):
        return _estimate_value_bytes(F.to_json(value), StringType())
    if isinstance(kind, StringType | BinaryType):
        return 8 + F.coalesce(F.octet_length(value), F.lit(0))
    return F.lit(8)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per key, prepared for joins with potentially skewed data.

    The table is broadcast if its measured size is small. Otherwise only its entries for the
    heaviest keys are broadcast, and the remaining rows use a regular shuffle join. If even those
    entries exceed the broadcast limits, each heavy key is salted in proportion to its row count.
    """

    table: DataFrame
    on: list[str]
    n_rows: int
    is_small: bool

    @classmethod
    def of(cls, lookup_df: DataFrame, on: Sequence[str]) -> Lookup:
        """Materialize ``lookup_df`` and measure its size in rows and bytes."""
        row_bytes = sum(
            _estimate_value_bytes(F.col(f"`{field.name}`"), field.dataType)
            for field in lookup_df.schema
        )
        lookup_df, (n_rows, n_bytes) = materialize_with_counts(
            lookup_df, F.count("*"), F.sum(row_bytes)
        )
        is_small = n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES
        return cls(lookup_df, list(on), n_rows, is_small)

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join as ``inner``, ``left``, ``left_semi`` or ``left_anti``; ``rows`` is the left side."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.on, how)
        heavy_keys = None if rows.isStreaming else find_heavy_keys(rows, self.on)
        if heavy_keys is None:
            return rows.join(self.table, self.on, how)
        heavy_lookup = Lookup.of(self.table.where(heavy_keys.listed), self.on)
        if not (heavy_keys.complete and heavy_lookup.is_small):
            return self._salted_join(rows, how)
        broadcast_joined_df = heavy_lookup.join(rows.where(heavy_keys.listed), how)
        return (
            rows.where(~heavy_keys.listed)
            .join(self.table, self.on, how)
            .unionByName(broadcast_joined_df)
        )

    def _salted_join(self, rows: DataFrame, how: str) -> DataFrame:
        # At most MAX_SALTED_KEYS keys can exceed this row count, which bounds the broadcast size.
        rows_per_salt = max(
            max_group_rows(rows.sparkSession), rows.count() // MAX_SALTED_KEYS
        )
        hash_column, salt_count_column, salt_column = (
            f"_{prefix}_{uuid.uuid4().hex}" for prefix in ("key", "parts", "salt")
        )
        key_hash = F.xxhash64(*self.on)
        n_salts = F.coalesce(salt_count_column, F.lit(1))
        salt_counts_df = (
            rows.groupBy(key_hash)
            .agg(F.ceil(F.count("*") / rows_per_salt))
            .toDF(hash_column, salt_count_column)
        )
        salt_counts_df = F.broadcast(
            materialize(salt_counts_df.where(F.col(salt_count_column) > 1))
        )

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            with_counts_df = df.join(
                salt_counts_df, key_hash == F.col(hash_column), "left"
            )
            return with_counts_df.withColumn(salt_column, salt).drop(
                hash_column, salt_count_column
            )

        row_hash = F.xxhash64(F.to_json(F.struct("*")))
        salted_df = add_salt(rows, F.pmod(row_hash, n_salts))
        replicated_lookup_df = add_salt(
            self.table, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_lookup_df, [*self.on, salt_column], how).drop(
            salt_column
        )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` through a single-use :class:`Lookup`."""
    return Lookup.of(lookup_df, on).join(rows, how)

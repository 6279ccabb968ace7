"""Skew-aware window functions over groups of any size.

``Window.partitionBy(vessel)`` sends a vessel's entire history to one task, and a single shuttle
ferry can account for a third of a feed. :class:`OrderedGroups` therefore splits the data in two:

* *light* groups fit in one task. They are shuffled once and use standard window functions.
* *heavy* groups are range-partitioned into *slices* of similar size. Windows run per slice, and
  a small table with a few rows per boundary carries state between slices.

Both paths produce the same results, so operators need no skew handling of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.scaling.look_ahead import SliceableLookAhead
from wakeline.scaling.recurrence import Recurrence, solve_partitions, solve_slices
from wakeline.scaling.skew import (
    count_keys,
    join_lookup,
    max_group_rows,
    get_slice_count,
    get_group_task_count,
)
from wakeline.scaling.workspace import materialize, materialize_with_counts

SLICE_COLUMN = "_slice"
# Reading across slice boundaries recomputes all earlier windows, so checkpoint longer chains.
MAX_DEPTH = 4
# Materializing heavy rows costs one write and two reads of them, and saves one full scan.
MAX_STORED_FRACTION = 1 / 4

Transform = Callable[[DataFrame], DataFrame]


def _frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _build_window(
    keys: Sequence[str], order: Sequence[str], reverse: bool = False
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*map(F.desc if reverse else F.asc, order))


def _repartition_by_key(
    df: DataFrame, keys: Sequence[str], n_rows: int | None
) -> DataFrame:
    n_tasks = get_group_task_count(df.sparkSession, n_rows)
    return df.repartition(*keys) if n_tasks is None else df.repartition(n_tasks, *keys)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group.

    Attributes:
        light: Rows of the groups that fit in one task.
        heavy: Rows of the remaining groups, if any. Sliced lazily when a window first needs it.
        n_slices: Number of slices the heavy rows are partitioned into.
        depth: Number of windows applied to the heavy rows since their last checkpoint.
        in_order: The same object as ``heavy`` while each partition is one sorted slice.
        n_given: Input row count at grouping time, if known.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    light: DataFrame
    heavy: DataFrame | None = None
    n_slices: int = 0
    depth: int = 0
    in_order: DataFrame | None = None
    n_given: int | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Group ``df`` by ``keys``. This counts the keys, so materialize expensive inputs first."""
        keys, order = tuple(keys), tuple(order)
        n_rows, heavy_keys = count_keys(df, keys)
        if heavy_keys is None:
            return cls(
                keys, order, _repartition_by_key(df, keys, n_rows), n_given=n_rows
            )
        light, heavy = heavy_keys.split(df)
        light = _repartition_by_key(light, keys, n_rows)
        return cls(keys, order, light, heavy, heavy_keys.n_slices, n_given=n_rows)

    def rows(self) -> DataFrame:
        """Return the union of the light and heavy rows."""
        if self.heavy is None:
            return self.light
        return self.light.unionByName(self.heavy.drop(SLICE_COLUMN))

    def map(
        self, transform: Transform, heavy_transform: Transform | None = None
    ) -> OrderedGroups:
        """Apply ``transform`` to the light and heavy rows.

        If it moves a whole group into one task, pass a skew-safe ``heavy_transform`` as well.
        """
        heavy = (
            None if self.heavy is None else (heavy_transform or transform)(self.heavy)
        )
        return replace(self, light=transform(self.light), heavy=heavy)

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter rows by ``condition``."""
        return self._row_by_row(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add or replace columns using row-wise expressions only."""
        return self._row_by_row(lambda df: df.withColumns(columns))

    def drop(self, *names: str) -> OrderedGroups:
        """Drop the named columns."""
        return self._row_by_row(lambda df: df.drop(*names))

    def keep(self, *names: str) -> OrderedGroups:
        """Drop all columns except ``names``, the group keys and the sort columns.

        Heavy rows are checkpointed, and Spark cannot prune columns through a checkpoint.
        """
        required = {*self.keys, *self.order, *names}
        return self.drop(*(name for name in self.light.columns if name not in required))

    def materialized(self) -> OrderedGroups:
        """Materialize the groups so they can be reused without recomputation."""
        return replace(self.map(materialize), depth=0)

    def with_heavy_stored(self) -> OrderedGroups:
        """Materialize the heavy rows if they are a small fraction of the input.

        Range partitioning reads its input twice, the first time to sample it. Unless the heavy
        rows are materialized, both reads scan the entire source.
        """
        max_heavy_rows = self.n_slices * max_group_rows(self.light.sparkSession)
        if self.heavy is None or max_heavy_rows > MAX_STORED_FRACTION * (
            self.n_given or 0
        ):
            return self
        return replace(self, heavy=materialize(self.heavy), depth=0)

    def sliced(self) -> OrderedGroups:
        """Range-partition and sort the heavy rows once, for reuse across calculations."""
        if self.heavy is None or self.heavy is self.in_order:
            return self
        heavy = self._fresh_slices()
        return replace(self, heavy=heavy, depth=0, in_order=heavy)

    def reordered(self, *order: str) -> OrderedGroups:
        """Return the same groups with a new sort order."""
        return replace(self.drop(SLICE_COLUMN), order=order, depth=0, in_order=None)

    def split_by(self, *names: str) -> OrderedGroups:
        """Add group key columns, which must be non-null. Heavy rows stay in their slices."""
        return replace(self, keys=(*self.keys, *names), in_order=None)

    def aggregated(self, by: Sequence[str], *aggregates: Column) -> OrderedGroups:
        """Aggregate each group to one row per value of ``by``, which becomes the sort order."""
        return self.map(
            lambda df: df.groupBy(*self.keys, *by).agg(*aggregates)
        ).reordered(*by)

    def with_previous(self, *names: str) -> OrderedGroups:
        """Add a lag column ``prev_<name>`` for each name, null on a group's first row."""
        return self._with_adjacent(
            {f"prev_{name}": F.col(name) for name in names}, F.lag, F.max_by
        )

    def with_next(self, *names: str) -> OrderedGroups:
        """Add a lead column ``next_<name>`` for each name, null on a group's last row."""
        return self._with_adjacent(
            {f"next_{name}": F.col(name) for name in names}, F.lead, F.min_by
        )

    def with_last_known(self, **values: Column) -> OrderedGroups:
        """Add each expression's last non-null value before the current row."""
        return self._with_nearest(values, reverse=False)

    def with_next_known(self, **values: Column) -> OrderedGroups:
        """Add each expression's first non-null value after the current row."""
        return self._with_nearest(values, reverse=True)

    def with_running_sums(
        self, within: Sequence[str] = (), overall: Sequence[str] = (), **exprs: Column
    ) -> OrderedGroups:
        """Add each expression's running sum through the current row, treating null as zero.

        ``within`` names columns that identify contiguous segments of a group, such as legs. Sums
        reset for each segment, except those named in ``overall``.
        """
        return self._with_carry(
            {name: F.coalesce(expr, F.lit(0)) for name, expr in exprs.items()},
            local=lambda expr, window: F.sum(expr).over(
                _frame_through_current_row(window)
            ),
            summary=F.sum,
            carry=lambda summary, slice_window: F.sum(summary).over(
                slice_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
            stitch=lambda local, carry, _: local + F.coalesce(carry, F.lit(0)),
            within=within,
            overall=overall,
        )

    def with_totals(
        self, within: Sequence[str] = (), **aggregates: Column
    ) -> OrderedGroups:
        """Add aggregates over each whole group, optionally subdivided by the ``within`` columns."""
        keys = (*self.keys, *within)
        # Specifying the order lets this share a sort, and often a pass, with the other windows.
        unbounded_window = _build_window(keys, self.order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        light = self.light.withColumns(
            {name: expr.over(unbounded_window) for name, expr in aggregates.items()}
        )
        if self.heavy is None:
            return replace(self, light=light)
        totals = self.heavy.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return replace(self, light=light, heavy=join_lookup(self.heavy, totals, keys))

    def with_neighbours(
        self,
        columns: Callable[[WindowSpec], dict[str, Column]],
        *,
        before: int = 0,
        after: int = 0,
        within: Sequence[str] = (),
    ) -> OrderedGroups:
        """Add window columns that read at most ``before`` preceding and ``after`` following rows.

        Each slice is temporarily padded with that many overlap rows from neighbouring slices.
        """
        keys = (*self.keys, *within)
        light = self.light.withColumns(columns(_build_window(keys, self.order)))
        if self.heavy is None:
            return replace(self, light=light)
        heavy, depth = self._sliced()
        heavy = heavy.withColumn("_own", F.lit(True))
        overlaps = [
            self._rows_to_lend(heavy, n_overlap, backwards)
            for n_overlap, backwards in ((before, False), (after, True))
            if n_overlap
        ]
        if overlaps:
            heavy = heavy.unionByName(
                materialize(reduce(DataFrame.unionByName, overlaps))
            )
        heavy = heavy.repartitionById(self.n_slices, SLICE_COLUMN)
        heavy = heavy.withColumns(
            columns(_build_window((*self.keys, SLICE_COLUMN, *within), self.order))
        )
        return replace(
            self, light=light, heavy=heavy.where("_own").drop("_own"), depth=depth + 1
        )

    def solve(
        self,
        *recurrences: Recurrence,
        within: Sequence[str] = (),
        keep: str | None = None,
        then: Sequence[SliceableLookAhead] = (),
    ) -> OrderedGroups:
        """Add the output columns of ``recurrences``, where each row depends on earlier results.

        Spark loses partitioning information across this step, so a later window shuffles again.
        Prefer doing related work in the same pass: ``keep`` names a boolean column to filter on,
        and ``then`` lists look-ahead calculations to apply after the filter.
        """
        keys = (*self.keys, *within)
        light = _repartition_by_key(self.light, self.keys, self.n_given)
        light = light.sortWithinPartitions(*self.keys, *self.order)
        solved = replace(
            self, light=solve_partitions(light, keys, recurrences, keep, then)
        )
        if self.heavy is None:
            return solved
        heavy = solve_slices(self.sliced().heavy, keys, SLICE_COLUMN, recurrences)
        is_sorted = True
        if keep is not None:
            heavy = heavy.where(F.col(keep))
        for step in then:
            if step.needs_order and not is_sorted:
                heavy = heavy.repartitionById(self.n_slices, SLICE_COLUMN)
                heavy = heavy.sortWithinPartitions(*self.keys, *self.order)
                is_sorted = True
            heavy, order_preserved = step.across_slices(heavy, keys, SLICE_COLUMN)
            is_sorted &= order_preserved
        return replace(solved, heavy=heavy, depth=0)

    def _row_by_row(self, transform: Transform) -> OrderedGroups:
        result = self.map(transform)
        return replace(
            result, in_order=result.heavy if self.heavy is self.in_order else None
        )

    def _fresh_slices(self) -> DataFrame:
        """Range-partition the heavy rows so that each partition is one sorted slice.

        The boundaries come from sampling, so the result is checkpointed to keep slice assignments
        stable across task retries.
        """
        sort_keys = (*self.keys, *self.order)
        partitioned = self.heavy.drop(SLICE_COLUMN).repartitionByRange(
            self.n_slices, *sort_keys
        )
        partitioned = partitioned.sortWithinPartitions(*sort_keys)
        return materialize(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))

    def _sliced(self) -> tuple[DataFrame, int]:
        """Return the heavy rows with slice IDs and their ``depth``, checkpointing if needed."""
        if SLICE_COLUMN not in self.heavy.columns:
            return self._fresh_slices(), 0
        if self.depth >= MAX_DEPTH:
            return materialize(self.heavy), 0
        return self.heavy, self.depth

    def _with_adjacent(
        self,
        values: dict[str, Column],
        offset_fn: Callable[[Column], Column],
        boundary_agg: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        def get_adjacent(value: Column, window: WindowSpec) -> Column:
            return offset_fn(value).over(window)

        def merge_carry(local: Column, carry: Column, window: WindowSpec) -> Column:
            return F.when(
                get_adjacent(F.col(SLICE_COLUMN), window).isNull(), carry
            ).otherwise(local)

        return self._with_carry(
            values,
            local=get_adjacent,
            summary=lambda value: boundary_agg(value, F.struct(*self.order)),
            carry=get_adjacent,
            stitch=merge_carry,
        )

    def _with_nearest(self, values: dict[str, Column], reverse: bool) -> OrderedGroups:
        def get_last_non_null(value: Column, window: WindowSpec) -> Column:
            return F.last(value, ignorenulls=True).over(
                _frame_before_current_row(window)
            )

        boundary_agg = F.min_by if reverse else F.max_by
        return self._with_carry(
            values,
            local=get_last_non_null,
            summary=lambda value: boundary_agg(
                value, F.when(value.isNotNull(), F.struct(*self.order))
            ),
            carry=get_last_non_null,
            stitch=lambda local, carry, _: F.coalesce(local, carry),
            reverse=reverse,
        )

    def _with_carry(
        self,
        exprs: dict[str, Column],
        *,
        local: Callable[[Column, WindowSpec], Column],
        summary: Callable[[Column], Column],
        carry: Callable[[Column, WindowSpec], Column],
        stitch: Callable[[Column, Column, WindowSpec], Column],
        within: Sequence[str] = (),
        overall: Sequence[str] = (),
        reverse: bool = False,
    ) -> OrderedGroups:
        """Evaluate the window function ``local`` for each expression.

        For heavy groups, ``summary`` aggregates each slice to one value, ``carry`` computes each
        slice's carry-in from those values, and ``stitch`` merges it with the slice's local result.
        """
        window_keys = {
            name: (*self.keys, *(() if name in overall else within)) for name in exprs
        }
        windows = {
            name: _build_window(keys, self.order, reverse)
            for name, keys in window_keys.items()
        }
        light = self.light.withColumns(
            {name: local(exprs[name], windows[name]) for name in exprs}
        )
        if self.heavy is None:
            return replace(self, light=light)

        heavy, depth = self._sliced()
        join_key = F.struct(*self.keys, SLICE_COLUMN)
        segment_key = F.struct(SLICE_COLUMN, *within)
        carry_columns = (
            carry(F.col(name), _build_window(keys, [SLICE_COLUMN], reverse)).alias(name)
            for name, keys in window_keys.items()
        )
        group_window = Window.partitionBy(*self.keys)
        # Within a slice, only the segment that began in an earlier slice receives a carry-in.
        slice_rank = F.row_number().over(
            _build_window((*self.keys, *within), [SLICE_COLUMN], reverse)
        )
        carry_lookup = (
            heavy.groupBy(*self.keys, SLICE_COLUMN, *within)
            .agg(*(summary(expr).alias(name) for name, expr in exprs.items()))
            .select(
                *self.keys,
                SLICE_COLUMN,
                (
                    F.min(SLICE_COLUMN).over(group_window)
                    < F.max(SLICE_COLUMN).over(group_window)
                ).alias("_is_cut"),
                F.struct(segment_key.alias("_stretch"), *carry_columns).alias("_carry"),
                slice_rank.alias("_earlier"),
            )
            .where("_is_cut")
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(F.max_by("_carry", "_earlier").alias("_carry"))
            .select(join_key.alias("_piece"), "_carry")
        )
        # Safe to broadcast: only groups that span a boundary remain, so at most two rows per slice.
        carry_lookup = F.broadcast(materialize(carry_lookup))
        merged_columns = {}
        for name, keys in window_keys.items():
            window = _build_window((*keys, SLICE_COLUMN), self.order, reverse)
            carry_in = F.col("_carry")[name]
            if keys != self.keys:
                carry_in = F.when(F.col("_carry._stretch") == segment_key, carry_in)
            merged_columns[name] = stitch(local(exprs[name], window), carry_in, window)
        if depth == 0:
            heavy = heavy.repartitionById(self.n_slices, SLICE_COLUMN)
        heavy = heavy.join(carry_lookup, join_key == F.col("_piece"), "left")
        heavy = heavy.withColumns(merged_columns).drop("_piece", "_carry")
        return replace(self, light=light, heavy=heavy, depth=depth + 1)

    def _rows_to_lend(
        self, heavy: DataFrame, n_overlap: int, backwards: bool
    ) -> DataFrame:
        """Replicate the ``n_overlap`` rows next to each boundary to the slices beyond it."""
        boundary_window = _build_window(
            (*self.keys, SLICE_COLUMN), self.order, reverse=not backwards
        )
        boundary_rows = heavy.withColumn("_depth", F.row_number().over(boundary_window))
        boundary_rows = boundary_rows.where(F.col("_depth") <= n_overlap)
        overlap_window = _build_window(self.keys, self.order, backwards).rowsBetween(
            1, n_overlap
        )
        target_slices = F.array_remove(
            F.collect_set(SLICE_COLUMN).over(overlap_window), F.col(SLICE_COLUMN)
        )
        return (
            boundary_rows.withColumns(
                {"_borrowers": target_slices, "_own": F.lit(False)}
            )
            .withColumn(SLICE_COLUMN, F.explode("_borrowers"))
            .drop("_depth", "_borrowers")
        )


def with_offsets(df: DataFrame, order: Sequence[str], **sizes: Column) -> DataFrame:
    """Add a global exclusive prefix sum of each size. A size of 1 gives a 0-based row index."""
    df, (n_rows,) = materialize_with_counts(
        df.withColumn("_all", F.lit(0)), F.count("*")
    )
    if n_rows <= max_group_rows(df.sparkSession):
        global_group = OrderedGroups(("_all",), tuple(order), df.repartition(1))
    else:
        n_slices = get_slice_count(df.sparkSession, n_rows)
        global_group = OrderedGroups(("_all",), tuple(order), df.limit(0), df, n_slices)
    offsets = {name: F.col(name) - size for name, size in sizes.items()}
    return (
        global_group.with_running_sums(**sizes)
        .with_columns(**offsets)
        .rows()
        .drop("_all")
    )

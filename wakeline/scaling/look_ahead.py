"""Look-ahead columns, computed in the same sorted pass as the recurrences.

Using window functions after that pass would shuffle and sort every row a second time. Instead,
each row is buffered until the following rows it depends on have been read.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.scaling.skew import Lookup
from wakeline.scaling.sorted_pass import (
    ROW_INDEX_COLUMN,
    Batches,
    Tables,
    assign_group_ids,
    map_in_order,
    pack,
    unpack,
)


class LookAhead(ABC):
    """A per-group calculation in which a row's result depends on the rows that follow it.

    Attributes:
        inputs: Input column names.
        outputs: Output column names and their Arrow types.
        before: Number of preceding rows a result may also depend on.
    """

    inputs: Sequence[str]
    outputs: dict[str, pa.DataType]
    before: int = 0

    @abstractmethod
    def evaluate(
        self, table: pa.Table, keys: Sequence[str]
    ) -> tuple[list[pa.Array], int]:
        """Return the output columns and the number of leading rows whose results are final.

        The outputs are computed as if the input ended with ``table``.
        """

    def stream(self, tables: Tables, keys: Sequence[str]) -> Tables:
        """Append the output columns to a stream that contains complete groups."""
        buffered, pending, n_emitted = [], [], 0
        for batch in filter(len, tables):
            table = pa.concat_tables([*buffered, batch])
            columns, n_final = self.evaluate(table, keys)
            result = pa.table(
                [*table.columns, *columns], [*table.column_names, *self.outputs]
            )
            n_final = max(n_final, n_emitted)
            yield from filter(len, [result[n_emitted:n_final]])
            start = max(n_final - self.before, 0)
            buffered = [table[start:]]
            pending = [result[n_final:]]
            n_emitted = n_final - start
        yield from filter(len, pending)


class SliceableLookAhead(LookAhead):
    """A look-ahead calculation that also supports groups partitioned into slices.

    Attributes:
        needs_order: Whether ``across_slices`` requires each partition to be one sorted slice.
    """

    needs_order: bool = False

    @abstractmethod
    def across_slices(
        self, df: DataFrame, keys: Sequence[str], slice_column: str
    ) -> tuple[DataFrame, bool]:
        """Return ``df`` with the outputs added, and whether partitioning and order are preserved."""


@dataclass(frozen=True)
class MinCountCheck(SliceableLookAhead):
    """Add a flag ``name`` for whether the 1-based row ``counter`` eventually reaches ``size``.

    The counter resets for each group and whenever the ``within`` columns change. Rows with a null
    counter get false. The buffer holds fewer than ``size`` counted rows, plus the group's uncounted
    rows interleaved with them. A sliced group could have very many of those, so slices instead join
    to a lookup table with one row per segment that reaches the threshold.
    """

    name: str
    counter: str
    size: int
    within: Sequence[str] = ()

    @property
    def inputs(self) -> Sequence[str]:
        return (self.counter, *self.within)

    @property
    def outputs(self) -> dict[str, pa.DataType]:
        return {self.name: pa.bool_()}

    def evaluate(
        self, table: pa.Table, keys: Sequence[str]
    ) -> tuple[list[pa.Array], int]:
        meets_threshold = np.zeros(len(table), dtype=bool)
        n_final = len(table)
        counted_indices = np.flatnonzero(table[self.counter].is_valid().to_numpy())
        if len(counted_indices):
            counted = table.select([*keys, *self.inputs]).take(counted_indices)
            segment_ids = assign_group_ids(counted, [*keys, *self.within])
            totals = counted[self.counter].to_numpy()[
                np.flatnonzero(np.diff(segment_ids, append=-1))
            ]
            meets_threshold[counted_indices] = (totals >= self.size)[segment_ids]
            is_group_open = all(counted[key][-1] == table[key][-1] for key in keys)
            if is_group_open and totals[-1] < self.size:
                n_final = int(
                    counted_indices[np.searchsorted(segment_ids, segment_ids[-1])]
                )
        return [pa.array(meets_threshold)], n_final

    def across_slices(
        self, df: DataFrame, keys: Sequence[str], slice_column: str
    ) -> tuple[DataFrame, bool]:
        join_keys = [*keys, *self.within]
        count = F.col(self.counter)
        qualifying = df.where(count == max(self.size, 1)).select(
            *join_keys, count.alias(self.name)
        )
        lookup = Lookup.of(qualifying, join_keys)
        meets_threshold = count.isNotNull() & F.col(self.name).isNotNull()
        return lookup.join(df).withColumn(self.name, meets_threshold), lookup.is_small


@dataclass(frozen=True)
class NeighbourMeans(SliceableLookAhead):
    """Add a rolling mean ``<name>_mean`` for each of ``columns`` on rows where ``among`` is false.

    The frame spans ``before`` preceding to ``after`` following rows with the same ``within``
    values. Only rows where ``among`` is true contribute, and the mean is null if there are none.
    At most ``after`` rows are pending at any time.
    """

    columns: Sequence[str]
    among: str
    before: int = 0
    after: int = 0
    within: Sequence[str] = ()

    needs_order = True

    @property
    def inputs(self) -> Sequence[str]:
        return (*self.columns, self.among, *self.within)

    @property
    def outputs(self) -> dict[str, pa.DataType]:
        return {f"{name}_mean": pa.float64() for name in self.columns}

    def evaluate(
        self, table: pa.Table, keys: Sequence[str]
    ) -> tuple[list[pa.Array], int]:
        segment_ids = assign_group_ids(table, [*keys, *self.within])
        is_valid = table[self.among].to_numpy()
        values = np.stack([table[name].to_numpy() for name in self.columns])
        sums = np.zeros(values.shape)
        counts = np.zeros(len(table))
        target_indices = np.flatnonzero(~is_valid)
        for offset in range(-self.before, self.after + 1):
            idx = target_indices[
                (target_indices + offset >= 0) & (target_indices + offset < len(table))
            ]
            idx = idx[
                is_valid[idx + offset] & (segment_ids[idx + offset] == segment_ids[idx])
            ]
            sums[:, idx] += values[:, idx + offset]
            counts[idx] += 1
        means = [
            pa.array(total / np.maximum(counts, 1), mask=counts == 0) for total in sums
        ]
        return means, len(table) - self.after

    def across_slices(
        self, df: DataFrame, keys: Sequence[str], slice_column: str
    ) -> tuple[DataFrame, bool]:
        """Compute the means without a shuffle by padding each slice with overlap rows.

        Only ``before + after`` rows per slice are collected and broadcast, pruned to the required
        columns.
        """
        input_columns = [
            name for name in df.columns if name in {*keys, slice_column, *self.inputs}
        ]
        sc = df.sparkSession.sparkContext
        broadcast_overlaps = sc.broadcast(
            self._loans(df.select(input_columns), slice_column)
        )

        def evaluate_with_overlap(tables: Tables) -> Tables:
            for first in tables:
                overlaps = map(
                    unpack, broadcast_overlaps.value[first[slice_column][0].as_py()]
                )
                preceding, following = (
                    overlap.append_column(
                        ROW_INDEX_COLUMN, pa.nulls(len(overlap), pa.int64())
                    ).cast(first.schema)
                    for overlap in overlaps
                )
                for table in self.stream(
                    chain([preceding, first], tables, [following]), keys
                ):
                    yield table.filter(table[ROW_INDEX_COLUMN].is_valid())

        return (
            map_in_order(df, input_columns, evaluate_with_overlap, self.outputs),
            True,
        )

    def _loans(self, df: DataFrame, slice_column: str) -> dict[int, list[bytes]]:
        """Map each slice ID to the serialized overlap rows just before and just after it."""

        def extract_boundary_rows(batches: Batches) -> Batches:
            head, tail = [], []
            for table in map(pa.table, batches):
                head = [self._first([*head, table])]
                tail = [self._last([*tail, table])]
            if head:
                slice_id = [table[slice_column][0].as_py()]
                yield pa.record_batch(
                    {"n": slice_id, "head": [pack(*head)], "tail": [pack(*tail)]}
                )

        boundaries = sorted(
            df.mapInArrow(
                extract_boundary_rows, "n bigint, head binary, tail binary"
            ).collect()
        )
        overlaps: dict[int, list[bytes]] = {row.n: [] for row in boundaries}
        # A slice may have fewer rows than the window frame, so propagate overlap across slices.
        preceding = following = unpack(boundaries[0].head)[:0] if boundaries else None
        for row in boundaries:
            overlaps[row.n].append(pack(preceding))
            preceding = self._last([preceding, unpack(row.tail)])
        for row in reversed(boundaries):
            overlaps[row.n].append(pack(following))
            following = self._first([unpack(row.head), following])
        return overlaps

    def _first(self, tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables)[: self.after]

    def _last(self, tables: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(tables)
        return table[max(len(table) - self.before, 0) :]

"""Recurrences: calculations in which each row depends on the *outputs* of earlier rows.

Window functions cannot express these, so they stream through sorted partitions in Arrow batches,
carrying a few rows of state from each batch to the next. No group is ever held in memory.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import AccumulatorParam
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.scaling.look_ahead import LookAhead
from wakeline.scaling.sorted_pass import (
    Batches,
    Tables,
    assign_group_ids,
    map_in_order,
    pack,
    unpack,
)
from wakeline.scaling.workspace import materialize

Arrays = dict[str, np.ndarray]
State = pa.Table | None
StatesBySlice = dict[int, list[State]]

FLOAT_TOLERANCE = 1e-10
# Counters carried over from a previous slice start here, so a negative value marks a relative count.
RELATIVE_COUNTER_BASE = -(1 << 62)


class Recurrence(ABC):
    """A forward calculation over each group that needs only a few rows of state.

    Input rows whose output columns are already populated keep those values, which lets a
    stream resume from the results of its previous batch.

    Attributes:
        inputs: The input columns. They must not be null on rows included in the calculation.
        outputs: The output columns and their types.
        among: An optional boolean filter column. Rows where it is not true get null outputs.
        counters: Outputs that only increment or reset, and affect no other output. They need not
            match at slice boundaries: each slice's offset is added afterwards.
    """

    inputs: Sequence[str]
    outputs: dict[str, pa.DataType]
    among: str | None = None
    counters: Sequence[str] = ()

    @abstractmethod
    def fill(
        self, arrays: Arrays, group_ids: np.ndarray, is_solved: np.ndarray
    ) -> None:
        """Compute outputs in place, per group ID, for the rows where ``is_solved`` is false."""

    @abstractmethod
    def remember(self, arrays: Arrays) -> np.ndarray:
        """Return the sorted indices of one group's solved rows that can affect later rows."""

    def revise(
        self, final_state: Arrays, assumed_seed: Arrays, actual_seed: Arrays
    ) -> Arrays:
        """Estimate the final state when starting from ``actual_seed`` instead of ``assumed_seed``.

        The estimate is always verified, so it only affects performance. The default suits
        calculations that quickly become independent of their initial state.
        """
        return final_state


def solve_partitions(
    df: DataFrame,
    keys: Sequence[str],
    recurrences: Sequence[Recurrence],
    filter_column: str | None = None,
    look_aheads: Sequence[LookAhead] = (),
) -> DataFrame:
    """Solve sorted partitions of whole groups, filter the rows, then apply ``look_aheads``."""

    def solve(tables: Tables) -> Tables:
        states = [None] * len(recurrences)
        for table in tables:
            solved, states = solve_batch(table, keys, recurrences, states)
            yield (
                solved
                if filter_column is None
                else solved.filter(solved[filter_column])
            )

    def process_partition(tables: Tables) -> Tables:
        tables = solve(tables)
        for step in look_aheads:
            tables = step.stream(tables, keys)
        return tables

    input_columns = {
        *keys,
        *_get_required_columns(recurrences),
        filter_column,
        *(name for step in look_aheads for name in step.inputs),
    }
    return map_in_order(
        df,
        input_columns,
        process_partition,
        _get_output_types([*recurrences, *look_aheads]),
    )


def solve_slices(
    df: DataFrame,
    keys: Sequence[str],
    slice_column: str,
    recurrences: Sequence[Recurrence],
) -> DataFrame:
    """Solve a sorted DataFrame in which each partition is one slice and groups span slices.

    All slices run in parallel, each from a seed (initial state) estimated from the last rows of
    the previous slice. Only slices with a wrong seed are rerun, until every seed matches the
    previous slice's final state. The result is equivalent to a single sequential scan.
    """
    required_columns = {*keys, slice_column, *_get_required_columns(recurrences)}
    projected_df = df.select(*(name for name in df.columns if name in required_columns))
    solver_args = (keys, slice_column, recurrences)
    slice_id_col = F.col(slice_column)

    estimated_states = _collect_final_states(
        projected_df, *solver_args, seeds={}, last_batches=2
    )
    seeds = {}
    previous_states = [None] * len(recurrences)
    for slice_id in sorted(estimated_states):
        seeds[slice_id], previous_states = previous_states, list(
            map(_to_relative_state, recurrences, estimated_states[slice_id])
        )
    solved_df, final_states = _solve_from_seeds(df, *solver_args, seeds)

    stale_slice_ids: set[int] = set()
    while corrections := _correct_seeds(seeds, final_states, keys, recurrences):
        seeds |= corrections
        stale_slice_ids |= corrections.keys()
        final_states |= _collect_final_states(
            projected_df.where(slice_id_col.isin(*corrections)),
            *solver_args,
            corrections,
        )
    if stale_slice_ids:
        recomputed_df, _ = _solve_from_seeds(
            df.where(slice_id_col.isin(stale_slice_ids)), *solver_args, seeds
        )
        solved_df = solved_df.where(~slice_id_col.isin(stale_slice_ids)).unionByName(
            recomputed_df
        )
    return solved_df.withColumns(
        _resolve_relative_counters(slice_id_col, final_states, recurrences)
    )


class _DictAccumulatorParam(AccumulatorParam):
    """Merges dictionaries by key, so that task retries are idempotent."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, value1: dict, value2: dict) -> dict:
        value1.update(value2)
        return value1


def _solve_from_seeds(
    df: DataFrame,
    keys: Sequence[str],
    slice_column: str,
    recurrences: Sequence[Recurrence],
    seeds: StatesBySlice,
) -> tuple[DataFrame, StatesBySlice]:
    """Solve each slice from its seed; return the materialized result and the final states."""
    sc = df.sparkSession.sparkContext
    broadcast_seeds = sc.broadcast(seeds)
    state_accumulator = sc.accumulator({}, _DictAccumulatorParam())

    def solve(batches: Tables) -> Tables:
        slice_id = states = None
        for batch in batches:
            slice_id = batch[slice_column][0].as_py()
            states = states or broadcast_seeds.value[slice_id]
            solved, states = solve_batch(batch, keys, recurrences, states)
            yield solved
        if states:
            state_accumulator.add({slice_id: list(map(pack, states))})

    input_columns = {*keys, slice_column, *_get_required_columns(recurrences)}
    solved_df = materialize(
        map_in_order(df, input_columns, solve, _get_output_types(recurrences))
    )
    return solved_df, {
        slice_id: list(map(unpack, packed))
        for slice_id, packed in state_accumulator.value.items()
    }


def _resolve_relative_counters(
    slice_id_col: Column, final_states: StatesBySlice, recurrences: Sequence[Recurrence]
) -> dict[str, Column]:
    """Build expressions that make relative counters absolute by adding each slice's offset."""
    columns = {}
    for index, recurrence in enumerate(recurrences):
        for name in recurrence.counters:
            offsets = [0]
            for slice_id in range(max(final_states, default=0)):
                state = (
                    final_states[slice_id][index] if slice_id in final_states else None
                )
                count = (
                    RELATIVE_COUNTER_BASE if state is None else state[name][-1].as_py()
                )
                offsets.append(
                    count if count >= 0 else count - RELATIVE_COUNTER_BASE + offsets[-1]
                )
            offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
                "array<bigint>"
            )[slice_id_col]
            count = F.col(name)
            columns[name] = F.when(
                count < 0, count - RELATIVE_COUNTER_BASE + offset
            ).otherwise(count)
    return columns


def _get_output_types(
    steps: Sequence[Recurrence | LookAhead],
) -> dict[str, pa.DataType]:
    return {
        name: data_type for step in steps for name, data_type in step.outputs.items()
    }


def _get_required_columns(recurrences: Sequence[Recurrence]) -> set[str]:
    """Return all columns to read, including outputs that a stream has already populated."""
    return {
        name for r in recurrences for name in (*r.inputs, *r.outputs, r.among) if name
    }


def _to_numpy_arrays(table: pa.Table, recurrence: Recurrence) -> Arrays:
    """Convert the recurrence's columns to NumPy. Outputs are writable, with nulls set to zero."""
    arrays = {name: table[name].to_numpy() for name in recurrence.inputs}
    for name, data_type in recurrence.outputs.items():
        arrays[name] = (
            table[name].fill_null(pa.scalar(0).cast(data_type)).to_numpy().copy()
        )
    return arrays


def _with_outputs(table: pa.Table, arrays: Arrays, recurrence: Recurrence) -> pa.Table:
    for name, data_type in recurrence.outputs.items():
        table = table.set_column(
            table.column_names.index(name), name, pa.array(arrays[name], data_type)
        )
    return table


def solve_batch(
    batch: pa.RecordBatch | pa.Table,
    keys: Sequence[str],
    recurrences: Sequence[Recurrence],
    states: Sequence[State],
) -> tuple[pa.Table, list[State]]:
    """Apply each recurrence to a batch in order; return the result and the updated states."""
    table = pa.table(batch)
    updated_states = []
    for recurrence, state in zip(recurrences, states):
        table, state = _advance(table, keys, recurrence, state)
        updated_states.append(state)
    return table, updated_states


def _advance(
    table: pa.Table, keys: Sequence[str], recurrence: Recurrence, state: State
) -> tuple[pa.Table, State]:
    """Append one recurrence's outputs to a batch; return it with the state for the next batch."""
    columns = {name: table[name] for name in (*keys, *recurrence.inputs)}
    for name, data_type in recurrence.outputs.items():
        columns[name] = (
            table[name]
            if name in table.column_names
            else pa.nulls(len(table), data_type)
        )
    is_included = np.ones(len(table), dtype=bool)
    if recurrence.among is not None:
        is_included = table[recurrence.among].fill_null(False).to_numpy()
    working_table = pa.table(columns).filter(is_included)
    n_state_rows = 0 if state is None else len(state)

    if len(working_table):
        working_table = (
            working_table if state is None else pa.concat_tables([state, working_table])
        )
        arrays = _to_numpy_arrays(working_table, recurrence)
        group_ids = assign_group_ids(working_table, keys)
        is_solved = working_table[next(iter(recurrence.outputs))].is_valid().to_numpy()
        recurrence.fill(arrays, group_ids, is_solved)
        working_table = _with_outputs(working_table, arrays, recurrence)
        start = np.searchsorted(group_ids, group_ids[-1])
        last_group = {name: values[start:] for name, values in arrays.items()}
        state = working_table.take(start + recurrence.remember(last_group))

    take_indices = pa.array(
        np.cumsum(is_included) - 1 + n_state_rows, mask=~is_included
    )
    table = table.select(
        [name for name in table.column_names if name not in recurrence.outputs]
    )
    for name in recurrence.outputs:
        table = table.append_column(name, working_table[name].take(take_indices))
    return table, state


def _collect_final_states(
    df: DataFrame,
    keys: Sequence[str],
    slice_column: str,
    recurrences: Sequence[Recurrence],
    seeds: StatesBySlice,
    last_batches: int | None = None,
) -> StatesBySlice:
    """Solve each slice, or only its ``last_batches``, and collect its final states."""
    broadcast_seeds = df.sparkSession.sparkContext.broadcast(seeds)

    def compute_final_states(batches: Batches) -> Batches:
        slice_id = states = None
        for batch in deque(batches, last_batches) if last_batches else batches:
            slice_id = batch[slice_column][0].as_py()
            states = states or broadcast_seeds.value.get(
                slice_id, [None] * len(recurrences)
            )
            _, states = solve_batch(batch, keys, recurrences, states)
        if states:
            packed = pa.array(
                [[pack(state) for state in states]], pa.list_(pa.binary())
            )
            yield pa.record_batch({"number": [slice_id], "memories": packed})

    state_rows = df.mapInArrow(
        compute_final_states, "number bigint, memories array<binary>"
    ).collect()
    return {
        row.number: [unpack(packed) for packed in row.memories] for row in state_rows
    }


def _to_relative_state(recurrence: Recurrence, ending: State) -> State:
    """Convert a slice's final state to the next slice's seed by making its counters relative."""
    for name in () if ending is None else recurrence.counters:
        relative_counts = pa.array([RELATIVE_COUNTER_BASE] * len(ending))
        ending = ending.set_column(
            ending.column_names.index(name), name, relative_counts
        )
    return ending


def _correct_seeds(
    seeds: StatesBySlice,
    final_states: StatesBySlice,
    keys: Sequence[str],
    recurrences: Sequence[Recurrence],
) -> StatesBySlice:
    """Return new seeds for slices that did not start from the previous slice's final state."""
    corrections = {}
    previous_states = [None] * len(recurrences)
    for slice_id in sorted(seeds):
        relative_states = list(
            map(_to_relative_state, recurrences, final_states[slice_id])
        )
        if all(map(_states_match, seeds[slice_id], previous_states)):
            previous_states = relative_states
            continue
        corrections[slice_id] = previous_states
        previous_states = [
            _revise_final_state(recurrence, keys, *states)
            for recurrence, *states in zip(
                recurrences, relative_states, seeds[slice_id], previous_states
            )
        ]
    return corrections


def _revise_final_state(
    recurrence: Recurrence,
    keys: Sequence[str],
    ending: State,
    assumed_seed: State,
    actual_seed: State,
) -> State:
    if _states_match(ending, assumed_seed):
        return actual_seed
    states = (ending, assumed_seed, actual_seed)
    if any(state is None for state in states):
        return ending
    if len({tuple(state[key][0].as_py() for key in keys) for state in states}) > 1:
        return ending
    estimate = recurrence.revise(
        *(_to_numpy_arrays(state, recurrence) for state in states)
    )
    return _with_outputs(ending, estimate, recurrence)


def _states_match(left: State, right: State) -> bool:
    if left is None or right is None:
        return left is right
    return len(left) == len(right) and all(
        (
            np.allclose(a, b, rtol=0, atol=FLOAT_TOLERANCE, equal_nan=True)
            if pa.types.is_floating(a.type)
            else a.equals(b)
        )
        for a, b in zip(left.columns, right.columns)
    )

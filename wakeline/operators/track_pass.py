"""Deduplication, steps and leg assignment as recurrences that share the speed filter's sorted pass.

Running them as window functions after the filter would shuffle and sort every report again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wakeline.operators.normalize import has_position, position_columns
from wakeline.operators.speed_filter import (
    CLOCK_COLUMNS,
    SpeedRule,
    get_clock,
    seconds_between,
    build_speed_rules,
    with_clock,
)
from wakeline.scaling.look_ahead import MinCountCheck, SliceableLookAhead
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.recurrence import Arrays, Recurrence
from wakeline.settings import CleaningSettings

IS_POINT, IS_KEPT = "_is_point", "_is_kept"


def _last_marked_index(mask: np.ndarray) -> np.ndarray:
    """Return the index of the last true value at or before each row, or 0 if there is none."""
    return np.maximum.accumulate(np.where(mask, np.arange(len(mask)), 0))


def _intervals(rows: Arrays) -> np.ndarray:
    """Return the seconds since the previous row. Not meaningful on the first row of a group."""
    return np.append(0.0, seconds_between(rows, slice(-1), slice(1, None)))


class DuplicateMarker(Recurrence):
    """Finds the first report received per timestamp and marks it as a *point* if it has a position."""

    inputs = (*CLOCK_COLUMNS, "row_id", "_usable")
    outputs = {"_first_id": pa.int64(), IS_POINT: pa.bool_()}

    def fill(self, rows: Arrays, group: np.ndarray, settled: np.ndarray) -> None:
        is_first = (
            (np.diff(group, prepend=-1) > 0) | (_intervals(rows) > 0)
        ) & ~settled
        rows["_first_id"][is_first] = rows["row_id"][is_first]
        rows["_first_id"][:] = rows["_first_id"][_last_marked_index(is_first)]
        rows[IS_POINT][is_first] = rows["_usable"][is_first]

    def remember(self, rows: Arrays) -> np.ndarray:
        return np.array([len(rows[CLOCK_COLUMNS[0]]) - 1])

    def revise(self, result: Arrays, assumed: Arrays, actual: Arrays) -> Arrays:
        """Propagate the incoming ``_first_id`` through a slice that contains only its duplicates."""
        if any(result[name][0] != actual[name][0] for name in CLOCK_COLUMNS):
            return result
        return result | {"_first_id": actual["_first_id"]}


@dataclass(frozen=True)
class LegAssignment(Recurrence):
    """Adds each row's leg, its row numbers within track and leg, and lagged ``prev_<name>`` columns.

    Attributes:
        previous: The columns to lag by one row, with their types.
        prefix: Prefix for the other output columns, to distinguish two instances in one pass.
    """

    leg_gap: float
    previous: Mapping[str, pa.DataType] = field(default_factory=dict)
    among: str | None = None
    prefix: str = ""

    @property
    def inputs(self) -> Sequence[str]:
        return tuple(dict.fromkeys((*CLOCK_COLUMNS, *self.previous)))

    @property
    def counters(self) -> Sequence[str]:
        return tuple(self.prefix + name for name in ("leg_seq", "_in_track", "_in_leg"))

    @property
    def outputs(self) -> dict[str, pa.DataType]:
        return {
            f"{self.prefix}is_start": pa.bool_(),
            **{f"prev_{name}": dtype for name, dtype in self.previous.items()},
            **dict.fromkeys(self.counters, pa.int64()),
        }

    def fill(self, rows: Arrays, group: np.ndarray, settled: np.ndarray) -> None:
        for name in self.previous:
            rows[f"prev_{name}"][1:] = np.where(
                group[1:] == group[:-1], rows[name][:-1], 0
            )
        is_new = ~settled
        starts_track = is_new & (np.diff(group, prepend=-1) > 0)
        follows_gap = is_new & ~starts_track & (_intervals(rows) > self.leg_gap)
        rows[f"{self.prefix}is_start"] |= starts_track | follows_gap
        leg_seq_col, track_row_col, leg_row_col = self.counters
        for name, increments, resets in (
            (leg_seq_col, follows_gap, starts_track),
            (track_row_col, is_new, starts_track),
            (leg_row_col, is_new, starts_track | follows_gap),
        ):
            totals = np.cumsum(increments)
            rows[name][:] = (
                totals + (rows[name] + increments - totals)[_last_marked_index(resets)]
            )

    def remember(self, rows: Arrays) -> np.ndarray:
        return np.array([len(rows[CLOCK_COLUMNS[0]]) - 1])

    def length_rule(self, name: str, settings: CleaningSettings) -> MinCountCheck:
        """Build a check that flags assigned rows whose track or leg meets the minimum row count."""
        leg_seq_col, track_row_col, leg_row_col = self.counters
        if settings.min_rows_scope == "leg":
            return MinCountCheck(name, leg_row_col, settings.min_rows, [leg_seq_col])
        return MinCountCheck(name, track_row_col, settings.min_rows + 1)


@dataclass(frozen=True)
class TrackPass:
    """A single pass over raw tracks that flags duplicates, invalid positions, outliers and short tracks.

    Every variant adds ``x``, ``y``, ``duplicate_of`` and the columns listed in ``verdicts``.
    """

    tracks: OrderedGroups
    settings: CleaningSettings

    @property
    def rules(self) -> list[SpeedRule]:
        """The speed rules. The last rule's column is true for rows that pass all checks."""
        return build_speed_rules(self.settings, among=IS_POINT)

    @property
    def verdicts(self) -> list[str]:
        """The intermediate columns that record which check a row failed."""
        return [
            IS_POINT,
            *(name for rule in self.rules for name in rule.outputs),
            IS_KEPT,
        ]

    def judged(self) -> OrderedGroups:
        """Return all rows, with ``IS_KEPT`` set on valid rows that pass the minimum row count check."""
        counter = self._survivor_count
        min_rows_check = counter.length_rule(IS_KEPT, self.settings)
        return self._solve(counter, then=[min_rows_check]).drop(*counter.outputs)

    def legs_of_all_rows(self, *then: SliceableLookAhead) -> OrderedGroups:
        """Extend :meth:`judged` with ``prev_t``, legs, ``long_enough`` and the ``then`` look-aheads."""
        counter = self._survivor_count
        min_rows_check = counter.length_rule(IS_KEPT, self.settings)
        return self._walk(counter, then=[min_rows_check, *then]).drop(*counter.outputs)

    def legs_of_survivors(self) -> OrderedGroups:
        """Return the valid rows with their previous time and position, legs and ``long_enough``."""
        return self._walk(positions=("x", "y", "lon", "lat"), among=self.rules[-1].name)

    @property
    def _survivor_count(self) -> LegAssignment:
        return LegAssignment(
            self.settings.leg_gap, among=self.rules[-1].name, prefix="_surviving_"
        )

    def _solve(
        self,
        *recurrences: Recurrence,
        keep: str | None = None,
        then: Sequence[SliceableLookAhead],
    ) -> OrderedGroups:
        project = self.settings.project
        columns = position_columns(project) | {"_usable": has_position(project)}
        return (
            with_clock(self.tracks.with_columns(**columns))
            .solve(DuplicateMarker(), *self.rules, *recurrences, keep=keep, then=then)
            .with_columns(duplicate_of=F.nullif("_first_id", "row_id"))
            .drop(*CLOCK_COLUMNS, "_first_id", "_usable")
        )

    def _walk(
        self,
        *recurrences: Recurrence,
        positions: Sequence[str] = (),
        among: str | None = None,
        then: Sequence[SliceableLookAhead] = (),
    ) -> OrderedGroups:
        settings = self.settings
        codec = get_clock(self.tracks)
        clock_types = dict(
            zip(
                CLOCK_COLUMNS,
                (pa.int64() if codec.is_whole else pa.float64(), pa.int32()),
            )
        )
        assignment = LegAssignment(
            settings.leg_gap,
            clock_types | dict.fromkeys(positions, pa.float64()),
            among,
        )
        min_rows_check = assignment.length_rule("long_enough", settings)
        legs = self._solve(
            *recurrences, assignment, keep=among, then=[*then, min_rows_check]
        )

        prev_clock_cols = [f"prev_{name}" for name in CLOCK_COLUMNS]
        lagged_cols = {f"prev_{name}": F.col(f"prev_{name}") for name in positions}
        lagged_cols["prev_t"] = codec.join(*map(F.col, prev_clock_cols))
        columns = {
            name: F.when(F.col("_in_track") > 1, value)
            for name, value in lagged_cols.items()
        }
        if settings.max_rows is not None:
            columns["leg_part"] = F.floor((F.col("_in_leg") - 1) / settings.max_rows)
        return legs.with_columns(**columns).drop(
            "_in_track", "_in_leg", *prev_clock_cols
        )

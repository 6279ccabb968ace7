"""Iterative speed filter: drop reports that imply an impossible speed until none remain.

Each round compares every remaining report with its remaining predecessor and drops all violations
at once. As a result, the report after a spike is usually dropped too, and a persistent position
jump drops one report per round until enough time has elapsed to make it plausible. Neither a single
``lag`` nor a comparison with the last retained report produces the same result.

A report's outcome depends only on the outcomes of reports in the preceding ``leg_gap`` seconds.
The filter is therefore a forward recurrence that needs one pass, regardless of the number of rounds.

Vectorized rounds run only while each drops a minimum fraction of the reports, so their total cost
is linear. The remaining rounds are resolved with a stack. A report that passes the check against
its predecessor gets a new predecessor only in the round after that one is dropped, so its candidate
predecessors are the reports that outlast all later ones. These form a stack with the last retained
report at the bottom. Each passed check permanently pops a candidate, so there are at most two
comparisons per report, amortized.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS
from wakeline.functions.times import NANOS_PER_SECOND, EpochCodec
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.recurrence import Arrays, Recurrence
from wakeline.settings import DEFAULT_SETTINGS, LEG_GAP, CleaningSettings, Metric

CLOCK_COLUMNS = ("_seconds", "_nanos")
_NEVER = np.iinfo(np.int32).max
# Minimum count and fraction of dropped rows to run another vectorized round. Performance tuning only.
BUSY_ROWS = 32
BUSY_SHARE = 1 / 400

RowIndexer = np.ndarray | slice | int
# Returns the speed between two rows if it violates the limit, otherwise None.
StepTest = Callable[[int, int], float | None]


@dataclass(frozen=True)
class SpeedRule(Recurrence):
    """A speed limit applied iteratively until no remaining step violates it.

    Adds the boolean column ``name``, which is true for retained rows. For dropped rows,
    ``<name>_round``, ``<name>_against`` and ``<name>_speed`` record the drop round, the
    predecessor's ``row_id`` and the violating speed.

    Attributes:
        limit: Metres per second, or the name of a column that holds each row's limit.
        is_minimum: Drop speeds below the limit instead of above it.
    """

    name: str
    limit: float | str
    is_minimum: bool = False
    leg_gap: float = LEG_GAP
    metric: Metric = "planar"
    among: str | None = None

    @property
    def inputs(self) -> Sequence[str]:
        position_cols = ("x", "y") if self.metric == "planar" else ("lon", "lat")
        return (
            "row_id",
            *CLOCK_COLUMNS,
            *position_cols,
            *([self.limit] if isinstance(self.limit, str) else []),
        )

    @property
    def outputs(self) -> dict[str, pa.DataType]:
        return {
            self.name: pa.bool_(),
            f"{self.name}_round": pa.int32(),
            f"{self.name}_against": pa.int64(),
            f"{self.name}_speed": pa.float64(),
        }

    def fill(self, rows: Arrays, group: np.ndarray, settled: np.ndarray) -> None:
        """Run the vectorized rounds, then recheck only the rows that follow a dropped row."""
        remaining = self._play_busy_rounds(rows, group, settled)
        drop_round = rows[f"{self.name}_round"]
        known_rounds = drop_round[remaining]
        if known_rounds.any():
            pending = np.append(~settled[remaining] & (known_rounds == 0), False)
            remaining_rows = {name: rows[name][remaining] for name in self.inputs}
            check_step = self._offending_speed(remaining_rows, group[remaining])
            if cascading_drops := _find_cascading_drops(
                known_rounds, pending, check_step
            ):
                dropped, rounds, predecessors, speeds = map(
                    np.array, zip(*cascading_drops)
                )
                self._drop(
                    rows, remaining[dropped], rounds, remaining[predecessors], speeds
                )
        rows[self.name][:] = drop_round == 0

    def remember(self, rows: Arrays) -> np.ndarray:
        """Return indices of recent rows that outlast all later ones; only these can be predecessors."""
        recent = np.flatnonzero(seconds_between(rows, slice(None), -1) <= self.leg_gap)
        drop_round = np.where(rows[self.name], _NEVER, rows[f"{self.name}_round"])[
            recent
        ]
        max_later_round = np.append(
            np.maximum.accumulate(drop_round[::-1])[::-1][1:], 0
        )
        return recent[drop_round > max_later_round]

    def _play_busy_rounds(
        self, rows: Arrays, group: np.ndarray, settled: np.ndarray
    ) -> np.ndarray:
        """Run vectorized rounds until one drops too few rows, and return that round's input indices."""
        indices = remaining = np.arange(len(group))
        start, end = slice(-1), slice(1, None)
        for round_number in count(1):
            is_violation, speed = self._test_steps(rows, group, start, end)
            failed = np.flatnonzero(is_violation & ~settled[end])
            self._drop(
                rows,
                indices[end][failed],
                round_number,
                indices[start][failed],
                speed[failed],
            )
            is_dropped = rows[f"{self.name}_round"][remaining] == round_number
            if np.count_nonzero(is_dropped) < max(
                BUSY_ROWS, BUSY_SHARE * len(remaining)
            ):
                return remaining
            remaining = remaining[~is_dropped]
            follows_dropped = np.append(False, is_dropped[:-1])[~is_dropped]
            new_steps = np.flatnonzero(follows_dropped[1:])
            start = remaining[new_steps]
            end = remaining[new_steps + 1]

    def _drop(
        self,
        rows: Arrays,
        dropped: RowIndexer,
        rounds: np.ndarray | int,
        predecessors: RowIndexer,
        speed: np.ndarray,
    ) -> None:
        _, drop_round, predecessor_id, drop_speed = (
            rows[name] for name in self.outputs
        )
        drop_round[dropped], drop_speed[dropped] = rounds, speed
        predecessor_id[dropped] = rows["row_id"][predecessors]

    def _test_steps(
        self, rows: Arrays, group: np.ndarray, start: RowIndexer, end: RowIndexer
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the violation mask and the speeds for the steps between pairs of rows."""
        seconds = seconds_between(rows, start, end)
        same_leg = (group[start] == group[end]) & (seconds <= self.leg_gap)
        with np.errstate(all="ignore"):
            if self.metric == "haversine":
                speed = metres_between(rows, start, end) / seconds
            else:
                dx, dy = (rows[axis][end] - rows[axis][start] for axis in ("x", "y"))
                speed = np.sqrt(dx * dx + dy * dy) / seconds
        limit = rows[self.limit][end] if isinstance(self.limit, str) else self.limit
        return same_leg & (speed < limit if self.is_minimum else speed > limit), speed

    def _offending_speed(self, rows: Arrays, group: np.ndarray) -> StepTest:
        """Build a scalar version of the speed check to avoid NumPy overhead on tiny arrays."""
        _, secs, nanos, xs, ys, *limits = (
            memoryview(rows[name]) for name in self.inputs
        )
        groups = memoryview(group)
        is_haversine = self.metric == "haversine"

        def check_step(start: int, end: int) -> float | None:
            seconds = (
                (secs[end] - secs[start]) * NANOS_PER_SECOND + nanos[end] - nanos[start]
            ) / NANOS_PER_SECOND
            if groups[start] != groups[end] or seconds > self.leg_gap:
                return None
            dx, dy = xs[end] - xs[start], ys[end] - ys[start]
            if is_haversine:
                metres = _great_circle_m(dx, ys[start], ys[end])
            else:
                metres = math.sqrt(dx * dx + dy * dy)
            speed = metres / seconds if seconds else metres * math.inf
            limit = limits[0][end] if limits else self.limit
            return (
                speed if (speed < limit if self.is_minimum else speed > limit) else None
            )

        return check_step


def _find_cascading_drops(
    drop_round: np.ndarray, pending: np.ndarray, check_step: StepTest
) -> list[tuple[int, int, int, float]]:
    """Scan forward from each run of rows dropped in the same round until a row is retained.

    Returns ``(row index, drop round, predecessor index, speed)`` for each additional dropped row.
    Other rows between runs have already passed against a retained predecessor and are skipped.
    """
    boundaries = np.flatnonzero(np.diff(drop_round, prepend=0, append=0))
    runs = np.column_stack(
        (boundaries[:-1], boundaries[1:], drop_round[boundaries[:-1]])
    )
    is_pending = memoryview(pending)
    stack = []
    drops = []
    row = 0
    for start, end, last_round in runs[runs[:, 2] > 0].tolist():
        if start > row:
            stack = [(start - 1, _NEVER)]
        row = end
        while True:
            while stack and stack[-1][1] <= last_round:
                stack.pop()
            if not is_pending[row]:
                stack.append((row - 1, last_round))
                break
            while stack and (speed := check_step(stack[-1][0], row)) is None:
                _, last_round = stack.pop()
            if not stack:
                break
            last_round += 1
            drops.append((row, last_round, stack[-1][0], speed))
            row += 1
    return drops


def seconds_between(rows: Arrays, start: RowIndexer, end: RowIndexer) -> np.ndarray:
    """Return the seconds from batch indices ``start`` to later indices ``end`` in the same track."""
    seconds, nanos = (rows[name][end] - rows[name][start] for name in CLOCK_COLUMNS)
    if seconds.dtype == np.int64:
        # Reinterpret as unsigned so that a difference spanning the full int64 range still fits.
        seconds = seconds.view(np.uint64)
    return (seconds * float(NANOS_PER_SECOND) + nanos) / NANOS_PER_SECOND


def metres_between(rows: Arrays, start: RowIndexer, end: RowIndexer) -> np.ndarray:
    """Return the great-circle distance in metres between batch indices ``start`` and ``end``."""
    lon, lat = rows["lon"], rows["lat"]
    lon_term = lon[end] - lon[start]
    lon_term = np.sin(np.radians(lon_term - 360 * np.rint(lon_term / 360)) / 2)
    lat_term = np.sin(np.radians(lat[end] - lat[start]) / 2)
    haversine = (
        lat_term**2
        + np.cos(np.radians(lat[start])) * np.cos(np.radians(lat[end])) * lon_term**2
    )
    return 2 * EARTH_RADIUS * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def _great_circle_m(delta_lon: float, start_lat: float, end_lat: float) -> float:
    """Scalar version of :func:`metres_between`. All arguments are in degrees."""
    lon_term = math.sin(math.radians(math.remainder(delta_lon, 360)) / 2)
    lat_term = math.sin(math.radians(end_lat - start_lat) / 2)
    cos_product = math.cos(math.radians(start_lat)) * math.cos(math.radians(end_lat))
    return (
        2
        * EARTH_RADIUS
        * math.asin(math.sqrt(min(lat_term**2 + cos_product * lon_term**2, 1)))
    )


def build_speed_rules(
    settings: CleaningSettings = DEFAULT_SETTINGS,
    among: str | None = None,
    prefix: str = "",
) -> list[SpeedRule]:
    """Build the maximum-speed rule, then a minimum-speed rule on its output if that limit is positive."""
    min_speed, max_speed = settings.speed_limits
    common_kwargs = {"leg_gap": settings.leg_gap, "metric": settings.metric}
    max_rule = SpeedRule(f"{prefix}_not_fast", max_speed, among=among, **common_kwargs)
    min_rule = SpeedRule(
        f"{prefix}_not_slow",
        min_speed,
        is_minimum=True,
        among=max_rule.name,
        **common_kwargs,
    )
    return [max_rule, min_rule] if min_speed > 0 else [max_rule]


def get_clock(points: OrderedGroups) -> EpochCodec:
    """Return the epoch codec for the data type of column ``t``."""
    return EpochCodec(points.light.schema["t"].dataType)


def with_clock(points: OrderedGroups) -> OrderedGroups:
    """Add ``CLOCK_COLUMNS``, the exact seconds and nanoseconds of ``t`` that recurrences read."""
    return points.with_columns(
        **dict(zip(CLOCK_COLUMNS, get_clock(points).split(F.col("t"))))
    )


def flag_speed_outliers(
    points: OrderedGroups, rules: Sequence[SpeedRule]
) -> OrderedGroups:
    """Add each rule's output columns in a single pass, without dropping rows."""
    return with_clock(points).solve(*rules).drop(*CLOCK_COLUMNS)


def drop_speed_outliers(
    points: OrderedGroups, rules: Sequence[SpeedRule]
) -> OrderedGroups:
    """Keep the points that pass a chain of rules, such as one from :func:`build_speed_rules`."""
    valid_points = flag_speed_outliers(points, rules).where(F.col(rules[-1].name))
    return valid_points.drop(*(name for rule in rules for name in rule.outputs))

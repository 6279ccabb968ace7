"""Split a track into strands to separate transmitters that share the same id."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS
from wakeline.functions.times import MICROS_PER_SECOND, epoch_micros
from wakeline.operators.speed_filter import metres_between
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.recurrence import Arrays, Recurrence
from wakeline.settings import DEFAULT_SETTINGS, CleaningSettings

CLOCK_COLUMN = "_micros"
# Timestamp and position of each active strand's latest point, in ascending strand order.
StrandEndpoints = dict[int, tuple[float, list[float]]]


@dataclass(frozen=True)
class StrandAssignment(Recurrence):
    """Assigns each point to the lowest-numbered strand that can reach it, or starts a new one."""

    max_speed: float
    leg_gap: float

    inputs = (CLOCK_COLUMN, "lon", "lat")
    outputs = {"strand": pa.int64(), "_opened": pa.int64()}

    def fill(self, rows: Arrays, group: np.ndarray, settled: np.ndarray) -> None:
        """Assign strands point by point around discontinuities, and to whole runs elsewhere.

        Once a point is on the lowest active strand, so are all that follow it by feasible steps.
        """
        timestamps = rows[CLOCK_COLUMN]
        indices = np.arange(len(group))
        seconds = np.diff(timestamps) / MICROS_PER_SECOND
        is_reachable = (
            metres_between(rows, indices[:-1], indices[1:]) <= self.max_speed * seconds
        )
        continues_run = (
            is_reachable
            & (seconds <= self.leg_gap)
            & (np.diff(group) == 0)
            & ~settled[1:]
        )
        breaks = np.flatnonzero(~np.append(continues_run, False))
        run_ends = breaks[np.searchsorted(breaks, indices)]
        lon = np.radians(rows["lon"])
        lat = np.radians(rows["lat"])
        unit_vectors = np.c_[
            np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)
        ]

        endpoints: StrandEndpoints = {}
        idx = n_strands = 0
        while idx < len(group):
            if idx and group[idx] != group[idx - 1]:
                endpoints, n_strands = {}, 0
            last_idx = idx
            if settled[idx]:
                strand = int(rows["strand"][idx])
                n_strands = int(rows["_opened"][idx])
                endpoints = dict(sorted((endpoints | {strand: None}).items()))
            else:
                strand = self._first_in_reach(
                    endpoints, timestamps[idx], unit_vectors[idx].tolist(), n_strands
                )
                n_strands = max(n_strands, strand + 1)
                if strand == next(iter(endpoints), strand):
                    last_idx = run_ends[idx]
                (
                    rows["strand"][idx : last_idx + 1],
                    rows["_opened"][idx : last_idx + 1],
                ) = (strand, n_strands)
            endpoints[strand] = (timestamps[last_idx], unit_vectors[last_idx].tolist())
            idx = last_idx + 1

    def remember(self, rows: Arrays) -> np.ndarray:
        """Return the index of the latest point of each strand that can still be extended."""
        timestamps = rows[CLOCK_COLUMN]
        _, offsets_from_end = np.unique(rows["strand"][::-1], return_index=True)
        last_indices = np.sort(len(timestamps) - 1 - offsets_from_end)
        return last_indices[
            timestamps[-1] - timestamps[last_indices]
            <= self.leg_gap * MICROS_PER_SECOND
        ]

    def revise(self, result: Arrays, assumed: Arrays, actual: Arrays) -> Arrays:
        """Remap strand numbers, which depend on all earlier rows, without rerunning the assignment."""
        actual_by_time = dict(zip(actual[CLOCK_COLUMN], actual["strand"]))
        strand_mapping = {
            old: actual_by_time.get(ts, old)
            for ts, old in zip(assumed[CLOCK_COLUMN], assumed["strand"])
        }
        offset = actual["_opened"][-1] - assumed["_opened"][-1]
        strands = [
            strand_mapping.get(strand, strand + offset) for strand in result["strand"]
        ]
        return result | {
            "strand": np.array(strands),
            "_opened": result["_opened"] + offset,
        }

    def _first_in_reach(
        self,
        endpoints: StrandEndpoints,
        timestamp: float,
        position: list[float],
        default: int,
    ) -> int:
        """Return the lowest strand that can reach the point, or ``default``. Evicts expired strands it visits."""
        for strand, (last_timestamp, last_position) in list(endpoints.items()):
            seconds = (timestamp - last_timestamp) / MICROS_PER_SECOND
            if seconds > self.leg_gap:
                del endpoints[strand]
                continue
            metres = (
                2
                * EARTH_RADIUS
                * math.asin(min(math.dist(last_position, position) / 2, 1.0))
            )
            if metres <= self.max_speed * seconds:
                return strand
        return default


def assign_strands(
    legs: OrderedGroups, settings: CleaningSettings = DEFAULT_SETTINGS
) -> OrderedGroups:
    """Add ``strand``, numbered from 0 within each leg, so that every strand is physically feasible."""
    assignment = StrandAssignment(settings.speed_limits[1], settings.leg_gap)
    legs_with_micros = legs.with_columns(
        **{CLOCK_COLUMN: epoch_micros(F.col("t"), legs.light.schema["t"].dataType)}
    )
    return legs_with_micros.solve(assignment, within=["leg_seq"]).drop(
        CLOCK_COLUMN, "_opened"
    )

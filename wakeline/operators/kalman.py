"""A constant-velocity Kalman filter applied to each leg."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.recurrence import Arrays, Recurrence

LANE_ROWS = 32
CONVERGENCE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class KalmanFilter(Recurrence):
    """Kalman filter that uses the same model for both axes, so they share one covariance matrix.

    The state stores the estimate's *offset* from the reported position. Offsets are on the order
    of metres rather than millions of metres, so rounding errors do not accumulate along a leg.

    Attributes:
        position_variance: Variance of a reported position, in square metres.
        velocity_variance: Variance of the initial velocity, assumed zero at the start of a leg.
        acceleration_noise: Spectral density of the random acceleration.
    """

    position_variance: float = 2500.0
    velocity_variance: float = 100.0
    acceleration_noise: float = 0.001

    inputs = ("is_start", "dt", "dx", "dy")
    outputs = dict.fromkeys(
        ("_off_x", "_off_y", "_vx", "_vy", "_var_pos", "_cov", "_var_vel"), pa.float64()
    )

    def fill(self, rows: Arrays, group: np.ndarray, is_computed: np.ndarray) -> None:
        """Split the rows into chunks and advance all chunks together, one vectorized step at a time.

        A chunk that starts mid-leg is recomputed until its input state converges. The effect of
        the initial state decays quickly, so this takes a few iterations regardless of leg length.
        """
        is_fixed = is_computed | rows["is_start"]
        initial_state = (
            0.0,
            0.0,
            0.0,
            0.0,
            self.position_variance,
            0.0,
            self.velocity_variance,
        )
        states = np.where(
            is_computed,
            [rows[name] for name in self.outputs],
            np.c_[list(initial_state)],
        )
        steps = np.array([rows[name] for name in ("dt", "dx", "dy")])

        indices = np.arange(len(is_computed))
        rows_since_fixed = indices - np.maximum.accumulate(
            np.where(is_fixed, indices, 0)
        )
        chunk_starts = np.flatnonzero(rows_since_fixed % LANE_ROWS == 1)
        boundaries = np.append(np.flatnonzero(is_fixed), len(indices))
        chunk_sizes = np.minimum(
            boundaries[np.searchsorted(boundaries, chunk_starts)] - chunk_starts,
            LANE_ROWS,
        )
        input_states = np.full((len(states), len(chunk_starts)), np.inf)
        while any(
            is_stale := (
                abs(states[:, chunk_starts - 1] - input_states) > CONVERGENCE_TOLERANCE
            ).any(axis=0)
        ):
            cursors = chunk_starts[is_stale]
            remaining = chunk_sizes[is_stale]
            input_states[:, is_stale] = states[:, cursors - 1]
            while len(cursors):
                states[:, cursors] = self._advance(
                    states[:, cursors - 1], *steps[:, cursors]
                )
                cursors = cursors[remaining > 1] + 1
                remaining = remaining[remaining > 1] - 1
        for name, values in zip(self.outputs, states):
            rows[name][:] = values

    def _advance(
        self, state: np.ndarray, dt: np.ndarray, dx: np.ndarray, dy: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        process_noise = self.acceleration_noise
        measurement_var = self.position_variance
        off_x, off_y, vx, vy, var_pos, cov, var_vel = state
        var_pos = var_pos + dt * (2 * cov + dt * (var_vel + process_noise * dt / 3))
        cov = cov + dt * (var_vel + process_noise * dt / 2)
        residual_x = off_x + vx * dt - dx
        residual_y = off_y + vy * dt - dy
        prior_weight = measurement_var / (var_pos + measurement_var)
        velocity_gain = cov / (var_pos + measurement_var)
        return (
            prior_weight * residual_x,
            prior_weight * residual_y,
            vx - velocity_gain * residual_x,
            vy - velocity_gain * residual_y,
            prior_weight * var_pos,
            prior_weight * cov,
            var_vel + process_noise * dt - velocity_gain * cov,
        )

    def remember(self, rows: Arrays) -> np.ndarray:
        return np.array([len(rows["dt"]) - 1])


def filter_positions(
    cleaned: OrderedGroups, model: KalmanFilter | None = None
) -> OrderedGroups:
    """Add ``x_filtered`` and ``y_filtered``, estimated from the leg's current and earlier rows."""
    model = model or KalmanFilter()
    estimates = {
        f"{axis}_filtered": F.col(axis) + F.col(f"_off_{axis}") for axis in ("x", "y")
    }
    return cleaned.solve(model).with_columns(**estimates).drop(*model.outputs)

"""Step metrics: the movement between consecutive rows of a track, stored on the later row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.geo import great_circle_m, initial_bearing, planar_length
from wakeline.functions.times import seconds_between
from wakeline.scaling.ordered import OrderedGroups
from wakeline.settings import Metric

STEP_COLUMNS = ("dt", "dx", "dy", "dist_m", "speed")
# Speed in metres per second below which a vessel is considered stationary.
STILL_SPEED = 0.5


def elapsed_seconds() -> Column:
    """Return the seconds elapsed since the previous row."""
    return seconds_between("prev_t")


def true_step_m() -> Column:
    """Return the step's great-circle distance in metres, for rows from :func:`add_steps`."""
    return great_circle_m("prev_lon", "prev_lat", "lon", "lat")


def step_course() -> Column:
    """Return the step's initial great-circle bearing, for rows from :func:`add_steps`."""
    return initial_bearing("prev_lon", "prev_lat", "lon", "lat")


def add_intervals(tracks: OrderedGroups) -> OrderedGroups:
    """Add ``dt``, the seconds since the previous row. Does not require positions."""
    return tracks.with_previous("t").with_columns(dt=elapsed_seconds())


def add_steps(tracks: OrderedGroups, metric: Metric = "planar") -> OrderedGroups:
    """Add ``dt``, ``dx``, ``dy``, ``dist_m``, ``speed`` and the lagged ``prev_*`` columns.

    All are null on a track's first row. ``speed`` is also null when ``dt`` is zero.
    """
    return measure_steps(tracks.with_previous("t", "x", "y", "lon", "lat"), metric)


def measure_steps(tracks: OrderedGroups, metric: Metric = "planar") -> OrderedGroups:
    """Add the metrics of :func:`add_steps` to rows that already have the ``prev_*`` columns."""
    dx = F.col("x") - F.col("prev_x")
    dy = F.col("y") - F.col("prev_y")
    dist_m = planar_length("dx", "dy") if metric == "planar" else true_step_m()
    return (
        tracks.with_columns(dt=elapsed_seconds(), dx=dx, dy=dy)
        .with_columns(dist_m=dist_m)
        .with_columns(speed=F.try_divide("dist_m", "dt"))
    )


def confine_steps_to_legs(legs: OrderedGroups) -> OrderedGroups:
    """Null the step columns on each leg's first row, where the step spans the gap between legs."""
    within_leg = ~F.col("is_start")
    return legs.with_columns(
        **{name: F.when(within_leg, F.col(name)) for name in STEP_COLUMNS}
    )

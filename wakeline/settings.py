"""Configuration for a cleaning run: input column mapping and filter thresholds."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, get_args

from wakeline.functions.geo import KNOT

Metric = Literal["planar", "haversine"]
SpeedUnit = Literal["m/s", "knots"]
Scope = Literal["track", "leg"]

LEG_GAP = 1800


@dataclass(frozen=True)
class Roles:
    """Names of the input columns that hold the vessel ID, timestamp and position.

    ``row_id`` names a column of unique sequence numbers in arrival order, used as the tiebreaker
    for duplicate reports. CSV input does not need one: row IDs are assigned on read.
    """

    id: str = "shipid"
    t: str = "t"
    lon: str = "lon"
    lat: str = "lat"
    row_id: str = "row_id"


@dataclass(frozen=True)
class CleaningSettings:
    """Thresholds and options for a cleaning run.

    Attributes:
        min_rows: A vessel needs more rows than this to be kept. With ``min_rows_scope="leg"``,
            a leg needs at least this many instead.
        max_speed: Reports with a higher implied speed are dropped.
        min_speed: Reports with a lower implied speed are dropped. Zero or less disables the check.
        leg_gap: A gap of more than this many seconds starts a new leg and is never speed-checked.
        max_rows: If set, ``leg_part`` splits each leg into chunks of at most this many rows.
        metric: Distance metric: Euclidean on ``x`` and ``y``, or great-circle.
        speed_unit: Unit of the speed limits. The ``speed`` column is always metres per second.
        min_rows_scope: Whether ``min_rows`` applies to whole tracks or individual legs.
        project: Whether to project coordinates. False if the input is already in metres.
    """

    min_rows: int = 20
    max_speed: float = 25.0
    min_speed: float = -0.5
    leg_gap: float = LEG_GAP
    max_rows: int | None = None
    metric: Metric = "planar"
    speed_unit: SpeedUnit = "m/s"
    min_rows_scope: Scope = "track"
    project: bool = True

    def __post_init__(self) -> None:
        for name, literal_type in {
            "metric": Metric,
            "speed_unit": SpeedUnit,
            "min_rows_scope": Scope,
        }.items():
            if getattr(self, name) not in get_args(literal_type):
                raise ValueError(f"{name} must be one of {get_args(literal_type)}")
        if self.leg_gap < 0:
            raise ValueError("leg_gap must not be negative")
        if self.max_rows is not None and self.max_rows < 1:
            raise ValueError("max_rows must be at least 1")
        if self.metric == "haversine" and not self.project:
            raise ValueError("great-circle distances need positions in degrees")

    @property
    def speed_limits(self) -> tuple[float, float]:
        """The minimum and maximum allowed speed in metres per second."""
        conversion_factor = KNOT if self.speed_unit == "knots" else 1.0
        return self.min_speed * conversion_factor, self.max_speed * conversion_factor


DEFAULT_ROLES = Roles()
DEFAULT_SETTINGS = CleaningSettings()

"""The cleaning pipeline, in two variants: one drops invalid reports, the other only labels them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.normalize import as_tracks, has_id_and_time
from wakeline.operators.steps import confine_steps_to_legs, measure_steps
from wakeline.operators.track_pass import IS_KEPT, IS_POINT, TrackPass
from wakeline.scaling.ordered import OrderedGroups
from wakeline.settings import DEFAULT_SETTINGS, CleaningSettings

# Reasons for dropping a report, in the order the checks are applied.
DROP_REASONS = (
    "no_id_or_time",
    "duplicate",
    "no_position",
    "too_fast",
    "too_slow",
    "short_track",
)


def clean_keeping_short_tracks(
    tracks: OrderedGroups, settings: CleaningSettings = DEFAULT_SETTINGS
) -> OrderedGroups:
    """Clean tracks like :func:`clean`, but keep short ones with ``long_enough`` set to false."""
    checks = TrackPass(tracks, settings)
    valid_legs = checks.legs_of_survivors().drop("duplicate_of", *checks.verdicts)
    legs = measure_steps(valid_legs, settings.metric)
    # If individual legs can be dropped, a step across a reporting gap may start at a dropped row.
    return confine_steps_to_legs(legs) if settings.min_rows_scope == "leg" else legs


def clean(
    tracks: OrderedGroups, settings: CleaningSettings = DEFAULT_SETTINGS
) -> OrderedGroups:
    """Drop duplicates, invalid positions, speed outliers and short tracks; add steps and legs."""
    return (
        clean_keeping_short_tracks(tracks, settings)
        .where("long_enough")
        .drop("long_enough")
    )


def audit(
    tracks: OrderedGroups, settings: CleaningSettings = DEFAULT_SETTINGS
) -> OrderedGroups:
    """Label every row with the ``reason`` :func:`clean` would drop it, or null if it is kept.

    Also adds ``x``, ``y`` and ``duplicate_of``. The quality reports use this to avoid joining
    the cleaned rows back to the raw rows.
    """
    checks = TrackPass(tracks, settings)
    reason = (
        F.when(F.col("duplicate_of").isNotNull(), "duplicate")
        .when(~F.col(IS_POINT), "no_position")
        .when(~F.col(checks.rules[0].name), "too_fast")
        .when(~F.col(checks.rules[-1].name), "too_slow")
        .when(~F.col(IS_KEPT), "short_track")
    )
    return checks.judged().with_columns(reason=reason).drop(*checks.verdicts)


def is_leg_start(
    is_valid: Column, prev_time_col: str, settings: CleaningSettings
) -> Column:
    """Return whether a row is valid and starts a leg, given the previous valid row's time."""
    return is_valid & F.coalesce(
        F.col("t") - F.col(prev_time_col) > settings.leg_gap, F.lit(True)
    )


def verdicts(
    reports: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``reason`` and ``duplicate_of`` for all reports, even those missing an ID or time."""
    tracks = as_tracks(reports.select("row_id", "id", "t", "lon", "lat"))
    audited = (
        audit(tracks, settings)
        .rows()
        .select("row_id", "id", "t", "reason", "duplicate_of")
    )
    missing_id_or_time = reports.where(~has_id_and_time()).select("row_id", "id", "t")
    return audited.unionByName(
        missing_id_or_time.withColumn("reason", F.lit(DROP_REASONS[0])),
        allowMissingColumns=True,
    )

"""Impute missing or rejected positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wakeline.functions.geo import AXES, mercator_lat, mercator_lon, planar_length
from wakeline.functions.numbers import interpolate
from wakeline.operators.cleaning import audit
from wakeline.operators.steps import elapsed_seconds
from wakeline.operators.track_pass import IS_KEPT, TrackPass
from wakeline.scaling.look_ahead import NeighbourMeans, SliceableLookAhead
from wakeline.scaling.ordered import OrderedGroups
from wakeline.settings import DEFAULT_SETTINGS, CleaningSettings

# Bounds of the centred ten-row window frame used to average positions.
ROWS_BEFORE = 5
ROWS_AFTER = 4


def mask_rejected(
    tracks: OrderedGroups, settings: CleaningSettings = DEFAULT_SETTINGS
) -> OrderedGroups:
    """Keep every row, but null out the position of those that cleaning flags as ``rejected``.

    Legs and ``long_enough`` are computed over all rows, including rejected ones.
    """
    return _masked(TrackPass(tracks, settings))


def repair_rejected(
    tracks: OrderedGroups, settings: CleaningSettings = DEFAULT_SETTINGS
) -> OrderedGroups:
    """Combine :func:`mask_rejected` and :func:`fill_from_rolling_means` in one shuffle and pass."""
    rolling_means = NeighbourMeans(
        AXES, IS_KEPT, ROWS_BEFORE, ROWS_AFTER, within=["leg_seq"]
    )
    return _impute_positions(
        _masked(TrackPass(tracks, settings), rolling_means), settings.project
    )


def _masked(track_pass: TrackPass, *extra_steps: SliceableLookAhead) -> OrderedGroups:
    is_kept = F.col(IS_KEPT)
    masked_columns = {
        name: F.when(is_kept, F.col(name)) for name in ("lon", "lat", *AXES)
    }
    masked_legs = track_pass.legs_of_all_rows(*extra_steps).with_columns(
        **masked_columns, rejected=~is_kept, dt=elapsed_seconds()
    )
    return masked_legs.drop("duplicate_of", *track_pass.verdicts)


def add_rolling_means(legs: OrderedGroups) -> OrderedGroups:
    """Add ``x_mean`` and ``y_mean``. Null positions count towards the frame but not the mean."""

    def build_mean_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-ROWS_BEFORE, ROWS_AFTER)
        return {f"{axis}_mean": F.avg(axis).over(frame) for axis in AXES}

    return legs.with_neighbours(
        build_mean_columns, before=ROWS_BEFORE, after=ROWS_AFTER, within=["leg_seq"]
    )


def fill_from_rolling_means(legs: OrderedGroups, project: bool = True) -> OrderedGroups:
    """Fill null positions with the leg's rolling mean and flag those rows as ``imputed``."""
    return _impute_positions(add_rolling_means(legs), project)


def _impute_positions(legs: OrderedGroups, project: bool) -> OrderedGroups:
    x, y = F.col("x_mean"), F.col("y_mean")
    lon, lat = (mercator_lon(x), mercator_lat(y)) if project else (x, y)
    estimates = {"lon": lon, "lat": lat, "x": x, "y": y}
    filled_columns = {
        name: F.coalesce(name, estimate) for name, estimate in estimates.items()
    }
    is_imputed = F.col("x").isNull() & x.isNotNull()
    return legs.with_columns(**filled_columns, imputed=is_imputed).drop(
        "x_mean", "y_mean"
    )


def interpolate_rejected(
    tracks: OrderedGroups, settings: CleaningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Interpolate each rejected report by time between valid rows ``before_id`` and ``after_id``.

    ``x`` and ``y`` are null where this would require extrapolating or spanning a reporting gap
    longer than ``settings.leg_gap``.
    """
    is_kept = F.col("reason").isNull()
    valid_report = F.when(is_kept, F.struct("row_id", "t", *AXES))
    before, after = F.col("_before"), F.col("_after")
    gap_s = (after["t"] - before["t"]).cast("double")
    fraction = F.when(gap_s == 0, 0.0).when(
        gap_s <= settings.leg_gap, (F.col("t") - before["t"]) / gap_s
    )
    return (
        audit(tracks, settings)
        .with_last_known(_before=valid_report)
        .with_next_known(_after=valid_report)
        .rows()
        .where(~is_kept)
        .withColumn(
            "_after", F.when(before["t"] == F.col("t"), before).otherwise(after)
        )
        .select(
            "row_id",
            "id",
            "t",
            before["row_id"].alias("before_id"),
            after["row_id"].alias("after_id"),
            *(
                interpolate(before[axis], after[axis], fraction).alias(axis)
                for axis in AXES
            ),
        )
    )


def backtest_fills(cleaned: OrderedGroups) -> DataFrame:
    """Compute each imputation method's leave-one-out error over the legs' interior positions."""

    def build_estimate_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-ROWS_BEFORE, ROWS_AFTER)
        fraction = F.col("dt") / (F.col("dt") + F.lead("dt").over(window))
        n_neighbours = F.count("*").over(frame) - 1
        columns = {}
        for axis in AXES:
            columns[f"rolling_mean_{axis}"] = F.try_divide(
                F.sum(axis).over(frame) - F.col(axis), n_neighbours
            )
            columns[f"linear_{axis}"] = interpolate(
                f"prev_{axis}", F.lead(axis).over(window), fraction
            )
        return columns

    def build_error_metrics(method: str) -> Column:
        error = planar_length(
            *(F.col(f"{method}_{axis}") - F.col(axis) for axis in AXES)
        )
        return F.struct(
            F.lit(method).alias("method"),
            F.count("*").alias("n_rows"),
            F.avg(error).alias("mean_error_m"),
            F.sqrt(F.avg(error**2)).alias("rms_error_m"),
            F.max(error).alias("max_error_m"),
        )

    return (
        cleaned.with_neighbours(
            build_estimate_columns,
            before=ROWS_BEFORE,
            after=ROWS_AFTER,
            within=["leg_seq"],
        )
        .rows()
        .where(~F.col("is_start") & F.col("linear_x").isNotNull())
        .agg(
            F.array(
                build_error_metrics("rolling_mean"), build_error_metrics("linear")
            ).alias("methods")
        )
        .select(F.inline("methods"))
    )

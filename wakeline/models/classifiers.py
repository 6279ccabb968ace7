"""Classifiers that predict ship type and navigation status from movement features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wakeline.functions.ais import NAV_STATUSES
from wakeline.functions.geo import angle_change, planar_course, planar_length
from wakeline.models.training import classify, is_test_vessel, log_bucket
from wakeline.operators.steps import STILL_SPEED, confine_steps_to_legs, true_step_m
from wakeline.operators.vessels import get_latest_ship_types
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.workspace import materialize

# Upper speed threshold for trawling and towing, in metres per second.
WORKING_SPEED = 2.5
# Number of rows before and after the current row in the rolling feature window.
CONTEXT_ROWS = 4


def _with_true_speed(tracks: OrderedGroups) -> OrderedGroups:
    return confine_steps_to_legs(tracks).with_columns(speed=true_step_m() / F.col("dt"))


def predict_ship_types(tracks: OrderedGroups, details_df: DataFrame) -> DataFrame:
    """Return each vessel's declared ``ship_type``, if any, and movement-based ``predicted_type``."""
    speed = F.col("speed")
    prev_speed = F.col("prev_speed")
    is_moving = speed >= STILL_SPEED
    is_sustained = is_moving & (prev_speed >= STILL_SPEED)
    cruising_speed = F.when(
        (speed >= WORKING_SPEED) & (F.abs(speed - prev_speed) < 0.2 * speed), speed
    )
    turn_angle = F.abs(
        angle_change(planar_course("prev_dx", "prev_dy"), planar_course("dx", "dy"))
    )
    features = {
        "cruising_speed": F.avg(cruising_speed),
        "cruising_spread": F.stddev_pop(cruising_speed),
        "top_speed": F.max(cruising_speed),
        "moving_share": F.avg(is_moving.cast("int")),
        "working_share": F.avg(F.when(is_moving, (speed < WORKING_SPEED).cast("int"))),
        "speed_change": F.avg(F.when(is_sustained, F.abs(speed - prev_speed) / speed)),
        "mean_turn": F.avg(F.when(is_sustained, turn_angle)),
        "interval_moving": F.avg(F.when(is_moving, F.col("dt"))),
        "interval_still": F.avg(F.when(~is_moving, F.col("dt"))),
        "trip_m": F.sum(speed * F.col("dt"))
        / (1 + F.count_if(is_moving & ~is_sustained)),
    }
    features_df = materialize(
        _with_true_speed(tracks)
        .with_previous("speed", "dx", "dy")
        .rows()
        .groupBy("id")
        .agg(
            *(
                F.coalesce(F.round(value, 4), F.lit(-1.0)).alias(name)
                for name, value in features.items()
            )
        )
        .join(get_latest_ship_types(details_df), "id", "left")
        .withColumn("is_test", is_test_vessel())
    )
    return classify(features_df, list(features), "ship_type", "predicted_type").drop(
        *features
    )


def predict_nav_status(tracks: OrderedGroups) -> DataFrame:
    """Return each row's ``predicted_status``, with its ``nav_status`` as ``label`` if recognised.

    The features distinguish moored vessels (stationary), anchored vessels (small swings) and
    fishing vessels (low speed with little net displacement).
    """

    def build_window_features(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-CONTEXT_ROWS, CONTEXT_ROWS)
        displacement = planar_length(F.sum("dx").over(frame), F.sum("dy").over(frame))
        return {
            "step_out": F.lead("dist_m").over(window),
            "mean_speed": F.avg("speed").over(frame),
            "least_step": F.min("dist_m").over(frame),
            "straightness": F.try_divide(displacement, F.sum("dist_m").over(frame)),
        }

    features = {
        "speed": log_bucket("speed"),
        "step_in": log_bucket("dist_m", 1),
        "step_out": log_bucket("step_out", 1),
        "least_step": log_bucket("least_step", 1),
        "mean_speed": log_bucket(100 * F.col("mean_speed"), 1),
        "straightness": F.coalesce(F.round(5 * F.col("straightness")), F.lit(-1.0)),
    }
    features_df = materialize(
        _with_true_speed(tracks)
        .with_neighbours(
            build_window_features,
            before=CONTEXT_ROWS,
            after=CONTEXT_ROWS,
            within=["leg_seq"],
        )
        .rows()
        .select(
            "row_id",
            "id",
            F.when(F.col("nav_status").isin(*NAV_STATUSES), F.col("nav_status")).alias(
                "label"
            ),
            is_test_vessel().alias("is_test"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    return classify(features_df, list(features), "label", "predicted_status").drop(
        *features
    )

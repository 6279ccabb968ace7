"""Next-position and arrival-time forecasts. Neither uses lookahead to later rows."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import AXES, great_circle_m, planar_length
from wakeline.models.training import is_test_vessel, log_bucket, regress
from wakeline.operators.ports import add_port, add_surrounding_calls
from wakeline.operators.steps import STILL_SPEED, confine_steps_to_legs, true_step_m
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.skew import join_lookup
from wakeline.scaling.workspace import materialize

# A vessel is steady while its relative velocity change between steps is below this threshold.
STEADY_CHANGE = 0.25
# Prior distance and duration, which give an average speed before a vessel has been seen moving.
PRIOR_METRES, PRIOR_SECONDS = 300.0, 60.0


def forecast_next_step(tracks: OrderedGroups) -> DataFrame:
    """Forecast the next step as ``predicted_dx`` and ``predicted_dy`` for each interior row of a leg.

    The forecast is a weighted sum of the last two velocities. Weights are fitted separately for
    stationary, steady and manoeuvring vessels, and are shared by both axes.
    """
    velocity = {f"v{axis}": F.col(f"d{axis}") / F.col("dt") for axis in AXES}
    output_cols = ["row_id", "id", "is_test", "next_dt", "next_dx", "next_dy"]
    steps_df = materialize(
        confine_steps_to_legs(tracks)
        .with_columns(**velocity, is_test=is_test_vessel())
        .with_previous(*velocity)
        .with_columns(
            prev_vx=F.coalesce("prev_vx", "vx"), prev_vy=F.coalesce("prev_vy", "vy")
        )
        .with_next("dt", "dx", "dy")
        .rows()
        .dropna(subset=["dt", "next_dt"])
        .select(*output_cols, "speed", "vx", "vy", "prev_vx", "prev_vy")
    )
    blend_weights = _fit_blend_weights(steps_df.where(~F.col("is_test")))

    def predict_displacement(axis: str) -> Column:
        terms = zip(blend_weights, _dead_reckoning_features(axis))
        return sum(weight * metres for weight, metres in terms).alias(
            f"predicted_d{axis}"
        )

    return steps_df.select(*output_cols, *map(predict_displacement, AXES))


def _dead_reckoning_features(axis: str) -> list[Column]:
    """Extrapolate displacements from the last two velocities per regime, zero outside that regime."""
    speed = F.col("speed")
    velocity_change = planar_length(
        F.col("vx") - F.col("prev_vx"), F.col("vy") - F.col("prev_vy")
    )
    is_stationary = speed < STILL_SPEED
    is_steady = velocity_change < STEADY_CHANGE * speed
    return [
        F.when(regime, F.col(velocity_col) * F.col("next_dt")).otherwise(0.0)
        for regime in (
            is_stationary,
            ~is_stationary & is_steady,
            ~is_stationary & ~is_steady,
        )
        for velocity_col in (f"v{axis}", f"prev_v{axis}")
    ]


def _fit_blend_weights(train_df: DataFrame) -> list[float]:
    """Fit one weight per column of :func:`_dead_reckoning_features`.

    Falls back to constant velocity if there are no training examples with movement.
    """
    if train_df.where("next_dx != 0 OR next_dy != 0").isEmpty():
        return [1.0, 0.0] * 3
    axis_examples = [
        F.struct(
            F.col(f"next_d{axis}").alias("label"),
            F.array(*_dead_reckoning_features(axis)).alias("terms"),
        )
        for axis in AXES
    ]
    # Long steps have larger errors. Down-weight them so least squares roughly minimises mean error.
    weight = 1 / (1 + F.col("speed") * F.col("next_dt"))
    examples_df = train_df.select(
        F.inline(F.array(*axis_examples)), weight.alias("weight")
    )
    regression = LinearRegression(
        fitIntercept=False, weightCol="weight", solver="normal"
    )
    model = regression.fit(
        examples_df.withColumn("features", array_to_vector(F.col("terms")))
    )
    return model.coefficients.toArray().round(6).tolist()


def forecast_arrivals(tracks: OrderedGroups, ports_df: DataFrame) -> DataFrame:
    """Return ``remaining_s`` and ``predicted_s`` for at-sea rows with a later port call in their leg.

    The baseline estimate is distance divided by the vessel's running average speed. A random forest
    learns a correction factor for detours, waits at anchor and vessels still heading away from port.
    """
    step_m = F.when(~F.col("is_start"), true_step_m())
    is_moving = step_m >= STILL_SPEED * F.col("dt")
    next_call, t = F.col("next_call"), F.col("t")
    approaching_df = (
        add_surrounding_calls(add_port(tracks, ports_df), "leg_seq")
        .with_running_sums(
            sailed_m=F.when(is_moving, step_m), sailed_s=F.when(is_moving, F.col("dt"))
        )
        .with_last_known(
            last_moved_t=F.when(is_moving | F.col("is_start"), t),
            last_still_t=F.when(~is_moving, t),
        )
        .rows()
        .where(F.col("port_id").isNull() & (next_call["leg_seq"] == F.col("leg_seq")))
        .withColumn("port_id", next_call["port_id"])
    )
    destinations_df = ports_df.select(
        "port_id",
        F.col("lon").alias("port_lon"),
        F.col("lat").alias("port_lat"),
        "radius_m",
    )

    centre_distance_m = great_circle_m("lon", "lat", "port_lon", "port_lat")
    remaining_m = F.greatest(centre_distance_m - F.col("radius_m"), F.lit(0.0))
    avg_speed = (F.col("sailed_m") + PRIOR_METRES) / (F.col("sailed_s") + PRIOR_SECONDS)
    progress_m = (
        great_circle_m("prev_lon", "prev_lat", "port_lon", "port_lat")
        - centre_distance_m
    )
    features = {
        "to_go": log_bucket(remaining_m),
        "pace": log_bucket(4 * step_m / F.col("dt") / avg_speed),
        "usual_speed": log_bucket(avg_speed),
        "heading_in": F.coalesce(
            F.round(4 * F.try_divide(progress_m, step_m)), F.lit(0.0)
        ),
        "waited": log_bucket(F.when(~is_moving, t - F.col("last_moved_t")), 1),
        "has_stopped": F.when(
            F.col("last_still_t") > F.col("last_call.t"), 1
        ).otherwise(0),
        "round_trip": F.col("last_call.port_id")
        .eqNullSafe(F.col("port_id"))
        .cast("int"),
    }
    features_df = materialize(
        join_lookup(approaching_df, destinations_df, ["port_id"]).select(
            "row_id",
            "id",
            "port_id",
            (next_call["t"] - t).alias("remaining_s"),
            is_test_vessel().alias("is_test"),
            (remaining_m / avg_speed + PRIOR_SECONDS).alias("guess_s"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    corrections_df = regress(
        features_df,
        list(features),
        F.log(F.col("remaining_s") / F.col("guess_s")),
        "correction",
    )
    predictions_df = corrections_df.withColumn(
        "predicted_s", F.col("guess_s") * F.exp("correction")
    )
    return predictions_df.drop("guess_s", "correction", *features)

"""Movement analysis on cleaned legs: resampling, stop and turn detection, and traffic density."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import AXES, angle_change, planar_course, planar_length
from wakeline.functions.grid import grid_cell_columns
from wakeline.functions.numbers import interpolate, floor_to_multiple
from wakeline.operators.steps import STILL_SPEED
from wakeline.scaling.ordered import OrderedGroups


def resample(cleaned: OrderedGroups, interval_s: int = 300) -> DataFrame:
    """Resample legs at multiples of ``interval_s``, interpolating positions unless ``observed``.

    Each step generates only the timestamps it covers, so a whole leg is never exploded at once.
    """
    t, grid_t = F.col("t"), F.col("grid_t")
    exclusive_start = F.when(F.col("is_start"), F.ceil(t) - 1).otherwise(
        F.floor("prev_t")
    )
    first_t = floor_to_multiple(exclusive_start, interval_s) + interval_s
    last_t = floor_to_multiple(F.floor(t), interval_s)
    fraction = (grid_t - F.col("prev_t")) / F.col("dt")

    def resample_axis(axis: str) -> Column:
        interpolated = interpolate(f"prev_{axis}", axis, fraction)
        return F.when(grid_t == t, F.col(axis)).otherwise(interpolated).alias(axis)

    return (
        cleaned.rows()
        .where(first_t <= last_t)
        .withColumn("grid_t", F.explode(F.sequence(first_t, last_t, F.lit(interval_s))))
        .select(
            "id",
            "grid_t",
            "leg_seq",
            *map(resample_axis, AXES),
            (grid_t == t).alias("observed"),
        )
    )


def find_stops(cleaned: OrderedGroups, min_duration_s: int = 900) -> DataFrame:
    """Find runs of consecutive slow steps, with the mean position of the rows they connect."""
    is_slow = ~F.col("is_start") & (F.col("speed") < STILL_SPEED)
    n_rows = F.count("*") + 1
    centroid = (
        ((F.sum(c) + F.min_by(f"prev_{c}", "t")) / n_rows).alias(c)
        for c in ("lon", "lat")
    )
    return (
        cleaned.with_running_sums(episode=(~is_slow).cast("int"))
        .rows()
        .where(is_slow)
        .groupBy("id", "episode")
        .agg(
            F.min("prev_t").alias("start_t"),
            F.max("t").alias("end_t"),
            F.min("leg_seq").alias("leg_seq"),
            n_rows.alias("n_rows"),
            *centroid,
        )
        .where(F.col("end_t") - F.col("start_t") >= min_duration_s)
        .drop("episode")
    )


def find_turns(
    cleaned: OrderedGroups, min_turn_deg: float = 60, min_step_m: float = 100
) -> DataFrame:
    """Find sharp course changes between consecutive steps long enough to give a reliable course."""
    has_course_in = ~F.col("is_start") & (F.col("dist_m") >= min_step_m)
    has_course_out = ~F.col("next_is_start") & (
        planar_length("next_dx", "next_dy") >= min_step_m
    )
    return (
        cleaned.with_next("dx", "dy", "is_start")
        .rows()
        .where(has_course_in & has_course_out)
        .select(
            "row_id",
            "id",
            "t",
            "leg_seq",
            planar_course("dx", "dy").alias("course_in"),
            planar_course("next_dx", "next_dy").alias("course_out"),
        )
        .withColumn("turn_deg", F.abs(angle_change("course_in", "course_out")))
        .where(F.col("turn_deg") > min_turn_deg)
    )


def traffic_density(cleaned: OrderedGroups, cells_per_degree: int = 16) -> DataFrame:
    """Aggregate reports, vessels, dwell time (excluding gaps) and mean speed per grid cell."""
    is_within_leg = ~F.col("is_start")
    dwell_s = F.sum(F.when(is_within_leg, F.col("dt")).otherwise(0))
    return (
        cleaned.rows()
        .withColumns(grid_cell_columns(cells_per_degree))
        .groupBy("cell_x", "cell_y")
        .agg(
            F.count("*").alias("n_reports"),
            F.count_distinct("id").alias("n_vessels"),
            dwell_s.cast("bigint").alias("vessel_seconds"),
            F.try_divide(F.sum(F.when(is_within_leg, F.col("dist_m"))), dwell_s).alias(
                "mean_speed"
            ),
        )
    )

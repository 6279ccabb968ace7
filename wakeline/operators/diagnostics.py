"""Detect faulty receivers, sensors and vessel IDs, and evaluate the cleaning thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.functions.ais import MAX_DELAY_SECONDS, reported_knots
from wakeline.functions.geo import KNOT, great_circle_m, is_valid_position
from wakeline.functions.times import delay_seconds, timestamp_to_utc_date
from wakeline.operators.dedup import deduplicate_reports
from wakeline.operators.steps import (
    add_intervals,
    add_steps,
    elapsed_seconds,
    true_step_m,
)
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.quantiles import exact_quantiles
from wakeline.scaling.skew import join_lookup
from wakeline.scaling.workspace import materialize
from wakeline.settings import DEFAULT_SETTINGS, LEG_GAP, CleaningSettings


def station_health(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarize volume, delay and missing or out-of-range positions per station and UTC day."""
    receivers = stations.withColumnsRenamed(
        {"lon": "station_lon", "lat": "station_lat"}
    )
    station_reports = reports.where(F.col("station_id").isNotNull())
    distance_m = F.when(
        is_valid_position(), great_circle_m("station_lon", "station_lat", "lon", "lat")
    )
    out_of_range = F.coalesce(
        distance_m > F.col("range_m"), F.when(F.col("range_m").isNotNull(), False)
    )
    daily_stats = exact_quantiles(
        join_lookup(
            station_reports, receivers.drop("station_name"), ["station_id"]
        ).withColumns(
            {
                "received_day": timestamp_to_utc_date("received_at"),
                "delay": delay_seconds(),
            }
        ),
        ["station_id", "received_day"],
        "delay",
        {"median_delay_s": 0.5},
        F.count("*").alias("n_reports"),
        F.count_distinct("id").alias("n_vessels"),
        F.count_if(~is_valid_position()).alias("n_no_position"),
        F.sum(out_of_range.cast("int")).alias("n_out_of_range"),
        F.count_if(F.col("delay") > MAX_DELAY_SECONDS).alias("n_late"),
    )
    return daily_stats.join(
        stations.select("station_id", "station_name"), "station_id", "left"
    )


def interval_histogram(tracks: OrderedGroups) -> DataFrame:
    """Count whole-second intervals per power-of-two bucket and ``nav_status`` (-1 if null)."""
    seconds = (F.col("t") - F.col("prev_t")).cast("bigint")
    bucket = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(seconds)) - 1
    )
    # A status has at most 63 buckets.
    status_window = Window.partitionBy("nav_status")
    cumulative_count = F.sum("n_steps").over(status_window.orderBy("bucket_low"))
    return (
        add_intervals(deduplicate_reports(tracks))
        .rows()
        .where(F.col("dt").isNotNull())
        .groupBy(
            F.coalesce("nav_status", F.lit(-1)).alias("nav_status"),
            bucket.alias("bucket_low"),
        )
        .agg(F.count("*").alias("n_steps"))
        .withColumn(
            "cum_share", cumulative_count / F.sum("n_steps").over(status_window)
        )
    )


def projection_error(
    points: OrderedGroups,
    settings: CleaningSettings = DEFAULT_SETTINGS,
    band_deg: int = 10,
) -> DataFrame:
    """Measure Mercator distance distortion and its effect on speed checks per latitude band."""
    _, max_speed = settings.speed_limits
    return (
        add_steps(points)
        .rows()
        .where(F.col("dt") <= settings.leg_gap)
        .withColumn("true_step_m", true_step_m())
        .groupBy(
            (F.floor(F.floor("lat") / band_deg) * band_deg)
            .cast("int")
            .alias("lat_band")
        )
        .agg(
            F.count("*").alias("n_steps"),
            F.sum("dist_m").alias("planar_m"),
            F.sum("true_step_m").alias("true_m"),
            F.try_divide(F.sum("dist_m"), F.sum("true_step_m")).alias("stretch"),
            F.count_if(F.col("speed") > max_speed).alias("n_fast_planar"),
            F.count_if(F.col("true_step_m") / F.col("dt") > max_speed).alias(
                "n_fast_true"
            ),
            F.count_if(F.abs(F.col("lon") - F.col("prev_lon")) > 180).alias(
                "n_antimeridian"
            ),
        )
    )


def compare_reported_speed(cleaned: OrderedGroups, min_knots: float = 1.0) -> DataFrame:
    """Compare each vessel's position-derived speed with its reported ``sog``.

    A ``median_ratio`` near 0.54 indicates a transponder that reports km/h instead of knots.
    """
    derived_knots = true_step_m() / F.col("dt") / KNOT
    steps = (
        cleaned.rows()
        .where(~F.col("is_start") & (reported_knots() >= min_knots))
        .select(
            "id",
            (derived_knots / F.col("sog")).alias("ratio"),
            (derived_knots - F.col("sog")).alias("diff"),
        )
    )
    return exact_quantiles(
        materialize(steps),
        ["id"],
        "ratio",
        {"median_ratio": 0.5},
        F.count("*").alias("n_steps"),
        F.avg(F.abs("diff")).alias("mean_abs_diff"),
    )


def find_shared_ids(
    points: OrderedGroups,
    settings: CleaningSettings = DEFAULT_SETTINGS,
    min_flips: int = 5,
    max_points_per_flip: int = 20,
) -> DataFrame:
    """Find vessel IDs whose track often jumps to a distant position and straight back (a flip)."""
    _, max_speed = settings.speed_limits

    def neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        window_funcs = {"prev_": F.lag, "next_": F.lead}
        return {
            prefix + c: window_func(c).over(window)
            for prefix, window_func in window_funcs.items()
            for c in ("t", "lon", "lat")
        }

    def seconds_between(start: str, end: str) -> Column:
        return F.col(f"{end}t") - F.col(f"{start}t")

    def is_too_fast(start: str, end: str) -> Column:
        distance_m = great_circle_m(
            f"{start}lon", f"{start}lat", f"{end}lon", f"{end}lat"
        )
        return distance_m / seconds_between(start, end) > max_speed

    def is_jump(start: str, end: str) -> Column:
        return (seconds_between(start, end) <= settings.leg_gap) & is_too_fast(
            start, end
        )

    is_flip = (
        is_jump("prev_", "") & is_jump("", "next_") & ~is_too_fast("prev_", "next_")
    )
    n_flips = F.col("n_flips")
    return (
        points.with_neighbours(neighbour_columns, before=1, after=1)
        .rows()
        .withColumn("flip_t", F.when(is_flip, F.col("t")))
        .groupBy("id")
        .agg(
            F.count("*").alias("n_points"),
            F.count("flip_t").alias("n_flips"),
            F.min("flip_t").alias("first_flip_t"),
            F.max("flip_t").alias("last_flip_t"),
        )
        .where(
            (n_flips >= min_flips)
            & (n_flips * max_points_per_flip >= F.col("n_points"))
        )
    )


def find_frozen_runs(
    tracks: OrderedGroups,
    min_rows: int = 3,
    moving_knots: float = 2.0,
    leg_gap: float = LEG_GAP,
) -> DataFrame:
    """Find runs of identical positions in which most reported speeds indicate movement."""
    is_unchanged = (
        (F.col("lon") == F.col("prev_lon"))
        & (F.col("lat") == F.col("prev_lat"))
        & (elapsed_seconds() <= leg_gap)
    )
    return (
        deduplicate_reports(tracks)
        .where(is_valid_position())
        .with_previous("t", "lon", "lat")
        .with_running_sums(run=(~is_unchanged).cast("int"))
        .rows()
        .groupBy("id", "run")
        .agg(
            F.min("t").alias("start_t"),
            F.max("t").alias("end_t"),
            F.count("*").alias("n_rows"),
            F.count_if(reported_knots() >= moving_knots).alias("n_moving"),
            F.min("lon").alias("lon"),
            F.min("lat").alias("lat"),
        )
        .where(
            (F.col("n_rows") >= min_rows) & (2 * F.col("n_moving") > F.col("n_rows"))
        )
        .drop("run")
    )

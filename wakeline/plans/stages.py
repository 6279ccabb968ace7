"""Individual cleaning stages, exposed as jobs for inspection or standalone use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import KNOT
from wakeline.operators import legs, normalize, repair
from wakeline.operators.dedup import count_duplicates, deduplicate_reports
from wakeline.operators.speed_filter import (
    drop_speed_outliers,
    flag_speed_outliers,
    build_speed_rules,
)
from wakeline.operators.statistics import describe
from wakeline.operators.steps import (
    add_intervals,
    add_steps,
    confine_steps_to_legs,
    step_course,
)
from wakeline.operators.vessels import filter_speeds_by_type
from wakeline.plans import inputs
from wakeline.plans.cleaning import NAUTICAL_SETTINGS
from wakeline.plans.inputs import HASHED_ROLES, select_output
from wakeline.scaling.ordered import OrderedGroups
from wakeline.settings import DEFAULT_SETTINGS, CleaningSettings, Roles
from wakeline.sources.tables import read_table


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the columns of ``hashed_reports`` to the standard names."""
    return normalize.rename_role_columns(
        read_table(spark, data_dir, "hashed_reports"), HASHED_ROLES
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format time strings into timestamps and epoch seconds."""
    reports = normalize.standardize(
        read_table(spark, data_dir, "hashed_reports"), HASHED_ROLES
    )
    return reports.select(
        "row_id", F.timestamp_seconds("t").alias("ts"), F.col("t").cast("double")
    )


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each report's ``received_at`` timestamp to fractional epoch seconds."""
    raw_reports = inputs.position_reports(spark, data_dir, "received_at").drop("t")
    reports = normalize.standardize(
        raw_reports, Roles(t="received_at", row_id="report_id")
    )
    return select_output(
        reports.withColumn("received_s", F.col("t").cast("double")),
        "report_id received_s",
    )


def project_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each position to Web Mercator metres, or null if it cannot be projected."""
    return select_output(
        normalize.project_mercator(inputs.reports(spark, data_dir)),
        "report_id lon lat x y",
    )


def dedup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by vessel and time, keeping the first delivered report and a count of copies."""
    reports = inputs.reports(spark, data_dir, "station_id", "received_at")
    deduplicated = count_duplicates(reports.where(normalize.has_id_and_time()))
    return select_output(
        deduplicated, "shipid t report_id lon lat station_id received_at n_copies"
    )


def drop_missing_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports with missing or invalid coordinates."""
    valid_reports = inputs.reports(spark, data_dir).where(normalize.has_position())
    return select_output(valid_reports, "report_id shipid t lon lat")


def dedup_and_drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed filter's input: deduplicated reports with a valid position."""
    return select_output(
        inputs.points(spark, data_dir), "report_id shipid t lon lat x y"
    )


def time_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds since each vessel's previous report, including duplicates."""
    return select_output(
        add_intervals(inputs.tracks(spark, data_dir).keep()), "report_id shipid t dt"
    )


def coord_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metres moved east and north since each vessel's previous valid position."""
    return select_output(
        add_steps(inputs.points(spark, data_dir)), "report_id shipid t dx dy"
    )


def point_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unfiltered step metrics over whole tracks, including across reporting gaps."""
    steps = add_steps(inputs.points(spark, data_dir))
    return select_output(steps, "report_id shipid t dt dx dy dist_m speed")


def point_speed_by_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unfiltered step metrics within each leg."""
    steps = confine_steps_to_legs(
        legs.add_legs(add_steps(inputs.points(spark, data_dir)))
    )
    return select_output(steps, "report_id shipid t leg_seq x y dt dx dy dist_m speed")


def haversine_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unfiltered step metrics using haversine distance."""
    steps = add_steps(inputs.points(spark, data_dir), "haversine")
    steps = steps.with_columns(speed_knots=F.col("speed") / KNOT)
    return select_output(steps, "report_id shipid t dt dist_m speed speed_knots")


def step_bearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bearing from the previous position in the same leg."""
    steps = legs.add_legs(add_steps(inputs.points(spark, data_dir)))
    steps = steps.with_columns(bearing=F.when(~F.col("is_start"), step_course()))
    return select_output(steps, "report_id shipid t leg_seq bearing")


def project_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each leg into the UTM zone of its first position."""
    projected = legs.project_legs_to_utm(
        legs.add_legs(add_intervals(inputs.points(spark, data_dir)))
    )
    return select_output(
        projected, "report_id shipid leg_seq utm_zone hemisphere easting northing"
    )


def drop_fast_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the points the max-speed filter drops, with the iteration and predecessor used."""
    (rule,) = build_speed_rules(DEFAULT_SETTINGS)
    flagged = flag_speed_outliers(
        inputs.points(spark, data_dir).keep("x", "y"), [rule]
    ).with_columns(
        drop_round=F.nullif(f"{rule.name}_round", F.lit(0)),
        against_id=F.when(~F.col(rule.name), F.col(f"{rule.name}_against")),
        drop_speed=F.when(~F.col(rule.name), F.col(f"{rule.name}_speed")),
    )
    return select_output(flagged, "report_id shipid t drop_round against_id drop_speed")


def _apply_speed_filter(
    spark: SparkSession, data_dir: str, settings: CleaningSettings
) -> DataFrame:
    filtered = drop_speed_outliers(
        inputs.points(spark, data_dir), build_speed_rules(settings)
    )
    return select_output(add_steps(filtered), "report_id shipid t dt dist_m speed")


def filter_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the speed filter with its default thresholds, keeping short tracks."""
    return _apply_speed_filter(spark, data_dir, DEFAULT_SETTINGS)


def drop_slow_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only moving points, using speed thresholds of 0.5 and 25 m/s."""
    return _apply_speed_filter(spark, data_dir, CleaningSettings(min_speed=0.5))


def speed_filter_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the speed filter with a maximum speed of 25 knots."""
    return _apply_speed_filter(spark, data_dir, CleaningSettings(speed_unit="knots"))


def speed_filter_by_ship_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the max-speed filter with a threshold derived from each ship type's observed speeds."""
    filtered = filter_speeds_by_type(
        inputs.points(spark, data_dir), inputs.read_vessel_details(spark, data_dir)
    )
    return select_output(filtered, "report_id shipid t ship_type speed_limit")


def _build_raw_legs(spark: SparkSession, data_dir: str) -> OrderedGroups:
    return legs.add_legs(add_intervals(inputs.tracks(spark, data_dir).keep()))


def leg_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first report of each leg, with the duration of the preceding gap."""
    return select_output(
        _build_raw_legs(spark, data_dir).where("is_start"), "report_id shipid t dt"
    )


def segment_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each report with its leg's sequence number within the track."""
    return select_output(_build_raw_legs(spark, data_dir), "report_id shipid t leg_seq")


def number_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each report with a leg number that is unique across all vessels."""
    return select_output(
        legs.number_legs(_build_raw_legs(spark, data_dir)), "report_id shipid t leg_num"
    )


def label_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number legs across all vessels and drop short tracks, without validating positions."""
    flagged = legs.mark_long_enough(
        _build_raw_legs(spark, data_dir), DEFAULT_SETTINGS.min_rows
    )
    labelled = legs.number_legs(flagged).where("long_enough")
    return select_output(labelled, "report_id shipid t dt is_start leg_seq leg_num")


def drop_short_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only tracks with more than 20 reports."""
    long_tracks = legs.drop_short(
        inputs.tracks(spark, data_dir).keep(), DEFAULT_SETTINGS.min_rows
    )
    return select_output(long_tracks, "report_id shipid t")


def _build_long_legs(spark: SparkSession, data_dir: str) -> OrderedGroups:
    all_legs = legs.add_legs(add_intervals(inputs.points(spark, data_dir).keep()))
    return legs.drop_short(all_legs, NAUTICAL_SETTINGS.min_rows, "leg")


def drop_short_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid positions of legs that have at least 20 of them."""
    return select_output(
        _build_long_legs(spark, data_dir), "report_id shipid t leg_seq"
    )


def split_long_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop short legs, split long ones every 1,000 positions and return one row per segment."""
    segments = legs.index_pieces(
        _build_long_legs(spark, data_dir), NAUTICAL_SETTINGS.max_rows
    )
    return select_output(
        segments.withColumnsRenamed(
            {"first_row_id": "first_report_id", "last_row_id": "last_report_id"}
        ),
        "shipid leg_seq leg_part n_rows start_t end_t first_report_id last_report_id",
    )


def rolling_mean_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth cleaned legs with a centred 10-row rolling mean."""
    smoothed = repair.add_rolling_means(
        inputs.cleaned(spark, data_dir).keep("leg_seq", "x", "y")
    )
    return select_output(smoothed, "report_id shipid t leg_seq x y x_mean y_mean")


def impute_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing positions with the rolling mean, leaving all others unchanged."""
    deduplicated = deduplicate_reports(inputs.tracks(spark, data_dir)).with_columns(
        **normalize.position_columns()
    )
    imputed = repair.fill_from_rolling_means(legs.add_legs(add_intervals(deduplicated)))
    return select_output(imputed, "report_id shipid t leg_seq x y imputed")


def interpolate_rejected_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate rejected reports between retained ones by time, to handle irregular intervals."""
    interpolated = repair.interpolate_rejected(inputs.tracks(spark, data_dir))
    return select_output(interpolated, "report_id shipid t before_id after_id x y")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the raw numeric columns."""
    raw_reports = inputs.position_reports(spark, data_dir, "sog", "cog")
    return describe({"delivered": raw_reports}, ["t", "lon", "lat", "sog", "cog"]).drop(
        "variant"
    )

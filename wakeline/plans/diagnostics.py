"""Diagnostic jobs for the feed's receiving stations, sensors and data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import diagnostics, sketches
from wakeline.operators.accounting import find_gaps
from wakeline.operators.dedup import find_conflicts
from wakeline.operators.legs import add_legs
from wakeline.operators.repair import backtest_fills
from wakeline.operators.steps import add_intervals, add_steps
from wakeline.operators.strands import assign_strands
from wakeline.plans import inputs
from wakeline.plans.inputs import select_output
from wakeline.sources.tables import read_table


def station_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data quality metrics for each receiving station."""
    reports = inputs.reports(spark, data_dir, "station_id", "received_at")
    return select_output(
        diagnostics.station_health(reports, read_table(spark, data_dir, "stations")),
        "station_id received_day station_name n_reports n_vessels n_no_position n_out_of_range "
        "n_late median_delay_s",
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts among duplicates and flag where keeping the first loses a valid position."""
    conflicts = find_conflicts(inputs.reports(spark, data_dir))
    return select_output(
        conflicts.withColumnRenamed("kept_row_id", "kept_report_id"),
        "shipid t kept_report_id n_copies n_positions max_offset_m loses_position",
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time gaps between legs and count the reports that cleaning removed from each."""
    gaps = find_gaps(inputs.tracks(spark, data_dir))
    return select_output(
        gaps, "shipid leg_seq last_seen_t next_seen_t gap_s moved_m n_rejected"
    )


def report_interval_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of reporting intervals per navigation status to help tune ``leg_gap``."""
    return diagnostics.interval_histogram(
        inputs.tracks(spark, data_dir, "nav_status").keep("nav_status")
    )


def mercator_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure Mercator distance error by latitude band to help choose ``metric``."""
    return diagnostics.projection_error(inputs.points(spark, data_dir))


def reported_speed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vessel's reported and computed speeds to detect unit mismatches."""
    comparison = diagnostics.compare_reported_speed(
        inputs.cleaned(spark, data_dir, "sog")
    )
    return select_output(comparison, "shipid n_steps mean_abs_diff median_ratio")


def shared_id_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessel IDs that appear to be used by two transmitters at once."""
    suspects = diagnostics.find_shared_ids(
        inputs.points(spark, data_dir).keep("lon", "lat")
    )
    return select_output(suspects, "shipid n_points n_flips first_flip_t last_flip_t")


def split_shared_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split legs into plausible sub-tracks (strands) to preserve a second transmitter's reports."""
    legs = add_legs(add_intervals(inputs.points(spark, data_dir).keep("lon", "lat")))
    strands = assign_strands(legs.keep("leg_seq", "lon", "lat"))
    return select_output(strands, "report_id shipid t leg_seq strand")


def frozen_position_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck position sensors, using reported speed to exclude moored vessels."""
    runs = diagnostics.find_frozen_runs(inputs.tracks(spark, data_dir, "sog"))
    return select_output(runs, "shipid start_t end_t n_rows n_moving lon lat")


def repair_error_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of rolling-mean and linear imputation against known positions."""
    return backtest_fills(inputs.cleaned(spark, data_dir))


def approx_step_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of unfiltered step duration, distance and speed to help set thresholds."""
    steps = add_steps(inputs.points(spark, data_dir)).rows()
    return sketches.approximate_quantiles(steps, ["dt", "dist_m", "speed"])


def approx_busiest_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent vessel IDs (heavy hitters) without a counter per vessel."""
    heavy_hitters = sketches.find_busiest_vessels(inputs.reports(spark, data_dir))
    return select_output(heavy_hitters, "shipid approx_reports total_reports")

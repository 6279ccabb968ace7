"""Cleaning pipeline variants and their data quality reports."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import accounting
from wakeline.operators.cleaning import verdicts
from wakeline.plans import inputs
from wakeline.plans.inputs import (
    ARCHIVE_TIME_FORMAT,
    HASHED_ROLES,
    REPORT_ROLES,
    select_output,
)
from wakeline.plans.run import CleaningRun, DropFolder, read_tracks, run_cleaning
from wakeline.scaling.workspace import new_folder
from wakeline.settings import CleaningSettings
from wakeline.sources.drops import restore_drops
from wakeline.sources.tables import read_table

# Great-circle distances, speed limits in knots, and row count limits applied per leg.
NAUTICAL_SETTINGS = CleaningSettings(
    metric="haversine", speed_unit="knots", min_rows_scope="leg", max_rows=1000
)


def _run_cleaning_pipeline(
    spark: SparkSession, data_dir: str, **options: Any
) -> CleaningRun:
    reports = read_table(spark, data_dir, "position_reports")
    return run_cleaning(
        reports, new_folder(spark, "tracks"), roles=REPORT_ROLES, **options
    )


def _build_inspection_run(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> CleaningRun:
    return CleaningRun(
        inputs.position_reports(spark, data_dir, *extra_columns), REPORT_ROLES
    )


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default pipeline: deduplicate, filter by speed, split into legs and write CSV."""
    tracks = _run_cleaning_pipeline(spark, data_dir).tracks
    return tracks.withColumnsRenamed({"row_id": "report_id", "id": "shipid"})


def clean_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV drops, clean them and read the CSV output back."""
    work_dir = new_folder(spark, "feed")
    restore_drops(read_table(spark, data_dir, "feed_lines"), f"{work_dir}/drops")
    run_cleaning(DropFolder(f"{work_dir}/drops"), f"{work_dir}/cleaned")
    tracks = read_tracks(spark, f"{work_dir}/cleaned")
    return tracks.select(
        "row_id id t lon lat x y dt dx dy dist_m speed leg_num".split()
    )


def clean_csv_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a single CSV file with multiline fields, long IDs and day-first timestamps."""
    input_dir = inputs.restore_archive_file(spark, data_dir)
    output_dir = new_folder(spark, "tracks")
    run_cleaning(input_dir, output_dir, time_format=ARCHIVE_TIME_FORMAT, abs_epoch=True)
    # Inferred types depend on the data, so cast explicitly to keep the output schema stable.
    column_types = {"source_index": "bigint", "sog": "double", "nav_status": "int"}
    tracks = read_tracks(spark, output_dir).drop("leg_seq")
    return tracks.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in column_types.items()}
    )


def clean_hashed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default pipeline on the feed with hashed vessel IDs and string timestamps."""
    reports = read_table(spark, data_dir, "hashed_reports")
    tracks = run_cleaning(
        reports, new_folder(spark, "tracks"), roles=HASHED_ROLES
    ).tracks
    with_timestamp = tracks.withColumn("ts", F.timestamp_seconds("t"))
    return with_timestamp.select(
        "row_id id ts sog draught_m x y dt dist_m speed leg_num".split()
    )


def clean_tracks_as_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tracks using great-circle distances, a 25-knot limit and legs of 20 to 1000 rows."""
    tracks = _run_cleaning_pipeline(spark, data_dir, settings=NAUTICAL_SETTINGS).tracks
    return select_output(
        tracks, "report_id shipid t leg_seq leg_part dt dist_m speed_knots"
    )


def repair_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rejected reports and impute their positions with a rolling mean of their neighbours."""
    tracks = _run_cleaning_pipeline(spark, data_dir, repair=True).tracks
    return select_output(
        tracks, "report_id shipid t lon lat x y dt leg_num rejected imputed"
    )


def mask_rejected_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rejected reports and set their coordinates to null, without imputation."""
    tracks = _run_cleaning_pipeline(spark, data_dir, repair=True, fill=False).tracks
    return select_output(
        tracks, "report_id shipid t lon lat x y nav_status destination dt leg_num"
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input, dropped and output row counts for each cleaning stage."""
    return _build_inspection_run(spark, data_dir).stage_counts


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each measurement column before and after cleaning."""
    return _build_inspection_run(spark, data_dir, "sog", "cog").description


def zero_motion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of stationary rows per track and leg, before and after cleaning."""
    shares = _build_inspection_run(spark, data_dir).zero_motion
    return select_output(
        shares, "variant shipid leg_seq n_rows pct_zero_dx pct_zero_dy pct_zero_speed"
    )


def cumulative_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative time and distance per track and leg, before and after cleaning."""
    travel = _build_inspection_run(spark, data_dir).travel
    return select_output(
        travel, "variant report_id shipid leg_seq dt dx dy dt_cum dist_cum"
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every report removed by cleaning, with its rejection reason."""
    rejected = verdicts(inputs.reports(spark, data_dir)).where(
        F.col("reason").isNotNull()
    )
    return select_output(rejected, "report_id shipid t reason duplicate_of")


def vessel_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected reports by vessel and reason to help identify faulty transponders."""
    return select_output(
        accounting.count_by_vessel(verdicts(inputs.reports(spark, data_dir))),
        "shipid n_reports n_no_time n_duplicate n_no_position n_too_fast n_short_track n_kept "
        "kept_share",
    )


def missing_coord_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing coordinates on load, before repair and after repair."""
    return accounting.count_missing_coords(inputs.reports(spark, data_dir))


def settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each set of thresholds in ``cleaning_settings`` would drop and keep."""
    candidates = read_table(spark, data_dir, "cleaning_settings")
    return accounting.compare_settings(
        inputs.points(spark, data_dir).keep("x", "y"), candidates
    )

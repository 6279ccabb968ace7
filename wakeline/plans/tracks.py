"""Jobs that summarize and transform the cleaned tracks of individual vessels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.ais import normalize_ship_type
from wakeline.operators import legs, motion
from wakeline.operators.cleaning import clean_keeping_short_tracks
from wakeline.operators.kalman import KalmanFilter, filter_positions
from wakeline.operators.simplify import simplify
from wakeline.operators.vessels import join_details_asof
from wakeline.plans import inputs
from wakeline.plans.inputs import select_output

POINTS_PER_GEOMETRY = 1000


def leg_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cleaned leg with its endpoints, length and speed statistics."""
    return select_output(
        legs.summarize_legs(clean_keeping_short_tracks(inputs.tracks(spark, data_dir))),
        "shipid leg_seq leg_num n_rows start_t end_t start_lon start_lat end_lon end_lat path_m "
        "direct_m mean_speed max_speed",
    )


def leg_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cleaned legs to WKT geometries for mapping, split into segments of bounded size."""
    geometries = legs.pieces_to_wkt(
        inputs.cleaned(spark, data_dir), POINTS_PER_GEOMETRY
    )
    return select_output(geometries, "shipid leg_seq leg_part n_rows wkt")


def resample_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample cleaned legs onto a shared five-minute time grid."""
    return select_output(
        motion.resample(inputs.cleaned(spark, data_dir)),
        "shipid grid_t leg_seq x y observed",
    )


def simplify_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each cleaned leg's geometry with a 50-metre tolerance."""
    return select_output(
        simplify(inputs.cleaned(spark, data_dir)), "report_id shipid t leg_seq x y"
    )


def kalman_filter_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denoise cleaned legs with a Kalman filter that accounts for irregular time steps."""
    cleaned = inputs.cleaned(spark, data_dir).keep(
        "leg_seq", "x", "y", *KalmanFilter.inputs
    )
    return select_output(
        filter_positions(cleaned), "report_id shipid t leg_seq x_filtered y_filtered"
    )


def stop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stops where a vessel was stationary for at least 15 minutes."""
    stops = motion.find_stops(inputs.cleaned(spark, data_dir))
    return select_output(stops, "shipid start_t end_t leg_seq n_rows lon lat")


def sharp_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect turns where a moving vessel changed course by more than 60 degrees."""
    turns = motion.find_turns(inputs.cleaned(spark, data_dir))
    return select_output(
        turns, "report_id shipid t leg_seq course_in course_out turn_deg"
    )


def attach_vessel_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each report with its vessel's name, type and draught as of the report time."""
    reports = inputs.reports(spark, data_dir).select("row_id", "id", "t")
    details = inputs.read_vessel_details(spark, data_dir).withColumn(
        "ship_type", normalize_ship_type()
    )
    enriched = join_details_asof(
        reports, details, ["ship_name", "ship_type", "draught_m"]
    )
    return select_output(
        enriched, "report_id shipid t detail_id ship_name ship_type draught_m"
    )

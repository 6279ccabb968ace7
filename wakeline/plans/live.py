"""Streaming jobs, run against a replay of the archived feed."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.normalize import standardize
from wakeline.plans import inputs
from wakeline.plans.inputs import REPORT_ROLES, select_output
from wakeline.scaling.workspace import new_folder
from wakeline.sources.drops import restore_drops
from wakeline.sources.tables import read_table
from wakeline.streaming.cleaning import StreamingCleaning, StreamingDeduplication
from wakeline.streaming.ingest import FileDropIngest
from wakeline.streaming.job import StreamingJob
from wakeline.streaming.monitors import (
    FeedHealth,
    LatestPositions,
    LegSessions,
    ZoneOccupancy,
)
from wakeline.streaming.replay import replay, replay_table

# Jobs with a side output read all report columns so that rejected records are stored in full.
_EXTRA_COLUMNS = ("sog", "cog", "nav_status", "destination", "station_id")


def _build_report_job(
    make_job: Callable[[DataFrame, str], StreamingJob], stream: DataFrame, folder: str
) -> StreamingJob:
    return make_job(standardize(stream, REPORT_ROLES), folder)


def _replay_reports(
    spark: SparkSession,
    data_dir: str,
    make_job: Callable[[DataFrame, str], StreamingJob],
    *extra_columns: str,
) -> DataFrame:
    archive = inputs.position_reports(spark, data_dir, "received_at", *extra_columns)
    return replay_table(
        archive, F.unix_micros("received_at"), partial(_build_report_job, make_job)
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV file as it arrives and return the resulting report table."""
    folder = new_folder(spark, "replay")
    job = FileDropIngest(spark, f"{folder}/inbox", f"{folder}/job")
    write_batch = partial(restore_drops, folder=f"{folder}/inbox")
    return replay(
        read_table(spark, data_dir, "feed_lines"), F.hash("file_name"), write_batch, job
    )


def stream_dedup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream's on-time reports, keeping the first copy of each."""
    deduplicated = _replay_reports(
        spark, data_dir, StreamingDeduplication, *_EXTRA_COLUMNS
    )
    return select_output(deduplicated, "shipid t report_id lon lat n_copies")


def stream_clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tracks incrementally, matching the result of a batch run on the on-time reports."""
    tracks = _replay_reports(spark, data_dir, StreamingCleaning, *_EXTRA_COLUMNS)
    return select_output(tracks, "report_id shipid t x y dt dist_m speed leg_seq")


def stream_leg_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream into legs, closing each after a gap in its vessel's reports."""
    return select_output(
        _replay_reports(spark, data_dir, LegSessions), "shipid start_t end_t n_reports"
    )


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's latest position, regardless of the order in which reports arrive."""
    archive = inputs.position_reports(spark, data_dir, "nav_status")
    positions = replay_table(archive, None, partial(_build_report_job, LatestPositions))
    return select_output(positions, "shipid report_id t lon lat nav_status n_reports")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, invalid and late reports per station over one-hour sliding windows."""
    return _replay_reports(spark, data_dir, FeedHealth, "station_id")


def stream_zone_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vessels in each sea zone per hour."""
    zones = read_table(spark, data_dir, "sea_zones")
    return _replay_reports(spark, data_dir, partial(ZoneOccupancy, zones=zones))

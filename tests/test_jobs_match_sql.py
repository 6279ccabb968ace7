"""Compare every job that has an exact result with its reference SQL on the sample tables."""

import pytest

from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import assert_same_table, discover_jobs_with_sql, run_sql
from wakeline.scaling.skew import MAX_GROUP_ROWS
from wakeline.session import session_settings

pytestmark = pytest.mark.slow

JOBS = discover_jobs_with_sql()
# Together, these jobs cover every operation with special handling for skewed vessels.
SLICED_JOBS = (
    "clean_tracks",
    "clean_hashed_tracks",
    "clean_tracks_as_documented",
    "repair_tracks",
    "quality_report",
    "cumulative_travel",
    "settings_sweep",
    "interpolate_rejected_coords",
    "reporting_gaps",
    "attach_vessel_details",
    "port_flows",
    "zone_visits",
)
# These jobs have their own handling of nulls, ties, coordinate boundaries or pre-1970 timestamps.
EDGE_CASE_JOBS = (
    "clean_tracks",
    "clean_csv_feed",
    "clean_csv_file",
    "merge_feed_layouts",
    "audit_time_formats",
    "clean_hashed_tracks",
    "zero_motion_share",
    "settings_sweep",
    "refresh_clean_tracks",
    "station_daily_quality",
    "duplicate_conflicts",
    "mercator_distortion",
    "frozen_position_runs",
    "resample_legs",
    "fleet_distance_rollup",
    "attach_vessel_details",
    "stream_zone_occupancy",
)


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


def assert_job_matches_sql(spark, name, data_dir):
    job, reference_sql = JOBS[name]
    expected = run_sql(reference_sql, data_dir)
    assert expected.num_rows > 0
    assert_same_table(job(spark, str(data_dir)).toArrow(), expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, data_root, name):
    assert_job_matches_sql(spark, name, data_root / "sf0.01")


@pytest.mark.parametrize("name", SLICED_JOBS)
def test_job_matches_sql_when_skewed_vessels_are_sliced(spark, data_root, name):
    with session_settings(spark, {MAX_GROUP_ROWS: "700"}):
        assert_job_matches_sql(spark, name, data_root / "sf0.01")


@pytest.mark.parametrize("name", EDGE_CASE_JOBS)
def test_job_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_job_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("clean_tracks", 0),
        ("clean_daily_deliveries", 0),
        ("settings_sweep", 0),
        ("stage_row_counts", 7),
        ("quality_report", 20),
        ("missing_coord_counts", 3),
        ("repair_error_backtest", 2),
    ],
)
def test_empty_input_returns_only_fixed_rows(spark, tmp_path, name, n_rows):
    job, _ = JOBS[name]
    assert len(job(spark, str(write_tables(tmp_path, {}))).collect()) == n_rows

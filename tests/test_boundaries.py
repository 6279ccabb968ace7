"""Test steps, legs and derived outputs on hand-computed boundary cases."""

import pytest

from tests.support import cleaned, reports, values
from wakeline.operators import diagnostics, legs, motion, repair
from wakeline.operators.normalize import as_tracks
from wakeline.settings import CleaningSettings

UNPROJECTED_SETTINGS = CleaningSettings(min_rows=0, project=False)


def make_x_axis_track(points):
    return [(1, t, x, 0.0) for t, x in points]


def test_gap_equal_to_threshold_does_not_split_leg(spark):
    rows = [(1, t, 0.0, 0.0) for t in (0, 1800, 3601)] + [(2, 100, 0.0, 0.0)]
    numbered_df = legs.number_legs(cleaned(spark, rows))
    assert values(numbered_df, "leg_seq", "leg_num", by="row_id") == [
        (0, 0),
        (0, 0),
        (1, 2),
        (0, 1),
    ]


def test_min_rows_is_exclusive_for_tracks_and_inclusive_for_legs(spark):
    tracks = cleaned(
        spark, [(size, t, 0.0, 0.0) for size in (19, 20, 21) for t in range(size)]
    )
    assert set(values(legs.drop_short(tracks, 20, "track").rows(), "id")) == {21}
    assert set(values(legs.drop_short(tracks, 20, "leg").rows(), "id")) == {20, 21}


def test_last_chunk_of_leg_contains_remaining_rows(spark):
    chunks = legs.index_pieces(
        cleaned(spark, [(1, t, 0.0, 0.0) for t in range(25)]), 10
    )
    assert values(chunks, "leg_part", "n_rows", "start_t") == [
        (0, 10, 0),
        (1, 10, 10),
        (2, 5, 20),
    ]


def test_rolling_mean_window_is_truncated_at_leg_boundaries(spark):
    tracks = cleaned(
        spark,
        make_x_axis_track([*((t, t) for t in range(12)), (9000, 99)]),
        project=False,
    )
    means = values(repair.add_rolling_means(tracks).rows(), "x_mean", by="t")
    assert [means[i] for i in (0, 6, 11, 12)] == [2, 5.5, 8.5, 99]


def test_resampling_includes_endpoints_and_skips_gaps(spark):
    tracks = cleaned(
        spark,
        make_x_axis_track([(-300, 0), (100, 400), (300, 0), (5000, 9)]),
        project=False,
    )
    samples = values(motion.resample(tracks), "grid_t", "x", "observed")
    assert samples == [(-300, 0, True), (0, 300, False), (300, 0, True)]


def test_stop_includes_both_endpoints_of_its_steps(spark):
    points = [(0, 0), (450, 3), (900, 6), (1000, 56), (1899, 56)]
    stops = motion.find_stops(cleaned(spark, make_x_axis_track(points), project=False))
    assert values(stops, "start_t", "end_t", "n_rows", "lon") == [(0, 900, 3, 3)]


def test_turn_is_smaller_angle_between_steps_meeting_min_length(spark):
    corners = [(0, 0), (-50, 500), (0, 1000), (100, 1000), (100, 901)]
    tracks = cleaned(
        spark, [(1, t, *corner) for t, corner in enumerate(corners)], project=False
    )
    turns = values(motion.find_turns(tracks), "t", "course_out", "turn_deg")
    assert turns == [(2, 90, pytest.approx(84.289, abs=1e-3))]


def test_position_is_frozen_when_majority_of_reports_indicate_motion(spark):
    speeds_by_vessel = {1: [2.0, 2.0, None], 2: [9.0, 9.0, 102.3, 1.9], 3: [9.0, 9.0]}
    rows = [
        (v, t, 5.0, 5.0, sog)
        for v, speeds in speeds_by_vessel.items()
        for t, sog in enumerate(speeds)
    ]
    runs = diagnostics.find_frozen_runs(as_tracks(reports(spark, rows, ", sog double")))
    assert values(runs, "id", "n_rows", "n_moving") == [(1, 3, 2)]

"""Test the speed filter against hand-computed cases and an iterative reference implementation."""

import random
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import metres, reports, values
from wakeline.operators.dedup import get_valid_points
from wakeline.operators.normalize import as_tracks
from wakeline.operators.speed_filter import (
    CLOCK_COLUMNS,
    SpeedRule,
    drop_speed_outliers,
    flag_speed_outliers,
    build_speed_rules,
)
from wakeline.scaling.recurrence import solve_batch
from wakeline.settings import CleaningSettings

MIN_MAX_SPEED_SETTINGS = CleaningSettings(max_speed=25, min_speed=0.5, leg_gap=100)
FAST, SLOW = build_speed_rules(MIN_MAX_SPEED_SETTINGS)


def reference_removal_rounds(track, violates_limit):
    """Map each ``(t, x)`` point to the round that removes it, or 0 if it is retained."""
    rounds, remaining, round_number = dict.fromkeys(track, 0), list(track), 0
    while outliers := [
        (t, x)
        for (t0, x0), (t, x) in pairwise(remaining)
        if t - t0 <= MIN_MAX_SPEED_SETTINGS.leg_gap
        and violates_limit(abs(x - x0) / (t - t0))
    ]:
        round_number += 1
        rounds |= dict.fromkeys(outliers, round_number)
        remaining = [point for point in remaining if not rounds[point]]
    return rounds


def expected_rounds(track):
    fast_rounds = reference_removal_rounds(track, lambda speed: speed > 25)
    slow_rounds = reference_removal_rounds(
        [point for point in track if not fast_rounds[point]], lambda speed: speed < 0.5
    )
    return [(fast_rounds[point], slow_rounds.get(point)) for point in track]


def as_track(moves):
    t, track = 0, []
    for dt, x in moves:
        t += dt
        track.append((t, float(x)))
    return track


WAITS = [1, 5, 10, 10, 30, 100, 101]
PLACES = [0, 0, 3, 20, 250, 700, 720, 5000]
TRACKS = st.lists(
    st.tuples(st.sampled_from(WAITS), st.sampled_from(PLACES)), min_size=1, max_size=60
)


@pytest.mark.parametrize("busy_rows", [1, 3, 1000], ids=["rounds", "mixed", "stack"])
@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TRACKS.map(as_track), min_size=1, max_size=3), st.integers(1, 50))
def test_removal_rounds_match_reference_for_any_batch_size(
    busy_rows, tracks, batch_size
):
    points = [(vessel, t, x) for vessel, track in enumerate(tracks) for t, x in track]
    table = pa.Table.from_pylist(
        [
            {"id": v, "row_id": n, **dict(zip(CLOCK_COLUMNS, (t, 0))), "x": x, "y": 0.0}
            for n, (v, t, x) in enumerate(points)
        ]
    )
    actual, states = [], [None, None]
    for batch in table.to_batches(batch_size):
        with patch("wakeline.operators.speed_filter.BUSY_ROWS", busy_rows):
            result, states = solve_batch(batch, ["id"], [FAST, SLOW], states)
        actual += zip(
            *(result[f"{rule.name}_round"].to_pylist() for rule in (FAST, SLOW))
        )
    assert actual == [rounds for track in tracks for rounds in expected_rounds(track)]


def apply_speed_rule(rule, **columns):
    """Apply a rule to a track with one report per second and return its output columns."""
    indices = np.arange(len(next(iter(columns.values()))))
    track = {
        "id": 0 * indices,
        "row_id": indices,
        **dict(zip(CLOCK_COLUMNS, (indices, 0 * indices))),
    }
    table, _ = solve_batch(pa.table(track | columns), ["id"], [rule], [None])
    return table.select(list(rule.outputs)).to_pydict().values()


@pytest.mark.parametrize("n_rounds", [3, 30, 3000, 29_999])
def test_speed_check_count_is_bounded_regardless_of_rounds(monkeypatch, n_rounds):
    scalar_calls = []
    make_predicate = SpeedRule._offending_speed

    def make_counting_predicate(*args):
        predicate = make_predicate(*args)
        return lambda *step: scalar_calls.append(step) or predicate(*step)

    vectorized_calls = []
    original_test_steps = SpeedRule._test_steps
    monkeypatch.setattr(SpeedRule, "_offending_speed", make_counting_predicate)
    monkeypatch.setattr(
        SpeedRule,
        "_test_steps",
        lambda *args: vectorized_calls.append(1) or original_test_steps(*args),
    )
    # Each track starts with an outlier, which causes one later report to be dropped per round.
    vessels, indices = np.divmod(np.arange(30_000), n_rounds + 1)
    x = np.where(indices == 0, 1e9, 0.0)
    _, rounds, *_ = apply_speed_rule(
        SpeedRule("ok", 25, leg_gap=1e6), id=vessels, x=x, y=0 * x
    )
    assert max(rounds) == n_rounds
    assert len(scalar_calls) <= (len(x) if n_rounds > 30 else 0)
    assert len(vectorized_calls) <= 31


@pytest.mark.parametrize("busy_rows", [1, 32, 1000], ids=["rounds", "mixed", "stack"])
def test_later_rounds_use_haversine_distance_and_per_row_limits(monkeypatch, busy_rows):
    monkeypatch.setattr("wakeline.operators.speed_filter.BUSY_ROWS", busy_rows)
    rng = np.random.default_rng(2)
    lon = rng.choice([179.9995, -179.9999, -179.997, 179.99], 300)
    lat = 60 + rng.random(300) / 5000
    limits = rng.choice([20, 40], 300)
    expected, remaining, round_number = {}, list(range(300)), 0
    while outliers := {
        b: (round_number + 1, a, pytest.approx(speed))
        for a, b in pairwise(remaining)
        if (speed := metres(lon[a], lat[a], lon[b], lat[b]) / (b - a)) > limits[b]
    }:
        expected, round_number = expected | outliers, round_number + 1
        remaining = [row for row in remaining if row not in outliers]
    outputs = apply_speed_rule(
        SpeedRule("ok", "limit", metric="haversine"), lon=lon, lat=lat, limit=limits
    )
    assert {
        row: tuple(details)
        for row, (ok, *details) in enumerate(zip(*outputs))
        if not ok
    } == expected
    assert round_number > 3


def test_spark_removal_rounds_match_reference(spark, either_path):
    rng = random.Random(3)
    random_track = as_track(
        [(rng.choice(WAITS), rng.choice(PLACES)) for _ in range(50)]
    )
    # After this jump, each report's result depends on the previous one, across many slices.
    jump_track = as_track([(1, 0)] + [(5, 9000)] * 25)
    tracks = [random_track, jump_track, as_track([(1, 0)])]
    rows = [
        (vessel, t, x, 0.0) for vessel, track in enumerate(tracks) for t, x in track
    ]
    flagged_points = flag_speed_outliers(
        get_valid_points(as_tracks(reports(spark, rows)), project=False), [FAST, SLOW]
    )
    actual = values(
        flagged_points.rows(), f"{FAST.name}_round", f"{SLOW.name}_round", by="row_id"
    )
    assert actual == [rounds for track in tracks for rounds in expected_rounds(track)]


def get_retained_times(spark, track, **options):
    cleaning_settings = CleaningSettings(**{"project": False, **options})
    points = get_valid_points(
        as_tracks(reports(spark, [(1, t, x, 0.0) for t, x in track])),
        cleaning_settings.project,
    )
    return values(
        drop_speed_outliers(points, build_speed_rules(cleaning_settings)).rows(), "t"
    )


def test_drops_outlier_and_next_report(spark):
    assert get_retained_times(
        spark, [(0, 0), (10, 100), (20, 5000), (30, 300), (40, 400)]
    ) == [0, 10, 40]


def test_keeps_leading_outlier_and_drops_reports_within_leg_gap(spark):
    track = [(0, 100000), (600, 0), (1200, 600), (1800, 1200), (2400, 1800)]
    assert get_retained_times(spark, track) == [0, 2400]


def test_keeps_reports_at_speed_limit_or_after_leg_gap(spark):
    assert get_retained_times(spark, [(0, 0), (10, 250), (1811, 1000000)]) == [
        0,
        10,
        1811,
    ]


def test_drops_slow_reports_only_when_min_speed_is_set(spark):
    track = [(0, 0), (10, 0), (20, 0), (30, 10), (40, 100)]
    assert get_retained_times(spark, track) == [0, 10, 20, 30, 40]
    assert get_retained_times(spark, track, min_speed=0.5) == [0, 40]


def test_supports_speed_limits_in_knots(spark):
    assert get_retained_times(
        spark, [(0, 0), (10, 128), (20, 258)], speed_unit="knots"
    ) == [0, 10]


def test_only_haversine_handles_antimeridian_crossing(spark):
    track = [(0, 179.999), (60, -179.999)]
    assert get_retained_times(spark, track, project=True) == [0]
    assert get_retained_times(spark, track, project=True, metric="haversine") == [0, 60]

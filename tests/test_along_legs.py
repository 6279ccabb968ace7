"""Test Kalman filtering, strand assignment and simplification against reference implementations."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import cleaned, metres, values
from wakeline.operators import simplify as simplification
from wakeline.operators.kalman import filter_positions
from wakeline.operators.polylines import convex_hull_mask, chord_distances
from wakeline.operators.simplify import simplify
from wakeline.operators.strands import assign_strands
from wakeline.scaling.skew import MAX_GROUP_ROWS
from wakeline.session import session_settings


def split_at_gaps(rows):
    legs = []
    for row in rows:
        if not legs or legs[-1][-1][0] != row[0] or row[1] - legs[-1][-1][1] > 1800:
            legs.append([])
        legs[-1].append(row)
    return legs


def reference_kalman_filter(times, positions):
    state = np.array([positions[0], 0.0])
    covariance = np.diag([2500.0, 100.0])
    estimates = [positions[0]]
    for dt, position in zip(np.diff(times), positions[1:]):
        transition = np.array([[1, dt], [0, 1]])
        state = transition @ state
        covariance = transition @ covariance @ transition.T + 0.001 * np.array(
            [[dt**3 / 3, dt**2 / 2], [dt**2 / 2, dt]]
        )
        gain = covariance[:, 0] / (covariance[0, 0] + 2500)
        state = state + gain * (position - state[0])
        covariance = covariance - np.outer(gain, covariance[0])
        estimates.append(state[0])
    return estimates


def test_kalman_filter_matches_matrix_reference(spark, either_path):
    rng = np.random.default_rng(4)
    times = np.cumsum(rng.choice([1, 30, 60, 600, 1800, 1801], 40)).tolist()
    rows = [(1, t, 2e7 + 5 * t + rng.normal(0, 50), rng.normal(0, 50)) for t in times]
    rows += [(2, t, 1234.5, -6789.0) for t in range(0, 360, 60)] + [(3, 0, 1.0, 2.0)]
    filtered_df = filter_positions(cleaned(spark, rows, project=False)).rows()
    actual = values(filtered_df, "x_filtered", "y_filtered", by="row_id")

    expected = []
    for leg in split_at_gaps(rows):
        _, t, x, y = zip(*leg)
        expected += zip(reference_kalman_filter(t, x), reference_kalman_filter(t, y))
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-6)
    assert set(actual[40:46]) == {(1234.5, -6789.0)}


@pytest.mark.parametrize("seconds", [1, 60])
def test_kalman_filter_is_continuous_across_chunks_of_a_long_leg(spark, seconds):
    times = np.arange(700) * seconds
    positions = 2e7 + 5 * times + np.random.default_rng(5).normal(0, 50, len(times))
    rows = [(1, t, x, 0.0) for t, x in zip(times.tolist(), positions.tolist())]
    filtered_df = filter_positions(cleaned(spark, rows, project=False)).rows()
    expected = reference_kalman_filter(times, positions)
    np.testing.assert_allclose(
        values(filtered_df, "x_filtered", by="t"), expected, rtol=0, atol=1e-6
    )


def reference_strands(leg):
    last_points, strands = [], []
    for _, t, lon, lat in leg:
        reachable = [
            t - t0 <= 1800 and metres(x, y, lon, lat) / (t - t0) <= 25
            for t0, x, y in last_points
        ]
        strand = [*reachable, True].index(True)
        last_points[strand : strand + 1] = [(t, lon, lat)]
        strands.append(strand)
    return strands


def test_strands_match_sequential_reference(spark, either_path):
    rng = np.random.default_rng(5)
    times = np.cumsum(
        rng.choice([20, 60, 300, 700, 1801], 60, p=[0.3, 0.3, 0.2, 0.17, 0.03])
    ).tolist()
    rows = [
        (1, t, float(rng.choice([179.999, -179.999, 10, 10.1, 50])), 5.0) for t in times
    ]
    rows += [(2, 0, 0.0, 0.0), (2, 60, 9.0, 9.0), (2, 120, 0.001, 0.0)]
    actual = values(assign_strands(cleaned(spark, rows)).rows(), "strand", by="row_id")
    assert actual == [
        strand for leg in split_at_gaps(rows) for strand in reference_strands(leg)
    ]
    assert actual[-3:] == [0, 1, 0]
    assert max(actual) > 3


def douglas_peucker(leg):
    if len(leg) < 3:
        return set(leg)
    start = np.array(leg[0][2:])
    end = np.array(leg[-1][2:])

    def distance_to_chord(row):
        point = np.array(row[2:]) - start
        chord = end - start
        fraction = min(1, max(0, point @ chord / (chord @ chord))) if chord.any() else 0
        return np.hypot(*(point - fraction * chord))

    farthest = max(leg[1:-1], key=distance_to_chord)
    if distance_to_chord(farthest) <= 50:
        return {leg[0], leg[-1]}
    split_index = leg.index(farthest)
    return douglas_peucker(leg[: split_index + 1]) | douglas_peucker(leg[split_index:])


def make_edge_case_tracks():
    rng = np.random.default_rng(6)
    round_trip = [
        (0, 0),
        (0, 0),
        (400, 90),
        (900, 100),
        (1500, 0),
        (1500, 0),
        (900, 100),
        (400, 90),
    ]
    shapes = {
        "wandering": np.cumsum(rng.normal(0, 60, (90, 2)), axis=0).tolist(),
        "shuttle": [(700, 95), *round_trip * 15, (600, 93)],
        "straight": [(10 * i, rng.uniform(-20, 20)) for i in range(50)],
        "moored": [(5, 5)] * 50,
        "spiral": [
            ((900 - 12 * i) * np.cos(i), (900 - 12 * i) * np.sin(i)) for i in range(50)
        ],
        "level ties": [(0, 0), *[(x, 64) for x in rng.permutation(40) * 16], (1024, 0)],
        "at the limit": [(0, 0), (100, 50), (200, 0)],
        "single": [(1, 1)],
    }
    rows = [
        (vessel_id, i, float(x), float(y))
        for vessel_id, points in enumerate(shapes.values())
        for i, (x, y) in enumerate(points)
    ]
    later_legs = [
        (0, 5000, 0.0, 0.0),
        (0, 9000, 0.0, 0.0),
        (0, 9001, 500.0, 0.0),
        (0, 9002, 0.0, 0.0),
    ]
    return sorted(rows + later_legs)


@pytest.mark.parametrize(
    ("limit", "hull_budget"), [("1000", 1000), ("20", 1000), ("40", 0), ("12", 0)]
)
def test_simplification_matches_recursive_douglas_peucker(
    spark, monkeypatch, limit, hull_budget
):
    monkeypatch.setattr(simplification, "FAN_IN", 2)
    rows = make_edge_case_tracks()
    with session_settings(spark, {MAX_GROUP_ROWS: limit}):
        simplified_df = simplify(
            cleaned(spark, rows, project=False), hull_budget=hull_budget
        )
        actual = values(simplified_df, "id", "t", "x", "y")
    assert actual == sorted(
        row for leg in split_at_gaps(rows) for row in douglas_peucker(leg)
    )


def test_round_trips_simplify_in_few_iterations_when_hulls_exceed_budget(
    spark, monkeypatch
):
    calls, original_cut = [], simplification._cut
    monkeypatch.setattr(
        simplification, "_cut", lambda *args: calls.append(1) or original_cut(*args)
    )
    round_trip = [(0.0, 0.0), (500.0, 10.0), (1000.0, 0.0), (500.0, -10.0)]
    rows = [(1, t, *position) for t, position in enumerate(round_trip * 100)]
    with session_settings(spark, {MAX_GROUP_ROWS: "20"}):
        simplified_df = simplify(cleaned(spark, rows, project=False), hull_budget=0)
        assert values(simplified_df, "id", "t", "x", "y") == sorted(
            douglas_peucker(rows)
        )
    assert len(calls) <= 3


GRID_POINTS = st.builds(complex, st.integers(-4, 4), st.integers(-4, 4))


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(GRID_POINTS, min_size=1, max_size=40), GRID_POINTS, GRID_POINTS)
def test_first_farthest_point_from_any_chord_is_on_convex_hull(points, start, end):
    # A coarse grid far from the origin exercises ties, collinear points and rounding errors.
    points, start, end = (
        2e7 + 111.3 * np.array(coords) for coords in (points, start, end)
    )
    distances = chord_distances(points, start, end)
    assert distances.max() < 1e-6 or convex_hull_mask(points)[distances.argmax()]

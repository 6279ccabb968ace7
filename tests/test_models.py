"""Model tests: accuracy on held-out vessels, data leakage and recovery of synthetic patterns."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import model_scores
from tests.support import assert_same_table, cleaned, frame, metres, run_sql, values
from wakeline.functions.grid import keys_to_cells
from wakeline.models import gap_filling, routes
from wakeline.models.anomalies import score_legs
from wakeline.models.classifiers import predict_ship_types
from wakeline.models.forecasts import forecast_next_step
from wakeline.models.gap_filling import fill_gaps
from wakeline.models.training import classify, is_test_vessel
from wakeline.plans import inputs, learning, learning_sql

PORTS_SCHEMA = "port_id bigint, lon double, lat double, radius_m double"
DETAILS = "detail_id bigint, id bigint, ship_type string"


def run_job(spark, data_root, name):
    """Run the job, check its model-independent columns against SQL, and return the result."""
    data_dir = data_root / "sf0.01"
    actual = getattr(learning, name)(spark, str(data_dir)).toArrow()
    expected = run_sql(getattr(learning_sql, f"{name.upper()}_FACTS"), data_dir)
    assert_same_table(actual.select(expected.column_names), expected)
    return actual.to_pandas()


@pytest.mark.slow
def test_ship_type_classifier_is_accurate_without_label_leakage(spark, data_root):
    vessels = run_job(spark, data_root, "ship_type_classifier")
    assert model_scores.type_accuracy(vessels) >= 0.7

    data_dir = str(data_root / "sf0.01")
    relabelled = F.when(is_test_vessel(), "submarine").otherwise(F.col("ship_type"))
    details = inputs.read_vessel_details(spark, data_dir).withColumn(
        "ship_type", relabelled
    )
    relabelled_predictions = predict_ship_types(
        inputs.cleaned(spark, data_dir), details
    )
    assert values(relabelled_predictions, "predicted_type", by="id") == list(
        vessels.sort_values("shipid").predicted_type
    )


@pytest.mark.slow
def test_nav_status_classifier_meets_balanced_accuracy_threshold(spark, data_root):
    assert (
        model_scores.balanced_status_accuracy(
            run_job(spark, data_root, "nav_status_classifier")
        )
        >= 0.8
    )


@pytest.mark.slow
def test_next_position_forecast_beats_stationary_baseline(spark, data_root):
    predictions = run_job(spark, data_root, "next_position_forecast")
    assert np.isfinite(predictions[["predicted_dx", "predicted_dy"]]).all(axis=None)
    assert model_scores.step_error_vs_stationary_baseline(predictions) <= 0.4


@pytest.mark.slow
def test_arrival_time_forecast_beats_median_baseline(spark, data_root):
    predictions = run_job(spark, data_root, "arrival_time_forecast")
    assert (np.isfinite(predictions.predicted_s) & (predictions.predicted_s >= 0)).all()
    assert model_scores.arrival_error_vs_median_baseline(predictions) <= 0.6


@pytest.mark.slow
def test_leg_clusters_are_compact(spark, data_root):
    legs = run_job(spark, data_root, "leg_motion_clusters")
    nearest_centroid_share, unexplained_variance = model_scores.cluster_quality(legs)
    assert set(legs.cluster_no) == set(range(5))
    assert nearest_centroid_share >= 0.95
    assert unexplained_variance <= 0.45


@pytest.mark.parametrize(("known", "expected"), [(None, None), ("tug", "tug")])
def test_only_labels_seen_in_training_are_predicted(spark, known, expected):
    df = frame(
        spark,
        [(1.0, known, False), (2.0, "cargo", True)],
        "v double, label string, is_test boolean",
    )
    assert [row.guess for row in classify(df, ["v"], "label", "guess").collect()] == [
        expected
    ] * 2


def test_next_step_forecast_has_no_target_leakage(spark):
    train_rows = [(1, 60 * i, 300.0 * i, 0.0) for i in range(10)]
    test_rows = [
        (v, 60 * i, 200.0 * i, y * (i == 3))
        for v, y in ((5, 0.0), (10, 900.0))
        for i in range(4)
    ]
    forecast = forecast_next_step(
        cleaned(spark, train_rows + test_rows, project=False)
    ).where("is_test")
    assert (
        values(forecast, "predicted_dx", "predicted_dy")
        == [pytest.approx((200, 0), abs=0.1)] * 4
    )


def make_voyage(vessel, lat_offset, start_lon=0.0, wait=60, steps=40):
    """Generate a voyage 0.4 degrees east that curves north or south by ``lat_offset`` degrees."""
    return [
        (
            vessel,
            wait * i,
            start_lon + 0.4 * i / steps,
            float(lat_offset * np.sin(np.pi * i / steps)) + 0.0001 * vessel,
        )
        for i in range(steps + 1)
    ]


def test_routes_on_either_side_of_an_island_are_clustered_separately(spark):
    lat_offsets = [0.08] * 7 + [-0.08] * 4 + [0.25]
    rows = []
    for vessel, lat_offset in enumerate(lat_offsets):
        track = make_voyage(vessel, lat_offset, start_lon=179.8, steps=30 + vessel)
        rows += [
            (vessel, -700, *track[0][2:]),
            *track,
            (vessel, track[-1][1] + 700, *track[-1][2:]),
        ]
    ports = frame(spark, [(1, 179.8, 0, 500), (2, -179.8, 0, 500)], PORTS_SCHEMA)
    voyages = routes.trace_voyages(cleaned(spark, rows), ports)
    learned_routes = routes.learn_routes(voyages)

    north, south = values(
        learned_routes, "n_voyages", "width_m", "centre", by="route_no"
    )
    assert (north[0], south[0]) == (7, 4)
    assert north[1] < 200
    assert max(point.lat for point in north[2]) == pytest.approx(0.08, abs=0.002)
    assert min(abs(point.lon) for point in south[2]) > 179.8
    assignments = values(
        routes.assign_routes(voyages, learned_routes), "route_no", "on_route", by="id"
    )
    assert assignments == [(0, True)] * 7 + [(1, True)] * 4 + [(0, False)]


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    normal = [row for vessel in range(20) for row in make_voyage(vessel, 0.02)]
    slow = make_voyage(20, 0.02, wait=600)
    off_route = make_voyage(21, 0.02, start_lon=5)
    wrong_way = [
        (vessel, -t, lon, lat) for vessel, t, lon, lat in make_voyage(22, 0.02)
    ]
    # Low speed is normal for tugs, so they must not be flagged.
    tugs = [
        row for vessel in range(30, 35) for row in make_voyage(vessel, 0.02, wait=600)
    ]
    details = frame(
        spark, [(vessel, vessel, "Tug ") for vessel in range(30, 35)], DETAILS
    )
    scored = score_legs(
        cleaned(spark, normal + slow + off_route + wrong_way + tugs), details
    )
    assert values(scored.where("score > 1"), "id", "reason") == [
        (20, "speed"),
        (21, "waters"),
        (22, "course"),
    ]


@pytest.mark.parametrize("start_lon", [10.0, 179.8])
def test_gap_filling_recovers_masked_segment_from_lane(spark, start_lon):
    other_tracks = [
        row
        for vessel in range(1, 4)
        for row in make_voyage(vessel, 0.15, start_lon, wait=100)
    ]
    true_track = make_voyage(0, 0.15, start_lon, wait=100)
    # This is the only vessel in its area, and its own history does not count as lane evidence.
    isolated_track = make_voyage(9, 0.15, 50.0, wait=100)
    isolated_track += [
        (9, 50_000, *isolated_track[0][2:]),
        (9, 54_000, *isolated_track[-1][2:]),
    ]
    filled = fill_gaps(
        cleaned(spark, other_tracks + true_track[:5] + true_track[-5:] + isolated_track)
    )

    assert set(values(filled.where("id = 9"), "method")) == {"direct"}
    path = values(
        filled.where("id = 0"), "estimated_t", "lon", "lat", "method", by="point_no"
    )
    assert (path[0][0], path[-1][0], path[0][3]) == (
        true_track[4][1],
        true_track[-5][1],
        "lanes",
    )
    _, times, lons, lats = zip(*true_track)
    errors_m = [
        metres(lon, lat, np.interp(t, times, lons), np.interp(t, times, lats))
        for t, lon, lat, _ in path
    ]
    # Linear interpolation between the endpoints would be off by 11 km.
    assert len(path) > 10
    assert max(errors_m) < 500


def test_gap_filling_follows_single_vessel_lane_beyond_initial_search_area(spark):
    detour = make_voyage(1, 2.6, 10.3, wait=600, steps=200)
    # The vessel's earlier straight voyages must not be used to fill its own gap.
    own_history = [
        (0, t + 10**5 * n, *pos)
        for n in range(3)
        for _, t, *pos in make_voyage(0, 0.0, 10.3)
    ]
    gap_endpoints = [(0, 10**6, 10.3, 0.0), (0, 10**6 + 120_000, 10.7, 0.0)]
    filled = fill_gaps(cleaned(spark, detour + own_history + gap_endpoints)).where(
        "id = 0 AND leg_seq = 4"
    )
    path = values(filled, "lat", "method")
    assert path[-1] == (pytest.approx(2.6, abs=0.05), "lanes")


def test_gap_filling_prefers_high_traffic_lane_outside_initial_search_area(spark):
    def make_track(vessel, waypoints):
        progress = np.linspace(0, len(waypoints) - 1, 60 * (len(waypoints) - 1) + 1)
        lons, lats = (
            np.interp(progress, range(len(waypoints)), axis) for axis in zip(*waypoints)
        )
        return [
            (vessel, 600 * n, *pos)
            for n, pos in enumerate(zip(lons.tolist(), lats.tolist()))
        ]

    # The initial search area ends at 2 degrees north.
    start, end = (10.15, 0.95), (10.85, 0.95)
    low_traffic = make_track(1, [start, (10.5, 0.6), end])
    high_traffic = [
        row
        for vessel in range(2, 32)
        for row in make_track(vessel, [start, (10.5, 2.2), end])
    ]
    gap_endpoints = [(0, 0, *start), (0, 80_000, *end)]
    filled = fill_gaps(
        cleaned(spark, low_traffic + high_traffic + gap_endpoints)
    ).where("id = 0")
    assert values(filled, "lat", "method")[-1] == (
        pytest.approx(2.2, abs=0.01),
        "lanes",
    )


def test_multi_tile_gap_is_filled_at_full_resolution_one_tile_at_a_time(
    spark, monkeypatch
):
    original_cross_tile = gap_filling._cross_tile

    def checked_cross_tile(chains, links, shift):
        cell_x, cell_y = keys_to_cells(links["origin"].to_numpy())
        if len(links) and max(np.ptp(cell_x), np.ptp(cell_y)) >= gap_filling.TILE_CELLS:
            raise ValueError("a call was given the links of several tiles")
        return original_cross_tile(chains, links, shift)

    monkeypatch.setattr(gap_filling, "_cross_tile", checked_cross_tile)
    monkeypatch.setattr(gap_filling, "CHAINS_PER_TASK", 1)
    # The lane runs five degrees east, with bends that are only a few cells wide.
    lane = [(10 + n / 50, 0.25 + 0.05 * float(np.sin(n / 3))) for n in range(251)]
    track = [(1, 300 * n, *position) for n, position in enumerate(lane)]
    gap_endpoints = [
        (vessel, 300 * n, *lane[n]) for vessel in (0, 2, 3) for n in (0, 250)
    ]
    filled = (
        fill_gaps(cleaned(spark, track + gap_endpoints))
        .toPandas()
        .sort_values("point_no")
    )
    assert len(filled) == 3 * len(lane)
    for _, path in filled.groupby("id"):
        np.testing.assert_allclose(path[["lon", "lat"]], lane)

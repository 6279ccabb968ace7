"""Tests for jobs with no SQL equivalent, run on the sample and edge-case tables.

The input rows are computed in SQL and used to check the invariants of each job's result.
"""

import numpy as np
import pytest

from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import metres, run_sql
from tests.test_along_legs import reference_kalman_filter, reference_strands
from wakeline.operators.polylines import chord_distances
from wakeline.plans import (
    cleaning,
    diagnostics,
    learning,
    stages,
    tracks,
    traffic,
    traffic_sql,
)
from wakeline.plans.cleaning_sql import SETTINGS_SWEEP
from wakeline.plans.shared_sql import CLEANED_CTES, utc_date_sql, add_steps_sql

pytestmark = pytest.mark.slow

LEG_KEY = ["shipid", "leg_seq"]


class JobHarness:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.cleaned = self.sql("FROM cleaned ORDER BY shipid, t")
        self.points = self.sql(f"FROM {add_steps_sql('points')} ORDER BY shipid, t")

    def sql(self, query):
        return run_sql(f"WITH {CLEANED_CTES} {query}", self.folder).to_pandas()

    def run(self, job, key_columns, value_columns):
        """Run the job, check its columns and key uniqueness, and return its rows indexed by key."""
        result = job(self.spark, str(self.folder)).toArrow().to_pandas()
        assert sorted(result.columns) == sorted(
            f"{key_columns} {value_columns}".split()
        )
        assert len(result)
        return result.set_index(key_columns.split(), verify_integrity=True).sort_index()


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return JobHarness(spark, data_root / "sf0.01")
    return JobHarness(
        spark,
        write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows()),
    )


def join_with_result(rows, result):
    assert sorted(rows.report_id) == result.index.tolist()
    return rows.join(result, on="report_id", rsuffix="_result")


def test_leg_uses_utm_zone_of_first_point(tables):
    columns = "shipid leg_seq utm_zone hemisphere easting northing"
    rows = join_with_result(
        tables.points, tables.run(stages.project_utm, "report_id", columns)
    )
    first_point = rows.groupby(LEG_KEY)[["lon", "lat"]].transform("first")
    assert (rows.utm_zone == np.minimum((first_point.lon + 180) // 6 + 1, 60)).all()
    assert ((rows.hemisphere == "N") == (first_point.lat >= 0)).all()
    assert rows.easting[rows.is_start].between(166_000, 834_000).all()


def test_split_shared_ids_matches_reference_implementation(tables):
    result = tables.run(
        diagnostics.split_shared_ids, "report_id", "shipid t leg_seq strand"
    )
    for _, leg in join_with_result(tables.points, result).groupby(LEG_KEY):
        points = leg[["shipid", "t", "lon", "lat"]].itertuples(index=False)
        assert leg.strand.tolist() == reference_strands(points)


def test_kalman_filter_matches_matrix_reference(tables):
    columns = "shipid t leg_seq x_filtered y_filtered"
    result = tables.run(tracks.kalman_filter_legs, "report_id", columns)
    for _, leg in join_with_result(tables.cleaned, result).groupby(LEG_KEY):
        expected = reference_kalman_filter(leg.t.to_numpy(), leg.y.to_numpy())
        np.testing.assert_allclose(leg.y_filtered, expected, rtol=0, atol=1e-6)


def test_dropped_points_are_within_fifty_metres_of_simplified_leg(tables):
    simplified = tables.run(tracks.simplify_legs, "report_id", "shipid t leg_seq x y")
    rows = tables.cleaned
    vertices = rows[["x", "y"]].where(rows.report_id.isin(simplified.index))
    by_leg = vertices.groupby([rows[name] for name in LEG_KEY])
    positions = (
        (df.x + 1j * df.y).to_numpy() for df in (rows, by_leg.ffill(), by_leg.bfill())
    )
    assert (chord_distances(*positions) <= 50).all()
    assert len(simplified) < len(rows) / 2


def test_lane_distance_is_minimum_over_outgoing_edges(tables):
    distances = tables.run(
        traffic.lane_distances, "cell_x cell_y", "port_dist_m"
    ).port_dist_m
    actual = distances.fillna(np.inf).to_dict()
    ports = {
        tuple(cell)
        for cell in tables.sql("SELECT lon, lat FROM ports").to_numpy() * 32 // 1
    }
    expected = {cell: 0 if cell in ports else np.inf for cell in actual}
    steps = tables.cleaned[~tables.cleaned.is_start][
        ["prev_lon", "prev_lat", "lon", "lat"]
    ]
    for edge in np.unique(steps.to_numpy() * 32 // 1, axis=0):
        origin, target = tuple(edge[:2]), tuple(edge[2:])
        if origin != target:
            expected[origin] = min(
                expected[origin], actual[target] + metres(*(edge + 0.5) / 32)
            )
    assert actual == pytest.approx(expected)


def test_approx_quantiles_are_within_rank_error_bound(tables):
    result = tables.run(
        diagnostics.approx_step_quantiles, "measure permille", "n estimate"
    )
    assert len(result) == 18
    for (measure, permille), row in result.iterrows():
        values = tables.points[measure].dropna()
        tolerance = 1e-6 + 1e-9 * row.estimate
        assert row.n == len(values)
        assert (values < row.estimate - tolerance).mean() <= permille / 1000 + 0.0005
        assert (values <= row.estimate + tolerance).mean() >= permille / 1000 - 0.0005


def test_approx_busiest_vessels_includes_all_heavy_hitters(tables):
    columns = "approx_reports total_reports"
    result = tables.run(diagnostics.approx_busiest_vessels, "shipid", columns)
    counts = tables.sql(
        "FROM position_reports WHERE shipid IS NOT NULL"
    ).shipid.value_counts()
    assert set(result.total_reports) == {counts.sum()}
    assert set(counts[counts > counts.sum() / 1000].index) <= set(result.index)
    assert (
        result.approx_reports - counts[result.index]
    ).abs().max() <= counts.sum() / 2000


def test_approx_vessels_per_cell_is_within_tolerance(tables):
    key_columns = "cell_x cell_y week_start"
    result = tables.run(
        traffic.approx_vessels_per_cell, key_columns, "n_reports approx_vessels"
    )
    exact = tables.sql(
        f"""SELECT floor(8 * lon), floor(8 * lat), date_trunc('week', {utc_date_sql("t")}),
            count(*) AS n_reports, count(DISTINCT shipid) AS n_vessels
        FROM placed WHERE x IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    )
    assert result.n_reports.tolist() == exact.n_reports.tolist()
    assert result.approx_vessels.tolist() == pytest.approx(
        exact.n_vessels.tolist(), 0.05, 2
    )


def test_route_discovery_returns_one_row_per_voyage(tables):
    columns = (
        "arrive_t from_port_id to_port_id length_m route_no deviation_m on_route n_voyages width_m "
        "centre_line unbroken"
    )
    voyages = tables.run(learning.route_discovery, "shipid depart_t", columns)
    port_columns = ["from_port_id", "to_port_id"]
    flows = (
        run_sql(traffic_sql.PORT_FLOWS, tables.folder)
        .to_pandas()
        .set_index(port_columns)
    )
    assert voyages.groupby(port_columns).size().to_dict() == flows.n_voyages.to_dict()


def test_every_leg_has_an_anomaly_score(tables):
    columns = "ship_type n_rows waters_score speed_score course_score score reason"
    scored = tables.run(learning.leg_anomaly_scores, "shipid leg_seq", columns)
    assert scored.n_rows.to_dict() == tables.cleaned.groupby(LEG_KEY).size().to_dict()
    assert np.isfinite(scored.score).all()


def test_every_reporting_gap_is_filled_between_its_endpoints(tables):
    key_columns = "shipid leg_seq point_no"
    columns = "estimated_t lon lat sailed_m method"
    paths = tables.run(learning.learned_gap_filling, key_columns, columns).groupby(
        LEG_KEY
    )
    gaps = tables.cleaned.query("is_start and leg_seq > 0").eval("prev_t = t - dt")
    waypoint_columns = ["estimated_t", "lon", "lat"]
    np.testing.assert_allclose(
        paths[waypoint_columns].first(), gaps[["prev_t", "prev_lon", "prev_lat"]]
    )
    np.testing.assert_allclose(
        paths[waypoint_columns].last(), gaps[["t", "lon", "lat"]]
    )
    assert paths.estimated_t.is_monotonic_increasing.all()


def test_settings_sweep_supports_over_a_thousand_settings(spark, tmp_path):
    settings = [(n, "made up", n // 13, 2.0 + n % 13, -0.5, 1800) for n in range(1001)]
    write_tables(tmp_path, generate_edge_case_rows() | {"cleaning_settings": settings})
    actual = sorted(cleaning.settings_sweep(spark, str(tmp_path)).collect())
    assert len(actual) == 1001
    write_tables(
        tmp_path, generate_edge_case_rows() | {"cleaning_settings": settings[::50]}
    )
    expected = run_sql(SETTINGS_SWEEP, tmp_path).sort_by("settings_id").to_pylist()
    assert [row.asDict() for row in actual[::50]] == expected

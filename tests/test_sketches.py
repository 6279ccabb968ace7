"""Test that approximate aggregates stay within their documented error bounds."""

import datetime
from collections import Counter

import numpy as np

from tests.support import frame, reports, values
from wakeline.operators import sketches


def test_approximate_quantiles_are_within_rank_error(spark):
    samples = np.random.default_rng(11).pareto(1, 60_000).round(2)
    df = frame(
        spark, [(v, None) for v in samples.tolist()], "v double, empty double"
    ).repartition(8)
    estimates = values(
        sketches.approximate_quantiles(df, ["v", "empty"]), "permille", "n", "estimate"
    )
    assert [row[:2] for row in estimates] == [
        (permille, len(samples)) for permille in sketches.PERMILLES
    ]
    for permille, _, estimate in estimates:
        assert (samples < estimate).mean() <= permille / 1000 + 0.0005
        assert (samples <= estimate).mean() >= permille / 1000 - 0.0005


def test_weekly_rollup_counts_distinct_vessels(spark):
    monday, day = 4 * 86400, 86400
    rows = [
        (vessel, monday + d * day, 360.01, -0.01)
        for vessel in range(5000)
        for d in (0, 6)
    ]
    rows += [
        (1, monday - 1, 0.01, -0.01),
        (2, monday, None, 0.0),
        (None, monday, 0.01, -0.01),
    ]
    weekly_df = sketches.merge_into_weeks(
        sketches.sketch_cell_days(reports(spark, rows))
    )
    previous_week, busy_week = values(
        weekly_df, "week_start", "cell_x", "cell_y", "n_reports", "approx_vessels"
    )
    assert previous_week == (datetime.date(1969, 12, 29), 0, -1, 1, 1)
    assert busy_week[:4] == (datetime.date(1970, 1, 5), 0, -1, 10_000)
    assert abs(busy_week[4] - 5000) <= 250


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ids = np.concatenate(
        [np.arange(1000, 121_000), np.repeat(np.arange(40), np.arange(40) * 10)]
    )
    np.random.default_rng(12).shuffle(ids)
    df = frame(
        spark, [(vessel,) for vessel in [*ids.tolist(), None]], "id bigint"
    ).repartition(2)
    heavy_hitters = values(
        sketches.find_busiest_vessels(df), "id", "approx_reports", "total_reports"
    )
    counts, total = Counter(ids.tolist()), len(ids)
    assert {v for v, n in counts.items() if n > total / 1000} <= {
        vessel for vessel, _, _ in heavy_hitters
    }
    for vessel, estimate, reported_total in heavy_hitters:
        assert counts[vessel] >= total / 2000
        assert abs(estimate - counts[vessel]) <= total / 2000
        assert reported_total == total

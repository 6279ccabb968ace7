"""Compare sorted-pass lookahead, and the repair job built on it, with reference implementations."""

import random
from collections import Counter
from statistics import fmean

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import reports, values
from wakeline import CleaningSettings
from wakeline.operators.cleaning import audit
from wakeline.operators.normalize import as_tracks
from wakeline.scaling.look_ahead import NeighbourMeans, MinCountCheck
from wakeline.scaling.sorted_pass import map_in_order

NEIGHBOUR_MEANS = NeighbourMeans(["x"], "kept", before=5, after=4, within=["leg"])
SCHEMA = pa.schema(
    {"id": pa.int64(), "leg": pa.int64(), "n": pa.int64(), "x": pa.float64()}
)
# One event per row: a marker ("v" starts a vessel, "l" a leg, "." neither) and a nullable position.
EVENTS = st.lists(
    st.tuples(st.sampled_from("vl......"), st.none() | st.integers(-9, 9).map(float)),
    max_size=60,
)


def numbered(events):
    vessel = leg = n = 0
    for event, x in events:
        vessel = vessel + (event == "v")
        leg = leg + (event == "l")
        n = (n if event == "." else 0) + (x is not None)
        yield {"id": vessel, "leg": leg, "n": None if x is None else n, "x": x}


def mean_or_none(numbers):
    return fmean(numbers) if numbers else None


@settings(max_examples=300, deadline=None, database=None)
@given(EVENTS, st.integers(1, 20), st.integers(0, 5))
def test_results_are_independent_of_batch_size(events, batch_size, min_count):
    rows = list(numbered(events))
    leg_counts = Counter((row["id"], row["leg"]) for row in rows if row["n"])
    keep_mask = [
        bool(row["n"]) and leg_counts[row["id"], row["leg"]] >= min_count
        for row in rows
    ]
    expected = []
    for i, row in enumerate(rows):
        window = range(max(i - 5, 0), min(i + 5, len(rows)))
        neighbours = [rows[j] for j in window if keep_mask[j] and not keep_mask[i]]
        same_leg_x = [
            r["x"] for r in neighbours if (r["id"], r["leg"]) == (row["id"], row["leg"])
        ]
        expected.append(
            row | {"kept": keep_mask[i], "x_mean": mean_or_none(same_leg_x)}
        )

    tables = map(pa.table, pa.Table.from_pylist(rows, SCHEMA).to_batches(batch_size))
    flagged = MinCountCheck("kept", "n", min_count, ["leg"]).stream(tables, ["id"])
    assert [
        row for t in NEIGHBOUR_MEANS.stream(flagged, ["id"]) for row in t.to_pylist()
    ] == expected


def test_buffer_is_bounded_regardless_of_track_length():
    n_read = n_emitted = 0

    def generate_batches():
        nonlocal n_read
        table = pa.Table.from_pylist(list(numbered([(".", 1.0)] * 500)), SCHEMA)
        for batch in table.to_batches(3):
            assert n_read - n_emitted < (
                21 if n_read < 21 else NEIGHBOUR_MEANS.after + 1
            )
            n_read += len(batch)
            yield pa.table(batch)

    for table in NEIGHBOUR_MEANS.stream(
        MinCountCheck("kept", "n", 21).stream(generate_batches(), ["id"]), ["id"]
    ):
        n_emitted += len(table)
    assert n_emitted == 500


def generate_noisy_tracks(seed):
    """Generate tracks of varying length with duplicates, null positions, outliers and time gaps."""
    rng, rows = random.Random(seed), []
    for vessel, length in enumerate([1, 3, 4, 5, 7, 12, 45]):
        t = vessel
        for _ in range(length):
            t += rng.choice([0, 10, 10, 10, 10, 60, 101])
            x = rng.choice([t, t, t, t, t + 5, None, 1e6])
            rows.append((vessel, t, x and float(x), float(t % 7)))
    return rows


def test_filters_and_limits_are_not_pushed_below_sorted_pass(spark):
    rows = [(1, t, float(t), 0.0, "odd" if t % 2 else "even") for t in range(30)]
    tracks = as_tracks(reports(spark, rows, ", note string"))
    audited_df = audit(tracks, CleaningSettings(project=False)).rows()
    assert [row.reason for row in audited_df.limit(3).collect()] == [None] * 3
    assert [row.reason for row in audited_df.where("note = 'odd'").collect()] == [
        None
    ] * 15


def test_passthrough_columns_of_any_type_stay_aligned_when_most_rows_are_dropped(spark):
    def downsample_and_add_sum(tables):
        for table in tables:
            table = table.filter(table["id"].to_numpy() % 50_000 == 7)
            yield table.append_column(
                "sum", [table["id"].to_numpy() + table["one"].to_numpy()]
            )

    extra_columns = {
        "one": F.lit(1),
        "a.b": F.create_map("id", F.make_ym_interval(F.lit(1))),
    }
    df = spark.range(200_000, numPartitions=1).withColumns(extra_columns)
    mapped_df = map_in_order(
        df, ["id", "one"], downsample_and_add_sum, {"sum": pa.int64()}
    )
    result_df = mapped_df.select("sum", F.map_keys("`a.b`")[0].alias("key"))
    assert values(result_df, "key", "sum") == [
        (n, n + 1) for n in range(7, 200_000, 50_000)
    ]

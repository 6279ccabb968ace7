"""Test stored tables for idempotency, out-of-order updates and crash recovery."""

import datetime
from pathlib import Path

import pytest

from tests.support import REPORTS_SCHEMA, assert_same_table, frame, reports, values
from wakeline.plans.archives import CleanTrackTable, DailyArchive
from wakeline.settings import CleaningSettings
from wakeline.sources import layers
from wakeline.sources.report_table import ReportTable
from wakeline.sources.versions import COMMIT_MARKER, VersionedFolder

UNPROJECTED_SETTINGS = CleaningSettings(min_rows=1, project=False)


def updates(spark, *changes):
    """Build updates from ``(update_id, row_id, new_values)``; no values marks a delete."""
    rows = [
        (row_id, *(new_values or [None] * 4), update_id, not new_values)
        for update_id, row_id, new_values in changes
    ]
    return frame(spark, rows, f"{REPORTS_SCHEMA}, update_id bigint, withdrawn boolean")


def simulate_crash_before_commit(spark, root):
    """Delete the latest version's commit marker, as if the job crashed just before committing."""
    Path(VersionedFolder(spark, root).current().path, COMMIT_MARKER).unlink()


def test_failed_version_never_becomes_current(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    with folder.new_version("first") as first:
        assert folder.current() is None
    with pytest.raises(ZeroDivisionError), folder.new_version() as second:
        Path(second).mkdir()
        raise ZeroDivisionError
    assert (folder.current().path, folder.current().tag) == (first, "first")
    with folder.new_version() as third:
        assert third != second
    assert [version.path for version in folder.committed()] == [first, third]


def test_merge_keeps_latest_update_regardless_of_arrival_order(spark, tmp_path):
    table = ReportTable(spark, tmp_path)
    table.create(reports(spark, [(1, t, 0.0, 0.0) for t in (10, 11, 12)]))
    newer_df = updates(
        spark,
        (5, 0, None),
        (6, 1, (2, None, 1.0, 1.0)),
        (7, 8, None),
        (8, 9, (3, 3, 3.0, 3.0)),
    )
    older_df = updates(
        spark, (1, 0, (9, 9, 9.0, 9.0)), (2, 1, None), (3, 8, (9, 9, 9.0, 9.0))
    )
    expected = [(1, 2, None, 6), (2, 1, 12, None), (9, 3, 3, 8)]

    for step in (
        lambda: table.merge(newer_df),
        lambda: table.merge(newer_df),
        table.compact,
        lambda: table.merge(older_df),
    ):
        step()
        assert values(table.read(), "row_id", "id", "t", "update_id") == expected
    table.merge(updates(spark, (9, 2, None)))
    simulate_crash_before_commit(spark, tmp_path)
    assert values(table.read(), "row_id", "id", "t", "update_id") == expected
    with pytest.raises(FileExistsError):
        table.create(table.read())


def test_refresh_handles_report_reassigned_to_another_vessel(spark, tmp_path):
    original_df = reports(
        spark,
        [
            (vessel, t, 0.0, 0.0)
            for vessel, t in [(1, 0), (1, 9), (2, 0), (3, 0), (3, 9)]
        ],
    )
    table = CleanTrackTable(spark, tmp_path, UNPROJECTED_SETTINGS)
    table.build(original_df)
    assert values(table.read(), "id") == [1, 1, 3, 3]
    for _ in range(2):
        table.refresh(original_df, updates(spark, (1, 1, (2, 9, 0.0, 0.0))))
        assert values(table.read(), "row_id", "id", "refreshed") == [
            (1, 2, True),
            (2, 2, True),
            (3, 3, False),
            (4, 3, False),
        ]


def test_backfill_resumes_and_reprocesses_only_uncommitted_days(spark, tmp_path):
    def make_timestamp(day, hour):
        return datetime.datetime(2024, 3, day, hour, tzinfo=datetime.UTC)

    arrivals = [(1, 0), (1, 23), (2, 0), (3, 1), (3, 2)]
    df = reports(
        spark,
        [
            (1, t, 0.0, 0.0, make_timestamp(*arrival))
            for t, arrival in enumerate(arrivals)
        ],
        ", received_at timestamp",
    )
    day1, day2, day3 = (datetime.date(2024, 3, day) for day in (1, 2, 3))
    archive = DailyArchive(spark, tmp_path, UNPROJECTED_SETTINGS)

    assert archive.backfill(df, max_days=2, days_per_job=1) == [day1, day2]
    assert archive.backfill(df) == [day3]
    simulate_crash_before_commit(spark, tmp_path)
    assert archive.finished_days() == {day1, day2}
    assert archive.backfill(df) == [day3]
    assert archive.backfill(df) == []
    stored_rows = values(archive.read(), "row_id", "delivery_day", "dt")
    assert stored_rows == [(0, day1, None), (1, day1, 1), (3, day3, None), (4, day3, 1)]


def test_incremental_refreshes_match_single_refresh_and_clean_only_affected_vessels(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "MIN_LAYERS_TO_MERGE", 3)
    original_df = reports(
        spark, [(vessel, t, 0.0, 0.0) for vessel in range(5) for t in range(3)]
    )
    first_batch = [(1, 0, None), (2, 3, (2, 7, 0.0, 0.0)), (6, 12, (4, 9, 0.0, 0.0))]
    # One report is reassigned from vessel 2 to 3, and a late delete has already been superseded.
    second_batch = [(4, 3, (3, 7, 0.0, 0.0)), (5, 12, None)]
    incremental_table, reference_table = (
        CleanTrackTable(spark, tmp_path / name, UNPROJECTED_SETTINGS) for name in "ab"
    )
    incremental_table.build(original_df)
    reference_table.build(original_df)

    batches = (first_batch, second_batch, first_batch)
    assert [
        incremental_table.refresh(original_df, updates(spark, *batch))
        for batch in batches
    ] == [4, 2, 0]
    reference_table.refresh(original_df, updates(spark, *first_batch, *second_batch))
    assert_same_table(
        incremental_table.read().toArrow(), reference_table.read().toArrow()
    )
    assert values(incremental_table.read(), "row_id") == list(range(1, 15))


def test_compacts_small_layers_without_rewriting_large_layer(spark, tmp_path):
    folder = layers.LayeredFolder(spark, tmp_path)
    folder.add("", rows=layers.TableChange(spark.range(100, 100_000)))
    (large_layer,) = folder.layers("rows")
    for i in range(20):
        folder.add("", rows=layers.TableChange(spark.range(i, i + 1, numPartitions=1)))
    assert folder.layers("rows")[0] == large_layer
    assert len(folder.layers("rows")) <= layers.MIN_LAYERS_TO_MERGE
    assert values(folder.read("rows").where("id <= 100"), "id") == [*range(20), 100]


def test_compacts_accumulated_changes_into_base_table(spark, tmp_path):
    table = ReportTable(spark, tmp_path)
    table.create(reports(spark, [(1, 0, 0.0, 0.0)]))
    for i in (1, 2):
        table.merge(updates(spark, (i, i, (1, i, 0.0, 0.0))))
    assert values(layers.LayeredFolder(spark, tmp_path).read("changes"), "row_id") == [
        2
    ]
    assert values(table.read(), "row_id") == [0, 1, 2]

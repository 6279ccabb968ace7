"""Tests that replays use few micro-batches and resumed jobs do not reprocess earlier batches."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import (
    assert_same_table,
    executed_plans,
    frame,
    discover_jobs_with_sql,
    run_sql,
    values,
)
from tests.test_streaming import SCHEMA, START_EPOCH, StreamHarness, make_report
from wakeline.session import session_settings
from wakeline.streaming import cleaning, ingest, monitors
from wakeline.streaming.replay import (
    MAX_MICRO_BATCH_ROWS_CONF,
    MIN_MICRO_BATCHES,
    replay,
    replay_table,
)


@pytest.fixture(autouse=True)
def one_partition(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


def list_state_changelogs(folder):
    """List the state store changelog files, which must be replayed on restart."""
    return list(folder.rglob("*.changelog"))


def test_streaming_cleaning_buffers_only_reports_a_duplicate_may_replace(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, cleaning.StreamingCleaning)

    def get_buffered_row_ids():
        return values(harness.job()._batches.read("held"), "row_id")

    harness.send(
        make_report(9, 1, -1, None), make_report(5, 1, 0), make_report(6, 2, 3600)
    )
    assert get_buffered_row_ids() == [5, 6]
    # The second report arrives out of order, after its event time has been finalized.
    harness.send(make_report(4, 1, 0, delay=3600), make_report(3, 1, -1))
    assert get_buffered_row_ids() == [4, 6]
    assert not harness.job()._batches.layers("carried")
    assert not (tmp_path / "job/progress/results/state").exists()


def test_deduplication_resumes_from_a_snapshot(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, cleaning.StreamingDeduplication)
    harness.send(make_report(5, 1, 0), more_follows=True)
    harness.send(make_report(4, 1, 0, delay=60), make_report(6, 1, 9000))
    assert values(harness.job().read(), "row_id", "n_copies") == [(4, 2)]
    assert not list_state_changelogs(tmp_path)


def test_zone_occupancy_resumes_from_a_snapshot(spark, tmp_path):
    schema = "zone_id bigint, limit_knots double, ring array<struct<lon: double, lat: double>>"
    zones = frame(spark, [(7, None, [(-1, -1), (1, -1), (0, 1)])], schema)
    harness = StreamHarness(
        spark, tmp_path, partial(monitors.ZoneOccupancy, zones=zones)
    )
    harness.send(make_report(0, 1, 0), make_report(1, 2, 0), more_follows=True)
    harness.send(make_report(2, 1, 60), make_report(3, 1, 9000))
    assert values(harness.job().read(), "zone_id", "n_reports", "n_vessels") == [
        (7, 3, 2)
    ]
    assert not list_state_changelogs(tmp_path)


def test_file_listing_task_count_does_not_grow_with_file_count(spark, tmp_path):
    sc = spark.sparkContext
    n_files = 40 + sc.defaultParallelism
    for i in range(n_files):
        (tmp_path / f"inbox/{i}").mkdir(parents=True)
        # Write a synthetic input file.
        (tmp_path / f"inbox/{i}/drop.csv").write_text(f"shipid,t,lon,lat\n7,{i},0,0\n")
    queries = []

    class FileDropIngestSpy(ingest.FileDropIngest):
        def start(self, **trigger):
            queries.extend(super().start(**trigger))
            return queries

    job = FileDropIngestSpy(spark, f"{tmp_path}/inbox", tmp_path / "job")
    job.catch_up()
    assert values(job.read(), "t") == list(range(n_files))
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(queries[0].runId))
    stages = filter(
        None, (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    )
    assert max(stage.numTasks for stage in stages) < n_files


def test_feed_health_resumes_from_a_snapshot(spark, tmp_path):
    def make_job(source, folder):
        return monitors.FeedHealth(source.withColumn("station_id", F.col("id")), folder)

    harness = StreamHarness(spark, tmp_path, make_job)
    harness.send(make_report(0, 1, 0), more_follows=True)
    harness.send(make_report(1, 1, 1, None), make_report(2, 1, 9000))
    assert values(harness.job().read(), "n_reports", "n_no_position") == [(2, 1)] * 4
    assert not list_state_changelogs(tmp_path)


def test_leg_sessions_resume_from_a_snapshot(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, monitors.LegSessions)
    harness.send(make_report(0, 1, 0), more_follows=True)
    harness.send(make_report(1, 1, 60), make_report(2, 1, 9000))
    assert values(harness.job().read(), "start_t", "end_t", "n_reports") == [
        (START_EPOCH, START_EPOCH + 60, 2)
    ]
    assert not list_state_changelogs(tmp_path)


def test_archive_with_few_tasks_per_core_uses_minimum_micro_batches(spark, tmp_path):
    n_rows = 40_000 * spark.sparkContext.defaultParallelism
    id_col = F.col("id")
    fields = (id_col, id_col % 5, id_col, *[F.lit(0)] * 3, F.timestamp_seconds(id_col))
    archive = spark.range(n_rows).select(
        F.struct(*fields).cast(f"struct<{SCHEMA}>").alias("r")
    )
    time_ranges = []

    def write_batch(batch_df):
        time_ranges.append(batch_df.agg(F.min("t"), F.max("t")).first())
        batch_df.write.mode("append").parquet(f"{tmp_path}/inbox")

    job = StreamHarness(spark, tmp_path, monitors.LatestPositions).job()
    latest = replay(archive.select("r.*"), F.col("received_at"), write_batch, job)
    assert values(latest, "t", "n_reports") == [
        (t, n_rows // 5) for t in range(n_rows - 5, n_rows)
    ]
    assert len(time_ranges) == MIN_MICRO_BATCHES
    assert [first for first, _ in time_ranges] == [
        0,
        *(last + 1 for _, last in time_ranges[:-1]),
    ]


def capture_archive_write_plans(spark, name, folder):
    """Run the named job, check it against SQL, and return the plans that wrote archived reports."""
    job, reference_sql = discover_jobs_with_sql()[name]
    data_dir = write_tables(folder, generate_edge_case_rows())
    with executed_plans(spark) as plans:
        result_df = job(spark, str(data_dir))
    assert_same_table(result_df.toArrow(), run_sql(reference_sql, data_dir))
    write_plans = [
        plan for plan in plans if "WriteFiles" in plan and "Aggregate" not in plan
    ]
    return [plan for plan in write_plans if "shipid" in plan]


def test_zone_occupancy_writes_the_archive_once_without_sorting_it(spark, tmp_path):
    (plan,) = capture_archive_write_plans(spark, "stream_zone_occupancy", tmp_path)
    assert "Sort" not in plan


def test_rows_with_equal_sort_keys_share_a_micro_batch_across_files(spark, tmp_path):
    archive = frame(spark, [make_report(n, 1, n % 2) for n in range(12)], SCHEMA)
    batch_times = []

    def record_batch(batch_df):
        batch_times.append(values(batch_df, "t"))

    job = StreamHarness(spark, tmp_path, monitors.LatestPositions).job()
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        replay(archive, F.col("received_at"), record_batch, job)
    assert batch_times == [[START_EPOCH] * 6, [START_EPOCH + 1] * 6, []]


def test_feed_health_replay_skips_dictionary_encoding_for_wide_numeric_columns(spark):
    rows = [(*make_report(n, 1, n % 2), 5, "HOME") for n in range(200)]
    archive = frame(spark, rows, f"{SCHEMA}, station_id bigint, destination string")
    input_dirs = []

    def make_job(source, folder):
        input_dirs.append(Path(folder).with_name("inbox"))
        return monitors.FeedHealth(source, folder)

    assert (
        values(replay_table(archive, F.col("received_at"), make_job), "n_reports")
        == [200] * 4
    )
    row_groups = [
        pq.read_metadata(path).row_group(0) for path in input_dirs[0].glob("*.parquet")
    ]
    columns = [
        group.column(i) for group in row_groups for i in range(group.num_columns)
    ]
    dictionary_encoded = {
        column.path_in_schema for column in columns if column.has_dictionary_page
    }
    assert dictionary_encoded == {"nav_status", "destination"}


def test_leg_sessions_write_the_archive_once(spark, tmp_path):
    assert len(capture_archive_write_plans(spark, "stream_leg_sessions", tmp_path)) == 1


def test_open_legs_stay_in_state_but_are_not_counted_during_catch_up(spark, tmp_path):
    queries = []

    class LegSessionsSpy(monitors.LegSessions):
        def start(self, **trigger):
            queries.extend(super().start(**trigger))
            return queries[-1:]

    harness = StreamHarness(spark, tmp_path, LegSessionsSpy)
    harness.send(make_report(0, 1, 0), make_report(1, 2, 0), more_follows=True)
    frame(spark, [make_report(2, 1, 60)], SCHEMA).write.mode("append").parquet(
        f"{tmp_path}/inbox"
    )
    (active_query,) = harness.job().start()
    active_query.processAllAvailable()
    active_query.stop()
    assert [
        query.recentProgress[0].stateOperators[0].numRowsTotal for query in queries
    ] == [0, 2]
    harness.job().finish()
    assert values(harness.job().read(), "id", "n_reports") == [(1, 2), (2, 1)]


def test_latest_positions_do_not_shuffle_the_archive(spark, tmp_path):
    (plan,) = capture_archive_write_plans(spark, "stream_latest_positions", tmp_path)
    assert "Exchange" not in plan


@pytest.mark.parametrize("n_rows", [0, 95])
def test_unordered_replay_limits_batch_size_and_delivers_every_row(spark, n_rows):
    archive = frame(
        spark, [make_report(n, 1, -n) for n in range(n_rows)], SCHEMA
    ).coalesce(2)
    batch_sizes = []

    class LatestPositionsSpy(monitors.LatestPositions):
        def _upsert(self, batch_df, batch_id):
            batch_sizes.append(batch_df.count())
            super()._upsert(batch_df, batch_id)

    with session_settings(spark, {MAX_MICRO_BATCH_ROWS_CONF: "20"}):
        latest = replay_table(archive, None, LatestPositionsSpy)
    assert values(latest, "row_id", "n_reports") == ([(0, n_rows)] if n_rows else [])
    assert sum(batch_sizes) == n_rows
    assert all(size <= 20 for size in batch_sizes)

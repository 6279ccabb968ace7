"""Test streaming jobs at late-data boundaries, restarting from the checkpoint after each batch."""

import datetime
import re
from functools import cache, partial

from pyspark.sql import functions as F

from tests.support import REPORTS_SCHEMA, executed_plans, frame, values
from wakeline import CleaningSettings
from wakeline.session import session_settings
from wakeline.sources import layers
from wakeline.sources.versions import VersionedFolder, ensure_folder
from wakeline.streaming.cleaning import StreamingCleaning, StreamingDeduplication
from wakeline.streaming.ingest import FileDropIngest
from wakeline.streaming.job import TRACK_STATE_ROWS_CONF
from wakeline.streaming.monitors import LatestPositions, LegSessions
from wakeline.streaming.replay import MAX_MICRO_BATCH_ROWS_CONF, replay

SCHEMA = f"{REPORTS_SCHEMA}, nav_status int, received_at timestamp"
START_EPOCH = 1_700_000_000


def make_report(row_id, vessel, t, x=0.0, delay=0):
    received_at = datetime.datetime.fromtimestamp(START_EPOCH + t + delay, datetime.UTC)
    return row_id, vessel, START_EPOCH + t, x, 0.0, 0, received_at


class StreamHarness:
    def __init__(self, spark, folder, make_job):
        self.spark = spark
        self.folder = folder
        self.make_job = make_job
        (folder / "inbox").mkdir()

    def job(self):
        source_df = self.spark.readStream.schema(SCHEMA).parquet(f"{self.folder}/inbox")
        return self.make_job(source_df, self.folder / "job")

    def send(self, *rows, more_follows=False):
        frame(self.spark, rows, SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.folder}/inbox"
        )
        self.job().catch_up(more_follows)


def delete_last_commit(job_folder, query_name):
    """Force a replay of the last batch, as after a crash between sink write and checkpoint."""
    commits_dir = job_folder / "progress" / query_name / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_deduplication_keeps_lowest_row_id_at_max_allowed_delay(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, StreamingDeduplication)
    harness.send(
        make_report(5, 1, 0, 1.0),
        make_report(6, 2, 3600),
        make_report(7, 2, 9000, delay=-5400),
    )
    harness.send(
        make_report(4, 1, 0, None, delay=3600),
        make_report(3, 1, 0, delay=3600.001),
        make_report(8, 2, 3700),
    )
    assert values(harness.job().read(), "row_id", "lon", "n_copies") == [(4, None, 2)]
    harness.job().finish()
    assert values(harness.job().read(), "row_id") == [4, 6, 8]
    assert values(harness.job().untimely(), "row_id") == [3, 7]


def test_delayed_report_merges_two_leg_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, LegSessions)
    harness.send(make_report(0, 1, 0), make_report(1, 1, 3600), make_report(2, 2, 5400))
    harness.send(make_report(3, 1, 1800, delay=3600), make_report(4, 1, 5401))
    harness.job().finish()
    legs = values(harness.job().read(), "id", "start_t", "end_t", "n_reports")
    assert [
        (vessel, start - START_EPOCH, end - START_EPOCH, n)
        for vessel, start, end, n in legs
    ] == [
        (1, 0, 3600, 3),
        (1, 5401, 5401, 1),
        (2, 5400, 5400, 1),
    ]


def test_streaming_cleaning_scans_flagged_batch_once_per_table(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        partial(StreamingCleaning, settings=CleaningSettings(min_rows=1)),
    )
    with executed_plans(spark) as plans:
        harness.send(
            make_report(0, 1, 0),
            make_report(1, 1, 60),
            make_report(2, 1, 120, 9.0),
            make_report(3, 1, 9000),
        )
    assert values(harness.job().read(), "row_id") == [0, 1]
    (udf_plan,) = [plan for plan in plans if "ArrowEvalPython" in plan]
    assert "Window" in udf_plan
    scans = re.findall(r"Scan ExistingRDD\[.*_not_fast.*", "".join(plans))
    full_batch_scans = [scan for scan in scans if "_share" not in scan]
    assert len(full_batch_scans) == 2
    assert "prev_" not in "".join(scans)


def test_streaming_cleaning_does_not_reread_intermediate_results(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        partial(StreamingCleaning, settings=CleaningSettings(min_rows=1)),
    )
    harness.job = cache(harness.job)
    harness.send(make_report(0, 1, 0), make_report(1, 1, 2000), make_report(2, 1, 9000))
    with executed_plans(spark) as plans:
        harness.send(make_report(3, 1, 9060), make_report(4, 1, 20000))
    assert values(harness.job().read(), "row_id", "leg_seq") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    plan_text = "".join(plan for plan in plans if "EventTimeWatermark" not in plan)
    assert len(re.findall(r"FileScan parquet \[[^\]]*event_time", plan_text)) == 1
    assert "partial_collect_set" not in plan_text
    assert "rangepartitioning" not in plan_text
    assert not re.search(r"Scan ExistingRDD\[.*_share", plan_text)


def test_latest_positions_ignore_older_reports_and_replayed_batches(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, LatestPositions)
    harness.send(
        make_report(5, 1, 100), make_report(6, 2, 100), make_report(7, 2, 200, None)
    )
    harness.send(
        make_report(8, 1, 50, delay=90000),
        make_report(4, 2, 100),
        make_report(9, None, 0),
    )
    delete_last_commit(tmp_path / "job", "positions")
    harness.job().finish()
    assert values(harness.job().read(), "id", "row_id", "n_reports") == [
        (1, 5, 2),
        (2, 4, 2),
    ]


def test_ingests_each_file_exactly_once(spark, tmp_path):
    def make_job():
        return FileDropIngest(spark, f"{tmp_path}/inbox", tmp_path / "job")

    assert make_job().read().isEmpty()
    for name in ("first.csv", "resent.csv"):
        # A synthetic input file with one malformed line.
        (tmp_path / "inbox" / name).write_text("shipid,t,lon,lat\n7,1,0,0\nbroken\n")
        make_job().catch_up()
        delete_last_commit(tmp_path / "job", "loaded")
    make_job().finish()
    assert values(make_job().read(), "file_name", "id") == [
        ("first.csv", "7"),
        ("resent.csv", "7"),
    ]
    assert (
        values(make_job().quarantined(), "line_no", "reason")
        == [(2, "field_count")] * 2
    )


def read_latest_version(spark, folder, table_name):
    return spark.read.parquet(
        f"{VersionedFolder(spark, folder).current().path}/{table_name}"
    )


def test_single_vessel_batch_upserts_one_position(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, LatestPositions)
    harness.send(*(make_report(vessel, vessel, 0) for vessel in range(50)))
    harness.send(make_report(99, 7, 60))
    assert values(
        read_latest_version(spark, tmp_path / "job/positions", "rows"), "id"
    ) == [7]
    assert values(harness.job().read(), "row_id", by="id") == [
        *range(7),
        99,
        *range(8, 50),
    ]


def test_single_vessel_batch_writes_only_its_own_state(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        partial(StreamingCleaning, settings=CleaningSettings(min_rows=1)),
    )
    harness.send(
        *(make_report(vessel, vessel, 0) for vessel in range(50)),
        make_report(99, 7, 9000),
    )
    harness.job().finish()
    assert values(
        read_latest_version(spark, tmp_path / "job/cleaned", "carried"), "id"
    ) == [7]
    assert values(harness.job().read(), "row_id", "leg_seq") == [(7, 0), (99, 1)]


def test_single_vessel_batch_reads_only_its_state_bucket(spark, tmp_path):
    state_dfs = []

    class MonitoredCleaning(StreamingCleaning):
        def _carried(self, buckets):
            state_dfs.append(super()._carried(buckets))
            return state_dfs[-1]

    harness = StreamHarness(
        spark,
        tmp_path,
        partial(MonitoredCleaning, settings=CleaningSettings(min_rows=1)),
    )
    harness.send(
        *(make_report(vessel, vessel, 0) for vessel in range(30_000)),
        make_report(-1, 7, 9000),
    )
    harness.job().finish()
    assert values(harness.job().read(), "row_id", "leg_seq") == [(-1, 1), (7, 0)]
    assert len(state_dfs[-1].collect()) < 5
    scan = state_dfs[-1]._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2000


class MonitoredDeduplication(StreamingDeduplication):
    started = ()

    def start(self, **trigger):
        queries = super().start(**trigger)
        self.started = (*self.started, *queries)
        return queries

    def peak_state(self):
        batches = (batch for query in self.started for batch in query.recentProgress)
        states = (state for batch in batches for state in batch.stateOperators)
        return max(state.numRowsTotal + state.numRowsRemoved for state in states)


def test_replay_state_does_not_grow_with_archive_size(spark, tmp_path):
    peak_state_rows = []
    for n_rows in (300, 700):
        archive_df = frame(
            spark, [make_report(n, n % 5, 600 * n) for n in range(n_rows)], SCHEMA
        )
        input_dir = ensure_folder(spark, f"{tmp_path}/inbox{n_rows}")
        job = MonitoredDeduplication(
            spark.readStream.schema(SCHEMA).parquet(input_dir), f"{input_dir}-job"
        )

        def write_batch(batch_df, input_dir=input_dir):
            batch_df.write.mode("append").parquet(input_dir)

        with session_settings(
            spark, {MAX_MICRO_BATCH_ROWS_CONF: "100", TRACK_STATE_ROWS_CONF: "true"}
        ):
            assert (
                replay(archive_df, F.col("received_at"), write_batch, job).count()
                == n_rows
            )
        peak_state_rows.append(job.peak_state())
    assert peak_state_rows[1] <= 1.1 * peak_state_rows[0] < 250


def test_deduplication_looks_up_each_key_once_per_batch(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, MonitoredDeduplication)
    harness.job = cache(harness.job)
    rows = [make_report(n, n, 0) for n in range(500)]
    dirty_rows = [
        rows[0],
        make_report(-1, 1, 0, None),
        make_report(600, None, 0),
        (601, 2, None, *rows[0][3:]),
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        for batch in (rows, [], dirty_rows):
            harness.send(*batch, more_follows=True)
        harness.job().finish()

    deduplicated_rows = values(harness.job().read(), "row_id", "lon", "n_copies")
    assert deduplicated_rows == [
        (-1, None, 2),
        (0, 0.0, 2),
        *((n, 0.0, 1) for n in range(2, 500)),
    ]
    assert values(harness.job().untimely(), "row_id") == [600, 601]
    batches = (
        batch for query in harness.job().started for batch in query.recentProgress
    )
    states = [state for batch in batches for state in batch.stateOperators]
    assert sum(state.numRowsRemoved for state in states) == len(rows)
    assert sum(state.customMetrics["rocksdbGetCount"] for state in states) < 1.1 * len(
        rows
    )

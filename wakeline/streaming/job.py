"""Base classes for streaming jobs: output storage, checkpointing and end-of-stream flushing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wakeline.functions.ais import MAX_DELAY_SECONDS
from wakeline.functions.times import DAY_SECONDS, delay_seconds
from wakeline.operators.normalize import has_id_and_time
from wakeline.session import session_settings
from wakeline.sources.versions import VersionedFolder, ensure_folder

EVENT_TIME = "event_time"
# The initial watermark is 1970, and Spark drops rows at or before it. To keep rows from clocks
# that were reset, event times are shifted by this whole-day offset so they count from year 1.
_EPOCH_SHIFT_S = 719_162 * DAY_SECONDS
_MAX_EVENT_TIME_S = 10**12
_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
# Keep state on local disk instead of the heap, so a burst of reports cannot OOM an executor.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
_CHANGELOG_CHECKPOINTING_CONF = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_COMPACT_ON_COMMIT_CONF = "spark.sql.streaming.stateStore.rocksdb.compactOnCommit"
TRACK_STATE_ROWS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def is_on_time() -> Column:
    """Check that a report has an ID and a timestamp, and arrived within ``MAX_DELAY_SECONDS``."""
    return has_id_and_time() & delay_seconds().between(0, MAX_DELAY_SECONDS)


def window_start() -> Column:
    """Return the start of an ``event_time`` aggregation ``window`` in epoch seconds."""
    return F.unix_seconds("window.start") - _EPOCH_SHIFT_S


class StreamingJob(ABC):
    """Streaming queries over one ``source``, with output and checkpoints stored under ``folder``.

    A new instance on the same folder resumes where the previous one stopped, with exactly-once
    semantics.
    """

    def __init__(self, source: DataFrame, folder: str) -> None:
        self.source = source
        self.folder = str(folder)
        self.spark = source.sparkSession

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's configured stream writers, keyed by query name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results written so far."""

    def start(self, **trigger: Any) -> list[StreamingQuery]:
        """Start the queries, forwarding any keyword arguments to ``DataStreamWriter.trigger``."""
        trigger = trigger or {"processingTime": "0 seconds"}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress/{name}"
            )
            for name, writer in self.writers().items()
        ]

    def catch_up(self, more_follows: bool = False) -> None:
        """Process all available data, then stop.

        Set ``more_follows`` if more data is about to arrive. This skips the trailing no-data
        micro-batch and leaves newly finalized results for the next batch to write.
        """
        with session_settings(
            self.spark, {_NO_DATA_BATCHES_CONF: str(not more_follows)}
        ):
            queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def finish(self) -> None:
        """Process the remaining data at the end of the stream, leaving nothing pending."""
        self.catch_up()

    def append_to(self, table_name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends to the Parquet table ``table_name``."""
        return df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{table_name}"
        )

    def stored(self, table_name: str, schema: StructType) -> DataFrame:
        """Read a table written by :meth:`append_to`."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table_name}")


class WatermarkedJob(StreamingJob):
    """A stateful job that emits results only once the watermark has finalized them.

    Its source must deliver reports in ``received_at`` order.
    """

    def start(self, **trigger: Any) -> list[StreamingQuery]:
        """Start the queries with the RocksDB state store.

        Long-running queries use changelog checkpointing, with snapshots taken in the background.
        One-shot queries stop before a snapshot is taken, so each restart would replay the entire
        changelog. They checkpoint a compacted snapshot of the current state instead.
        """
        is_one_shot = bool(trigger.get("availableNow") or trigger.get("once"))
        checkpoint_config = (
            {_CHANGELOG_CHECKPOINTING_CONF: "false", _COMPACT_ON_COMMIT_CONF: "true"}
            if is_one_shot
            else {_CHANGELOG_CHECKPOINTING_CONF: "true"}
        )
        with session_settings(self.spark, _ROCKSDB_STATE_CONFIG | checkpoint_config):
            return super().start(**trigger)

    def finish(self) -> None:
        """Flush all pending results by advancing the watermark with a far-future sentinel row."""
        self.catch_up(more_follows=True)
        max_event_time = F.timestamp_seconds(F.lit(_MAX_EVENT_TIME_S))
        sentinel_df = self.spark.range(1, numPartitions=1).select(
            max_event_time.alias(EVENT_TIME)
        )
        sentinel_df.write.mode("append").parquet(self._clock_folder())
        self.catch_up()

    def watermarked(
        self, df: DataFrame, epoch_seconds: Column, max_delay_s: int
    ) -> DataFrame:
        """Add ``event_time`` from ``epoch_seconds``, with a watermark :meth:`finish` can advance.

        The sentinel row is unioned into the stream with nulls in all other columns. The watermark
        never passes its event time, so it never appears in the output.
        """
        events_df = df.withColumn(
            EVENT_TIME, F.timestamp_seconds(epoch_seconds + _EPOCH_SHIFT_S)
        )
        # The nulls must come from a scan, not literals. Otherwise, in a sentinel-only batch, Spark
        # would infer that the rows emitted from state are null too, and optimize joins away.
        sentinel_df = self.spark.readStream.schema(events_df.schema).parquet(
            self._clock_folder()
        )
        # A row exactly on the watermark counts as late, so add one second to the delay threshold.
        return events_df.union(sentinel_df).withWatermark(
            EVENT_TIME, f"{max_delay_s + 1} seconds"
        )

    def by_time_of_fix(self, on_time_df: DataFrame) -> DataFrame:
        """Apply :meth:`watermarked` on ``t`` to rows that are known to be on time."""
        return self.watermarked(on_time_df, F.col("t"), MAX_DELAY_SECONDS)

    def _clock_folder(self) -> str:
        return ensure_folder(self.spark, f"{self.folder}/clock")


class AggregatingJob(WatermarkedJob):
    """A job that appends the output of one streaming aggregation to its ``results`` table."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the stream of finalized aggregates."""

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"results": self.append_to("results", self.results())}

    def read(self) -> DataFrame:
        return self.stored("results", self.results().schema)


def is_batch_committed(batch_id: int, versions: VersionedFolder) -> bool:
    """Check whether a batch is already committed to ``versions``, whose tags are batch IDs.

    Spark may rerun a micro-batch after a restart.
    """
    current_version = versions.current()
    return current_version is not None and int(current_version.tag) >= batch_id

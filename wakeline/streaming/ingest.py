"""Streaming ingestion of CSV files from a watched drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wakeline.operators.normalize import project_mercator
from wakeline.scaling.workspace import materialize
from wakeline.session import session_settings
from wakeline.sources import feed
from wakeline.sources.drops import number_lines, scan_drops
from wakeline.sources.layers import TableChange, LayeredFolder
from wakeline.sources.versions import ensure_folder
from wakeline.streaming.job import StreamingJob, is_batch_committed

_REPORTS_SCHEMA = (
    "file_name string, id string, t bigint, lon double, lat double, x double, y double"
)
_QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, raw_line string"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class FileDropIngest(StreamingJob):
    """Ingests each new file once, using its own header. Files must be complete when they appear.

    A micro-batch's valid reports and quarantined lines are committed together.
    """

    def __init__(self, spark: SparkSession, drop_folder: str, folder: str) -> None:
        super().__init__(
            scan_drops(spark, ensure_folder(spark, drop_folder), streaming=True), folder
        )
        self._batches = LayeredFolder(spark, f"{self.folder}/loaded")

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"loaded": self.source.writeStream.foreachBatch(self._load)}

    def catch_up(self, more_follows: bool = False) -> None:
        """Process available files, limiting file listing to one task per core.

        By default Spark runs one task per file, including files already ingested, and each task
        reports back to the driver.
        """
        n_cores = self.spark.sparkContext.defaultParallelism
        with session_settings(self.spark, {_LISTING_PARALLELISM_CONF: str(n_cores)}):
            super().catch_up(more_follows)

    def read(self) -> DataFrame:
        return self._batches.read("reports", _REPORTS_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return the lines that could not be loaded."""
        return self._batches.read("quarantine", _QUARANTINE_SCHEMA)

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(batch_id, self._batches):
            return
        parsed_df = materialize(feed.parse_lines(number_lines(batch_df)))
        reports_df = project_mercator(feed.accepted(parsed_df)).select(
            StructType.fromDDL(_REPORTS_SCHEMA).names
        )
        rejected_df = feed.refused(parsed_df)
        self._batches.add(
            str(batch_id),
            reports=TableChange(reports_df),
            quarantine=TableChange(rejected_df),
        )

"""Streaming views of the feed: legs, station health, zone occupancy and last known positions."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wakeline.functions.ais import MAX_DELAY_SECONDS
from wakeline.functions.geo import is_valid_position, wrap_lon
from wakeline.functions.times import MICROS_PER_SECOND, delay_seconds
from wakeline.operators.normalize import has_id_and_time
from wakeline.operators.zones import ZoneIndex
from wakeline.session import session_settings
from wakeline.settings import LEG_GAP
from wakeline.sources.layers import TableChange, LayeredFolder
from wakeline.streaming.job import (
    TRACK_STATE_ROWS_CONF,
    EVENT_TIME,
    AggregatingJob,
    StreamingJob,
    is_batch_committed,
    is_on_time,
    window_start,
)

_MERGE_LOCAL_SESSIONS_CONF = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


class LegSessions(AggregatingJob):
    """Sessionizes each vessel's reports into legs, emitting a leg once its window closes."""

    def __init__(self, source: DataFrame, folder: str, leg_gap: int = LEG_GAP) -> None:
        super().__init__(source, folder)
        self.leg_gap = leg_gap

    def results(self) -> DataFrame:
        reports_df = self.by_time_of_fix(
            self.source.where(is_on_time() & is_valid_position())
        )
        return (
            reports_df.groupBy(
                "id", F.session_window(EVENT_TIME, f"{self.leg_gap} seconds")
            )
            .agg(
                F.min("t").alias("start_t"),
                F.max("t").alias("end_t"),
                F.count("*").alias("n_reports"),
            )
            .drop("session_window")
        )

    def start(self, **trigger: Any) -> list[StreamingQuery]:
        """Start with map-side session merging to reduce the shuffle for high-volume vessels."""
        with session_settings(self.spark, {_MERGE_LOCAL_SESSIONS_CONF: "true"}):
            return super().start(**trigger)

    def catch_up(self, more_follows: bool = False) -> None:
        """Process available data with state row tracking off, saving a lookup per state update.

        The row count is only used in Spark's progress metrics. Long-running queries still track it.
        """
        with session_settings(self.spark, {TRACK_STATE_ROWS_CONF: "false"}):
            super().catch_up(more_follows)


class FeedHealth(AggregatingJob):
    """Counts total, invalid and late reports per station in 1-hour windows sliding by 15 minutes."""

    def results(self) -> DataFrame:
        reports_df = self.source.where(F.col("station_id").isNotNull())
        error_conditions = {
            "n_no_id_or_time": ~has_id_and_time(),
            "n_no_position": ~is_valid_position(),
            "n_late": delay_seconds() > MAX_DELAY_SECONDS,
        }
        return (
            self.watermarked(
                reports_df,
                F.floor(F.unix_micros("received_at") / MICROS_PER_SECOND),
                max_delay_s=0,
            )
            .groupBy("station_id", F.window(EVENT_TIME, "1 hour", "15 minutes"))
            .agg(
                F.count("*").alias("n_reports"),
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in error_conditions.items()
                ),
            )
            .select(
                "station_id",
                F.timestamp_seconds(window_start()).alias("window_start"),
                "n_reports",
                *error_conditions,
            )
        )


class ZoneOccupancy(AggregatingJob):
    """Counts reports and distinct vessels per zone in 1-hour tumbling windows."""

    def __init__(self, source: DataFrame, folder: str, zones: DataFrame) -> None:
        super().__init__(source, folder)
        self.zones = ZoneIndex.of(zones)

    def results(self) -> DataFrame:
        valid_df = self.source.where(is_on_time() & is_valid_position())
        in_zone_df = self.zones.join(
            valid_df.select("id", "t", wrap_lon("lon").alias("lon"), "lat")
        )
        # Streaming does not support exact distinct counts, so aggregate in two stages.
        return (
            self.by_time_of_fix(in_zone_df)
            .groupBy("zone_id", "id", F.window(EVENT_TIME, "1 hour"))
            .agg(F.count("*").alias("n_reports"))
            .groupBy("zone_id", "window")
            .agg(F.sum("n_reports").alias("n_reports"), F.count("*").alias("n_vessels"))
            .select(
                "zone_id", window_start().alias("hour_start"), "n_reports", "n_vessels"
            )
        )


class LatestPositions(StreamingJob):
    """Maintains a table of each vessel's latest valid report, regardless of arrival order.

    Each micro-batch upserts one row per vessel it contains and leaves other vessels untouched.
    """

    DETAILS = ("row_id", "t", "lon", "lat", "nav_status")

    def __init__(self, source: DataFrame, folder: str) -> None:
        super().__init__(source, folder)
        self._table = LayeredFolder(self.spark, f"{self.folder}/positions")
        self._candidates = source.where(has_id_and_time() & is_valid_position()).select(
            "id", *self.DETAILS, F.lit(1).cast("bigint").alias("n_reports")
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"positions": self._candidates.writeStream.foreachBatch(self._upsert)}

    def read(self) -> DataFrame:
        return self._per_vessel(self._table.read("rows", self._candidates.schema))

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(batch_id, self._table):
            self._table.add(
                str(batch_id),
                rows=TableChange(self._per_vessel(batch_df), self._per_vessel),
            )

    def _per_vessel(self, df: DataFrame) -> DataFrame:
        ordering_key = F.struct("t", F.bitwise_not("row_id"))
        latest_df = df.groupBy("id").agg(
            F.max_by(F.struct(*self.DETAILS), ordering_key).alias("latest"),
            F.sum("n_reports").alias("n_reports"),
        )
        return latest_df.select("id", "latest.*", "n_reports")

"""Streaming deduplication and cleaning. Late reports are routed to a separate table."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wakeline.functions.ais import MAX_DELAY_SECONDS
from wakeline.functions.times import MICROS_PER_SECOND
from wakeline.operators.dedup import count_duplicates
from wakeline.operators.legs import add_legs, is_long_enough
from wakeline.operators.normalize import has_position, position_columns
from wakeline.operators.speed_filter import flag_speed_outliers, build_speed_rules
from wakeline.operators.steps import STEP_COLUMNS, add_steps
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.skew import join_lookup, get_task_count, get_sort_task_count
from wakeline.scaling.workspace import materialize, materialize_with_counts
from wakeline.session import session_settings
from wakeline.settings import DEFAULT_SETTINGS, CleaningSettings
from wakeline.sources.layers import TableChange, LayeredFolder
from wakeline.streaming.job import (
    TRACK_STATE_ROWS_CONF,
    EVENT_TIME,
    WatermarkedJob,
    is_batch_committed,
    is_on_time,
)

# State is bucketed by a hash of the vessel ID, so a micro-batch reads only the buckets it needs.
N_HASH_BUCKETS = 1 << 16
_BUCKET_COLUMN = "_share"
_DEDUP_KEYS = ("id", "t", EVENT_TIME)


class StreamingDeduplication(WatermarkedJob):
    """Deduplicates reports by vessel and timestamp, emitting each once the watermark passes it.

    ``dropDuplicates`` would keep whichever duplicate arrives first. Waiting for the watermark
    keeps the one with the lowest ``row_id``, matching the batch pipeline. The output contains the
    standard report columns plus any ``extra_columns`` from the source.
    """

    def __init__(
        self, source: DataFrame, folder: str, extra_columns: Sequence[str] = ()
    ) -> None:
        super().__init__(source, folder)
        self.columns = ["id", "t", "row_id", "lon", "lat", *extra_columns]

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "results": self._results_writer(),
            "untimely": self.append_to("untimely", self.source.where(~is_on_time())),
        }

    def read(self) -> DataFrame:
        return self.stored("results", self.first_copies().schema)

    def catch_up(self, more_follows: bool = False) -> None:
        """Process available data with state row tracking off, unless the session enables it.

        The row count is only used in Spark's progress metrics and costs two extra state store
        lookups per key: one before insertion and one before eviction.
        """
        track_state_rows = self.spark.conf.get(TRACK_STATE_ROWS_CONF, "false")
        with session_settings(self.spark, {TRACK_STATE_ROWS_CONF: track_state_rows}):
            super().catch_up(more_follows)

    def untimely(self) -> DataFrame:
        """Return the reports that failed the on-time check."""
        return self.stored("untimely", self.source.schema)

    def first_copies(self) -> DataFrame:
        """Return the deduplicated stream. Event times strictly increase across micro-batches."""
        return count_duplicates(self._timely(), _DEDUP_KEYS).drop(EVENT_TIME)

    def _timely(self) -> DataFrame:
        return self.by_time_of_fix(self.source.where(is_on_time()).select(self.columns))

    def _results_writer(self) -> DataStreamWriter:
        return self.append_to("results", self.first_copies())


def _share() -> Column:
    return F.pmod(F.hash("id"), F.lit(N_HASH_BUCKETS))


def _filter_latest_batch(state_df: DataFrame) -> DataFrame:
    batch_rank = F.rank().over(Window.partitionBy("id").orderBy(F.desc("_batch")))
    return state_df.withColumn("_age", batch_rank).where("_age = 1").drop("_age")


def _build_state_layer(state_df: DataFrame, max_rows: int) -> TableChange:
    """Range-partition state rows by bucket. Hashes are uniform, so no sampling is needed."""
    n_tasks = max(
        get_task_count(state_df.sparkSession, max_rows), get_sort_task_count(max_rows)
    )
    partition_id = (F.col(_BUCKET_COLUMN) / N_HASH_BUCKETS * n_tasks).cast("int")
    return TableChange(
        state_df.repartitionById(n_tasks, partition_id),
        lambda layers_df: _filter_latest_batch(layers_df).repartitionByRange(
            _BUCKET_COLUMN
        ),
        sorted_by=_BUCKET_COLUMN,
    )


class StreamingCleaning(StreamingDeduplication):
    """Cleans on-time reports, writing the same rows that the batch pipeline would keep.

    Each micro-batch runs through the batch operators, so skewed vessels are sliced as usual.
    It is first unioned with the *carried* state from each of its vessels' previous batch:

    * rows from the last ``leg_gap`` seconds with their filter flags, needed by the speed filter;
    * each vessel's last valid row, used to derive its next step and leg number;
    * all valid rows of a vessel that has not yet reached the minimum row count.

    State is sorted by a hash of the vessel ID, so the amount a batch reads depends on its own
    vessels rather than on the total number of vessels seen.

    Deduplicated rows that an on-time duplicate could still replace are buffered in a separate
    *held* table. Only the last hour of a batch is buffered, whereas the whole batch would pass
    through Spark's state store.
    """

    def __init__(
        self,
        source: DataFrame,
        folder: str,
        settings: CleaningSettings = DEFAULT_SETTINGS,
        extra_columns: Sequence[str] = (),
    ) -> None:
        if settings.min_rows_scope != "track" or settings.max_rows is not None:
            raise ValueError("live cleaning has no rules for the length of single legs")
        super().__init__(source, folder, extra_columns)
        self.settings = settings
        self._batches = LayeredFolder(self.spark, f"{self.folder}/cleaned")
        # Maximum event time of the buffered rows, cached once this instance has committed a batch.
        self._newest: int | None = None

    def _results_writer(self) -> DataStreamWriter:
        return self._timely().writeStream.foreachBatch(self._take_batch)

    def read(self) -> DataFrame:
        derived_columns = {name: F.lit(0.0) for name in STEP_COLUMNS} | {
            "leg_seq": F.lit(0).cast("bigint")
        }
        schema = self._points(self.first_copies()).withColumns(derived_columns).schema
        return self._batches.read("rows", schema)

    def _points(self, deduped_df: DataFrame) -> DataFrame:
        project = self.settings.project
        return (
            deduped_df.where(has_position(project))
            .withColumns(position_columns(project))
            .drop("n_copies")
        )

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(batch_id, self._batches):
            return
        finalized_df, pending_df, max_event_time = self._release(batch_df)
        points_df = self._points(finalized_df)
        changes = {}
        vessels_df, (latest_t, buckets_json) = materialize_with_counts(
            points_df.groupBy("id").agg(F.max("t").alias("t")),
            F.max("t").cast("double"),
            F.to_json(F.collect_set(_share())),
        )
        if buckets := json.loads(buckets_json):
            is_recent = F.col("t") >= latest_t - self.settings.leg_gap
            changes = self._clean(
                points_df, vessels_df.select("id"), buckets, is_recent, batch_id
            )
        self._batches.add(
            str(batch_id), held=TableChange(pending_df, replaces=True), **changes
        )
        self._newest = max_event_time

    def _release(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Deduplicate a batch and return the finalized rows, pending rows and maximum event time.

        The latest row is always pending, so the watermark can be recovered from the pending rows.
        """
        event_time_us = F.unix_micros(EVENT_TIME)
        delay_us = (MAX_DELAY_SECONDS + 1) * MICROS_PER_SECOND
        if self._batches.current() is not None:
            pending_df = self._batches.read("held")
            max_event_time = (
                self._newest or pending_df.agg(F.max(event_time_us)).first()[0] or 0
            )
            batch_df = batch_df.where(
                event_time_us > max_event_time - delay_us
            ).unionByName(pending_df)
        deduped_df, (max_event_time,) = materialize_with_counts(
            count_duplicates(batch_df, _DEDUP_KEYS), F.max(event_time_us)
        )
        is_final = event_time_us <= max_event_time - delay_us
        finalized_df = deduped_df.where(is_final)
        pending_df = deduped_df.where(~is_final)
        return (
            finalized_df.drop(EVENT_TIME),
            pending_df.drop("n_copies"),
            max_event_time,
        )

    def _carried(self, buckets: Sequence[int]) -> DataFrame:
        bucket_filter = f"{_BUCKET_COLUMN} IN ({', '.join(map(str, buckets))})"
        return self._batches.read("carried").where(bucket_filter).drop(_BUCKET_COLUMN)

    def _clean(
        self,
        points_df: DataFrame,
        vessels_df: DataFrame,
        buckets: Sequence[int],
        is_recent: Column,
        batch_id: int,
    ) -> dict[str, TableChange]:
        input_df = points_df.withColumn("written_leg", F.lit(None).cast("bigint"))
        if self._batches.layers("carried"):
            state_df = join_lookup(
                self._carried(buckets), vessels_df, ["id"], "left_semi"
            )
            input_df = input_df.unionByName(
                materialize(_filter_latest_batch(state_df).drop("_batch")), True
            )
        rules = build_speed_rules(self.settings)
        flag_column = rules[-1].name
        is_valid = F.col(flag_column)
        has_min_rows = F.col("long_enough")
        flagged_tracks = flag_speed_outliers(
            OrderedGroups.of(input_df, ["id"], ["t", "row_id"]), rules
        )
        state_columns = flagged_tracks.light.columns
        # Outliers that must be kept in state pass through as separate groups, so the flagged rows
        # are consumed only once and never need to be materialized.
        retained_tracks = flagged_tracks.where(
            is_valid | (~is_valid & is_recent)
        ).split_by(flag_column)
        tracks_df = (
            self._continue_tracks(retained_tracks)
            .keep(*state_columns, *STEP_COLUMNS, "leg_seq", "next_t", "long_enough")
            .materialized()
            .rows()
        )

        output_df = tracks_df.where(
            is_valid & has_min_rows & F.col("written_leg").isNull()
        )
        state_df = (
            tracks_df.where(is_recent | F.col("next_t").isNull() | ~has_min_rows)
            .withColumn(
                "written_leg", F.when(is_valid & has_min_rows, F.col("leg_seq"))
            )
            .select(state_columns)
            .withColumns(
                {"_batch": F.lit(batch_id).cast("bigint"), _BUCKET_COLUMN: _share()}
            )
        )
        return {
            "rows": TableChange(
                output_df.select(*points_df.columns, *STEP_COLUMNS, "leg_seq")
            ),
            "carried": _build_state_layer(state_df, flagged_tracks.n_given),
        }

    def _continue_tracks(self, tracks: OrderedGroups) -> OrderedGroups:
        """Add steps, ``leg_seq`` and ``long_enough``, continuing from previously written rows."""
        settings = self.settings
        written_leg = F.col("written_leg")
        with_counts = tracks.with_totals(
            _size=F.count("*"), _written=F.count(written_leg)
        )
        has_min_rows = is_long_enough("_size", settings.min_rows, "track")
        # For a sliced vessel, chaining windows recomputes the upstream window. To avoid that, look
        # up the last written leg independently and count only the time gaps after it.
        steps = add_steps(with_counts.with_next("t"), settings.metric)
        new_steps = steps.with_columns(dt=F.when(written_leg.isNull(), F.col("dt")))
        return (
            add_legs(new_steps, settings.leg_gap)
            .with_last_known(_earlier_legs=written_leg)
            .with_columns(
                leg_seq=F.coalesce(
                    written_leg, F.col("leg_seq") + F.col("_earlier_legs"), "leg_seq"
                ),
                long_enough=has_min_rows | (F.col("_written") > 0),
            )
        )

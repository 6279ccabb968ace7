"""Persisted cleaned tracks that are updated incrementally, without full reprocessing."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.functions.times import timestamp_to_utc_date
from wakeline.operators.cleaning import clean
from wakeline.operators.legs import leg_columns
from wakeline.operators.normalize import as_tracks
from wakeline.operators.steps import STEP_COLUMNS
from wakeline.scaling.skew import Lookup, join_lookup
from wakeline.scaling.workspace import materialize
from wakeline.settings import DEFAULT_SETTINGS, CleaningSettings
from wakeline.sources.layers import TableChange, LayeredFolder
from wakeline.sources.report_table import apply_updates, deciding_updates
from wakeline.sources.versions import VersionedFolder

DAY_COLUMN = "delivery_day"


def _clean_reports(
    reports: DataFrame, settings: CleaningSettings, keys: tuple[str, ...] = ("id",)
) -> DataFrame:
    tracks = clean(as_tracks(reports, keys), settings).rows()
    return tracks.select(
        *reports.columns, "x", "y", *STEP_COLUMNS, *leg_columns(settings)
    )


def _get_latest_generations(vessels: DataFrame) -> DataFrame:
    return vessels.groupBy("id").agg(F.max("newest").alias("newest"))


class CleanTrackTable:
    """Cleaned track table where each refresh appends a new *generation* for affected vessels.

    Previously applied updates are stored with the table, so a refresh needs only the latest batch
    and writes only the tracks it reprocesses.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: CleaningSettings = DEFAULT_SETTINGS,
    ) -> None:
        self._folder = LayeredFolder(spark, root)
        self._settings = settings

    def build(self, reports: DataFrame) -> None:
        """Clean and store all reports, discarding any previously applied updates."""
        empty_df = reports.limit(0)
        update_columns = {
            "update_id": F.lit(0).cast("bigint"),
            "withdrawn": F.lit(False),
        }
        tables = {
            "tracks": _clean_reports(reports, self._settings).withColumn(
                "_generation", F.lit(0)
            ),
            "vessels": empty_df.select("id", F.lit(0).alias("newest")),
            "updates": empty_df.withColumns(
                update_columns | {"_first_id": F.col("id")}
            ),
        }
        self._folder.add(
            "base",
            **{name: TableChange(df, replaces=True) for name, df in tables.items()},
        )

    def refresh(self, reports: DataFrame, updates: DataFrame) -> int:
        """Apply a batch of ``updates`` to the ``reports`` that the table was built from.

        A changed report can affect any row on its own track, but no other track. Only vessels that
        lose or gain a report in this batch are therefore reprocessed, each in full. Batches may
        arrive out of order or be replayed. Returns the number of reprocessed vessels.
        """
        stored_updates = deciding_updates(self._folder.read("updates"))
        stored_versions = stored_updates.select(
            "row_id", F.struct("update_id", "id").alias("_standing")
        )
        is_newer = F.coalesce(
            F.col("update_id") > F.col("_standing.update_id"), F.lit(True)
        )
        new_updates = materialize(
            deciding_updates(updates.select(*reports.columns, "update_id", "withdrawn"))
            .withColumn("id", F.when(~F.col("withdrawn"), F.col("id")))
            .join(stored_versions, "row_id", "left")
            .where(is_newer)
        )
        original_ids = reports.join(new_updates, "row_id", "left_semi").select(
            "row_id", "id"
        )
        new_updates = materialize(
            new_updates.join(original_ids.toDF("row_id", "_first_id"), "row_id", "left")
        )
        if new_updates.isEmpty():
            return 0

        was_updated = F.col("_standing").isNotNull()
        previous_id = F.when(was_updated, F.col("_standing.id")).otherwise(
            F.col("_first_id")
        )
        affected_ids = new_updates.select(
            F.explode(F.array(previous_id, "id")).alias("id")
        )
        affected_vessels = Lookup.of(affected_ids.dropna().distinct(), ["id"])
        new_updates = new_updates.drop("_standing")
        latest_updates = deciding_updates(stored_updates.unionByName(new_updates))
        updated_reports = apply_updates(
            affected_vessels.join(reports, "left_semi"), latest_updates
        )
        affected_reports = affected_vessels.join(updated_reports, "left_semi")
        tracks = _clean_reports(
            materialize(affected_reports.select(reports.columns)), self._settings
        )

        generation = F.lit(self._folder.require_current().number)
        self._folder.add(
            "refresh",
            tracks=TableChange(
                tracks.withColumn("_generation", generation), self._not_superseded
            ),
            vessels=TableChange(
                affected_vessels.table.withColumn("newest", generation),
                _get_latest_generations,
            ),
            updates=TableChange(new_updates, deciding_updates),
        )
        return affected_vessels.n_rows

    def read(self) -> DataFrame:
        """Return the current rows. ``refreshed`` flags vessels that lost or gained a report."""
        latest_updates = deciding_updates(self._folder.read("updates"))
        affected_ids = latest_updates.select(
            F.explode(F.array("_first_id", "id")).alias("id")
        ).distinct()
        tracks = self._not_superseded(self._folder.read("tracks")).drop("_generation")
        flagged_tracks = join_lookup(
            tracks, affected_ids.withColumn("refreshed", F.lit(True)), ["id"]
        )
        return flagged_tracks.fillna({"refreshed": False})

    def _not_superseded(self, tracks: DataFrame) -> DataFrame:
        joined_df = join_lookup(
            tracks, _get_latest_generations(self._folder.read("vessels")), ["id"]
        )
        return joined_df.where(
            F.col("_generation") >= F.coalesce("newest", F.lit(0))
        ).drop("newest")


class DailyArchive:
    """Cleaned reports partitioned by UTC date of ``received_at``, each day cleaned independently.

    Each Spark job processes a batch of days and commits the data together with the list of those
    days. Output from an interrupted job is never read, and its days are reprocessed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: CleaningSettings = DEFAULT_SETTINGS,
    ) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, root)
        self._settings = settings

    def finished_days(self) -> set[datetime.date]:
        """Return the committed days, including those with no rows left after cleaning."""
        day_batches = (
            self._folder.notes(version)["days"] for version in self._folder.committed()
        )
        return {
            datetime.date.fromisoformat(day) for days in day_batches for day in days
        }

    def backfill(
        self, reports: DataFrame, max_days: int | None = None, days_per_job: int = 32
    ) -> list[datetime.date]:
        """Clean pending days oldest first, up to ``max_days`` if set, and return their dates."""
        dated_reports = reports.withColumn(
            DAY_COLUMN, timestamp_to_utc_date("received_at")
        )
        available_days = {
            row[DAY_COLUMN]
            for row in dated_reports.select(DAY_COLUMN).distinct().collect()
        }
        pending_days = sorted(available_days - self.finished_days())[:max_days]
        for start in range(0, len(pending_days), days_per_job):
            self._store(dated_reports, pending_days[start : start + days_per_job])
        if self._folder.current() is None:
            self._store(dated_reports, [])
        return pending_days

    def read(self) -> DataFrame:
        """Return the rows of all committed days."""
        # Use the stored schema because an empty batch has no data files to infer it from.
        schema = StructType.fromJson(
            self._folder.notes(self._folder.require_current())["schema"]
        )
        paths = [version.path for version in self._folder.committed()]
        return reduce(
            DataFrame.unionByName, map(self._spark.read.schema(schema).parquet, paths)
        )

    def _store(self, dated_reports: DataFrame, days: list[datetime.date]) -> None:
        batch_df = dated_reports.where(F.col(DAY_COLUMN).isin(days))
        if days:
            # Repeat the day filter as a timestamp range to enable predicate pushdown.
            start_time = datetime.datetime.combine(
                days[0], datetime.time.min, datetime.UTC
            )
            end_time = datetime.datetime.combine(
                days[-1], datetime.time.max, datetime.UTC
            )
            batch_df = batch_df.where(
                F.col("received_at").between(start_time, end_time)
            )
        tracks = _clean_reports(batch_df, self._settings, (DAY_COLUMN, "id"))
        metadata = {
            "days": [day.isoformat() for day in days],
            "schema": tracks.schema.jsonValue(),
        }
        with self._folder.new_version(**metadata) as path:
            tracks.hint("rebalance", DAY_COLUMN).write.partitionBy(DAY_COLUMN).parquet(
                path
            )

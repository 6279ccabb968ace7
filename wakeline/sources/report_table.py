"""A report table that supports upserts (late reports, corrections) and deletes (withdrawals).

*Updates* have the table's columns plus ``update_id``, which is higher for newer updates, and the
``withdrawn`` tombstone flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.sources.layers import TableChange, LayeredFolder

# Compact the changes into the base table once they exceed this fraction of its size.
MAX_CHANGED_FRACTION = 0.25


def deciding_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each ``row_id``."""
    value_cols = [name for name in updates.columns if name != "row_id"]
    return updates.groupBy("row_id").agg(
        *(F.max_by(name, "update_id").alias(name) for name in value_cols)
    )


def apply_updates(reports: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Apply the output of :func:`deciding_updates`, setting ``update_id`` on upserted reports."""
    unchanged = reports.join(latest_updates, "row_id", "left_anti")
    return unchanged.unionByName(
        latest_updates.where(~F.col("withdrawn")).drop("withdrawn"),
        allowMissingColumns=True,
    )


class ReportTable:
    """A merge-on-read table: a large base plus change layers appended by each update batch.

    Updates are spread across all base files, so rewriting them would cost a full table rewrite
    per batch. Instead, changes are merged at read time and compacted into the base once they grow
    large enough.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._folder = LayeredFolder(spark, root)

    def create(self, reports: DataFrame) -> None:
        """Create the table from the initial reports."""
        if self._folder.current() is not None:
            raise FileExistsError(f"{self._folder.root} already holds a table")
        defaults = {"update_id": F.lit(None).cast("bigint"), "withdrawn": F.lit(False)}
        self._start_afresh(reports.withColumns(defaults))

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch of updates. This is idempotent, and batches may arrive in any order."""
        if self._size("changes") > MAX_CHANGED_FRACTION * self._size("base"):
            self.compact()
        latest_updates = deciding_updates(
            updates.select(self._folder.read("base").columns)
        )
        self._folder.add(
            "changes", changes=TableChange(latest_updates, deciding_updates)
        )

    def compact(self) -> None:
        """Compact the changes into a new base. Tombstones are kept to supersede older updates."""
        self._start_afresh(self._with_withdrawn())

    def read(self) -> DataFrame:
        """Return the current reports with their latest ``update_id``, or null if never updated."""
        return self._with_withdrawn().where(~F.col("withdrawn")).drop("withdrawn")

    def _with_withdrawn(self) -> DataFrame:
        base = self._folder.read("base")
        changes = self._folder.read("changes")
        compacted_updates = base.where("update_id IS NOT NULL").join(
            changes, "row_id", "left_semi"
        )
        latest_updates = deciding_updates(changes.unionByName(compacted_updates))
        return base.join(changes, "row_id", "left_anti").unionByName(latest_updates)

    def _size(self, name: str) -> int:
        return sum(layer.size for layer in self._folder.layers(name))

    def _start_afresh(self, df: DataFrame) -> None:
        empty_changes = TableChange(df.limit(0), replaces=True)
        self._folder.add(
            "base", base=TableChange(df, replaces=True), changes=empty_changes
        )

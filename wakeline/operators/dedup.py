"""Deduplication of reports with the same vessel and timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import great_circle_m, is_valid_position
from wakeline.operators.normalize import has_id_and_time, has_position, position_columns
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.skew import join_lookup


def deduplicate_reports(tracks: OrderedGroups) -> OrderedGroups:
    """Keep the first report received per vessel and timestamp, even if it has no position.

    Spark also applies a ``row_number() = 1`` filter on the map side, so most duplicates in a
    skewed track are removed before the shuffle.
    """
    row_num = F.row_number().over(
        Window.partitionBy(*tracks.keys, "t").orderBy("row_id")
    )
    return tracks.map(
        lambda df: df.withColumn("_copy", row_num).where("_copy = 1").drop("_copy")
    )


def get_valid_points(tracks: OrderedGroups, project: bool = True) -> OrderedGroups:
    """Return deduplicated reports that have a valid position, with ``x`` and ``y`` added.

    Deduplication runs first, so a later duplicate never replaces a report that lacks a position.
    """
    points = deduplicate_reports(tracks).where(has_position(project))
    return points.with_columns(**position_columns(project))


def count_duplicates(
    reports: DataFrame, keys: Sequence[str] = ("id", "t")
) -> DataFrame:
    """Return the first report for each key, with the key's row count as ``n_copies``."""
    first_values = (
        F.min_by(name, "row_id").alias(name)
        for name in reports.columns
        if name not in keys
    )
    return reports.groupBy(*keys).agg(*first_values, F.count("*").alias("n_copies"))


def find_conflicts(reports: DataFrame) -> DataFrame:
    """Measure how much the positions differ for each duplicated vessel and timestamp."""
    is_valid = is_valid_position()
    positions = reports.where(has_id_and_time()).select(
        "id",
        "t",
        "row_id",
        *(F.when(is_valid, F.col(name)).alias(name) for name in ("lon", "lat")),
    )
    first_reports = (
        count_duplicates(positions)
        .where(F.col("n_copies") > 1)
        .withColumnsRenamed(
            {"row_id": "kept_row_id", "lon": "kept_lon", "lat": "kept_lat"}
        )
    )
    return (
        join_lookup(positions, first_reports, ["id", "t"], "inner")
        .groupBy(*first_reports.columns)
        .agg(
            F.count_distinct("lon", "lat").alias("n_positions"),
            F.max(great_circle_m("kept_lon", "kept_lat", "lon", "lat")).alias(
                "max_offset_m"
            ),
        )
        .withColumn(
            "loses_position", F.col("kept_lon").isNull() & (F.col("n_positions") > 0)
        )
        .drop("kept_lon", "kept_lat")
    )

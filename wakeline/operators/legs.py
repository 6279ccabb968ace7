"""Operators for legs, the segments of a track between long reporting gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import utm
from wakeline.functions.geo import great_circle_m
from wakeline.functions.text import points_to_wkt
from wakeline.operators.steps import true_step_m
from wakeline.scaling.buckets import StoredRows
from wakeline.scaling.ordered import OrderedGroups, with_offsets
from wakeline.scaling.skew import Lookup
from wakeline.settings import LEG_GAP, CleaningSettings, Scope

# Beyond this many degrees from a UTM zone's central meridian, distortion is too large.
MAX_MERIDIAN_OFFSET = 30


def add_legs(tracks: OrderedGroups, leg_gap: float = LEG_GAP) -> OrderedGroups:
    """Add ``is_start`` and ``leg_seq``, a zero-based leg index per vessel, based on ``dt``."""
    is_after_gap = F.col("dt") > leg_gap
    flagged = tracks.with_columns(is_start=F.col("dt").isNull() | is_after_gap)
    return flagged.with_running_sums(leg_seq=is_after_gap.cast("int"))


def build_leg_number_lookup(legs: DataFrame) -> Lookup:
    """Build a lookup of ``leg_num``, a zero-based leg index across all vessels by start time."""
    leg_starts = legs.where("is_start").select("id", "leg_seq", "t", "row_id")
    leg_numbers = with_offsets(leg_starts, ["t", "row_id"], leg_num=F.lit(1)).drop(
        "t", "row_id"
    )
    return Lookup.of(leg_numbers, ["id", "leg_seq"])


def number_legs(legs: OrderedGroups) -> DataFrame:
    """Add ``leg_num`` from :func:`build_leg_number_lookup` without ever shuffling the reports."""
    stored, _ = StoredRows.of(legs, F.count("*"))
    return stored.join(build_leg_number_lookup(stored.rows))


def mark_long_enough(
    legs: OrderedGroups, min_rows: int, scope: Scope = "track"
) -> OrderedGroups:
    """Add ``long_enough``: a track needs more than ``min_rows`` rows, a leg at least that many."""
    counted = legs.with_totals(
        ["leg_seq"] if scope == "leg" else [], _size=F.count("*")
    )
    return counted.with_columns(
        long_enough=is_long_enough("_size", min_rows, scope)
    ).drop("_size")


def is_long_enough(count_col: str, min_rows: int, scope: Scope) -> Column:
    """Return whether a row count meets the threshold used by :func:`mark_long_enough`."""
    return (
        F.col(count_col) >= min_rows if scope == "leg" else F.col(count_col) > min_rows
    )


def drop_short(
    legs: OrderedGroups, min_rows: int, scope: Scope = "track"
) -> OrderedGroups:
    """Drop tracks or legs that fail the :func:`mark_long_enough` check. Legs are not renumbered."""
    return (
        mark_long_enough(legs, min_rows, scope).where("long_enough").drop("long_enough")
    )


def split_legs(legs: OrderedGroups, max_rows: int) -> OrderedGroups:
    """Add ``leg_part``, which splits each leg into parts of ``max_rows`` rows plus a remainder."""
    numbered = legs.with_running_sums(["leg_seq"], leg_part=F.lit(1))
    return numbered.with_columns(leg_part=F.floor((F.col("leg_part") - 1) / max_rows))


def leg_columns(settings: CleaningSettings) -> list[str]:
    """Return the columns that identify the segments of a cleaned track."""
    return ["leg_seq"] if settings.max_rows is None else ["leg_seq", "leg_part"]


def index_pieces(legs: OrderedGroups, max_rows: int) -> DataFrame:
    """Return one row per :func:`split_legs` part, with its row count and first and last report."""
    return (
        split_legs(legs, max_rows)
        .rows()
        .groupBy("id", "leg_seq", "leg_part")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("t").alias("start_t"),
            F.max("t").alias("end_t"),
            F.min_by("row_id", "t").alias("first_row_id"),
            F.max_by("row_id", "t").alias("last_row_id"),
        )
    )


def pieces_to_wkt(legs: OrderedGroups, max_rows: int) -> DataFrame:
    """Return one row per :func:`split_legs` part, with its geometry as well-known text (WKT)."""
    points = F.sort_array(F.collect_list(F.struct("t", "lon", "lat")))
    parts = split_legs(legs, max_rows).rows().groupBy("id", "leg_seq", "leg_part")
    return parts.agg(F.count("*").alias("n_rows"), points_to_wkt(points).alias("wkt"))


def summarize_legs(legs: OrderedGroups) -> DataFrame:
    """Return one row per ``long_enough`` leg, with its endpoints, true path length and speeds.

    Dropped legs still consume a ``leg_num``, matching the numbering in the cleaned tracks.
    """
    endpoint_aggs = (("start", F.min_by), ("end", F.max_by))
    summaries = (
        legs.rows()
        .withColumn("step_m", F.when(~F.col("is_start"), true_step_m()))
        .groupBy("id", "leg_seq", "long_enough")
        .agg(
            F.count("*").alias("n_rows"),
            F.min_by("row_id", "t").alias("first_row_id"),
            *(
                agg(c, "t").alias(f"{prefix}_{c}")
                for prefix, agg in endpoint_aggs
                for c in ("t", "lon", "lat")
            ),
            F.coalesce(F.sum("step_m"), F.lit(0.0)).alias("path_m"),
            F.max(F.try_divide("step_m", "dt")).alias("max_speed"),
        )
    )
    return (
        with_offsets(summaries, ["start_t", "first_row_id"], leg_num=F.lit(1))
        .where("long_enough")
        .withColumn(
            "direct_m", great_circle_m("start_lon", "start_lat", "end_lon", "end_lat")
        )
        .withColumn(
            "mean_speed", F.try_divide("path_m", F.col("end_t") - F.col("start_t"))
        )
        .drop("long_enough", "first_row_id")
    )


def project_legs_to_utm(legs: OrderedGroups) -> DataFrame:
    """Add ``utm_zone``, ``hemisphere``, ``easting`` and ``northing``.

    Each leg uses the zone and hemisphere of its first point, so no step mixes two zones.
    """
    point_grid = F.struct(
        utm.utm_zone("lon").alias("zone"), (F.col("lat") < 0).alias("south")
    )
    start_grid = F.when(F.col("is_start"), point_grid)
    grid = F.coalesce(start_grid, F.col("_grid"))
    offset = F.col("_offset")
    xi, eta = utm.conformal_angles(
        F.when(F.abs(offset) <= MAX_MERIDIAN_OFFSET, offset), "lat"
    )
    return (
        legs.with_last_known(_grid=start_grid)
        .rows()
        .withColumns(
            {
                "utm_zone": grid["zone"],
                "hemisphere": F.when(grid["south"], "S").otherwise("N"),
            }
        )
        .withColumn("_offset", utm.meridian_offset("lon", "utm_zone"))
        .withColumns({"_xi": xi, "_eta": eta})
        .withColumn("easting", utm.easting(F.col("_xi"), F.col("_eta")))
        .withColumn(
            "northing",
            utm.northing(F.col("_xi"), F.col("_eta"), F.col("hemisphere") == "S"),
        )
        .drop("_grid", "_offset", "_xi", "_eta")
    )

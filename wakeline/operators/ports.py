"""Detect port calls and aggregate the voyages between them.

``ports`` has the columns ``port_id``, ``lon``, ``lat`` and ``radius_m``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS, great_circle_m
from wakeline.functions.grid import position_to_voxel, get_voxels_within
from wakeline.functions.numbers import is_finite
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.quantiles import exact_quantiles
from wakeline.scaling.skew import Lookup
from wakeline.scaling.workspace import materialize

MIN_CALL_S = 600
_MIN_CUBE_M = 1_000.0


def add_port(cleaned: OrderedGroups, ports: DataFrame) -> OrderedGroups:
    """Add the ``port_id`` of the nearest port whose radius covers the position, or null if none.

    Ports are indexed by the few voxels they intersect. Each row joins on its voxel and computes
    the distance to those ports only, which avoids exploding or shuffling the rows.
    """
    radius = F.least(F.col("radius_m"), F.lit(math.pi * EARTH_RADIUS))
    valid_ports = ports.where(
        is_finite("lon") & is_finite("lat") & ~F.isnan("radius_m") & (radius >= 0)
    )
    voxel_size_m = max(
        2 * (valid_ports.agg(F.max(radius)).first()[0] or 0), _MIN_CUBE_M
    )
    port_index = Lookup.of(
        valid_ports.withColumn(
            "_cube", F.explode(get_voxels_within("lon", "lat", radius, voxel_size_m))
        )
        .groupBy("_cube")
        .agg(
            F.collect_list(F.struct("port_id", "lon", "lat", "radius_m")).alias(
                "_ports"
            )
        ),
        ["_cube"],
    )

    def match_port(port: Column) -> Column:
        distance = great_circle_m(port["lon"], port["lat"], "lon", "lat")
        return F.when(
            distance <= port["radius_m"],
            F.struct(distance, port["port_id"].alias("port_id")),
        )

    return (
        cleaned.with_columns(_cube=position_to_voxel("lon", "lat", voxel_size_m))
        .map(port_index.join)
        .with_columns(port_id=F.array_min(F.transform("_ports", match_port))["port_id"])
        .drop("_cube", "_ports")
    )


def find_calls(
    tracks_with_ports: OrderedGroups, min_duration_s: int = MIN_CALL_S
) -> OrderedGroups:
    """Find port calls lasting at least ``min_duration_s`` in the output of :func:`add_port`.

    A reporting gap does not end a call; any row outside the port does.
    """
    port_changed = ~F.col("port_id").eqNullSafe(F.col("prev_port_id"))
    return (
        tracks_with_ports.with_previous("port_id")
        .with_running_sums(stay=port_changed.cast("int"))
        .where(F.col("port_id").isNotNull())
        .aggregated(
            ["stay"],
            F.min("t").alias("arrive_t"),
            F.max("t").alias("depart_t"),
            F.min("port_id").alias("port_id"),
            F.count("*").alias("n_rows"),
        )
        .where(F.col("depart_t") - F.col("arrive_t") >= min_duration_s)
    )


def add_surrounding_calls(
    tracks_with_ports: OrderedGroups,
    *extra_columns: str,
    min_duration_s: int = MIN_CALL_S,
) -> OrderedGroups:
    """Add the structs ``last_call`` and ``next_call`` to the output of :func:`add_port`.

    They hold ``port_id``, ``t`` and the ``extra_columns`` of the previous departure and the next
    arrival, respectively. During a call, ``next_call`` is that call's own arrival.
    """
    port_id = F.col("port_id")
    current_report = F.struct("port_id", "t", *extra_columns)
    is_arrival = port_id.isNotNull() & ~port_id.eqNullSafe(F.col("prev_port_id"))
    is_departure = port_id.isNotNull() & ~port_id.eqNullSafe(F.col("next_port_id"))
    arrival = F.when(is_arrival, current_report).otherwise(F.col("_arrival"))
    is_call_end = is_departure & (F.col("t") - arrival["t"] >= min_duration_s)
    return (
        tracks_with_ports.with_previous("port_id")
        .with_next("port_id")
        .with_last_known(_arrival=F.when(is_arrival, current_report))
        .with_columns(_arrival=F.when(is_call_end, arrival))
        .with_last_known(
            last_call=F.when(F.col("_arrival").isNotNull(), current_report)
        )
        .with_next_known(next_call=F.col("_arrival"))
        .with_columns(next_call=F.coalesce("_arrival", "next_call"))
        .drop("prev_port_id", "next_port_id", "_arrival")
    )


def port_flows(calls: OrderedGroups) -> DataFrame:
    """Aggregate voyage counts, vessel counts and passage times by origin and destination port."""
    voyages = (
        calls.with_previous("port_id", "depart_t")
        .rows()
        .where(F.col("prev_port_id") != F.col("port_id"))
        .select(
            "id",
            F.col("prev_port_id").alias("from_port_id"),
            F.col("port_id").alias("to_port_id"),
            (F.col("arrive_t") - F.col("prev_depart_t")).alias("passage_s"),
        )
    )
    return exact_quantiles(
        materialize(voyages),
        ["from_port_id", "to_port_id"],
        "passage_s",
        {"median_passage_s": 0.5},
        F.count("*").alias("n_voyages"),
        F.count_distinct("id").alias("n_vessels"),
        F.min("passage_s").alias("min_passage_s"),
    )

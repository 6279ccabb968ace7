"""Learn common routes between ports and match voyages to them.

Each voyage is resampled to a fixed number of evenly spaced waypoints (``stations``), which makes
voyages comparable regardless of speed or reporting rate. Voyages between two ports are then binned
by lateral offset from the direct line, and each run of consecutive dense bins forms a route. This
separates, for example, routes north and south of an island without pairwise voyage comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import (
    angle_change,
    great_circle_m,
    initial_bearing,
    mean_position,
    wrap_lon,
)
from wakeline.functions.numbers import interpolate
from wakeline.functions.text import points_to_wkt
from wakeline.operators.ports import add_port, add_surrounding_calls
from wakeline.operators.steps import true_step_m
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.skew import join_lookup
from wakeline.scaling.workspace import materialize

N_STATIONS = 16
# Lateral offset bin width, as a fraction of the distance between the ports.
LATERAL_OFFSET_BIN = 0.04
# A bin is dense if its voyage count is at least this fraction of the port pair's largest bin.
BUSY_SHARE = 0.2

_PORT_PAIR_KEYS = ["from_port_id", "to_port_id"]
_ROUTE_KEYS = [*_PORT_PAIR_KEYS, "route_no"]


def trace_voyages(cleaned: OrderedGroups, ports: DataFrame) -> DataFrame:
    """Return all voyages between calls at two different ports, with waypoints in ``stations``.

    ``unbroken`` is false if a voyage spans a reporting gap, which is interpolated linearly.
    """
    start = F.col("last_call")
    end = F.col("next_call")
    length_m = end["log_m"] - start["log_m"]

    def waypoint_index(distance_col: str) -> Column:
        return (F.col(distance_col) - start["log_m"]) / length_m * N_STATIONS - 0.5

    prev_index = waypoint_index("prev_log_m")
    index = waypoint_index("log_m")
    fraction = (F.col("station") - prev_index) / (index - prev_index)
    waypoint = F.struct(
        "station",
        wrap_lon(F.col("prev_lon") + angle_change("prev_lon", "lon") * fraction).alias(
            "lon"
        ),
        interpolate("prev_lat", "lat", fraction).alias("lat"),
    )
    on_voyage = start["port_id"] != end["port_id"]
    passes_waypoint = (
        on_voyage & (F.col("t") <= end["t"]) & (F.floor(prev_index) < F.floor(index))
    )
    with_distance = (
        add_port(cleaned, ports)
        .with_running_sums(log_m=true_step_m())
        .with_previous("log_m")
    )
    return materialize(
        add_surrounding_calls(with_distance, "leg_seq", "log_m")
        .rows()
        .withColumn(
            "station",
            F.explode(
                F.when(
                    passes_waypoint, F.sequence(F.floor(prev_index) + 1, F.floor(index))
                )
            ),
        )
        .groupBy(
            "id",
            start["t"].alias("depart_t"),
            end["t"].alias("arrive_t"),
            start["port_id"].alias("from_port_id"),
            end["port_id"].alias("to_port_id"),
        )
        .agg(
            F.max(length_m).alias("length_m"),
            F.bool_and(start["leg_seq"] == end["leg_seq"]).alias("unbroken"),
            F.sort_array(F.collect_list(waypoint)).alias("stations"),
        )
    )


def learn_routes(voyages: DataFrame, min_voyages: int = 2) -> DataFrame:
    """Cluster gap-free voyages into routes per port pair; ``route_no`` 0 is the most used.

    ``centre`` holds the mean position of each waypoint. ``width_m`` is four times the RMS
    distance of the route's voyages from it, giving a corridor that contains nearly all of them.
    """
    binned = voyages.where("unbroken").withColumn(
        "bin", F.floor(_relative_lateral_offset() / LATERAL_OFFSET_BIN)
    )
    # Lateral offsets are clipped, so a port pair has at most about a hundred bins.
    pair_window = Window.partitionBy(*_PORT_PAIR_KEYS)
    voyage_count = F.col("n")
    route_bins = (
        binned.groupBy(*_PORT_PAIR_KEYS, "bin")
        .agg(F.count("*").alias("n"))
        .withColumn(
            "is_busy",
            voyage_count >= BUSY_SHARE * F.max(voyage_count).over(pair_window),
        )
        .where("is_busy")
        .withColumn(
            "run", F.col("bin") - F.row_number().over(pair_window.orderBy("bin"))
        )
        .withColumn(
            "n_voyages",
            F.sum(voyage_count).over(Window.partitionBy(*_PORT_PAIR_KEYS, "run")),
        )
        .where(F.col("n_voyages") >= min_voyages)
        .withColumn(
            "route_no",
            F.dense_rank().over(pair_window.orderBy(F.desc("n_voyages"), "run")) - 1,
        )
        .select(*_ROUTE_KEYS, "bin", "n_voyages")
    )
    waypoints = join_lookup(
        binned, route_bins, [*_PORT_PAIR_KEYS, "bin"], "inner"
    ).select(*_ROUTE_KEYS, "n_voyages", F.inline("stations"))
    lon, lat, scatter_m = mean_position("lon", "lat")
    return (
        waypoints.groupBy(*_ROUTE_KEYS, "n_voyages", "station")
        .agg(lon.alias("lon"), lat.alias("lat"), scatter_m.alias("scatter_m"))
        .groupBy(*_ROUTE_KEYS, "n_voyages")
        .agg(
            (4 * F.sqrt(F.avg(F.col("scatter_m") ** 2))).alias("width_m"),
            F.sort_array(F.collect_list(F.struct("station", "lon", "lat"))).alias(
                "centre"
            ),
        )
    )


def assign_routes(voyages: DataFrame, routes: DataFrame) -> DataFrame:
    """Match each voyage to the nearest route between its ports, if one exists.

    ``deviation_m`` is the voyage's mean distance from the ``centre_line``. ``on_route`` is true
    if that distance is within the route's corridor.
    """
    route_info = F.struct(
        "route_no",
        "n_voyages",
        "width_m",
        points_to_wkt(F.col("centre")).alias("centre_line"),
    )
    candidates = routes.groupBy(*_PORT_PAIR_KEYS).agg(
        F.collect_list(F.struct("centre", route_info.alias("route"))).alias("choices")
    )

    def score_candidate(candidate: Column) -> Column:
        distances = F.zip_with(
            "stations",
            candidate["centre"],
            lambda a, b: great_circle_m(a.lon, a.lat, b.lon, b.lat),
        )
        return F.struct(
            _mean(distances).alias("deviation_m"), candidate["route"].alias("route")
        )

    return (
        join_lookup(voyages, candidates, _PORT_PAIR_KEYS)
        .withColumn("best", F.array_min(F.transform("choices", score_candidate)))
        .select(*voyages.drop("stations").columns, "best.route.*", "best.deviation_m")
        .withColumn(
            "on_route",
            F.coalesce(F.col("deviation_m") <= F.col("width_m") / 2, F.lit(False)),
        )
    )


def _relative_lateral_offset() -> Column:
    """Return a voyage's mean offset to the right of its direct line, divided by the line length."""
    first = F.element_at("stations", 1)
    last = F.element_at("stations", -1)

    def distance_and_bearing_to(point: Column) -> tuple[Column, Column]:
        coords = (first["lon"], first["lat"], point["lon"], point["lat"])
        return great_circle_m(*coords), F.coalesce(initial_bearing(*coords), F.lit(0.0))

    direct_m, direct_bearing = distance_and_bearing_to(last)

    def lateral_offset_m(point: Column) -> Column:
        distance_m, bearing = distance_and_bearing_to(point)
        return distance_m * F.sin(F.radians(bearing - direct_bearing))

    relative_offset = F.try_divide(
        _mean(F.transform("stations", lateral_offset_m)), direct_m
    )
    return F.greatest(F.least(relative_offset, F.lit(2.0)), F.lit(-2.0))


def _mean(values: Column) -> Column:
    return (
        F.aggregate(values, F.lit(0.0), lambda total, value: total + value) / N_STATIONS
    )

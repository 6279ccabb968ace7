"""Fleet-wide traffic jobs covering density, ports, zones, shipping lanes and encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import ports, sketches
from wakeline.operators.encounters import find_encounters
from wakeline.operators.lanes import distances_to_port
from wakeline.operators.motion import traffic_density
from wakeline.operators.similarity import find_similar_legs
from wakeline.operators.stop_areas import find_stop_areas
from wakeline.operators.vessels import distance_by_type_and_day
from wakeline.operators.zones import find_zone_visits
from wakeline.plans import inputs
from wakeline.plans.inputs import select_output
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.workspace import new_folder
from wakeline.sources.tables import read_table


def _load_tracks_with_ports(spark: SparkSession, data_dir: str) -> OrderedGroups:
    return ports.add_port(
        inputs.cleaned(spark, data_dir), read_table(spark, data_dir, "ports")
    )


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic density per grid cell, by both dwell time and report count."""
    return traffic_density(inputs.cleaned(spark, data_dir))


def approx_vessels_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vessels per grid cell and week using only persisted daily sketches."""
    sketch_dir = new_folder(spark, "sketches")
    daily_sketches = sketches.sketch_cell_days(inputs.reports(spark, data_dir))
    daily_sketches.write.parquet(sketch_dir)
    return sketches.merge_into_weeks(
        spark.read.schema(daily_sketches.schema).parquet(sketch_dir)
    )


def fleet_distance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance sailed and time tracked by ship type and day, with subtotals."""
    return distance_by_type_and_day(
        inputs.cleaned(spark, data_dir), inputs.read_vessel_details(spark, data_dir)
    )


def port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vessel's port calls lasting at least ten minutes."""
    return select_output(
        ports.find_calls(_load_tracks_with_ports(spark, data_dir)),
        "shipid arrive_t depart_t port_id n_rows",
    )


def port_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate voyage counts and passage times by origin and destination port."""
    return ports.port_flows(ports.find_calls(_load_tracks_with_ports(spark, data_dir)))


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each visit to a charted zone and count its reports above the zone's speed limit."""
    visits = find_zone_visits(
        inputs.cleaned(spark, data_dir, "sog"), read_table(spark, data_dir, "sea_zones")
    )
    return select_output(visits, "zone_id shipid enter_t exit_t n_rows n_over_limit")


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vessels that came within 500 metres of each other outside ports."""
    at_sea = (
        _load_tracks_with_ports(spark, data_dir).rows().where(F.col("port_id").isNull())
    )
    return find_encounters(at_sea).withColumnsRenamed(
        {"id_a": "shipid_a", "id_b": "shipid_b"}
    )


def similar_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each leg's top three matches from other vessels by Jaccard similarity of grid cells."""
    matches = find_similar_legs(inputs.cleaned(spark, data_dir))
    return matches.withColumnsRenamed({"id": "shipid", "other_id": "other_shipid"})


def stop_area_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect berths and anchorages by clustering the positions of stationary vessels."""
    areas = find_stop_areas(inputs.cleaned(spark, data_dir))
    return select_output(
        areas, "cell_x cell_y n_still area_x area_y area_cells area_vessels"
    )


def lane_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sailing distance from each visited location to a port along observed routes."""
    return distances_to_port(
        inputs.cleaned(spark, data_dir), read_table(spark, data_dir, "ports")
    )

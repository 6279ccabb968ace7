"""Schemas and reader for the Parquet tables in a data folder, stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Explicit schemas avoid reading Parquet footers for schema inference in every job.
SCHEMAS = {
    "position_reports": (
        "report_id bigint, shipid bigint, t bigint, lon double, lat double, sog double, "
        "cog double, nav_status int, destination string, station_id bigint, received_at timestamp"
    ),
    "hashed_reports": (
        "row_id bigint, vessel_hash string, time_text string, lon_deg double, lat_deg double, "
        "sog double, draught_m double"
    ),
    "feed_lines": "file_name string, line_no bigint, raw_line string",
    "archive_records": "record_no bigint, raw_record string",
    "report_updates": (
        "update_id bigint, report_id bigint, withdrawn boolean, shipid bigint, t bigint, "
        "lon double, lat double, sent_at timestamp"
    ),
    "vessel_details": (
        "detail_id bigint, shipid bigint, t bigint, ship_name string, ship_type string, "
        "length_m int, draught_m double"
    ),
    "ports": "port_id bigint, port_name string, lon double, lat double, radius_m double",
    "stations": "station_id bigint, station_name string, lon double, lat double, range_m double",
    "sea_zones": (
        "zone_id bigint, zone_name string, zone_kind string, limit_knots double, "
        "ring array<struct<lon: double, lat: double>>"
    ),
    "cleaning_settings": (
        "settings_id bigint, settings_name string, min_rows int, max_speed double, "
        "min_speed double, leg_gap int"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")

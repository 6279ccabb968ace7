"""Load source tables as operator inputs and map results back to the source column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.cleaning import clean
from wakeline.operators.dedup import get_valid_points
from wakeline.operators.normalize import as_tracks, standardize
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.workspace import new_folder
from wakeline.settings import Roles
from wakeline.sources.csv_table import restore_file
from wakeline.sources.tables import read_table

REPORT_ROLES = Roles(row_id="report_id")
HASHED_ROLES = Roles(id="vessel_hash", t="time_text", lon="lon_deg", lat="lat_deg")
# CSV header and timestamp format used by the provider of ``archive_records``.
ARCHIVE_HEADER = ",shipid,t,lon,lat,sog,nav_status,destination"
ARCHIVE_TIME_FORMAT = "d/M/yyyy H:mm:ss"


def position_reports(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the raw ID, time and position columns of ``position_reports`` plus ``extra_columns``."""
    df = read_table(spark, data_dir, "position_reports")
    return df.select("report_id", "shipid", "t", "lon", "lat", *extra_columns)


def reports(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Return all reports with standardized column names."""
    return standardize(position_reports(spark, data_dir, *extra_columns), REPORT_ROLES)


def tracks(spark: SparkSession, data_dir: str, *extra_columns: str) -> OrderedGroups:
    """Group reports that have a vessel ID and timestamp into tracks, keeping duplicates."""
    return as_tracks(reports(spark, data_dir, *extra_columns))


def points(spark: SparkSession, data_dir: str, *extra_columns: str) -> OrderedGroups:
    """Return deduplicated reports (first kept) with valid positions, before speed filtering."""
    return get_valid_points(tracks(spark, data_dir, *extra_columns))


def cleaned(spark: SparkSession, data_dir: str, *extra_columns: str) -> OrderedGroups:
    """Return tracks cleaned with the default settings, including step and leg columns."""
    return clean(tracks(spark, data_dir, *extra_columns))


def read_vessel_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read self-reported vessel metadata with standardized column names."""
    return read_table(spark, data_dir, "vessel_details").withColumnRenamed(
        "shipid", "id"
    )


def restore_archive_file(spark: SparkSession, data_dir: str) -> str:
    """Restore ``archive_records`` as a single CSV file and return the new directory holding it."""
    output_dir = new_folder(spark, "file")
    restore_file(
        read_table(spark, data_dir, "archive_records"), ARCHIVE_HEADER, output_dir
    )
    return output_dir


def select_output(rows: DataFrame | OrderedGroups, columns: str) -> DataFrame:
    """Restore the source row and vessel ID names, then select the space-separated ``columns``."""
    rows = rows.rows() if isinstance(rows, OrderedGroups) else rows
    return rows.withColumnsRenamed({"row_id": "report_id", "id": "shipid"}).select(
        columns.split()
    )

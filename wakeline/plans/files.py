"""Jobs that load, validate and export CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import TimeParsingConfig
from wakeline.operators.normalize import project_mercator
from wakeline.operators.time_audit import audit_times, explain_times
from wakeline.plans import inputs
from wakeline.scaling.workspace import new_folder
from wakeline.sources import csv_export, drops, feed
from wakeline.sources.csv_table import number_in_file_order, read_reports_csv
from wakeline.sources.tables import read_table

# Additional feed columns used by analysts, named as in the providers' headers.
FEED_DETAIL_COLUMNS = ("sog", "cog", "nav_status", "destination", "REMARK", "KNOTS")
# Known provider timestamp formats in addition to the defaults, most likely first.
TIME_FORMATS = (
    "d/M/yyyy H:mm:ss",
    "M/d/yyyy H:mm:ss",
    "d/M/yyyy H:mm",
    "yyyy/MM/dd HH:mm:ss",
)
# Archive columns other than vessel ID and time. Explicit types avoid a schema inference pass.
ARCHIVE_SCHEMA = "source_index bigint, lon double, lat double, sog double, nav_status int, destination string"


def _restore_feed_lines(spark: SparkSession, data_dir: str) -> drops.Lines:
    drop_dir = new_folder(spark, "drops")
    drops.restore_drops(read_table(spark, data_dir, "feed_lines"), drop_dir)
    return drops.read_drops(spark, drop_dir)


def load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both CSV layouts into one typed, Mercator-projected table, numbered in file order."""
    reports = feed.accepted(feed.load_lines(_restore_feed_lines(spark, data_dir)))
    return project_mercator(reports).select(
        "row_id", "file_name", "id", "t", "lon", "lat", "x", "y"
    )


def merge_feed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge CSV drops of all layouts into one Parquet table with the union of their columns."""
    lines = feed.load_lines(_restore_feed_lines(spark, data_dir), other_columns=True)
    merged_df = feed.accepted(lines)
    output_dir = new_folder(spark, "merged")
    merged_df.write.parquet(output_dir)
    detail_columns = (
        (
            F.col(name) if name in merged_df.columns else F.lit(None).cast("string")
        ).alias(name.lower())
        for name in FEED_DETAIL_COLUMNS
    )
    stored_df = spark.read.schema(merged_df.schema).parquet(output_dir)
    return stored_df.select(
        "row_id", "file_name", "id", "t", "lon", "lat", *detail_columns
    )


def row_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file and raw line of each ``row_id`` for row-level lineage."""
    lines = feed.load_lines(_restore_feed_lines(spark, data_dir))
    return lines.dropna(subset="row_id").select("row_id", "file_name", "raw_line")


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine archived lines that fail to load, grouped by rejection reason."""
    lines = drops.lines_from_archive(read_table(spark, data_dir, "feed_lines"))
    return feed.write_quarantine(
        feed.parse_lines(lines), new_folder(spark, "quarantine")
    )


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types and count missing values per file to help detect schema drift."""
    archive = read_table(spark, data_dir, "feed_lines")
    return feed.profile_columns(
        drops.archived_headers(archive), drops.lines_from_archive(archive)
    )


def scan_archive_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a single CSV file with quoted line breaks in parallel, numbering rows in file order."""
    archive_dir = inputs.restore_archive_file(spark, data_dir)
    return read_reports_csv(
        spark, archive_dir, codes=["shipid", "t"], schema=ARCHIVE_SCHEMA
    )


def _read_timestamp_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``feed``, ``row_id`` and ``text`` for every timestamp received as a string."""
    hashed_reports = read_table(spark, data_dir, "hashed_reports")
    archive = scan_archive_file(spark, data_dir)
    return (
        hashed_reports.select(F.lit("hashed"), "row_id", "time_text")
        .union(archive.select(F.lit("archive"), "row_id", "t"))
        .toDF("feed", "row_id", "text")
    )


def audit_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timestamps by feed and matched format, including ambiguous and unparseable values."""
    time_config = TimeParsingConfig.of(further=TIME_FORMATS)
    return audit_times(
        _read_timestamp_strings(spark, data_dir), "text", time_config, ["feed"]
    )


def read_feed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each timestamp string and return its matched format and exact epoch seconds."""
    time_config = TimeParsingConfig.of(further=TIME_FORMATS)
    return explain_times(
        _read_timestamp_strings(spark, data_dir),
        "text",
        time_config,
        ["feed", "row_id"],
    )


def export_reports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all reports as time-ordered CSV and read them back, numbered in file order."""
    reports = read_table(spark, data_dir, "position_reports")
    output_dir = new_folder(spark, "export")
    csv_export.write_csv(reports, output_dir, "report_id")
    exported_df = csv_export.read_csv(spark, output_dir, reports.schema, "report_id")
    return number_in_file_order(exported_df, "place").select(
        "report_id", "place", *reports.columns[1:]
    )

"""Jobs that incrementally update stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import timestamp_to_utc_date
from wakeline.operators.normalize import standardize
from wakeline.plans import inputs
from wakeline.plans.archives import CleanTrackTable, DailyArchive
from wakeline.plans.inputs import REPORT_ROLES, select_output
from wakeline.scaling.workspace import new_folder
from wakeline.sources.report_table import ReportTable
from wakeline.sources.tables import read_table

INITIAL_LOAD_DAYS = 14


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(read_table(spark, data_dir, "report_updates"), REPORT_ROLES)


def upsert_report_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's upserts and deletes into the stored report table and return the result."""
    table = ReportTable(spark, new_folder(spark, "reports"))
    table.create(inputs.reports(spark, data_dir))
    updates = _read_updates(spark, data_dir).withColumn(
        "day", timestamp_to_utc_date("sent_at")
    )
    for row in sorted(updates.select("day").distinct().collect()):
        table.merge(updates.where(F.col("day") == row.day))
    return select_output(table.read(), "report_id shipid t lon lat update_id")


def refresh_clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply updates to the stored cleaned tracks, reprocessing only the affected vessels."""
    reports = inputs.reports(spark, data_dir)
    table = CleanTrackTable(spark, new_folder(spark, "cleaned"))
    table.build(reports)
    table.refresh(reports, _read_updates(spark, data_dir))
    return select_output(
        table.read(), "report_id shipid t x y dt dist_m speed leg_seq refreshed"
    )


def clean_daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily archive in two runs, cleaning each delivery day independently."""
    reports = inputs.reports(spark, data_dir, "received_at")
    archive = DailyArchive(spark, new_folder(spark, "days"))
    archive.backfill(reports, max_days=INITIAL_LOAD_DAYS)
    archive.backfill(reports)
    return select_output(
        archive.read(), "report_id delivery_day shipid t dt speed leg_seq"
    )

"""Enrich tracks with self-reported vessel details.

``details`` has the columns ``detail_id`` (order of arrival), ``id``, ``t`` and ``ship_type``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.ais import normalize_ship_type
from wakeline.functions.times import epoch_to_utc_date
from wakeline.operators.normalize import has_id_and_time
from wakeline.operators.speed_filter import SpeedRule, drop_speed_outliers
from wakeline.operators.steps import STILL_SPEED, add_steps, true_step_m
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.quantiles import exact_quantiles
from wakeline.scaling.skew import Lookup, join_lookup
from wakeline.scaling.workspace import materialize
from wakeline.settings import DEFAULT_SETTINGS, CleaningSettings

UNKNOWN_TYPE = "unknown"
TOTAL_LABEL = "ALL"


def get_latest_ship_types(details: DataFrame) -> DataFrame:
    """Return the most recently received non-blank ``ship_type`` for each vessel."""
    valid_details = details.withColumn("ship_type", normalize_ship_type()).where(
        F.col("ship_type").isNotNull()
    )
    return valid_details.groupBy("id").agg(
        F.max_by("ship_type", "detail_id").alias("ship_type")
    )


def with_ship_type(df: DataFrame, details: DataFrame) -> DataFrame:
    """Add each vessel's latest reported ``ship_type``, defaulting to ``unknown``."""
    return join_lookup(df, get_latest_ship_types(details), ["id"]).fillna(
        {"ship_type": UNKNOWN_TYPE}
    )


def join_details_asof(
    reports: DataFrame, details: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``detail_id`` and ``columns`` from the vessel's latest details as of each report.

    This as-of join unions both tables into one sorted timeline per vessel and forward-fills the
    details, which avoids pairing each report with every detail record of its vessel.
    """
    timeline = reports.withColumn("_is_report", F.lit(True)).unionByName(
        details.select(
            "id",
            "t",
            F.lit(False).alias("_is_report"),
            F.col("detail_id").alias("row_id"),
            F.struct("detail_id", *columns).alias("_declared"),
        ),
        allowMissingColumns=True,
    )
    return (
        OrderedGroups.of(
            timeline.where(has_id_and_time()), ["id"], ["t", "_is_report", "row_id"]
        )
        .with_last_known(_match=F.col("_declared"))
        .rows()
        .where("_is_report")
        .select(*reports.columns, "_match.*")
    )


def distance_by_type_and_day(cleaned: OrderedGroups, details: DataFrame) -> DataFrame:
    """Aggregate vessels, seconds and great-circle metres by type and UTC day, with ``ALL`` subtotals."""
    vessel_days = (
        cleaned.rows()
        .where(~F.col("is_start"))
        .groupBy("id", epoch_to_utc_date("t").cast("string").alias("sail_day"))
        .agg(F.sum("dt").alias("seconds"), F.sum(true_step_m()).alias("metres"))
    )
    # A vessel has one row per day here, so this join cannot be skewed.
    return (
        vessel_days.join(get_latest_ship_types(details), "id", "left")
        .fillna({"ship_type": UNKNOWN_TYPE})
        .cube("ship_type", "sail_day")
        .agg(
            F.count_distinct("id").alias("n_vessels"),
            F.sum("seconds").cast("bigint").alias("tracked_s"),
            F.sum("metres").alias("distance_m"),
        )
        .fillna(TOTAL_LABEL, ["ship_type", "sail_day"])
    )


def filter_speeds_by_type(
    points: OrderedGroups,
    details: DataFrame,
    settings: CleaningSettings = DEFAULT_SETTINGS,
    quantile: float = 0.9,
    multiplier: float = 2.0,
) -> OrderedGroups:
    """Drop speed outliers using great-circle distances and a ``speed_limit`` per ``ship_type``.

    The limit is ``multiplier`` times the ``quantile`` of the type's speeds while moving. Types that
    were never observed moving fall back to the maximum speed in ``settings``.
    """
    enriched = points.map(Lookup.of(get_latest_ship_types(details), ["id"]).join)
    enriched = enriched.with_columns(
        ship_type=F.coalesce("ship_type", F.lit(UNKNOWN_TYPE))
    )
    is_moving = (F.col("dt") <= settings.leg_gap) & (F.col("speed") >= STILL_SPEED)
    speeds = materialize(
        add_steps(enriched, "haversine")
        .rows()
        .where(is_moving)
        .select("ship_type", "speed")
    )
    quantile_lookup = Lookup.of(
        exact_quantiles(speeds, ["ship_type"], "speed", {"_usual": quantile}),
        ["ship_type"],
    )
    limit = F.coalesce(multiplier * F.col("_usual"), F.lit(settings.speed_limits[1]))
    points_with_limit = (
        enriched.map(quantile_lookup.join)
        .with_columns(speed_limit=limit)
        .drop("_usual")
    )
    rule = SpeedRule(
        "_not_fast", "speed_limit", leg_gap=settings.leg_gap, metric="haversine"
    )
    return drop_speed_outliers(points_with_limit, [rule])

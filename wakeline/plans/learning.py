"""ML jobs on cleaned tracks. Every fifth vessel is held out for testing, flagged by ``is_test``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.models import routes
from wakeline.models.anomalies import score_legs
from wakeline.models.classifiers import predict_nav_status, predict_ship_types
from wakeline.models.forecasts import forecast_arrivals, forecast_next_step
from wakeline.models.gap_filling import fill_gaps
from wakeline.models.leg_kinds import cluster_legs
from wakeline.plans import inputs
from wakeline.plans.inputs import select_output
from wakeline.sources.tables import read_table


def ship_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vessel's ship type from its motion, including vessels with no declared type."""
    predictions = predict_ship_types(
        inputs.cleaned(spark, data_dir), inputs.read_vessel_details(spark, data_dir)
    )
    return select_output(predictions, "shipid ship_type is_test predicted_type")


def nav_status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify reports as under way, anchored, moored or fishing to check the reported status."""
    predictions = predict_nav_status(inputs.cleaned(spark, data_dir, "nav_status"))
    return select_output(predictions, "report_id shipid label is_test predicted_status")


def next_position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vessel's displacement from one report to the next."""
    return select_output(
        forecast_next_step(inputs.cleaned(spark, data_dir)),
        "report_id shipid is_test next_dt next_dx next_dy predicted_dx predicted_dy",
    )


def arrival_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the remaining time to the next port for vessels at sea."""
    arrivals = forecast_arrivals(
        inputs.cleaned(spark, data_dir), read_table(spark, data_dir, "ports")
    )
    return select_output(
        arrivals, "report_id shipid port_id remaining_s is_test predicted_s"
    )


def leg_motion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group legs into five clusters by their motion features."""
    clusters = cluster_legs(inputs.cleaned(spark, data_dir))
    return select_output(
        clusters, "shipid leg_seq mean_speed still_share straightness cluster_no"
    )


def route_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each port-to-port voyage to the nearest learned route, with centre line and width."""
    voyages = routes.trace_voyages(
        inputs.cleaned(spark, data_dir), read_table(spark, data_dir, "ports")
    )
    return select_output(
        routes.assign_routes(voyages, routes.learn_routes(voyages)),
        "shipid depart_t arrive_t from_port_id to_port_id length_m route_no deviation_m on_route "
        "n_voyages width_m centre_line unbroken",
    )


def leg_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each leg against its area and ship type to find anomalies fixed thresholds miss."""
    return select_output(
        score_legs(
            inputs.cleaned(spark, data_dir), inputs.read_vessel_details(spark, data_dir)
        ),
        "shipid leg_seq ship_type n_rows waters_score speed_score course_score score reason",
    )


def learned_gap_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the path through each reporting gap from the lanes used by other vessels."""
    paths = fill_gaps(inputs.cleaned(spark, data_dir))
    return select_output(
        paths, "shipid leg_seq point_no estimated_t lon lat sailed_m method"
    )

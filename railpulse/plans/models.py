"""Model queries. Predictive models train on days before the lookback cutoff and score the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.models import alert_causes, forecast, stop_types, trip_outcomes
from railpulse.plans.settings import DEFAULTS, Settings
from railpulse.sources.data_folder import read_alerts, read_trips


def trip_end_delay_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each trip's final delay from its first observation."""
    return trip_outcomes.trip_end_delay_model(
        read_trips(spark, data_dir), settings.cutoff.date()
    )


def major_delay_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the risk of a major delay for trips that start without one."""
    return trip_outcomes.major_delay_risk(
        read_trips(spark, data_dir), settings.cutoff.date()
    )


def route_hour_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the forecast and actual share of delayed arrivals per route and hour."""
    trips = read_trips(spark, data_dir)
    return forecast.route_hour_forecast(
        trips, settings.cutoff.date(), settings.time_zone
    )


def stop_delay_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group stops into four clusters by all-time share of early, on-time and late arrivals."""
    return stop_types.stop_delay_clusters(read_trips(spark, data_dir))


def alert_cause_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each alert's cause from its text."""
    return alert_causes.predict_alert_causes(
        read_alerts(spark, data_dir), settings.cutoff.date()
    )

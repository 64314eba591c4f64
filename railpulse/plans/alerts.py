"""Queries on stored service alerts, on their own and joined with trip updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.plans.settings import DEFAULTS, Settings
from railpulse.reports import alerts
from railpulse.sources.data_folder import read_alerts, read_trips


def alert_versions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the version history of each alert."""
    return alerts.alert_versions(read_alerts(spark, data_dir))


def alert_cause_effect_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize distinct alert counts and time in the feed by cause and effect."""
    return alerts.alert_cause_effect_summary(read_alerts(spark, data_dir))


def route_alert_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the continuous periods during which each route had an active alert."""
    return alerts.route_alert_periods(read_alerts(spark, data_dir))


def delay_during_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each route's on-time performance with and without an active alert."""
    return alerts.delay_during_alerts(
        read_trips(spark, data_dir), read_alerts(spark, data_dir)
    )


def unannounced_delays(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize major delays with no active alert, by route and day."""
    return alerts.unannounced_delays(
        read_trips(spark, data_dir), read_alerts(spark, data_dir)
    )


def stop_alert_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each stop's total alert duration and the number of trips due during alerts."""
    return alerts.stop_alert_exposure(
        read_trips(spark, data_dir), read_alerts(spark, data_dir)
    )

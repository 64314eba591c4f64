"""Queries on the full stored history: volume, data quality, trends and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.jobs.summaries import trip_sketches
from railpulse.plans.settings import DEFAULTS, Settings
from railpulse.reports import estimates, history, quality, trends
from railpulse.sources.data_folder import read_alerts, read_trips


def record_count(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the stored trip updates."""
    return history.record_count(read_trips(spark, data_dir))


def avg_delay_by_route(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each route's all-time average delay."""
    return history.avg_delay_by_route(read_trips(spark, data_dir))


def hourly_ingestion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the stored updates by ingestion hour."""
    return history.hourly_ingestion(read_trips(spark, data_dir))


def load_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the row count and time range of the trip table."""
    return history.load_validation(read_trips(spark, data_dir))


def recent_route_updates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all updates for the selected route in the lookback window."""
    trips = read_trips(spark, data_dir, since=settings.cutoff.date())
    return history.recent_route_updates(
        trips, settings.route_id, settings.as_of, settings.days
    )


def snapshot_history_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the system summary for each stored snapshot, with alerts as of the snapshot time."""
    trips = read_trips(spark, data_dir)
    alerts = read_alerts(spark, data_dir)
    return history.snapshot_history_summary(trips, alerts)


def feed_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the periods in which a feed delivered no data."""
    return quality.feed_gaps(read_trips(spark, data_dir), read_alerts(spark, data_dir))


def daily_feed_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report daily completeness, duplicate loads, conflicts and implausible timestamps."""
    return quality.daily_feed_quality(read_trips(spark, data_dir))


def local_weekday_hour_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate volume and delay by weekday and hour in the network's time zone."""
    return trends.local_weekday_hour_profile(
        read_trips(spark, data_dir), settings.time_zone
    )


def route_daily_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each route's daily on-time rate, with 7-day rolling and week-ago values."""
    return trends.route_daily_trend(trends.daily_tallies(read_trips(spark, data_dir)))


def delay_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact median and tail delay percentiles for each route."""
    return trends.delay_percentiles(read_trips(spark, data_dir))


def route_delay_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the days on which a route's delay was well above its trailing four-week baseline."""
    return trends.route_delay_anomalies(read_trips(spark, data_dir))


def route_delay_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the continuous periods in which a route's average delay exceeded five minutes."""
    return trends.route_delay_episodes(read_trips(spark, data_dir))


def approx_daily_overview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct trip, route and stop counts per day and overall."""
    return estimates.approx_daily_overview(read_trips(spark, data_dir))


def approx_rolling_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write daily sketches to the target and estimate 7- and 30-day distinct trips per route."""
    sketches = trip_sketches(settings.target_folder(spark))
    sketches.replace(read_trips(spark, data_dir))
    return estimates.approx_rolling_trips(sketches.read())


def approx_stop_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and tail delay percentiles for each stop."""
    return estimates.approx_stop_percentiles(read_trips(spark, data_dir))

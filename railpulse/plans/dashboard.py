"""Queries for the dashboard panels and drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.functions.times import days_before
from railpulse.jobs import publish
from railpulse.operators.filters import MAX_LOOKBACK_DAYS, filter_lookback_window
from railpulse.plans.settings import DEFAULTS, Settings
from railpulse.reports import dashboard, drilldown
from railpulse.sources.data_folder import read_trips


def _read_recent_trips(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    trips = read_trips(spark, data_dir, since=settings.cutoff.date())
    return filter_lookback_window(trips, settings.as_of, settings.days)


def system_overview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return volume, coverage, average and max delay, and time range for the lookback window."""
    return dashboard.system_overview(_read_recent_trips(spark, data_dir, settings))


def route_on_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each route's on-time percentage and average delay in the lookback window."""
    return dashboard.route_on_time(_read_recent_trips(spark, data_dir, settings))


def worst_routes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 10 routes by average delay in the lookback window."""
    return dashboard.worst_routes(_read_recent_trips(spark, data_dir, settings))


def hourly_arrivals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the update count and average delay by arrival hour in the lookback window."""
    return dashboard.hourly_arrivals(_read_recent_trips(spark, data_dir, settings))


def delay_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count updates in the lookback window across the six delay categories."""
    return dashboard.delay_distribution(_read_recent_trips(spark, data_dir, settings))


def delay_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the percentage of updates per delay category in the lookback window."""
    return dashboard.delay_share(_read_recent_trips(spark, data_dir, settings))


def route_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the distinct routes in the full history."""
    return dashboard.route_list(read_trips(spark, data_dir))


def route_stop_detail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return metrics for the selected route's 15 most delayed stops in the lookback window."""
    return dashboard.route_stop_detail(
        _read_recent_trips(spark, data_dir, settings), settings.route_id
    )


def worst_stops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the selected route's 10 most delayed stops in the lookback window."""
    return dashboard.worst_stops(
        _read_recent_trips(spark, data_dir, settings), settings.route_id
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish all panels to the target folder and return a summary of each."""
    trips = read_trips(spark, data_dir)
    target = settings.target_folder(spark)
    return publish.refresh_dashboard(
        trips, target, settings.route_id, settings.as_of, settings.days
    )


def lookback_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the overview metrics for every lookback window from 1 to 30 days."""
    start_date = days_before(settings.as_of, MAX_LOOKBACK_DAYS).date()
    return drilldown.lookback_sweep(
        read_trips(spark, data_dir, start_date), settings.as_of
    )


def all_routes_stop_detail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 15 most delayed stops per route in the lookback window."""
    return drilldown.all_routes_stop_detail(
        _read_recent_trips(spark, data_dir, settings)
    )


def route_delay_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count updates in the lookback window for every combination of route and delay category."""
    return drilldown.route_delay_matrix(_read_recent_trips(spark, data_dir, settings))


def route_stop_subtotals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate all-time performance at the system, route, stop and route-stop levels."""
    return drilldown.route_stop_subtotals(read_trips(spark, data_dir))


def on_time_rule_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each route's all-time punctuality and rank under the lenient and strict rules."""
    return drilldown.on_time_rule_comparison(read_trips(spark, data_dir))

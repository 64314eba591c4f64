"""Queries on raw snapshots: validation of all files and exploration of the latest ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.feeds import SERVICE_ALERTS, TRIP_UPDATES
from railpulse.operators.conform import get_valid_rows
from railpulse.plans.settings import DEFAULTS, Settings
from railpulse.reports import raw_files, snapshot
from railpulse.sources.data_folder import read_trips
from railpulse.sources.raw import run_snapshot_report


def scan_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all raw trip update rows with their source file name."""
    raw_df = settings.raw_source(spark, data_dir).rows(TRIP_UPDATES)
    return raw_df.select("file_name", *TRIP_UPDATES.raw_schema.fieldNames())


def load_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each feed's files with per-file row counts and totals."""
    return raw_files.load_audit(settings.raw_source(spark, data_dir))


def validate_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which files contain rows that the stored tables would reject."""
    return raw_files.validate_snapshots(settings.raw_source(spark, data_dir))


def refusals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each row that a load would reject, with the rejection reason."""
    return raw_files.refusals(settings.raw_source(spark, data_dir))


def delivery_lag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the lag between each file's last observation and its delivery."""
    return raw_files.delivery_lag(settings.raw_source(spark, data_dir))


def schema_drift_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report column and type differences across files, with the file count per variant."""
    return raw_files.schema_drift_report(settings.raw_source(spark, data_dir))


def reconcile_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find raw trip snapshots that are missing from the stored history or differ from it."""
    raw_df = settings.raw_source(spark, data_dir).rows(TRIP_UPDATES)
    valid_df = get_valid_rows(raw_df, TRIP_UPDATES, settings.load_ts)
    return raw_files.reconcile_snapshots(valid_df, read_trips(spark, data_dir))


def latest_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each feed's latest file by modification time, with its row count."""
    return raw_files.latest_snapshot(settings.raw_source(spark, data_dir))


def snapshot_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the size, trips, routes and timestamp of the latest trip snapshot."""
    source = settings.raw_source(spark, data_dir)
    return run_snapshot_report(snapshot.snapshot_profile, source.newest(TRIP_UPDATES))


def active_trips_by_route(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the active trips per route in the latest trip snapshot."""
    source = settings.raw_source(spark, data_dir)
    return run_snapshot_report(
        snapshot.active_trips_by_route, source.newest(TRIP_UPDATES)
    )


def delay_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mean, maximum and minimum delay in the latest trip snapshot."""
    source = settings.raw_source(spark, data_dir)
    return run_snapshot_report(snapshot.delay_stats, source.newest(TRIP_UPDATES))


def punctuality_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bucket the latest trip snapshot's delays into on time, minor, major and early."""
    source = settings.raw_source(spark, data_dir)
    return run_snapshot_report(snapshot.punctuality_bands, source.newest(TRIP_UPDATES))


def snapshot_worst_routes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five most delayed routes in the latest trip snapshot."""
    source = settings.raw_source(spark, data_dir)
    return run_snapshot_report(
        snapshot.snapshot_worst_routes, source.newest(TRIP_UPDATES)
    )


def data_completeness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the completeness of delays and arrival times in the latest trip snapshot."""
    source = settings.raw_source(spark, data_dir)
    return run_snapshot_report(snapshot.data_completeness, source.newest(TRIP_UPDATES))


def alert_digest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the alerts in the latest alert snapshot, numbered and truncated."""
    source = settings.raw_source(spark, data_dir)
    return run_snapshot_report(snapshot.alert_digest, source.newest(SERVICE_ALERTS))


def alerts_by_route(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the mentions of each route in the latest alert snapshot."""
    source = settings.raw_source(spark, data_dir)
    return run_snapshot_report(snapshot.alerts_by_route, source.newest(SERVICE_ALERTS))


def system_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single-row network status summary from each feed's latest snapshot."""
    source = settings.raw_source(spark, data_dir)
    trips = source.newest(TRIP_UPDATES)
    alerts = source.newest(SERVICE_ALERTS)
    return run_snapshot_report(snapshot.system_summary, trips, alerts)

"""Queries on train movements between stops and the network graph derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.plans.settings import DEFAULTS, Settings
from railpulse.reports import network, riding, running
from railpulse.sources.data_folder import read_trips


def last_stop_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest update for each stop visit of each trip."""
    return running.last_stop_reports(read_trips(spark, data_dir))


def segment_delay_gain(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the delay gained or recovered on each stop-to-stop segment."""
    return running.segment_delay_gain(read_trips(spark, data_dir))


def delay_carryover_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate how much delay carries over to the next stop on each segment."""
    return running.delay_carryover_fit(read_trips(spark, data_dir))


def stop_headways(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute train headways and bunching frequency for each platform."""
    return running.stop_headways(read_trips(spark, data_dir))


def stop_dwell_and_skips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each stop's skip frequency, dwell time and delay added while dwelling."""
    return running.stop_dwell_and_skips(read_trips(spark, data_dir))


def prediction_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the error of the feed's delay predictions by prediction horizon."""
    return running.prediction_drift(read_trips(spark, data_dir))


def route_line_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each route's stopping patterns and the delay accumulated along them."""
    return riding.route_line_profile(read_trips(spark, data_dir))


def ride_time_reliability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the typical travel time and buffer time for each direct ride."""
    return riding.ride_time_reliability(read_trips(spark, data_dir))


def missed_connections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how often arriving trains miss their planned connections."""
    return riding.missed_connections(read_trips(spark, data_dir))


def stop_network_components(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the connected components of the stop graph."""
    return network.stop_network_components(read_trips(spark, data_dir))


def fastest_travel_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the shortest in-vehicle travel time from the hub to every reachable stop."""
    return network.fastest_travel_times(read_trips(spark, data_dir), settings.hub_stop)


def disruption_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster severely delayed trips into disruptions linked by shared stops."""
    return network.disruption_clusters(read_trips(spark, data_dir))

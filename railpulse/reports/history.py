"""Common queries over the full stored history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_first,
    lit,
    struct,
)

from railpulse.feeds import TRIP_UPDATES, Feed
from railpulse.functions.delays import mean_minutes
from railpulse.functions.times import as_utc, days_before, utc_hour
from railpulse.operators.filters import (
    LOOKBACK_DAYS,
    filter_by_route,
    filter_not_null,
    filter_lookback_window,
)
from railpulse.operators.ordered import with_running_max, time_block
from railpulse.reports.snapshot import trip_summary_exprs


def record_count(trips: DataFrame) -> DataFrame:
    return trips.agg(count("*").alias("count"))


def avg_delay_by_route(trips: DataFrame) -> DataFrame:
    """Return the mean delay per route, including the null route. Null means sort first."""
    avg_delay_min = mean_minutes(F.sum("arrival_delay"), count("arrival_delay"))
    return (
        trips.groupBy("route_id")
        .agg(avg_delay_min.alias("avg_delay_min"))
        .orderBy(desc_nulls_first("avg_delay_min"), asc_nulls_last("route_id"))
    )


def hourly_ingestion(trips: DataFrame) -> DataFrame:
    """Count updates by UTC hour of ingestion."""
    by_hour = trips.groupBy(utc_hour("ingestion_ts").alias("hour"))
    return by_hour.agg(count("*").alias("trips")).orderBy("hour")


def summarize_table(df: DataFrame, feed: Feed, *keys: Column | str) -> DataFrame:
    """Return the row count, distinct id count and time range, optionally grouped by `keys`."""
    return df.groupBy(*keys).agg(
        count("*").alias("records"),
        count_distinct(feed.id_column).alias("distinct_ids"),
        F.min("ingestion_ts").alias("earliest"),
        F.max("ingestion_ts").alias("latest"),
    )


def load_validation(trips: DataFrame) -> DataFrame:
    """Return the row count and time range used to validate a load."""
    return summarize_table(trips, TRIP_UPDATES).drop("distinct_ids")


def recent_route_updates(
    history: DataFrame, route_id: str, as_of: datetime | None, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return a route's recent rows. Unlike in the dashboard, the lookback cutoff is exclusive."""
    as_of = as_utc(as_of)
    recent_updates = filter_by_route(
        filter_lookback_window(history, as_of, days), route_id
    )
    after_cutoff = col("ingestion_ts") > lit(days_before(as_of, days))
    return recent_updates.filter(after_cutoff).select(TRIP_UPDATES.columns)


def snapshot_history_summary(trips: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the system summary per trip snapshot, as-of joined to the latest alert snapshot."""
    trip_polls = trips.groupBy("ingestion_ts").agg(*trip_summary_exprs())
    alert_summary = struct(
        col("ingestion_ts").alias("alerts_ts"), count("*").alias("service_alerts")
    )
    alert_polls = alerts.groupBy("ingestion_ts").agg(alert_summary.alias("alert_poll"))
    timeline = trip_polls.join(alert_polls, "ingestion_ts", "full")
    block = time_block("ingestion_ts")
    timeline = with_running_max(timeline, [], "ingestion_ts", "alert_poll", block)
    return filter_not_null(timeline, "stops_tracked").select(
        *trip_polls.columns, "alert_poll.*"
    )

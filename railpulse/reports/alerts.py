"""Reports on service alerts and how they relate to observed train performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
)

from railpulse.feeds import SERVICE_ALERTS
from railpulse.functions.delays import is_major_delay
from railpulse.functions.numbers import floor_div
from railpulse.functions.text import parse_distinct_ids
from railpulse.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    ingestion_date,
    micros_between,
)
from railpulse.operators.crowded import has_skewed_key
from railpulse.operators.filters import filter_not_null
from railpulse.operators.ordered import (
    sessionize,
    max_row_per_key,
    running_count,
    time_block,
    with_next_value,
)
from railpulse.operators.periods import join_periods, merge_intervals
from railpulse.operators.tallies import (
    avg_delay_sec,
    merge_delay_stats,
    aggregate_delay_stats,
)
from railpulse.scratch import materialize

ALERT_CONTENT_COLUMNS = [
    c for c in SERVICE_ALERTS.columns if c not in ("ingestion_ts", "alert_id")
]


def latest_alerts(alerts: DataFrame) -> DataFrame:
    """Return the latest row for each alert, breaking ties by the greatest content values."""
    latest = max_row_per_key(
        filter_not_null(alerts, "alert_id"),
        ["alert_id"],
        ["ingestion_ts", *ALERT_CONTENT_COLUMNS],
    )
    return latest.select(SERVICE_ALERTS.columns)


def alert_versions(alerts: DataFrame) -> DataFrame:
    """Build each alert's SCD Type 2 history. Reverting to earlier content creates a new version."""
    alert_snapshots = (
        filter_not_null(alerts, "alert_id")
        .groupBy("alert_id", col("ingestion_ts").alias("valid_from"))
        .agg(F.max(struct(*ALERT_CONTENT_COLUMNS)).alias("content"))
        .withColumns({"last_seen": col("valid_from"), "snapshots": lit(1)})
    )
    keys = ["alert_id"]
    time_bucket = (
        time_block("valid_from")
        if has_skewed_key(filter_not_null(alerts, *keys), keys)
        else None
    )
    versions = sessionize(
        alert_snapshots,
        keys,
        "valid_from",
        "last_seen",
        time_bucket,
        {"snapshots": F.sum},
        state="content",
    )
    versions = running_count(versions, keys, "valid_from", time_bucket)
    return with_next_value(
        versions, keys, "valid_from", "valid_from", time_bucket
    ).select(
        "alert_id",
        col("count_up_to").cast("int").alias("version"),
        "valid_from",
        col("next").alias("valid_to"),
        "last_seen",
        "snapshots",
        "content.*",
    )


def alert_cause_effect_summary(alerts: DataFrame) -> DataFrame:
    """Summarize distinct alert counts and time in the feed by latest cause and effect."""
    listed_minutes = (
        micros_between(F.min("ingestion_ts"), F.max("ingestion_ts")) / MICROS_PER_MINUTE
    )
    latest = max_row_per_key(
        filter_not_null(alerts, "alert_id"),
        ["alert_id"],
        ["ingestion_ts", "cause", "effect", "active_period_end"],
        listed_minutes.alias("listed_min"),
    )
    return latest.groupBy("cause", "effect").agg(
        count("*").alias("alerts"),
        count_if(isnull("active_period_end")).alias("open_ended"),
        avg("listed_min").alias("avg_listed_min"),
        F.max("listed_min").alias("max_listed_min"),
    )


def route_alert_periods(alerts: DataFrame) -> DataFrame:
    """Merge each route's alert intervals into continuous periods and count the alerts in each."""
    intervals = _filter_positive_duration(
        _explode_alert_intervals(alerts, "affected_routes", "route_id")
    )
    starts = intervals.select(
        "route_id", "alert_id", col("period_start").alias("start")
    )
    return (
        join_periods(
            starts,
            _merge_alert_intervals(intervals, "route_id"),
            "route_id",
            "start",
            "inner",
        )
        .groupBy("route_id", "period_start", "period_end")
        .agg(count_distinct("alert_id").alias("alerts"))
    )


def delay_during_alerts(trips: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compare each route's on-time performance with and without an active alert."""
    snapshot_stats = aggregate_delay_stats(
        filter_not_null(trips, "route_id"), "route_id", "ingestion_ts"
    )
    return merge_delay_stats(
        _with_alert_flag(snapshot_stats, alerts), "route_id", "under_alert"
    ).select("route_id", "under_alert", "records", "on_time", avg_delay_sec())


def unannounced_delays(trips: DataFrame, alerts: DataFrame) -> DataFrame:
    """Summarize major delays with no active alert on the route, by route and day."""
    major_delays = filter_not_null(trips, "route_id").filter(
        is_major_delay(col("arrival_delay"))
    )
    late_trips = aggregate_delay_stats(
        major_delays, "route_id", "ingestion_ts", "trip_id"
    )
    return (
        _with_alert_flag(late_trips, alerts)
        .filter(~col("under_alert"))
        .groupBy("route_id", ingestion_date())
        .agg(
            F.sum("records").alias("records"),
            count_distinct("trip_id").alias("trips"),
            F.max("max_delay_sec").alias("max_delay_sec"),
            F.min("ingestion_ts").alias("first_seen"),
        )
    )


def stop_alert_exposure(trips: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each affected stop's total alert duration and count the arrivals due during alerts."""
    intervals = _explode_alert_intervals(alerts, "affected_stops", "stop_id")
    periods = _merge_alert_intervals(intervals, "stop_id")
    alert_counts = intervals.groupBy("stop_id").agg(
        count_distinct("alert_id").alias("alerts")
    )
    duration_sec = floor_div(
        F.sum(micros_between("period_start", "period_end")), MICROS_PER_SECOND
    )
    alert_durations = periods.groupBy("stop_id").agg(duration_sec.alias("covered_sec"))
    affected_counts = (
        join_periods(trips, periods, "stop_id", "arrival_time", "inner")
        .groupBy("stop_id")
        .agg(
            count("*").alias("affected_rows"),
            count_distinct("trip_id").alias("affected_trips"),
        )
    )
    return (
        alert_counts.join(alert_durations, "stop_id", "left")
        .join(affected_counts, "stop_id", "left")
        .fillna(0)
    )


def _explode_alert_intervals(alerts: DataFrame, ids_col: str, key: str) -> DataFrame:
    """Return one row per alert, affected id and interval. Null bounds default to the snapshot time.

    An alert repeats in every snapshot, so rows are deduplicated before the id list is exploded.
    """
    intervals = alerts.select(
        "alert_id",
        ids_col,
        coalesce("active_period_start", "ingestion_ts").alias("period_start"),
        coalesce("active_period_end", "ingestion_ts").alias("period_end"),
    )
    deduplicated = filter_not_null(intervals, ids_col).distinct()
    exploded = deduplicated.withColumn(
        key, explode(parse_distinct_ids(col(ids_col)))
    ).drop(ids_col)
    return materialize(exploded, "notices")


def _filter_positive_duration(intervals: DataFrame) -> DataFrame:
    return intervals.filter(col("period_end") > col("period_start"))


def _merge_alert_intervals(intervals: DataFrame, key: str) -> DataFrame:
    time_bucket = (
        time_block("period_start") if has_skewed_key(intervals, [key]) else None
    )
    periods = merge_intervals(
        _filter_positive_duration(intervals),
        [key],
        "period_start",
        "period_end",
        time_bucket,
    )
    return materialize(periods, "periods")


def _with_alert_flag(df: DataFrame, alerts: DataFrame) -> DataFrame:
    periods = _merge_alert_intervals(
        _explode_alert_intervals(alerts, "affected_routes", "route_id"), "route_id"
    )
    joined = join_periods(df, periods, "route_id", "ingestion_ts", "left")
    return joined.select(*df.columns, isnotnull("period_start").alias("under_alert"))

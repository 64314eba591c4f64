"""Data quality reports for the feeds: outages, duplicate loads and implausible values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lead,
    least,
    lit,
    struct,
)

from railpulse.feeds import SERVICE_ALERTS, TRIP_UPDATES, Feed
from railpulse.functions.numbers import sum_where
from railpulse.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    ingestion_date,
    micros_between,
    seconds_between,
    time_bucket,
)
from railpulse.operators.frames import with_label_columns

# 2.5 polling intervals, so a single missed poll does not count as an outage.
MAX_FEED_GAP = {
    TRIP_UPDATES: 25 * MICROS_PER_MINUTE,
    SERVICE_ALERTS: 75 * MICROS_PER_MINUTE,
}

STALE_AFTER = MICROS_PER_HOUR
REPORT_KEY = ["ingestion_ts", "trip_id", "stop_id", "stop_sequence"]


def feed_gaps(trips: DataFrame, alerts: DataFrame) -> DataFrame:
    """Find feed outages, with the row counts of the polls before and after each one.

    An outage cannot fit inside a time bucket of length `MAX_FEED_GAP`, so only buckets are sorted.
    Window partitions therefore grow by about fifty rows per day, regardless of data volume.
    """
    buckets = _aggregate_time_buckets(trips, TRIP_UPDATES).union(
        _aggregate_time_buckets(alerts, SERVICE_ALERTS)
    )
    gap_start = col("last.ingestion_ts")
    gap_end = col("next.ingestion_ts")
    return (
        buckets.withColumn(
            "next", lead("first").over(Window.partitionBy("feed").orderBy("slot"))
        )
        .filter(micros_between(gap_start, gap_end) > col("allowed"))
        .select(
            "feed",
            gap_start.alias("gap_start"),
            gap_end.alias("gap_end"),
            seconds_between(gap_start, gap_end).alias("gap_sec"),
            col("last.count").alias("rows_before"),
            col("next.count").alias("rows_after"),
        )
    )


def _aggregate_time_buckets(df: DataFrame, feed: Feed) -> DataFrame:
    max_gap = MAX_FEED_GAP[feed]
    poll = struct("ingestion_ts", "count")
    poll_counts = df.groupBy("ingestion_ts").count()
    buckets = poll_counts.groupBy(
        time_bucket("ingestion_ts", max_gap).alias("slot")
    ).agg(
        F.min(poll).alias("first"),
        F.max(poll).alias("last"),
        lit(max_gap).alias("allowed"),
    )
    return with_label_columns(buckets, feed=feed.name)


def daily_feed_quality(trips: DataFrame) -> DataFrame:
    """Compute daily metrics for completeness, duplicates, key conflicts and invalid timestamps."""

    def all_not_null(*columns: str) -> Column:
        return least(*(isnotnull(column) for column in columns))

    row_conditions = {
        "records": lit(True),
        "with_delay": isnotnull("arrival_delay"),
        "with_arrival_time": isnotnull("arrival_time"),
        "missing_ids": ~all_not_null("trip_id", "route_id", "stop_id"),
        "reversed_times": col("departure_time") < col("arrival_time"),
        "stale_rows": micros_between("arrival_time", "ingestion_ts") > STALE_AFTER,
    }
    distinct_rows = trips.groupBy(TRIP_UPDATES.columns).count()
    counts_by_key = distinct_rows.groupBy(REPORT_KEY).agg(
        count("*").alias("variants"),
        *(
            sum_where(condition, col("count")).alias(name)
            for name, condition in row_conditions.items()
        ),
    )
    return (
        counts_by_key.groupBy(ingestion_date())
        .agg(
            *(F.sum(name).alias(name) for name in row_conditions),
            F.sum(col("records") - col("variants")).alias("repeated_rows"),
            count_if(all_not_null(*REPORT_KEY) & (col("variants") > 1)).alias(
                "conflicting_keys"
            ),
        )
        .select(
            "ingestion_date",
            "records",
            "with_delay",
            "with_arrival_time",
            "missing_ids",
            "repeated_rows",
            "conflicting_keys",
            "reversed_times",
            "stale_rows",
        )
    )

"""Delay trend reports: weekday and hour profiles, daily trends, anomalies and episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    greatest,
    lit,
    size,
    sort_array,
    transform,
    unix_date,
    when,
)
from pyspark.sql.window import WindowSpec

from railpulse.functions.delays import MAJOR_DELAY_SEC
from railpulse.functions.numbers import truncated_div
from railpulse.functions.times import (
    MICROS_PER_MINUTE,
    ingestion_date,
    utc_hour,
    utc_weekday,
    to_local_time,
)
from railpulse.operators.filters import filter_not_null
from railpulse.operators.ordered import (
    sessionize,
    cumulative_counts,
    percentile,
    time_block,
)
from railpulse.operators.tallies import avg_delay_sec, aggregate_delay_stats

PERCENTILES = (50, 90, 95, 99)

MIN_DAILY_DELAYS = 10
BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 5
MIN_EXCESS_SEC = 60
MIN_EXCESS_SPREADS = 3

EPISODE_MAX_GAP = 30 * MICROS_PER_MINUTE


def route_day_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-route range window. Offsets are calendar days, so gaps don't shift it."""
    return (
        Window.partitionBy("route_id")
        .orderBy(unix_date("ingestion_date"))
        .rangeBetween(start_offset, end_offset)
    )


def daily_tallies(trips: DataFrame) -> DataFrame:
    return aggregate_delay_stats(
        filter_not_null(trips, "route_id"), ingestion_date(), "route_id"
    )


def local_weekday_hour_profile(trips: DataFrame, time_zone: str) -> DataFrame:
    """Aggregate record counts and delays by local weekday and hour of arrival."""
    arrivals = filter_not_null(trips, "arrival_time").withColumn(
        "local", to_local_time("arrival_time", time_zone)
    )
    hourly_stats = aggregate_delay_stats(
        arrivals,
        utc_weekday("local").alias("weekday"),
        utc_hour("local").alias("local_hour"),
    )
    delayed_arrivals = (col("records") - col("on_time")).alias("delayed_arrivals")
    return hourly_stats.select(
        "weekday", "local_hour", "records", delayed_arrivals, avg_delay_sec()
    )


def route_daily_trend(daily_stats: DataFrame) -> DataFrame:
    """Compute each route's on-time percentage: daily, rolling seven-day and one week earlier.

    Accepts the output of `daily_tallies` or the equivalent stored daily rollup.
    """

    def on_time_pct_over(window: WindowSpec) -> Column:
        return 100 * F.sum("on_time").over(window) / F.sum("records").over(window)

    return daily_stats.select(
        "route_id",
        "ingestion_date",
        "records",
        (100 * col("on_time") / col("records")).alias("on_time_pct"),
        on_time_pct_over(route_day_window(-6, 0)).alias("rolling_pct"),
        on_time_pct_over(route_day_window(-7, -7)).alias("week_before_pct"),
    )


def delay_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact median and tail delay percentiles per route, without interpolation."""
    delays = filter_not_null(trips, "route_id", "arrival_delay")
    return (
        cumulative_counts(delays, ["route_id"], "arrival_delay")
        .groupBy("route_id")
        .agg(
            F.sum("count").alias("known_delays"),
            *(percentile("arrival_delay", p).alias(f"p{p}_sec") for p in PERCENTILES),
        )
    )


def route_delay_anomalies(trips: DataFrame) -> DataFrame:
    """Flag days when a route's median delay is well above its trailing four-week baseline.

    Uses the median and median absolute deviation (MAD), so earlier outliers don't mask new ones.
    """
    delays = filter_not_null(trips, "route_id", "arrival_delay").select(
        "route_id", ingestion_date(), "arrival_delay"
    )
    daily_medians = (
        cumulative_counts(delays, ["route_id", "ingestion_date"], "arrival_delay")
        .filter(col("count_all") >= MIN_DAILY_DELAYS)
        .groupBy("route_id", "ingestion_date")
        .agg(percentile("arrival_delay", 50).alias("median_sec"))
        .withColumn(
            "baseline",
            collect_list("median_sec").over(route_day_window(-BASELINE_DAYS, -1)),
        )
        .withColumn("baseline_days", size("baseline"))
    )

    def baseline_median(values: Column) -> Column:
        median_index = truncated_div(col("baseline_days") - 1, 2).cast("int")
        has_baseline = col("baseline_days") >= MIN_BASELINE_DAYS
        return when(has_baseline, get(sort_array(values), median_index))

    def excess_delay(delay: Column) -> Column:
        return delay.cast("long") - col("usual_sec")

    deviations = transform("baseline", lambda delay: F.abs(excess_delay(delay)))
    threshold = greatest(lit(MIN_EXCESS_SEC), MIN_EXCESS_SPREADS * col("spread_sec"))
    return (
        daily_medians.withColumn("usual_sec", baseline_median(col("baseline")))
        .withColumn("spread_sec", baseline_median(deviations))
        .withColumn("anomalous", excess_delay(col("median_sec")) > threshold)
        .drop("baseline")
    )


def route_delay_episodes(trips: DataFrame) -> DataFrame:
    """Sessionize consecutive snapshots in which a route's mean delay exceeds `MAJOR_DELAY_SEC`."""
    snapshot_stats = aggregate_delay_stats(
        filter_not_null(trips, "route_id", "arrival_delay"), "route_id", "ingestion_ts"
    )
    is_major_delay = col("delay_sum") > MAJOR_DELAY_SEC * col("known_delays")
    events = snapshot_stats.select(
        "route_id",
        col("ingestion_ts").alias("started"),
        col("ingestion_ts").alias("ended"),
        is_major_delay.alias("is_bad"),
        lit(1).alias("snapshots"),
        "max_delay_sec",
    )
    sessions = sessionize(
        events,
        keys=["route_id"],
        start="started",
        end="ended",
        block=time_block("started"),
        combiners={"snapshots": F.sum, "max_delay_sec": F.max},
        state="is_bad",
        max_gap=EPISODE_MAX_GAP,
    )
    return sessions.filter("is_bad").drop("is_bad")

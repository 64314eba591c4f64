"""Explorer reports on a single raw snapshot. Delays are not rounded beforehand.

Reports that don't depend on file row order also accept stored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)

from railpulse.functions.delays import is_punctual, punctuality_conditions
from railpulse.functions.numbers import finite_or_null, percent
from railpulse.functions.text import null_if_empty, split_list, truncate_text
from railpulse.operators.conform import file_has_column
from railpulse.operators.exact_sums import exact_sums, to_exact_total, rounded_quotient
from railpulse.operators.filters import filter_not_null
from railpulse.operators.ordered import number_rows

WORST_ROUTES_LIMIT = 5
HEADER_LENGTH = 80


def _finite_arrival_delay() -> Column:
    return finite_or_null(col("arrival_delay").cast("double"))


def snapshot_profile(trips: DataFrame) -> DataFrame:
    """Return a raw file's row count, distinct trip and route counts, and first row's timestamp."""
    timestamp = when(file_has_column("timestamp"), col("timestamp")).otherwise(
        col("ingestion_ts")
    )
    return trips.agg(
        count("*").alias("total_updates"),
        count_distinct("trip_id").alias("unique_trips"),
        count_distinct("route_id").alias("unique_routes"),
        min_by(timestamp, "row_id").alias("data_timestamp"),
    )


def active_trips_by_route(trips: DataFrame) -> DataFrame:
    """Count distinct trips per route, busiest first."""
    return (
        filter_not_null(trips, "route_id")
        .groupBy("route_id")
        .agg(count_distinct("trip_id").alias("active_trips"))
        .orderBy(desc("active_trips"), "route_id")
    )


def delay_stats(trips: DataFrame) -> DataFrame:
    """Return the mean, max and min delay in minutes, or no rows if no delay is known."""
    stats = array(
        struct("total", "count"),
        struct(to_exact_total(col("greatest")).alias("total"), lit(1).alias("count")),
        struct(to_exact_total(col("least")).alias("total"), lit(1).alias("count")),
    )
    minutes = transform(
        stats, lambda x: rounded_quotient(x["total"], x["count"] * 60, 1)
    )
    delay_sums = exact_sums(trips, _finite_arrival_delay()).filter(col("count") > 0)
    return delay_sums.withColumn("minutes", minutes).selectExpr(
        "count AS updates_with_delay",
        "minutes[0] AS avg_delay_min",
        "minutes[1] AS max_delay_min",
        "minutes[2] AS min_delay_min",
    )


def punctuality_bands(trips: DataFrame) -> DataFrame:
    """Count delays in all four bands, including empty ones. Return no rows if no delay is known."""
    bands = [
        struct(lit(band).alias("band"), count_if(condition).alias("count"))
        for band, condition in punctuality_conditions(_finite_arrival_delay()).items()
    ]
    return (
        trips.agg(
            array(*bands).alias("bands"), count(_finite_arrival_delay()).alias("total")
        )
        .filter(col("total") > 0)
        .select(inline("bands"), "total")
        .select("band", "count", percent(col("count"), col("total")).alias("pct"))
    )


def snapshot_worst_routes(trips: DataFrame, k: int = WORST_ROUTES_LIMIT) -> DataFrame:
    """Return the top `k` routes by mean known delay, with no minimum sample size."""
    avg_delay = rounded_quotient(col("total"), col("count"), 2, half_even=True)
    return (
        exact_sums(
            filter_not_null(trips, "route_id"), _finite_arrival_delay(), "route_id"
        )
        .select(
            "route_id",
            avg_delay.alias("avg_delay_sec"),
            col("count").alias("num_stops"),
        )
        .withColumn("avg_delay_min", col("avg_delay_sec") / 60)
        .orderBy(desc("avg_delay_sec"), "route_id")
        .limit(k)
    )


def alert_total(alerts: DataFrame) -> DataFrame:
    return alerts.agg(count("*").alias("total_alerts"))


def alert_digest(alerts: DataFrame) -> DataFrame:
    """List a raw file's alerts, including expired ones, numbered in order with truncated headers."""
    formatted_alerts = alerts.select(
        "row_id",
        truncate_text(col("header_text"), HEADER_LENGTH).alias("header"),
        null_if_empty(col("affected_routes")).alias("affected_routes"),
        "active_period_start",
    )
    return (
        number_rows(
            formatted_alerts, "row_id", position="alert_no", total="total_alerts"
        )
        .select(
            "alert_no",
            "header",
            "affected_routes",
            "active_period_start",
            "total_alerts",
        )
        .orderBy("alert_no")
    )


def alerts_by_route(alerts: DataFrame) -> DataFrame:
    """Count mentions of each route in a raw file, breaking ties by first occurrence.

    List items are not deduplicated or filtered: '02,02' counts twice, and an empty item is a route.
    """
    exploded_routes = posexplode(split_list(col("affected_routes"))).alias(
        "place", "route_id"
    )
    return (
        alerts.select("row_id", exploded_routes)
        .groupBy("route_id")
        .agg(
            count("*").alias("alert_count"),
            F.min(struct("row_id", "place")).alias("first"),
        )
        .orderBy(desc("alert_count"), "first")
        .drop("first")
    )


def trip_summary_exprs() -> list[Column]:
    """Return the aggregate expressions that summarize a trip snapshot.

    A snapshot has one row per upcoming stop, so `stops_tracked` is its row count.
    """
    return [
        count_distinct("trip_id").alias("active_trips"),
        count_distinct("route_id").alias("routes_in_service"),
        count("*").alias("stops_tracked"),
        percent(
            count_if(is_punctual(_finite_arrival_delay())),
            count(_finite_arrival_delay()),
        ).alias("on_time_pct"),
    ]


def system_summary(trips: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return a single-row summary of network status, using the strict on-time rule."""
    alert_count = alert_total(alerts).scalar().alias("service_alerts")
    return trips.agg(*trip_summary_exprs()).select(
        "active_trips", "routes_in_service", "stops_tracked", alert_count, "on_time_pct"
    )


def data_completeness(trips: DataFrame) -> DataFrame:
    """Count the rows with a finite delay and the rows with a non-null arrival time."""
    return trips.agg(
        count(_finite_arrival_delay()).alias("with_delay"),
        count("arrival_time").alias("with_arrival_time"),
    )

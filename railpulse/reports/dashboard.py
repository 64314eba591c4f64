"""Aggregations for the dashboard panels.

Each panel aggregates its input, usually `filter_lookback_window(trips, as_of, days)`. Counts are
of updates: a trip seen in ten snapshots counts ten times. Ties are broken by ascending id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, desc, posexplode

from railpulse.functions.delays import DELAY_CATEGORIES, delay_category, delay_severity
from railpulse.functions.numbers import percent, sum_where
from railpulse.functions.times import format_minute, utc_hour
from railpulse.operators.filters import (
    filter_by_route,
    filter_not_null,
    filter_lookback_window,
)
from railpulse.operators.tallies import (
    avg_delay_minutes,
    max_delay_minutes,
    merge_delay_stats,
    merged_measures,
    aggregate_delay_stats,
    delay_stats_exprs,
)
from railpulse.scratch import materialize

MIN_ROUTE_ROWS = 10
MIN_STOP_ROWS = 5
WORST_ROUTES_LIMIT = 10
STOP_DETAIL_LIMIT = 15
WORST_STOPS_LIMIT = 10

# Maps each distinct-count overview metric to the id column it counts.
COVERAGE_COLUMNS = {
    "unique_trips": "trip_id",
    "active_routes": "route_id",
    "stops_tracked": "stop_id",
}


def system_overview(trips: DataFrame) -> DataFrame:
    """Return a single row with volume, coverage, average and max delay, and time range."""
    return _overview_panel(
        trips.agg(
            *delay_stats_exprs(),
            *(
                count_distinct(column).alias(name)
                for name, column in COVERAGE_COLUMNS.items()
            ),
            *time_range_exprs(),
        )
    )


def route_on_time(trips: DataFrame, min_rows: int = MIN_ROUTE_ROWS) -> DataFrame:
    """Return each route's on-time percentage and average delay, most punctual first."""
    return _route_panel(aggregate_delay_stats(trips, "route_id"), min_rows)


def worst_routes(trips: DataFrame, k: int = WORST_ROUTES_LIMIT) -> DataFrame:
    """Return the top `k` routes by average delay."""
    return _most_delayed_routes(route_on_time(trips), k)


def hourly_arrivals(trips: DataFrame) -> DataFrame:
    """Return the update count and average delay by UTC arrival hour."""
    return _hour_panel(
        aggregate_delay_stats(filter_not_null(trips, "arrival_time"), _arrival_hour())
    )


def delay_share(trips: DataFrame) -> DataFrame:
    """Return the update count and percentage per non-empty delay category, ordered by severity."""
    return _category_panel(aggregate_delay_stats(trips, severity()))


def delay_distribution(trips: DataFrame) -> DataFrame:
    """Return the update count per non-empty delay category, ordered by severity."""
    return delay_share(trips).drop("pct")


def route_list(trips: DataFrame) -> DataFrame:
    """Return the distinct non-null route ids in ascending order."""
    return (
        filter_not_null(trips, "route_id")
        .select("route_id")
        .distinct()
        .orderBy("route_id")
    )


def route_stop_detail(
    trips: DataFrame,
    route_id: str,
    min_rows: int = MIN_STOP_ROWS,
    k: int = STOP_DETAIL_LIMIT,
) -> DataFrame:
    """Return metrics for a route's top `k` stops by average delay."""
    return _stop_panel(
        aggregate_delay_stats(filter_by_route(trips, route_id), "stop_id"), min_rows, k
    )


def worst_stops(
    trips: DataFrame, route_id: str, k: int = WORST_STOPS_LIMIT
) -> DataFrame:
    """Return a route's top `k` stops by average delay."""
    return route_stop_detail(trips, route_id, k=k).select("stop_id", "avg_delay")


def build_panels(
    history: DataFrame, as_of: datetime | None, days: int, route_id: str
) -> dict[str, DataFrame]:
    """Build all panels, keyed by name. If the lookback window is empty, only the overview has rows.

    Panels are derived from a single pre-aggregation by route, stop, hour and severity. Only the
    distinct trip count and the route list rescan the history, reading one id column each.
    """
    recent_trips = filter_lookback_window(history, as_of, days)
    base_stats = recent_trips.groupBy(
        "route_id", "stop_id", _arrival_hour(), severity()
    )
    base_stats = materialize(
        base_stats.agg(*delay_stats_exprs(), *time_range_exprs()), "dashboard"
    )
    totals = base_stats.agg(
        *merged_measures(),
        count_distinct("route_id").alias("active_routes"),
        count_distinct("stop_id").alias("stops_tracked"),
        *time_range_exprs("earliest_data", "latest_data"),
    ).withColumn("unique_trips", recent_trips.agg(count_distinct("trip_id")).scalar())
    routes = _route_panel(merge_delay_stats(base_stats, "route_id"), MIN_ROUTE_ROWS)
    severity_stats = merge_delay_stats(base_stats, "severity")
    categories = _category_panel(severity_stats)
    stop_stats = merge_delay_stats(filter_by_route(base_stats, route_id), "stop_id")
    most_delayed_stops = _stop_panel(stop_stats, MIN_STOP_ROWS, WORST_STOPS_LIMIT)
    return {
        "system_overview": _overview_panel(totals),
        "route_on_time": routes,
        "worst_routes": _most_delayed_routes(routes, WORST_ROUTES_LIMIT),
        "hourly_arrivals": _hour_panel(
            merge_delay_stats(filter_not_null(base_stats, "hour"), "hour")
        ),
        "delay_distribution": categories.drop("pct"),
        "delay_share": categories,
        "category_delays": severity_stats.orderBy("severity").select(
            delay_category(col("severity")).alias("delay_category"),
            col("records").alias("count"),
            avg_delay_minutes().alias("avg_delay"),
        ),
        "route_list": route_list(recent_trips if base_stats.isEmpty() else history),
        "route_stop_detail": _stop_panel(stop_stats, MIN_STOP_ROWS, STOP_DETAIL_LIMIT),
        "worst_stops": most_delayed_stops.select("stop_id", "avg_delay"),
    }


def severity() -> Column:
    return delay_severity(col("arrival_delay")).alias("severity")


def time_range_exprs(
    earliest_col: str = "ingestion_ts", latest_col: str = "ingestion_ts"
) -> list[Column]:
    return [
        F.min(earliest_col).alias("earliest_data"),
        F.max(latest_col).alias("latest_data"),
    ]


def overview_metrics() -> list[Column | str]:
    """Return the overview columns. Requires delay stats plus coverage and time range columns."""
    return [
        col("records").alias("total_records"),
        *COVERAGE_COLUMNS,
        avg_delay_minutes(),
        max_delay_minutes(),
        "earliest_data",
        "latest_data",
    ]


def stop_metrics() -> list[Column]:
    """Return the stop metric columns, derived from per-stop delay stats."""
    return [
        col("records").alias("visits"),
        avg_delay_minutes().alias("avg_delay"),
        max_delay_minutes().alias("max_delay"),
        (col("records") - col("on_time")).alias("delayed_arrivals"),
    ]


def fill_missing_categories(severity_stats: DataFrame, *keys: str) -> DataFrame:
    """Return `count` and `pct` for all six delay categories per key, zero-filling missing ones."""
    counts = [
        sum_where(col("severity") == level, col("records"))
        for level in range(1, len(DELAY_CATEGORIES) + 1)
    ]
    severity_expr = col("place") + 1
    return (
        severity_stats.groupBy(*keys)
        .agg(array(*counts).alias("counts"), F.sum("records").alias("total"))
        .select(*keys, "total", posexplode("counts").alias("place", "count"))
        .select(
            *keys,
            delay_category(severity_expr).alias("delay_category"),
            severity_expr.alias("severity"),
            "count",
            percent(col("count"), col("total")).alias("pct"),
        )
    )


def _arrival_hour() -> Column:
    return utc_hour("arrival_time").alias("hour")


def _overview_panel(totals: DataFrame) -> DataFrame:
    return totals.select(
        *overview_metrics(),
        format_minute(col("earliest_data")).alias("earliest_text"),
        format_minute(col("latest_data")).alias("latest_text"),
    )


def _route_panel(route_stats: DataFrame, min_rows: int) -> DataFrame:
    routes = filter_not_null(route_stats, "route_id").filter(col("records") >= min_rows)
    return routes.select(
        "route_id",
        col("records").alias("total_trips"),
        "on_time",
        percent(col("on_time"), col("records")).alias("on_time_pct"),
        avg_delay_minutes(),
    ).orderBy(desc("on_time_pct"), "route_id")


def _most_delayed_routes(routes: DataFrame, k: int) -> DataFrame:
    return routes.orderBy(desc("avg_delay_minutes"), "route_id").limit(k)


def _hour_panel(hourly_stats: DataFrame) -> DataFrame:
    metrics = col("records").alias("trip_count"), avg_delay_minutes().alias("avg_delay")
    return hourly_stats.select("hour", *metrics).orderBy("hour")


def _category_panel(severity_stats: DataFrame) -> DataFrame:
    return (
        fill_missing_categories(severity_stats)
        .filter(col("count") > 0)
        .orderBy("severity")
    )


def _stop_panel(stop_stats: DataFrame, min_rows: int, k: int) -> DataFrame:
    stops = filter_not_null(stop_stats, "stop_id").filter(col("records") >= min_rows)
    return (
        stops.select("stop_id", *stop_metrics())
        .orderBy(desc("avg_delay"), "stop_id")
        .limit(k)
    )

"""Dashboard metrics computed in bulk across all lookback windows, routes or stops."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    grouping,
    isnotnull,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from railpulse.functions.delays import is_early, is_on_time, is_punctual
from railpulse.functions.numbers import floor_div, coalesce_zero, percent
from railpulse.functions.times import MICROS_PER_DAY, as_utc, micros_between
from railpulse.operators.filters import (
    MAX_LOOKBACK_DAYS,
    filter_not_null,
    filter_lookback_window,
)
from railpulse.operators.frames import with_placeholder_row
from railpulse.operators.tallies import (
    avg_delay_minutes,
    avg_delay_sec,
    merged_measures,
    aggregate_delay_stats,
    delay_stats_exprs,
)
from railpulse.reports.dashboard import (
    COVERAGE_COLUMNS,
    STOP_DETAIL_LIMIT,
    MIN_ROUTE_ROWS,
    MIN_STOP_ROWS,
    fill_missing_categories,
    overview_metrics,
    severity,
    stop_metrics,
    time_range_exprs,
)
from railpulse.scratch import materialize

SUBTOTAL_LEVELS = {
    "route_stop": ["route_id", "stop_id"],
    "route": ["route_id"],
    "stop": ["stop_id"],
    "system": [],
}


def lookback_sweep(
    history: DataFrame, as_of: datetime | None, max_days: int = MAX_LOOKBACK_DAYS
) -> DataFrame:
    """Compute overview metrics for each lookback window from 1 to `max_days` days in one scan.

    An id appears in every window that includes its latest row. Counting it once, at that row's
    age, makes the distinct counts additive across ages, so they roll up like the other metrics.
    """
    as_of = as_utc(as_of)
    age_days = greatest(
        -floor_div(micros_between(lit(as_of), "ingestion_ts"), MICROS_PER_DAY), lit(1)
    )
    dimensions = ["row_age", *COVERAGE_COLUMNS.values()]
    metrics = struct(*delay_stats_exprs(), *time_range_exprs())
    dimension_stats = (
        filter_lookback_window(history, as_of, max_days)
        .withColumn("row_age", age_days.cast("int"))
        .groupingSets([[column] for column in dimensions], *dimensions)
        .agg(F.min("row_age").alias("age"), metrics.alias("figures"))
        # Each row is in every grouping set; keep only the row_age metrics to avoid double counting.
        .withColumn("figures", when(isnotnull("row_age"), col("figures")))
    )
    agg_exprs = [*merged_measures(), *time_range_exprs("earliest_data", "latest_data")]
    stats_by_age = (
        dimension_stats.select("age", *COVERAGE_COLUMNS.values(), "figures.*")
        .groupBy("age")
        .agg(
            *agg_exprs,
            *(count(column).alias(name) for name, column in COVERAGE_COLUMNS.items()),
        )
    )
    return (
        with_placeholder_row(stats_by_age, age=1)
        .withColumn("days", explode(sequence("age", lit(max_days))))
        .groupBy("days")
        .agg(
            *agg_exprs,
            *(coalesce_zero(F.sum(name)).alias(name) for name in COVERAGE_COLUMNS),
        )
        .select("days", *overview_metrics())
    )


def all_routes_stop_detail(
    trips: DataFrame, min_rows: int = MIN_STOP_ROWS, k: int = STOP_DETAIL_LIMIT
) -> DataFrame:
    """Rank each route's stops by average delay and return the top `k`."""
    route_stop_stats = aggregate_delay_stats(
        filter_not_null(trips, "route_id", "stop_id"), "route_id", "stop_id"
    )
    rank_window = Window.partitionBy("route_id").orderBy(
        avg_delay_minutes().desc(), "stop_id"
    )
    rank = row_number().over(rank_window).alias("stop_rank")
    return (
        route_stop_stats.filter(col("records") >= min_rows)
        .select("route_id", "stop_id", rank, *stop_metrics())
        .filter(col("stop_rank") <= k)
    )


def route_delay_matrix(trips: DataFrame) -> DataFrame:
    """Return each route's update count and percentage in every delay category, including zeros."""
    return fill_missing_categories(
        aggregate_delay_stats(
            filter_not_null(trips, "route_id"), "route_id", severity()
        ),
        "route_id",
    )


def route_stop_subtotals(trips: DataFrame) -> DataFrame:
    """Aggregate performance at the system, route, stop and route-stop levels.

    Null ids form their own groups. Each level is pre-aggregated by trip, so its distinct trip
    count comes from the same shuffle.
    """
    grouping_sets = [[*keys, "trip_id"] for keys in SUBTOTAL_LEVELS.values()]
    level = lit(list(SUBTOTAL_LEVELS))[2 * grouping("route_id") + grouping("stop_id")]
    trip_stats = trips.groupingSets(
        grouping_sets, "route_id", "stop_id", "trip_id"
    ).agg(level.alias("level"), *delay_stats_exprs())
    return (
        with_placeholder_row(trip_stats, level="system")
        .groupBy("level", "route_id", "stop_id")
        .agg(count("trip_id").alias("unique_trips"), *merged_measures())
        .select(
            "level",
            "route_id",
            "stop_id",
            "records",
            "unique_trips",
            "on_time",
            avg_delay_sec(),
        )
    )


def on_time_rule_comparison(
    trips: DataFrame, min_rows: int = MIN_ROUTE_ROWS
) -> DataFrame:
    """Compare each route's on-time percentage and rank under the lenient and strict rules."""
    delay = col("arrival_delay")
    route_stats = (
        filter_not_null(trips, "route_id")
        .groupBy("route_id")
        .agg(
            count("*").alias("records"),
            count_if(delay.isNull()).alias("unknown_delays"),
            count_if(is_early(delay)).alias("early"),
            percent(count_if(is_on_time(delay)), count("*")).alias("lenient_pct"),
            percent(count_if(is_punctual(delay)), count(delay)).alias("strict_pct"),
        )
    )
    route_stats = materialize(route_stats.filter(col("records") >= min_rows), "routes")

    # Rank distinct percentages instead of routes: each rule has at most 1,001 rounded values.
    rank_window = Window.partitionBy("rule").orderBy(desc("pct"))
    higher_ranked_count = F.sum("count").over(rank_window) - col("count")
    scores = route_stats.unpivot([], ["lenient_pct", "strict_pct"], "rule", "pct")
    ranks = (
        scores.groupBy("rule", "pct")
        .count()
        .withColumn("rank", (higher_ranked_count + 1).cast("int"))
    )
    ranked = route_stats
    for pct_col, rank_col in (
        ("lenient_pct", "lenient_rank"),
        ("strict_pct", "strict_rank"),
    ):
        rank_lookup = (
            ranks.filter(col("rule") == pct_col)
            .select("pct", "rank")
            .toDF(pct_col, rank_col)
        )
        ranked = ranked.join(broadcast(rank_lookup), pct_col, "left")
    return ranked.select(*route_stats.columns, "lenient_rank", "strict_rank")

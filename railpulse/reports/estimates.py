"""Approximate metrics from sketches, which shuffle kilobytes per group regardless of row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from railpulse.functions.numbers import coalesce_zero
from railpulse.functions.times import ingestion_date
from railpulse.operators.filters import filter_not_null
from railpulse.reports.dashboard import COVERAGE_COLUMNS
from railpulse.reports.trends import route_day_window

# 2^14 registers take 16 kB at most and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

ROLLING_DAYS = (7, 30)
STOP_PERCENTILES = (50, 90, 99)


def _id_sketch(column: str) -> Column:
    """Build an HLL sketch of ids, hashed because sketches skip empty strings (valid ids here)."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_LG_CONFIG_K)


def approx_daily_overview(trips: DataFrame) -> DataFrame:
    """Estimate distinct trips, routes and stops per day, plus an 'all' row from merged sketches."""
    daily_sketches = trips.groupBy(ingestion_date()).agg(
        count("*").alias("records"),
        *(_id_sketch(column).alias(name) for name, column in COVERAGE_COLUMNS.items()),
    )
    daily_estimates = daily_sketches.select(
        col("ingestion_date").cast("string").alias("period"),
        "records",
        *(hll_sketch_estimate(name).alias(name) for name in COVERAGE_COLUMNS),
    )
    overall_estimates = daily_sketches.agg(
        lit("all"),
        coalesce_zero(F.sum("records")),
        *(hll_sketch_estimate(hll_union_agg(name)) for name in COVERAGE_COLUMNS),
    )
    return daily_estimates.union(overall_estimates)


def daily_trip_sketches(trips: DataFrame) -> DataFrame:
    """Return the exact `records` count and an HLL sketch of trip ids per route and day."""
    return (
        filter_not_null(trips, "route_id")
        .groupBy("route_id", ingestion_date())
        .agg(count("*").alias("records"), _id_sketch("trip_id").alias("trip_sketch"))
    )


def merged_sketch_measures() -> list[Column]:
    return [
        F.sum("records").alias("records"),
        hll_union_agg("trip_sketch").alias("trip_sketch"),
    ]


def approx_rolling_trips(
    sketches: DataFrame, window_days: tuple[int, ...] = ROLLING_DAYS
) -> DataFrame:
    """Estimate distinct trips per route over trailing windows, using only `daily_trip_sketches`."""
    estimates = []
    for days in window_days:
        merged_sketch = hll_union_agg("trip_sketch").over(route_day_window(1 - days, 0))
        estimates.append(hll_sketch_estimate(merged_sketch).alias(f"trips_{days}d"))
    return sketches.select("route_id", "ingestion_date", "records", *estimates)


def approx_stop_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of arrival delay per stop."""
    quantiles = [p / 100 for p in STOP_PERCENTILES]
    estimates = percentile_approx("arrival_delay", quantiles, PERCENTILE_ACCURACY)
    return (
        filter_not_null(trips, "stop_id", "arrival_delay")
        .groupBy("stop_id")
        .agg(
            count("*").alias("known_delays"),
            *(estimates[i].alias(f"p{p}_sec") for i, p in enumerate(STOP_PERCENTILES)),
        )
    )

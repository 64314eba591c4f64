"""Delay statistics: five aggregates per group from which the punctuality reports are derived.

The aggregates are mergeable, so a report can be built from finer-grained statistics, a stored
rollup or streaming state, as well as directly from trip updates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from railpulse.functions.delays import is_on_time, mean_minutes, whole_minutes
from railpulse.functions.numbers import coalesce_zero


def delay_stats_exprs() -> list[Column]:
    delay = col("arrival_delay")
    return [
        count("*").alias("records"),
        count_if(is_on_time(delay)).alias("on_time"),
        count(delay).alias("known_delays"),
        F.sum(delay).alias("delay_sum"),
        F.max(delay).alias("max_delay_sec"),
    ]


def merged_measures() -> list[Column]:
    return [
        *(
            coalesce_zero(F.sum(name)).alias(name)
            for name in ("records", "on_time", "known_delays")
        ),
        F.sum("delay_sum").alias("delay_sum"),
        F.max("max_delay_sec").alias("max_delay_sec"),
    ]


def aggregate_delay_stats(trips: DataFrame, *keys: Column | str) -> DataFrame:
    return trips.groupBy(*keys).agg(*delay_stats_exprs())


def merge_delay_stats(stats_df: DataFrame, *keys: Column | str) -> DataFrame:
    return stats_df.groupBy(*keys).agg(*merged_measures())


def avg_delay_sec() -> Column:
    """Return the unrounded mean delay in seconds, or null if no delays are known."""
    return try_divide("delay_sum", "known_delays").alias("avg_delay_sec")


def avg_delay_minutes() -> Column:
    """Return the mean delay in minutes as shown on the dashboard, or 0 if no delays are known."""
    minutes = mean_minutes(col("delay_sum"), col("known_delays"))
    return coalesce_zero(minutes).alias("avg_delay_minutes")


def max_delay_minutes() -> Column:
    """Return the max delay in minutes as shown on the dashboard, or 0 if no delays are known."""
    return coalesce_zero(whole_minutes(col("max_delay_sec"))).alias("max_delay_minutes")

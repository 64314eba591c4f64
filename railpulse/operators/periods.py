"""Interval merging and point-in-interval range joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, percentile_approx, sequence, unix_micros

from railpulse.functions.numbers import clamp
from railpulse.functions.times import MICROS_PER_HOUR, time_bucket
from railpulse.operators.joins import with_join_hint
from railpulse.operators.ordered import (
    Combiners,
    with_running_max,
    sessionize,
    build_aggregations,
)

MAX_BUCKETS_PER_KEY = 4096


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    block: Column | None,
    max_gap: int = 0,
    combiners: Combiners | None = None,
) -> DataFrame:
    """Merge intervals per key that overlap or are at most `max_gap` microseconds apart.

    Extending each interval to the running maximum end means only adjacent rows need comparing.
    `block` splits large keys by `start_col`, as described in the `ordered` module.
    """
    combiners = combiners or {}
    deduplicated_df = intervals.groupBy(*keys, start_col).agg(
        *build_aggregations({end_col: F.max, **combiners})
    )
    extended_df = with_running_max(deduplicated_df, keys, start_col, end_col, block)
    return sessionize(
        extended_df, keys, start_col, end_col, block, combiners, max_gap=max_gap
    )


def join_periods(
    df: DataFrame, periods: DataFrame, join_key: str, time_col: str, how: str
) -> DataFrame:
    """Join rows to periods on `join_key` where `period_start` <= `time_col` < `period_end`.

    `periods` must be materialized and merged, so each row has at most one match. An equi-join on
    time buckets distributes skewed keys and compares each row only with nearby periods.
    Outliers are clamped to the first and last buckets, so an end in the year 9999 adds no cost.
    """
    start_bounds = percentile_approx(unix_micros("period_start"), [0.01, 0.99])
    lower, upper = periods.agg(start_bounds).first()[0] or (0, 0)
    bucket_width = max(MICROS_PER_HOUR, (upper - lower) // MAX_BUCKETS_PER_KEY)

    def to_bucket(column: str) -> Column:
        return clamp(
            time_bucket(column, bucket_width),
            lower // bucket_width,
            upper // bucket_width + 1,
        )

    bucketed_df = periods.select(
        col(join_key).alias("_key"),
        explode(sequence(to_bucket("period_start"), to_bucket("period_end"))).alias(
            "_slot"
        ),
        "period_start",
        "period_end",
    )
    join_conditions = [
        col(join_key) == col("_key"),
        to_bucket(time_col) == col("_slot"),
        col(time_col) >= col("period_start"),
        col(time_col) < col("period_end"),
    ]
    return df.join(with_join_hint(bucketed_df), join_conditions, how).drop(
        "_key", "_slot"
    )

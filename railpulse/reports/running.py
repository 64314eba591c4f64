"""Stop-to-stop train performance, based on the latest update for each stop visit.

Trip ids are reused across days, so the unit of analysis is a run: a trip id on one UTC
ingestion date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from railpulse.functions.delays import ON_TIME_SEC, is_delayed
from railpulse.functions.numbers import clamp, floor_div, sum_where
from railpulse.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    ingestion_date,
    micros_between,
    seconds_between,
    time_bucket,
)
from railpulse.operators.crowded import with_group_max
from railpulse.operators.filters import filter_not_null
from railpulse.operators.ordered import (
    cumulative_counts,
    max_row_per_key,
    percentile,
    with_next_value,
)

RUN_KEY = ["ingestion_date", "trip_id"]
# stop_sequence is a proxy for the direction of travel.
PLATFORM_KEY = ["stop_id", "stop_sequence", "route_id"]

STOPS_PER_BLOCK = 65_536

SKIPPED = 1
MAX_DWELL = MICROS_PER_HOUR
BUNCHING_THRESHOLD_SEC = 120

HORIZON_STEP_MIN = 5
MAX_HORIZON_MIN = 60

MAX_FITTED_DELAY_SEC = 3600
MIN_FITTED_PAIRS = 10
FIT_TOLERANCE = 1e-6


def filter_valid_stop_sequence(trips: DataFrame) -> DataFrame:
    """Keep rows with a positive stop_sequence; 0 means the feed did not provide one."""
    return trips.filter(col("stop_sequence") > 0)


def build_segments(trips: DataFrame, value_column: str) -> DataFrame:
    """Build each run's segments, with the latest `value_column` at both ends (`before`, `after`).

    Updates are first deduplicated per stop_sequence, so small sequence numbers bound a run's size.
    Parquet statistics make this cheap to check; runs are split into blocks only if large ones exist.
    """
    visits = max_row_per_key(
        filter_valid_stop_sequence(
            filter_not_null(trips, "trip_id", "stop_id", value_column)
        ),
        ["trip_id", "stop_sequence", ingestion_date()],
        ["ingestion_ts", value_column, "stop_id"],
    ).withColumn("call", struct("stop_id", value_column))
    fits_single_block = trips.filter(col("stop_sequence") >= STOPS_PER_BLOCK).isEmpty()
    block = (
        None if fits_single_block else floor_div(col("stop_sequence"), STOPS_PER_BLOCK)
    )
    return filter_not_null(
        with_next_value(visits, RUN_KEY, "stop_sequence", "call", block), "next"
    ).select(
        col("call.stop_id").alias("from_stop"),
        col("next.stop_id").alias("to_stop"),
        col("call")[value_column].alias("before"),
        col("next")[value_column].alias("after"),
    )


def last_stop_reports(trips: DataFrame) -> DataFrame:
    """Return the latest update per run and stop, the best available record of the actual arrival."""
    latest_updates = max_row_per_key(
        filter_not_null(trips, "trip_id", "stop_id"),
        [ingestion_date(), "trip_id", "stop_id"],
        ["ingestion_ts", "arrival_delay", "arrival_time", "route_id"],
        count("*").alias("reports"),
        F.min("ingestion_ts").alias("first_seen"),
    )
    return latest_updates.withColumnRenamed("ingestion_ts", "last_seen")


def segment_delay_gain(trips: DataFrame) -> DataFrame:
    """Compute how much delay trains gain or recover on each segment between two stops."""
    delay_before = col("before")
    delay_after = col("after")
    delay_gain = delay_after.cast("long") - delay_before
    return (
        build_segments(trips, "arrival_delay")
        .groupBy("from_stop", "to_stop")
        .agg(
            count("*").alias("traversals"),
            avg(delay_gain).alias("avg_gain_sec"),
            F.max(delay_gain).alias("max_gain_sec"),
            count_if(~is_delayed(delay_before) & is_delayed(delay_after)).alias(
                "became_late"
            ),
        )
    )


def delay_carryover_fit(trips: DataFrame) -> DataFrame:
    """Fit a least-squares regression of `to_stop` delay on `from_stop` delay for each segment."""

    def is_in_fit_range(column: str) -> Column:
        return col(column).between(-MAX_FITTED_DELAY_SEC, MAX_FITTED_DELAY_SEC)

    def zero_if_negligible(value: Column) -> Column:
        return when(F.abs(value) < FIT_TOLERANCE, 0.0).otherwise(value)

    return (
        build_segments(trips, "arrival_delay")
        .filter(is_in_fit_range("before") & is_in_fit_range("after"))
        .groupBy("from_stop", "to_stop")
        .agg(
            count("*").alias("pairs"),
            zero_if_negligible(regr_slope("after", "before")).alias("slope"),
            zero_if_negligible(regr_intercept("after", "before")).alias(
                "intercept_sec"
            ),
            (F.min("before") < F.max("before")).alias("varies"),
        )
        .filter((col("pairs") >= MIN_FITTED_PAIRS) & col("varies"))
        .drop("varies")
    )


def stop_headways(trips: DataFrame) -> DataFrame:
    """Compute headway statistics and bunching counts per route and platform.

    Arrivals in the same second have a headway of 0 and are pre-aggregated, so the window partition
    for a platform and day has at most one row per second, regardless of the number of trains.
    """
    arrivals = max_row_per_key(
        filter_valid_stop_sequence(
            filter_not_null(trips, "trip_id", "route_id", "stop_id", "arrival_time")
        ),
        ["trip_id", *PLATFORM_KEY, ingestion_date()],
        ["ingestion_ts", "arrival_time"],
    )
    arrivals_by_second = arrivals.groupBy(
        *PLATFORM_KEY, "ingestion_date", time_bucket("arrival_time", MICROS_PER_SECOND)
    ).agg(
        F.min("arrival_time").alias("first"),
        F.max("arrival_time").alias("last"),
        count("*").alias("trains"),
    )
    previous_arrival = lag("last").over(
        Window.partitionBy(*PLATFORM_KEY, "ingestion_date").orderBy("first")
    )

    def build_headway(seconds: Column, weight: Column) -> Column:
        return struct(
            seconds.cast("long").alias("headway"), weight.cast("long").alias("times")
        )

    weighted_headways = array(
        build_headway(col("wait"), lit(1)), build_headway(lit(0), col("trains") - 1)
    )
    headways = (
        arrivals_by_second.withColumn(
            "wait", seconds_between(previous_arrival, "first")
        )
        .select(*PLATFORM_KEY, inline(weighted_headways))
        .filter(col("headway").isNotNull() & (col("times") > 0))
    )
    return (
        cumulative_counts(headways, PLATFORM_KEY, "headway", weight="times")
        .groupBy("route_id", "stop_id", "stop_sequence")
        .agg(
            F.sum("count").alias("headways"),
            percentile("headway", 50).alias("median_sec"),
            F.max("headway").alias("max_sec"),
            sum_where(col("headway") < BUNCHING_THRESHOLD_SEC, col("count")).alias(
                "bunched"
            ),
        )
    )


def stop_dwell_and_skips(trips: DataFrame) -> DataFrame:
    """Compute the skip count, mean dwell time and mean delay added during dwell for each stop."""
    is_skipped = col("schedule_relationship").eqNullSafe(SKIPPED)
    dwell_micros = micros_between("arrival_time", "departure_time")
    has_valid_dwell = ~is_skipped & dwell_micros.between(0, MAX_DWELL)
    added_delay = col("departure_delay").cast("long") - col("arrival_delay")
    return (
        filter_not_null(trips, "stop_id")
        .groupBy("stop_id")
        .agg(
            count("*").alias("records"),
            count_if(is_skipped).alias("skipped"),
            count_if(has_valid_dwell).alias("dwells"),
            (avg(when(has_valid_dwell, dwell_micros)) / MICROS_PER_SECOND).alias(
                "avg_dwell_sec"
            ),
            avg(when(has_valid_dwell, added_delay)).alias("avg_added_delay_sec"),
        )
    )


def prediction_drift(trips: DataFrame) -> DataFrame:
    """Measure the error of earlier predictions against a stop visit's final delay, by horizon."""
    updates = filter_not_null(
        trips, "trip_id", "stop_id", "arrival_delay", "arrival_time"
    )
    horizon_steps = floor_div(
        micros_between("ingestion_ts", "arrival_time"),
        HORIZON_STEP_MIN * MICROS_PER_MINUTE,
    )
    horizon = clamp(horizon_steps * HORIZON_STEP_MIN, 0, MAX_HORIZON_MIN).cast("int")
    updates = with_group_max(
        updates.withColumns(
            {"ingestion_date": ingestion_date(), "horizon_min": horizon}
        ),
        keys=["trip_id", "stop_id", "ingestion_date"],
        value=struct("ingestion_ts", "arrival_delay"),
        name="final",
    )
    error = col("arrival_delay").cast("long") - col("final.arrival_delay")
    return (
        updates.filter(col("ingestion_ts") < col("final.ingestion_ts"))
        .groupBy("horizon_min")
        .agg(
            count("*").alias("predictions"),
            avg(error).alias("mean_error_sec"),
            avg(F.abs(error)).alias("mean_abs_error_sec"),
            count_if(F.abs(error) <= ON_TIME_SEC).alias("within_minute"),
        )
    )

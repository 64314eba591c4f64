"""Forecast the share of delayed arrivals using only route and time features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, timestamp_micros

from railpulse.functions.delays import is_delayed
from railpulse.functions.numbers import clamp, coalesce_zero
from railpulse.functions.times import (
    MICROS_PER_HOUR,
    time_bucket,
    utc_date,
    utc_hour,
    utc_weekday,
    to_local_time,
)
from railpulse.operators.filters import filter_not_null
from railpulse.operators.joins import with_join_hint
from railpulse.scratch import materialize

# Effects are fitted in order, each on the residuals of the previous ones.
EFFECTS = (["local_hour"], ["route_id"], ["is_weekend", "local_hour"])

# Pseudo-count that shrinks each effect toward zero. Delays within a trip are highly correlated,
# so this is equivalent to only about ten trips.
PRIOR_ROWS = 400


def route_hour_forecast(trips: DataFrame, split_day: date, time_zone: str) -> DataFrame:
    """Return the forecast and actual share of delays per route and hour from `split_day` onward.

    The forecast is the overall share before that day plus the effects of the local hour in
    `time_zone` and of the route. Values not seen in training have zero effect.
    """
    hour_start = timestamp_micros(
        time_bucket("ingestion_ts", MICROS_PER_HOUR) * MICROS_PER_HOUR
    ).alias("hour_start")
    hourly_df = (
        filter_not_null(trips, "route_id", "arrival_delay")
        .groupBy("route_id", hour_start)
        .agg(
            count("*").alias("known_delays"),
            count_if(is_delayed(col("arrival_delay"))).alias("delayed"),
        )
    )
    hourly_df = materialize(hourly_df, "hours")
    is_training = utc_date("hour_start") < lit(split_day)
    base_rate = (
        hourly_df.filter(is_training)
        .agg(F.sum("delayed") / F.sum("known_delays"))
        .first()[0]
    )
    local_ts = to_local_time("hour_start", time_zone)
    hourly_df = hourly_df.withColumns(
        {
            "local_hour": utc_hour(local_ts),
            "is_weekend": utc_weekday(local_ts) > 5,
            "forecast": lit(0.5 if base_rate is None else base_rate),
        }
    )
    residual_sum = F.sum(col("delayed") - col("forecast") * col("known_delays"))
    effect = (residual_sum / (F.sum("known_delays") + PRIOR_ROWS)).alias("effect")
    for keys in EFFECTS:
        effects_df = materialize(
            hourly_df.filter(is_training).groupBy(keys).agg(effect), "effects"
        )
        hourly_df = hourly_df.join(with_join_hint(effects_df), keys, "left")
        hourly_df = hourly_df.withColumn(
            "forecast", col("forecast") + coalesce_zero(col("effect"))
        )
        hourly_df = hourly_df.drop("effect")
    return hourly_df.filter(~is_training).select(
        "route_id",
        "hour_start",
        "known_delays",
        (col("delayed") / col("known_delays")).alias("actual_share"),
        clamp(col("forecast"), 0.0, 1.0).alias("forecast_share"),
    )

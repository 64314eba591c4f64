"""Row filters that support Parquet predicate pushdown and date partition pruning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from railpulse.functions.times import days_before

LOOKBACK_DAYS = 7
MAX_LOOKBACK_DAYS = 30


def validate_lookback(days: int) -> None:
    if not 1 <= days <= MAX_LOOKBACK_DAYS:
        raise ValueError(
            f"the dashboard looks back 1 to {MAX_LOOKBACK_DAYS} days, not {days}"
        )


def filter_lookback_window(
    history_df: DataFrame, as_of: datetime | None, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep rows ingested no earlier than `days` before `as_of`, including rows after `as_of`."""
    cutoff = days_before(as_of, days)
    if "ingestion_date" in history_df.columns:
        history_df = history_df.filter(col("ingestion_date") >= lit(cutoff.date()))
    return history_df.filter(col("ingestion_ts") >= lit(cutoff))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, the filters are pushed down."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def filter_by_route(trips: DataFrame, route_id: str) -> DataFrame:
    return trips.filter(col("route_id") == lit(route_id))

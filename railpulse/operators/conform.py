"""Conform raw rows to the table schema and identify rows that fail validation."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, isnan, lit, rint, when

from railpulse.feeds import INTEGER, Feed
from railpulse.functions.times import as_utc

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def file_has_column(column: str) -> Column:
    """Check whether a row's source file has the column, to tell missing columns from nulls."""
    return col("file_has")[column]


def _round_to_integer(column: str) -> Column:
    """Round half to even. NaN, which pandas writes for missing numbers, becomes null."""
    return when(~isnan(column), rint(column))


def source_timestamp() -> Column:
    """Return `ingestion_ts` if the source file has that column, otherwise `timestamp`."""
    return when(file_has_column("ingestion_ts"), col("ingestion_ts")).otherwise(
        col("timestamp")
    )


def has_null_timestamp() -> Column:
    """Flag null timestamps, except in files with no timestamp column, which use the load time."""
    return (
        file_has_column("ingestion_ts") | file_has_column("timestamp")
    ) & source_timestamp().isNull()


def exceeds_integer(column: str) -> Column:
    return ~_round_to_integer(column).between(INT_MIN, INT_MAX)


def is_out_of_range(feed: Feed) -> Column:
    return _any_true(*map(exceeds_integer, feed.columns_of(INTEGER)))


def is_rejected(feed: Feed) -> Column:
    is_invalid = _any_true(
        has_null_timestamp(), *map(exceeds_integer, feed.columns_of(INTEGER))
    )
    return col("in_doubt") & is_invalid


def _any_true(*conditions: Column) -> Column:
    return coalesce(reduce(or_, conditions), lit(False))


def get_valid_rows(
    raw_df: DataFrame, feed: Feed, load_ts: datetime | None = None
) -> DataFrame:
    """Return the valid rows conformed to the feed's ten-column schema, keeping duplicates.

    Rows from files with no timestamp column get `load_ts`, which defaults to the current time.
    """
    exprs = {name: col(name) for name in feed.columns}
    exprs["ingestion_ts"] = coalesce(source_timestamp(), lit(as_utc(load_ts)))
    for name in feed.columns_of(INTEGER):
        exprs[name] = _round_to_integer(name).try_cast(INTEGER)
    for name, default in feed.defaults.items():
        exprs[name] = when(file_has_column(name), exprs[name]).otherwise(default)
    return raw_df.where(~is_rejected(feed)).select(
        [expr.alias(n) for n, expr in exprs.items()]
    )


def get_rejected_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rejected raw rows unchanged, with their file name and rejection reason."""
    reason = concat_ws(
        ",",
        when(has_null_timestamp(), "null_time"),
        when(is_out_of_range(feed), "out_of_range"),
    )
    return raw_df.where(is_rejected(feed)).select(
        "file_name", reason.alias("reason"), *feed.raw_schema.fieldNames()
    )

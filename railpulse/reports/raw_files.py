"""Read-only checks on the raw files, to run before or after a load."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    transform,
    when,
)

from railpulse.feeds import FEEDS, INTEGER, TRIP_UPDATES, Feed
from railpulse.functions.numbers import sum_where
from railpulse.functions.times import seconds_between
from railpulse.operators.conform import (
    exceeds_integer,
    has_null_timestamp,
    is_out_of_range,
    is_rejected,
    source_timestamp,
    get_rejected_rows,
)
from railpulse.operators.frames import with_label_columns, union_all
from railpulse.operators.polls import Polls
from railpulse.sources.footers import FILE_COLUMNS_TYPE
from railpulse.sources.raw import RawSource


def _union_feed_reports(build_report: Callable[[Feed], DataFrame]) -> DataFrame:
    return union_all(
        with_label_columns(build_report(feed), feed=feed.name) for feed in FEEDS
    )


def load_audit(source: RawSource) -> DataFrame:
    """Return each file's row count, along with its feed's total file and row counts."""
    files = _union_feed_reports(
        lambda feed: source.files(feed).select("file_name", "records")
    )
    feed_totals = files.groupBy("feed").agg(
        count("*").alias("files_found"), F.sum("records").alias("total_records")
    )
    return files.join(broadcast(feed_totals), "feed")


def latest_snapshot(source: RawSource) -> DataFrame:
    """Return each feed's latest file and its row count."""

    def get_latest_file(feed: Feed) -> DataFrame:
        files = source.only(source.newest_name(feed)).files(feed)
        return files.select("file_name", "modified_at", "records")

    return _union_feed_reports(get_latest_file)


def validate_snapshots(source: RawSource) -> DataFrame:
    """Count the rows a load would reject, per file and reason.

    A strict load requires every file to be `loadable`.
    """

    def count_rejected_rows(feed: Feed) -> DataFrame:
        counts = (
            source.rows(feed)
            .filter(is_rejected(feed))
            .groupBy("file_name")
            .agg(
                count_if(has_null_timestamp()).alias("null_times"),
                count_if(is_out_of_range(feed)).alias("out_of_range"),
                count("*").alias("refused"),
            )
        )
        return (
            source.listing(feed)
            .select("file_name")
            .join(counts, "file_name", "left")
            .fillna(0)
        )

    return _union_feed_reports(count_rejected_rows).withColumn(
        "loadable", col("refused") == 0
    )


def refusals(source: RawSource) -> DataFrame:
    """List the rows a load would reject, with their file, trip or alert id and invalid columns."""

    def list_rejected_rows(feed: Feed) -> DataFrame:
        overflow_columns = [
            when(exceeds_integer(name), name) for name in feed.columns_of(INTEGER)
        ]
        return get_rejected_rows(source.rows(feed), feed).select(
            "file_name",
            col(feed.id_column).alias("id"),
            "reason",
            concat_ws(",", *overflow_columns).alias("too_large"),
        )

    return _union_feed_reports(list_rejected_rows)


def delivery_lag(source: RawSource) -> DataFrame:
    """Return each file's time range and the lag from its latest timestamp to its delivery.

    This distinguishes a slow collector from a backfill. Files with no timestamps get null metrics.
    """

    def get_file_time_ranges(feed: Feed) -> DataFrame:
        time_ranges = source.rows(feed).groupBy("file_name")
        time_ranges = time_ranges.agg(
            F.min(source_timestamp()).alias("earliest"),
            F.max(source_timestamp()).alias("latest"),
        )
        files = source.listing(feed).select("file_name", "modified_at")
        return files.join(time_ranges, "file_name", "left")

    return _union_feed_reports(get_file_time_ranges).withColumn(
        "lag_sec", seconds_between("latest", "modified_at")
    )


def schema_drift_report(source: RawSource) -> DataFrame:
    """Count files per column name and type, reporting missing stored columns as 'absent'."""

    def summarize_column_types(feed: Feed) -> DataFrame:
        file_columns = coalesce("file_columns", array().cast(FILE_COLUMNS_TYPE))
        named_columns = F.filter(
            file_columns, lambda column: column["name"].isNotNull()
        )
        present_columns = transform(
            named_columns,
            lambda c: c.withField("dtype", coalesce(c["dtype"], lit("unknown"))),
        )
        missing_columns = transform(
            array_except(lit(feed.columns), named_columns["name"]),
            lambda name: struct(name.alias("name"), lit("absent").alias("dtype")),
        )
        return (
            source.files(feed)
            .select(
                inline(array_union(present_columns, missing_columns)),
                "records",
                "modified_at",
            )
            .groupBy(col("name").alias("column_name"), "dtype")
            .agg(
                col("name").isin(feed.columns).alias("is_stored"),
                count("*").alias("files"),
                F.sum("records").alias("records"),
                F.max("modified_at").alias("last_modified"),
            )
        )

    return _union_feed_reports(summarize_column_types)


def reconcile_snapshots(raw_trips: DataFrame, history: DataFrame) -> DataFrame:
    """Check whether each raw trip snapshot matches the stored history, including duplicate counts.

    Both sides are counted per distinct row in one aggregation, avoiding join fan-out on duplicates.
    """
    columns = TRIP_UPDATES.columns
    stored_trips = Polls(raw_trips).rows_in(history)
    row_counts = (
        raw_trips.select(*columns, lit(True).alias("is_raw"))
        .union(stored_trips.select(*columns, lit(False)))
        .groupBy(columns)
        .agg(count_if("is_raw").alias("raw"), count_if(~col("is_raw")).alias("stored"))
    )
    count_diff = col("raw") - col("stored")
    status = (
        when(col("stored_rows") == 0, "missing")
        .when(col("only_raw") + col("only_stored") == 0, "equal")
        .otherwise("differs")
    )
    return (
        row_counts.groupBy("ingestion_ts")
        .agg(
            F.sum("raw").alias("raw_rows"),
            F.sum("stored").alias("stored_rows"),
            sum_where(count_diff > 0, count_diff).alias("only_raw"),
            sum_where(count_diff < 0, -count_diff).alias("only_stored"),
        )
        .withColumn("status", status)
    )

"""Compaction of the small files that loads leave in closed partitions into fewer, sorted files."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, input_file_name, lit

from railpulse.feeds import FEEDS, INTEGER, Feed
from railpulse.functions.numbers import sum_columns
from railpulse.functions.times import as_utc
from railpulse.operators.frames import with_label_columns, union_all
from railpulse.scratch import materialize
from railpulse.session import run_in_parallel
from railpulse.sources import daily_table
from railpulse.sources.daily_table import PARTITION_COLUMN, DailyTable
from railpulse.sources.warehouse import Warehouse


def compact_partitions(
    warehouse: Warehouse, as_of: datetime | None = None
) -> DataFrame:
    """Compact both tables' partitions before the `as_of` date and return stats for all partitions.

    Row contents are unchanged, and partitions that are already compact are skipped.
    """
    today = as_utc(as_of).date()

    def compact_feed(feed: Feed) -> DataFrame:
        return with_label_columns(
            _compact_table(warehouse.table(feed), feed, today), table_name=feed.name
        )

    reports = run_in_parallel(warehouse.spark, compact_feed, FEEDS)
    warehouse.register()
    return union_all(reports)


def _compact_table(table: DailyTable, feed: Feed, today: date) -> DataFrame:
    table.recover()
    file_count = count_distinct("file")
    by_day = _read_with_file_name(table).groupBy(PARTITION_COLUMN)
    before_df = materialize(
        by_day.agg(count("*").alias("rows"), file_count.alias("files_before")), "days"
    )
    fragmented = {
        day: n_rows
        for day, n_rows, n_files in before_df.collect()
        if day < today and n_files > _max_expected_files(n_rows)
    }
    if fragmented:
        table.rewrite(
            fragmented,
            lambda df: _repartition_for_compaction(table, df, fragmented),
            corrects=False,
        )

    after_df = (
        _read_with_file_name(table)
        .groupBy(PARTITION_COLUMN)
        .agg(
            (col(PARTITION_COLUMN) < lit(today)).alias("closed"),
            count("*").alias("records"),
            F.max("ingestion_ts").alias("latest"),
            sum_columns(map(col, feed.columns_of(INTEGER))).alias("number_sum"),
            file_count.alias("files_after"),
        )
    )
    return after_df.join(before_df, PARTITION_COLUMN).select(
        *after_df.columns[:-1], "files_before", "files_after"
    )


def _read_with_file_name(table: DailyTable) -> DataFrame:
    return table.read().withColumn("file", input_file_name())


def _max_expected_files(n_rows: int) -> int:
    """Return a partition's file limit, allowing for extra files from sampled range partitioning."""
    return (
        1
        if n_rows <= daily_table.ROWS_PER_TASK
        else 2 + 2 * n_rows // daily_table.ROWS_PER_TASK
    )


def _repartition_for_compaction(
    table: DailyTable, df: DataFrame, row_counts: dict[date, int]
) -> DataFrame:
    """Assign each small partition to one task and range-partition large ones by the sort order."""
    large_partitions = {
        day: n_rows
        for day, n_rows in row_counts.items()
        if _max_expected_files(n_rows) > 1
    }
    is_large = col(PARTITION_COLUMN).isin(list(large_partitions))
    small_row_count = sum(row_counts.values()) - sum(large_partitions.values())
    num_tasks = max(
        2 * small_row_count // daily_table.ROWS_PER_TASK, daily_table.FEWEST_TASKS
    )
    small_df = df.filter(~is_large).repartition(num_tasks, PARTITION_COLUMN)
    return small_df.union(
        table.clustered(
            df.filter(is_large), sum(large_partitions.values()), fewest_tasks=1
        )
    )

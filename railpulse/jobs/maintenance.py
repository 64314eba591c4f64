"""Table maintenance: overwrites, merges, upserts and retention. Every job is safe to rerun."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from railpulse.feeds import SERVICE_ALERTS, TRIP_UPDATES, Feed
from railpulse.folders import Folder
from railpulse.functions.times import days_before
from railpulse.operators.frames import with_label_columns, union_all
from railpulse.operators.joins import with_join_hint
from railpulse.operators.polls import Polls, collect_ingestion_dates
from railpulse.reports.alerts import ALERT_CONTENT_COLUMNS, latest_alerts
from railpulse.reports.history import summarize_table
from railpulse.scratch import materialize
from railpulse.session import run_in_parallel
from railpulse.sources.daily_table import DailyTable
from railpulse.sources.keyed_table import KeyedTable
from railpulse.sources.warehouse import Warehouse

RETENTION_DAYS = 90


def overwrite_history_tables(
    warehouse: Warehouse, histories: Mapping[Feed, DataFrame]
) -> None:
    """Overwrite tables with the given rows, partitioned by date and sorted for common filters."""
    with warehouse.rebuild(*histories) as tables:

        def populate_table(feed: Feed) -> None:
            tables[feed].append(tables[feed].clustered(histories[feed]))

        run_in_parallel(warehouse.spark, populate_table, histories)


def write_partitioned(
    warehouse: Warehouse, histories: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Overwrite the history tables, then read them back and summarize each partition."""
    overwrite_history_tables(warehouse, histories)
    return union_all(
        with_label_columns(
            summarize_table(warehouse.read(feed), feed, "ingestion_date"),
            table_name=feed.name,
        )
        for feed in histories
    )


def apply_retention(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    days: int = RETENTION_DAYS,
    feed: Feed = TRIP_UPDATES,
) -> DataFrame:
    """Delete rows older than `days` and return the `kept` and `removed` counts per date.

    Only partitions with expired rows are modified, and only the cutoff date's rows are rewritten.
    """
    removed_counts = expire(warehouse, feed, retention_cutoff(as_of, days))
    return (
        warehouse.read(feed)
        .groupBy("ingestion_date")
        .agg(count("*").alias("kept"), F.min("ingestion_ts").alias("earliest_kept"))
        .join(removed_counts, "ingestion_date", "full")
        .fillna(0)
        .select("ingestion_date", "kept", "removed", "earliest_kept")
    )


def retention_cutoff(as_of: datetime | None, days: int) -> datetime:
    if days < 1:
        raise ValueError(f"retention keeps at least one day, not {days}")
    return days_before(as_of, days)


def expire(warehouse: Warehouse, feed: Feed, cutoff: datetime) -> DataFrame:
    """Delete rows before `cutoff` from a table and its leftover copies.

    Returns the `removed` count per date for the main table only.
    """
    for table_copy in warehouse.leftovers(feed):
        _delete_expired_rows(table_copy, cutoff)
    removed_counts = _delete_expired_rows(warehouse.table(feed), cutoff)
    warehouse.register(feed)
    return removed_counts


def _delete_expired_rows(table: DailyTable, cutoff: datetime) -> DataFrame:
    table.recover()
    is_expired = col("ingestion_ts") < lit(cutoff)
    candidates_df = table.read(day for day in table.days() if day <= cutoff.date())
    expired_by_day = candidates_df.filter(is_expired).groupBy("ingestion_date")
    removed_counts = expired_by_day.agg(count("*").alias("removed")).toArrow()
    if removed_counts.num_rows:
        is_retained = (col("ingestion_date") == lit(cutoff.date())) & ~is_expired
        days = removed_counts["ingestion_date"].to_pylist()
        # Repartition, because scans pack files by compressed size, a poor proxy for sort size.
        table.rewrite(
            days, lambda df: table.clustered(df.filter(is_retained)), corrects=False
        )
    return table.spark.createDataFrame(removed_counts)


def merge_trip_snapshots(
    warehouse: Warehouse, incoming_df: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Upsert whole snapshots by `ingestion_ts`, leaving other partitions untouched.

    Returns one row per snapshot in the merged table, with the `action` applied to it.
    Pass the `load_id` from validation so that the incremental load treats the files as loaded.
    """
    table = warehouse.table(TRIP_UPDATES)
    incoming_df = materialize(incoming_df.select(TRIP_UPDATES.columns), "incoming")
    actions = replace_snapshots(table, incoming_df, Polls(incoming_df), load_id)
    warehouse.register(TRIP_UPDATES)
    return (
        table.read()
        .groupBy("ingestion_ts")
        .agg(count("*").alias("records"), F.sum("arrival_delay").alias("delay_sum"))
        .join(actions, "ingestion_ts", "left")
        .fillna({"action": "kept"})
        .select("ingestion_ts", "action", "records", "delay_sum")
    )


def replace_snapshots(
    table: DailyTable, incoming_df: DataFrame, polls: Polls, load_id: str | None = None
) -> DataFrame:
    """Upsert the snapshots for the given polls and return the `action` for each timestamp.

    Only partitions containing a replaced snapshot are rewritten; the others are appended to.
    """
    table.recover()
    existing_times = table.read(polls.days).select("ingestion_ts").distinct()
    actions = polls.times.join(
        with_label_columns(existing_times, action="replaced"), "ingestion_ts", "left"
    )
    actions = materialize(actions.fillna({"action": "inserted"}), "actions")

    def merge_incoming(existing_df: DataFrame) -> DataFrame:
        merged_df = (
            polls.other_rows_in(existing_df)
            .select(incoming_df.columns)
            .union(incoming_df)
        )
        return table.clustered(merged_df)

    table.rewrite(
        collect_ingestion_dates(actions.filter("action = 'replaced'")),
        merge_incoming,
        load_id,
    )
    return actions


def current_alerts_table(folder: Folder) -> KeyedTable:
    return KeyedTable(folder, SERVICE_ALERTS.schema, ["alert_id"])


def upsert_current_alerts(folder: Folder, incoming_df: DataFrame) -> DataFrame:
    """Upsert the latest row for each alert and return the table with an `action` column.

    An existing row is only replaced by one that sorts higher by timestamp, then content, so
    late-arriving and duplicate rows are safely ignored.
    """
    table = current_alerts_table(folder)
    batch_id = table.next_batch()
    alert_ids = materialize(incoming_df.select("alert_id").distinct(), "ids")
    matching_changes = table.changes().join(
        with_join_hint(alert_ids), "alert_id", "left_semi"
    )
    sort_key = struct("ingestion_ts", *ALERT_CONTENT_COLUMNS)
    existing_df = table.resolve(matching_changes).select(
        "alert_id", sort_key.alias("stored")
    )
    candidates_df = latest_alerts(incoming_df).join(existing_df, "alert_id", "left")
    table.upsert(
        candidates_df.filter(isnull("stored") | (sort_key > col("stored"))), batch_id
    )

    action = (
        when(F.min("batch") == batch_id, "inserted")
        .when(F.max("batch") == batch_id, "updated")
        .otherwise("unchanged")
    )
    actions = table.changes().groupBy("alert_id").agg(action.alias("action"))
    return (
        table.read().join(actions, "alert_id").select(*SERVICE_ALERTS.columns, "action")
    )

"""Tests for compaction, daily maintenance and their effect on downstream live tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from railpulse.feeds import TRIP_UPDATES
from railpulse.jobs import maintenance
from railpulse.jobs.compaction import compact_partitions
from railpulse.jobs.publish import get_published_folder
from railpulse.jobs.summaries import DailySummary, get_warehouse_rollup
from railpulse.jobs.upkeep import run_daily_maintenance
from railpulse.sources import daily_table
from railpulse.sources.daily_table import DailyTable
from railpulse.sources.data_folder import open_raw
from railpulse.streaming.boards import LiveTripBoard
from railpulse.streaming.following import WarehouseFollower
from railpulse.streaming.runner import read_feed_stream
from tests.building import (
    NOW,
    at,
    collect_multiset,
    data_files,
    rows,
    stored_values,
    trip,
    make_trips_df,
    write_raw,
)
from tests.stopping import stopped_at

YESTERDAY = at(days=-1)


def append(spark, warehouse, updates, files=1):
    warehouse.table(TRIP_UPDATES).append(
        make_trips_df(spark, updates).repartition(files)
    )


def files_per_day(report_df):
    return rows(report_df.orderBy("ingestion_date"), "files_before", "files_after")


def test_closed_partitions_are_compacted_once_and_again_after_backfill(
    spark, warehouse
):
    for route in ("b", "a", "a"):
        append(
            spark,
            warehouse,
            [trip(route_id=route, ingestion_ts=ts) for ts in (YESTERDAY, NOW)],
        )
    table = warehouse.table(TRIP_UPDATES)
    rows_before = collect_multiset(table.read())
    today_files = data_files(table.folder / "ingestion_date=2026-04-15")

    assert files_per_day(compact_partitions(warehouse, NOW)) == [(3, 1), (3, 3)]
    assert collect_multiset(table.read()) == rows_before
    assert data_files(table.folder / "ingestion_date=2026-04-15") == today_files
    [compacted_file] = table.read([YESTERDAY.date()]).inputFiles()
    assert pq.read_table(compacted_file)["route_id"].to_pylist() == ["a", "a", "b"]

    files = data_files(warehouse.root)
    assert files_per_day(compact_partitions(warehouse, NOW)) == [(1, 1), (3, 3)]
    assert data_files(warehouse.root) == files and len(files) == 4

    append(spark, warehouse, [trip(ingestion_ts=YESTERDAY)])
    with stopped_at(DailyTable, "_empty", after=True):
        compact_partitions(warehouse, NOW)
    assert sorted(
        rows(compact_partitions(warehouse, NOW), "records", "files_after")
    ) == [(3, 3), (4, 1)]


def test_compaction_splits_large_partition_across_tasks(spark, warehouse, monkeypatch):
    monkeypatch.setattr(daily_table, "ROWS_PER_TASK", 100)
    large_partition_rows = [
        trip(stop_id=str(n), ingestion_ts=YESTERDAY) for n in range(300)
    ]
    append(
        spark,
        warehouse,
        large_partition_rows + [trip(ingestion_ts=at(days=-2))] * 96,
        files=12,
    )
    assert [
        after for _, after in files_per_day(compact_partitions(warehouse, NOW))
    ] == [1, 3]
    assert files_per_day(compact_partitions(warehouse, NOW)) == [(1, 1), (3, 3)]


def test_live_table_handles_all_warehouse_change_types(spark, warehouse, folder):
    def sync_and_get_counts():
        board_df = WarehouseFollower(warehouse, folder, LiveTripBoard).catch_up()
        return board_df.first().reports, sum(
            name.startswith("live") for name in folder.names()
        )

    boundary_rows = [trip(ingestion_ts=at(days=-90, hours=hours)) for hours in (-1, 1)]
    append(spark, warehouse, [*boundary_rows, trip(ingestion_ts=YESTERDAY)])
    append(spark, warehouse, [trip(ingestion_ts=YESTERDAY)])
    assert sync_and_get_counts() == (4, 1)

    maintenance.apply_retention(warehouse, NOW)
    compact_partitions(warehouse, NOW)
    maintenance.merge_trip_snapshots(warehouse, make_trips_df(spark, [trip()]))
    assert sync_and_get_counts() == (5, 1)

    maintenance.merge_trip_snapshots(warehouse, make_trips_df(spark, [trip()] * 3))
    assert sync_and_get_counts() == (6, 2)

    append(spark, warehouse, [trip(ingestion_ts=YESTERDAY)])
    compact_partitions(warehouse, NOW)
    assert sync_and_get_counts() == (7, 3)

    maintenance.overwrite_history_tables(
        warehouse, {TRIP_UPDATES: make_trips_df(spark, [trip()])}
    )
    assert sync_and_get_counts() == (1, 4)


def test_read_feed_stream_rejects_warehouse_path(spark, warehouse):
    with pytest.raises(ValueError, match="WarehouseFollower"):
        read_feed_stream(spark, warehouse.root, TRIP_UPDATES)


@pytest.mark.parametrize(
    "step",
    [(maintenance, "expire"), (DailySummary, "_recompute", 1, True)],
    ids=["merged", "summed"],
)
def test_daily_maintenance_recovers_from_failure_and_is_idempotent(
    spark, warehouse, raw_dir, folder, step
):
    def run():
        return collect_multiset(
            run_daily_maintenance(
                open_raw(spark, str(raw_dir)), warehouse, folder, "01", NOW
            )
        )

    ts_by_trip = {"expired": at(days=-95), "untouched": YESTERDAY, "wrong": NOW}
    history_df = make_trips_df(
        spark,
        [trip(trip_id=trip_id, ingestion_ts=ts) for trip_id, ts in ts_by_trip.items()],
    )
    for _ in range(2):
        maintenance.overwrite_history_tables(warehouse, {TRIP_UPDATES: history_df})
    get_warehouse_rollup(warehouse).catch_up(warehouse.table(TRIP_UPDATES))
    unchanged_partition = warehouse.root / "daily_rollup/ingestion_date=2026-04-14"
    unchanged_files = data_files(unchanged_partition)
    write_raw(
        raw_dir,
        "trip_updates_1",
        timestamp=[NOW, NOW, at(days=-91)],
        route_id=["02"] * 3,
    )

    with stopped_at(*step):
        run()
    expected = [
        (YESTERDAY.date(), "01", 1, 1, 0, None, None),
        (NOW.date(), "02", 2, 2, 0, None, None),
    ]
    assert run() == Counter(expected)
    assert stored_values(warehouse.root, "trip_id") == {"untouched", None}
    assert data_files(unchanged_partition) == unchanged_files
    assert (
        spark.read.parquet(f"{get_published_folder(folder)}/system_overview")
        .first()
        .total_records
        == 3
    )

    table_files = data_files(warehouse.table(TRIP_UPDATES).folder)
    assert run() == Counter(expected)
    assert data_files(warehouse.table(TRIP_UPDATES).folder) == table_files

"""Task count scales with data volume, task size stays bounded, and jobs avoid extra shuffles."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from railpulse.feeds import SERVICE_ALERTS, TRIP_UPDATES
from railpulse.jobs import maintenance
from railpulse.operators import sizing
from railpulse.reports.riding import DESTINATIONS_PER_BLOCK, ride_time_reliability
from railpulse.session import session_options
from railpulse.sources.daily_table import DailyTable
from railpulse.streaming.repeats import LiveDistinctUpdates
from tests.building import (
    NOW,
    alert,
    make_alerts_df,
    at,
    collect_multiset,
    data_files,
    rows,
    trip,
    make_trips_df,
)

TASK_BYTES = 10_000
MIN_TRIP_ROW_BYTES = 8 * len(TRIP_UPDATES.columns)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", TASK_BYTES)


def make_snapshot(num_rows, **offset):
    return [trip(stop_id=f"S{n}", ingestion_ts=at(**offset)) for n in range(num_rows)]


def largest_file_row_count(table):
    """Return the max rows per file, i.e. per task and day, as a task writes one file per day."""
    root = Path(table.folder.uri.removeprefix("file:"))
    return max(pq.read_metadata(root / name).num_rows for name in data_files(root))


def test_deduplication_and_write_share_one_shuffle(spark, folder, monkeypatch, capsys):
    original_append = DailyTable.append

    def explain_and_append(table, df, change_id):
        df.explain()
        original_append(table, df, change_id)

    monkeypatch.setattr(DailyTable, "append", explain_and_append)
    job = LiveDistinctUpdates(folder)
    updates = [row for day in range(3) for row in make_snapshot(500, days=-day)]
    for batch_id, batch in enumerate([updates[::2] * 2, updates * 2]):
        job._append_unseen(make_trips_df(spark, batch), batch_id)
        assert re.findall(r"\bExchange (\w+)", capsys.readouterr().out) == [
            "rangepartitioning"
        ]
    assert collect_multiset(job.read()) == collect_multiset(
        make_trips_df(spark, updates)
    )


@pytest.mark.parametrize("step", [1, DESTINATIONS_PER_BLOCK // 10])
def test_shuffle_partitions_scale_with_ride_count(spark, capsys, step):
    num_stops = 80
    stop_times = [
        {"arrival_time": at(minutes=n), "departure_time": at(minutes=n)}
        for n in range(num_stops)
    ]
    updates = [
        trip(stop_id=str(n), stop_sequence=1 + n * step, **stop_times[n])
        for n in range(num_stops)
    ]
    report_df = ride_time_reliability(make_trips_df(spark, updates * 2))
    report_df.explain()
    plan = capsys.readouterr().out
    ride_seconds = {
        (str(a), str(b)): 60 * (b - a) for b in range(num_stops) for a in range(b)
    }
    assert collect_multiset(report_df) == {
        (*pair, 1, secs, secs, 0): 1 for pair, secs in ride_seconds.items()
    }
    for key in ("trip_id", "_block", "_inner"):
        partition_counts = re.findall(rf"hashpartitioning\(.* {key}#\w+, (\d+)\)", plan)
        assert max(map(int, partition_counts)) * TASK_BYTES >= 64 * len(ride_seconds)


def test_retention_splits_large_partition_across_tasks(spark, warehouse):
    history = make_snapshot(4000, days=-90) + make_snapshot(5, days=-90, seconds=-1)
    maintenance.overwrite_history_tables(
        warehouse, {TRIP_UPDATES: make_trips_df(spark, history)}
    )
    assert (
        largest_file_row_count(warehouse.table(TRIP_UPDATES)) * MIN_TRIP_ROW_BYTES
        <= 2 * TASK_BYTES
    )
    assert rows(maintenance.apply_retention(warehouse, NOW), "kept", "removed") == [
        (4000, 5)
    ]


def test_retention_repartitions_retained_rows_from_single_scan_task(spark, warehouse):
    retained_rows = make_snapshot(2000, days=-90)
    table = warehouse.table(TRIP_UPDATES)
    table.append(
        make_trips_df(spark, retained_rows * 2 + make_snapshot(5, days=-90, seconds=-1))
    )
    single_task_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_options(spark, single_task_conf):
        assert rows(maintenance.apply_retention(warehouse, NOW), "kept", "removed") == [
            (4000, 5)
        ]
    assert collect_multiset(table.read(), *TRIP_UPDATES.columns) == collect_multiset(
        make_trips_df(spark, retained_rows * 2)
    )
    assert largest_file_row_count(table) * MIN_TRIP_ROW_BYTES <= 2 * TASK_BYTES


def test_merge_splits_large_partition_rewrite_across_tasks(spark, warehouse):
    warehouse.table(TRIP_UPDATES).append(
        make_trips_df(spark, make_snapshot(2000, hours=-1) + make_snapshot(5))
    )
    report_df = maintenance.merge_trip_snapshots(
        warehouse, make_trips_df(spark, make_snapshot(2000))
    )
    assert sorted(rows(report_df, "action", "records")) == [
        ("kept", 2000),
        ("replaced", 2000),
    ]
    assert (
        largest_file_row_count(warehouse.table(TRIP_UPDATES)) * MIN_TRIP_ROW_BYTES
        <= 2 * TASK_BYTES
    )


def test_wide_rows_reduce_rows_per_task(spark, warehouse):
    text_bytes = 1000
    alerts = [
        alert(ingestion_ts=at(seconds=n), description_text="x" * text_bytes)
        for n in range(300)
    ]
    report_df = maintenance.write_partitioned(
        warehouse, {SERVICE_ALERTS: make_alerts_df(spark, alerts)}
    )
    assert rows(report_df, "records") == [(300,)]
    assert (
        largest_file_row_count(warehouse.table(SERVICE_ALERTS)) * text_bytes
        <= 2 * TASK_BYTES
    )

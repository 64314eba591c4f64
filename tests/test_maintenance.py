"""Tests for table maintenance: affected partitions and crash recovery without loss or duplicates."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from railpulse.feeds import TRIP_UPDATES
from railpulse.folders import Folder
from railpulse.jobs import maintenance
from railpulse.jobs.summaries import daily_rollup
from railpulse.reports.trends import daily_tallies
from railpulse.sources import keyed_table
from railpulse.sources.daily_table import DailyTable
from railpulse.sources.keyed_table import KeyedTable
from railpulse.sources.warehouse import Warehouse
from tests.building import (
    NOW,
    alert,
    make_alerts_df,
    at,
    collect_multiset,
    data_files,
    rows,
    stored_values,
    trip,
    make_trips_df,
)
from tests.stopping import stopped_at

FAILURE_POINTS = [
    pytest.param((Folder, "write_text"), id="before-it-is-noted"),
    pytest.param((DailyTable, "_empty"), id="before-emptying"),
    pytest.param((DailyTable, "_empty", 1, True), id="after-emptying"),
    pytest.param((DailyTable, "_move_in", 1, True), id="after-moving-a-day-in"),
]


def store_trip_updates(spark, warehouse, updates):
    maintenance.overwrite_history_tables(
        warehouse, {TRIP_UPDATES: make_trips_df(spark, updates).repartition(4)}
    )
    return warehouse.table(TRIP_UPDATES)


def test_files_are_sorted_and_duplicate_rows_are_spread_across_files(spark, warehouse):
    distinct_trips = [
        trip(route_id=route, stop_id=stop) for route in "ba" for stop in "zyx"
    ]
    table = store_trip_updates(spark, warehouse, distinct_trips + [trip()] * 2000)
    partition = table.folder / "ingestion_date=2026-04-15"
    files = [
        pq.read_table(f"{partition.uri.removeprefix('file:')}/{name}")
        for name in data_files(partition)
    ]
    assert max(len(file) for file in files) < 1500
    sort_keys = [("route_id", "ascending"), ("stop_id", "ascending")]
    assert all(file == file.sort_by(sort_keys) for file in files)


def test_retention_deletes_only_expired_rows_from_storage(spark, warehouse):
    times = [
        at(days=-95),
        at(days=-90, microseconds=-1),
        at(days=-90),
        at(days=-90),
        at(days=1),
    ]
    table = store_trip_updates(
        spark, warehouse, [trip(ingestion_ts=time) for time in times]
    )
    unaffected_files = data_files(table.folder / "ingestion_date=2026-04-16")

    assert sorted(rows(maintenance.apply_retention(warehouse, NOW))) == [
        (times[0].date(), 0, 1, None),
        (times[2].date(), 2, 1, times[2]),
        (times[4].date(), 1, 0, times[4]),
    ]
    files = data_files(table.folder)
    assert (
        spark.read.parquet(*(f"{table.folder}/{name}" for name in files)).count() == 3
    )
    assert data_files(table.folder / "ingestion_date=2026-04-16") == unaffected_files
    assert spark.table("transit.trip_updates").count() == 3

    maintenance.apply_retention(warehouse, NOW)
    assert data_files(table.folder) == files
    maintenance.apply_retention(warehouse, at(hours=1))
    assert table.days() == [times[4].date()]


@pytest.mark.parametrize("step", FAILURE_POINTS)
def test_retention_recovers_after_crash(spark, warehouse, step):
    times = [at(days=-95), at(days=-90, hours=-1), at(days=-90)]
    store_trip_updates(spark, warehouse, [trip(ingestion_ts=time) for time in times])
    with stopped_at(*step):
        maintenance.apply_retention(warehouse, NOW)
    maintenance.apply_retention(warehouse, NOW)
    assert rows(warehouse.read(TRIP_UPDATES), "ingestion_ts") == [(times[2],)]
    assert stored_values(warehouse.root, "ingestion_ts") == {times[2]}


def test_retention_applies_to_superseded_tables_and_uncommitted_writes(
    spark, warehouse
):
    updates = [trip(ingestion_ts=at(days=-95)), trip()]
    for _ in range(2):
        table = store_trip_updates(spark, warehouse, updates)
        with stopped_at(Folder, "write_text"):
            table.append(make_trips_df(spark, updates))
    assert len(warehouse.leftovers(TRIP_UPDATES)) == 3
    maintenance.apply_retention(warehouse, NOW)
    assert stored_values(warehouse.root, "ingestion_ts") == {NOW}


def test_retention_on_path_with_special_characters_does_not_affect_sibling(
    spark, tmp_path
):
    target, sibling = (
        Warehouse(spark, tmp_path / name) for name in ("a%20b [1]'é", "a b [1]'é")
    )
    for warehouse in (sibling, target):
        store_trip_updates(spark, warehouse, [trip(ingestion_ts=at(days=-95)), trip()])
    maintenance.apply_retention(target, NOW)
    assert [
        warehouse.read(TRIP_UPDATES).count() for warehouse in (target, sibling)
    ] == [1, 2]


def test_retention_rejects_period_below_one_day(warehouse):
    with pytest.raises(ValueError, match="at least one day"):
        maintenance.apply_retention(warehouse, NOW, days=-90)


def test_restores_partition_deleted_during_interrupted_overwrite(spark, warehouse):
    table = store_trip_updates(
        spark, warehouse, [trip(ingestion_ts=at(days=-90, hours=h)) for h in (-1, 1)]
    )
    with stopped_at(DailyTable, "_empty"):
        maintenance.apply_retention(warehouse, NOW)
    table._empty(table.days())
    maintenance.apply_retention(warehouse, NOW)
    assert rows(table.read(), "ingestion_ts") == [(at(days=-90, hours=1),)]


@pytest.mark.parametrize("step", FAILURE_POINTS)
def test_merge_recovers_after_crash_and_preserves_other_partitions(
    spark, warehouse, step
):
    existing = {"other day": at(days=-1), "same day": at(hours=-1), "wrong": NOW}
    table = store_trip_updates(
        spark, warehouse, [trip(trip_id=i, ingestion_ts=t) for i, t in existing.items()]
    )
    unaffected_files = data_files(table.folder / "ingestion_date=2026-04-14")
    incoming = [trip(trip_id="corrected")] * 2
    incoming.append(trip(trip_id="backfill", ingestion_ts=at(days=-9)))
    with stopped_at(*step):
        maintenance.merge_trip_snapshots(warehouse, make_trips_df(spark, incoming))
    maintenance.merge_trip_snapshots(warehouse, make_trips_df(spark, incoming))
    expected = ["other day", "same day", "corrected", "corrected", "backfill"]
    assert collect_multiset(table.read(), "trip_id") == Counter(zip(expected))
    assert data_files(table.folder / "ingestion_date=2026-04-14") == unaffected_files


@pytest.mark.parametrize("step", FAILURE_POINTS)
def test_rollup_batch_is_applied_exactly_once_after_crash(spark, folder, step):
    first_df = make_trips_df(spark, [trip(arrival_delay=90), trip(route_id="02")])
    second_df = make_trips_df(
        spark, [trip(arrival_delay=30), trip(ingestion_ts=at(days=1))]
    )
    daily_rollup(folder).merge(first_df, "first")
    with stopped_at(*step):
        daily_rollup(folder).merge(second_df, "second")
    daily_rollup(folder).merge(second_df, "second")
    assert collect_multiset(daily_rollup(folder).read()) == collect_multiset(
        daily_tallies(first_df.union(second_df))
    )


def test_rollup_rejects_reused_batch_id_with_different_rows(spark, folder):
    daily_rollup(folder).merge(make_trips_df(spark, [trip()]), "first")
    with pytest.raises(ValueError, match="other rows"):
        daily_rollup(folder).merge(make_trips_df(spark, [trip()] * 2), "first")


def test_alert_upsert_ignores_stale_rows(spark, folder):
    existing = [alert(alert_id=alert_id, cause=1) for alert_id in "ABC"]
    maintenance.upsert_current_alerts(folder, make_alerts_df(spark, existing))
    incoming = [
        alert(alert_id="A", cause=2, ingestion_ts=at(hours=-1)),
        alert(alert_id="B", cause=None, ingestion_ts=at(hours=1)),
        alert(alert_id="C", cause=1),
        alert(alert_id="D", cause=4),
    ]
    upserted_df = maintenance.upsert_current_alerts(
        folder, make_alerts_df(spark, incoming)
    )
    assert sorted(rows(upserted_df, "alert_id", "cause", "action")) == [
        ("A", 1, "unchanged"),
        ("B", None, "updated"),
        ("C", 1, "unchanged"),
        ("D", 4, "inserted"),
    ]
    rerun_df = maintenance.upsert_current_alerts(
        folder, make_alerts_df(spark, incoming)
    )
    assert collect_multiset(rerun_df.drop("action")) == collect_multiset(
        upserted_df.drop("action")
    )
    assert collect_multiset(rerun_df, "action") == {("unchanged",): 4}


def test_keyed_table_compacts_batches_except_latest(spark, folder, monkeypatch):
    def make_row_df(key, value):
        return spark.range(1, numPartitions=1).selectExpr(
            f"{key} AS key", f"{value} AS value"
        )

    monkeypatch.setattr(keyed_table, "_SPANS", [1, 3, 9, 27])
    table = KeyedTable(folder, make_row_df(0, 0).schema, ["key"])
    expected = {}
    for batch_id in range(28):
        previous_state = dict(expected)
        deleted_key = 5 * batch_id % 11
        table.upsert(
            make_row_df(batch_id % 13, batch_id),
            batch_id,
            deleting=make_row_df(deleted_key, 0),
        )
        expected.pop(deleted_key, None)
        expected[batch_id % 13] = batch_id
        assert (
            len({file.rpartition("/")[0] for file in table.changes().inputFiles()}) <= 7
        )
    table.upsert(make_row_df(1, -1), 27)
    assert len(table.changes().inputFiles()) <= 3
    assert len(table.unused()) == 27 + 9 + 3
    assert dict(rows(table.read())) == expected
    assert dict(rows(table.read(before=27))) == previous_state

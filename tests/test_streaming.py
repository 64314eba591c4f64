"""Streaming jobs match the batch results regardless of arrival order or failure point."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from railpulse.feeds import SERVICE_ALERTS, TRIP_UPDATES
from railpulse.jobs.load import full_refresh
from railpulse.operators.filters import filter_lookback_window
from railpulse.reports.dashboard import system_overview
from railpulse.sources.daily_table import DailyTable
from railpulse.sources.data_folder import open_raw
from railpulse.sources.keyed_table import KeyedTable
from railpulse.streaming.alert_matches import LiveAlertMatches
from railpulse.streaming.boards import LiveRouteWindows, LiveTripBoard
from railpulse.streaming.incremental_load import incremental_load
from railpulse.streaming.journeys import LiveJourneys
from railpulse.streaming.overview import LiveOverview
from railpulse.streaming.repeats import LiveDistinctUpdates
from railpulse.streaming.runner import read_feed_stream
from railpulse.streaming.sliding_overview import LiveSlidingOverview
from tests.building import (
    NOW,
    alert,
    at,
    collect_multiset,
    rows,
    stored_values,
    make_arrow_table,
    trip,
    make_trips_df,
    write_raw,
)
from tests.stopping import stopped_at


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one batch per feed to the landing folders and runs a job."""

    def run(job, *batches):
        streams = []
        for feed, new_rows in zip((TRIP_UPDATES, SERVICE_ALERTS), batches):
            landing_dir = tmp_path / feed.name
            landing_dir.mkdir(exist_ok=True)
            if new_rows:
                file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
                pq.write_table(
                    make_arrow_table(feed, new_rows), landing_dir / file_name
                )
            streams.append(read_feed_stream(spark, landing_dir, feed))
        job.start(*streams).awaitTermination()
        return job.read()

    return run


@pytest.fixture(scope="module")
def updates():
    """Return out-of-order trip updates with nulls and widely separated duplicates."""
    rng = random.Random(3)
    base_updates = [
        trip(
            ingestion_ts=at(
                days=rng.choice([0, -8]), minutes=15 * rng.randrange(-45, 0)
            ),
            trip_id=rng.choice([None, "", "A", "a"]),
            route_id=rng.choice([None, "01", "01 "]),
            stop_id=rng.choice([None, "S", "s"]),
            stop_sequence=rng.choice([None, 1, 2]),
            arrival_delay=rng.choice([None, -90, 60, 61, 400]),
        )
        for _ in range(200)
    ]
    return rng.choices(base_updates, k=300)


def run_with_batch_replay(deliver, job, updates, write=(KeyedTable, "upsert")):
    """Run three batches, failing between the second one's write and commit to force a replay."""
    deliver(job, updates[:100])
    with stopped_at(*write, after=True):
        deliver(job, updates[100:200])
    return deliver(job, updates[200:])


def non_null_delays(group):
    return [row["arrival_delay"] for row in group if row["arrival_delay"] is not None]


def group_by_trip(updates):
    groups = defaultdict(list)
    for row in sorted(updates, key=lambda row: row["ingestion_ts"]):
        groups[row["trip_id"]].append(row)
    return {trip_id: group for trip_id, group in groups.items() if trip_id is not None}


def test_overview_matches_batch_dashboard(spark, deliver, folder, updates):
    actual_df = run_with_batch_replay(deliver, LiveOverview(folder, NOW), updates)
    expected_df = system_overview(
        filter_lookback_window(make_trips_df(spark, updates), NOW)
    )
    assert rows(actual_df) == rows(expected_df, *actual_df.columns)


def test_overview_is_published_after_every_batch(deliver, folder):
    job = LiveOverview(folder, NOW)
    expired_rows = [trip(ingestion_ts=at(days=-8))]
    assert rows(deliver(job, expired_rows)) == [(0, 0, 0, 0, 0.0, 0.0, None, None)]
    assert rows(deliver(job, [trip(arrival_delay=-90)])) == [
        (1, 1, 1, 1, -1.5, -1.0, NOW, NOW)
    ]
    assert rows(deliver(job, expired_rows)) == [(1, 1, 1, 1, -1.5, -1.0, NOW, NOW)]


def test_sliding_overview_matches_batch_dashboard_as_cutoff_advances(
    spark, deliver, folder
):
    job, delivered_rows = LiveSlidingOverview(folder, days=2), []
    assert rows(job.read()) == [(None, 0, 0, 0, 0, 0.0, 0.0, None, None)]
    batches = [
        [
            trip(
                trip_id="gone",
                ingestion_ts=at(days=-2, microseconds=-1),
                arrival_delay=900,
            )
        ],
        [trip(arrival_delay=-119), trip(stop_id=None)],
        [
            trip(trip_id="late", ingestion_ts=at(days=-2)),
            trip(ingestion_ts=at(days=-9)),
        ],
    ]
    for batch_index, new_rows in enumerate(batches):
        delivered_rows += new_rows
        if batch_index == 1:
            with stopped_at(KeyedTable, "upsert"):
                deliver(job, new_rows)
        actual_df = deliver(job, [] if batch_index == 1 else new_rows)
        max_ts = max(row["ingestion_ts"] for row in delivered_rows)
        [expected] = rows(
            system_overview(
                filter_lookback_window(
                    make_trips_df(spark, delivered_rows), max_ts, days=2
                )
            )
        )
        assert rows(actual_df) == [(max_ts - timedelta(days=2), *expected[:8])]
    assert "gone" not in stored_values(folder, "id")
    with pytest.raises(ValueError, match="looks back 2 days"):
        LiveSlidingOverview(folder, days=3)


def test_each_row_is_counted_in_four_sliding_windows(deliver, folder, updates):
    windows = defaultdict(list)
    for row in updates:
        for minutes in (0, 15, 30, 45):
            windows[
                row["route_id"], row["ingestion_ts"] - timedelta(minutes=minutes)
            ].append(row)
    expected = Counter()
    for (route, start), group in windows.items():
        delays = non_null_delays(group)
        on_time_count = len(group) - sum(delay > 60 for delay in delays)
        mean = sum(delays) / len(delays) if delays else None
        if route is not None:
            expected[
                route, start, len(group), on_time_count, mean, max(delays, default=None)
            ] = 1
    assert (
        collect_multiset(
            run_with_batch_replay(deliver, LiveRouteWindows(folder), updates)
        )
        == expected
    )


def test_trip_board_shows_next_stop_from_latest_snapshot(deliver, folder, updates):
    def stop_sort_key(row):
        return [
            (row[c] is None, row[c])
            for c in ("stop_sequence", "stop_id", "arrival_delay")
        ]

    expected = Counter()
    for trip_id, group in group_by_trip(updates).items():
        latest_ts = group[-1]["ingestion_ts"]
        next_stop = min(
            (row for row in group if row["ingestion_ts"] == latest_ts),
            key=stop_sort_key,
        )
        max_delay = max(non_null_delays(group))
        expected[
            trip_id,
            len(group),
            max_delay,
            latest_ts,
            next_stop["stop_id"],
            next_stop["arrival_delay"],
        ] = 1
    assert (
        collect_multiset(run_with_batch_replay(deliver, LiveTripBoard(folder), updates))
        == expected
    )


def test_distinct_updates_are_written_exactly_once(spark, deliver, folder, updates):
    job = LiveDistinctUpdates(folder)
    actual_df = run_with_batch_replay(
        deliver, job, updates, write=(DailyTable, "append")
    )
    assert collect_multiset(actual_df) == Counter(
        set(rows(make_trips_df(spark, updates)))
    )


def test_journeys_match_batch_sessionization(deliver, folder, updates):
    expected = Counter()
    for trip_id, group in group_by_trip(updates).items():
        journeys = [[group[0]]]
        for row in group[1:]:
            if row["ingestion_ts"] - journeys[-1][-1]["ingestion_ts"] > timedelta(
                minutes=45
            ):
                journeys.append([])
            journeys[-1].append(row)
        for journey in journeys:
            span = journey[0]["ingestion_ts"], journey[-1]["ingestion_ts"]
            delays = non_null_delays(journey)
            delayed_count = sum(delay > 60 for delay in delays)
            expected[
                (trip_id, *span, len(journey), delayed_count, max(delays, default=None))
            ] = 1
    assert (
        collect_multiset(run_with_batch_replay(deliver, LiveJourneys(folder), updates))
        == expected
    )


def test_late_arriving_row_merges_two_journeys(deliver, folder):
    job = LiveJourneys(folder)
    assert deliver(job, [trip(), trip(ingestion_ts=at(minutes=90))]).count() == 2
    merged_df = deliver(job, [trip(ingestion_ts=at(minutes=45))])
    assert rows(merged_df) == [("T", NOW, at(minutes=90), 3, 0, None)]


def test_alert_join_matches_regardless_of_arrival_order(spark, deliver, folder, capsys):
    def delayed_trip(trip_id, delay=301, route="01", **offset):
        return trip(
            trip_id=trip_id,
            route_id=route,
            arrival_delay=delay,
            ingestion_ts=make_ts(**offset),
        )

    def make_ts(**offset):
        return at(hours=-8, minutes=-10) + timedelta(**offset)

    def route_alert(alert_id):
        return alert(
            alert_id=alert_id, affected_routes=" 01,01,,02", ingestion_ts=make_ts()
        )

    job = LiveAlertMatches(folder)
    unmatched = [
        delayed_trip("x", 300),
        delayed_trip("x", route=" 01"),
        delayed_trip("x", microseconds=-1),
        delayed_trip(None),
    ]
    unmatched.append(delayed_trip("x", minutes=30, microseconds=1))
    assert deliver(job, [delayed_trip("early", minutes=30), *unmatched], []).isEmpty()
    with stopped_at(DailyTable, "append", after=True):
        deliver(job, [], [route_alert("A"), route_alert(None)])
    matches_df = deliver(
        job,
        [delayed_trip("later"), delayed_trip("early", 500, minutes=5)],
        [route_alert("A")],
    )
    assert sorted(rows(matches_df)) == [
        ("A", "01", "early", make_ts(minutes=5), make_ts(minutes=30), 500),
        ("A", "01", "later", make_ts(), make_ts(), 301),
    ]
    candidates_df = job._stored_near(make_trips_df(spark, [trip()]))
    candidates_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(ingestion_ts" in capsys.readouterr().out
        and candidates_df.isEmpty()
    )


@pytest.mark.parametrize("step", [("_write",), ("_move_in", 2), ("append", 1, True)])
def test_incremental_load_ingests_each_file_once_after_failure(
    spark, raw_dir, warehouse, step
):
    def run_load():
        incremental_load(str(raw_dir), warehouse, TRIP_UPDATES, NOW).awaitTermination()

    write_raw(raw_dir, "trip_updates_2", arrival_delay=[1, 1])
    run_load()
    backfill = {
        "timestamp": [NOW, at(days=-400), None],
        "arrival_delay": [1.0, 2.5, 3.0],
    }
    write_raw(raw_dir, "trip_updates_1", at(days=-400), **backfill)
    with stopped_at(DailyTable, *step):
        run_load()
    run_load()
    assert collect_multiset(spark.table("transit.trip_updates"), "arrival_delay") == {
        (1,): 3,
        (2,): 1,
    }
    rejected_df = spark.read.parquet(f"{warehouse.loads(TRIP_UPDATES)}/*/refused")
    assert rows(rejected_df, "file_name", "reason") == [
        ("feed_trip_updates_1.parquet", "null_time")
    ]


def test_incremental_load_with_trigger_interval_resumes_after_full_refresh(
    spark, raw_dir, warehouse
):
    write_raw(raw_dir, "service_alerts_1", alert_id=["refreshed"])
    full_refresh(open_raw(spark, str(raw_dir)), warehouse)
    query = incremental_load(
        str(raw_dir), warehouse, SERVICE_ALERTS, interval="1 second"
    )
    try:
        query.processAllAvailable()
        write_raw(raw_dir, "arriving.tmp", alert_id=["streamed"])
        (raw_dir / "arriving.tmp").rename(raw_dir / "feed_service_alerts_2.parquet")
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_multiset(warehouse.read(SERVICE_ALERTS), "alert_id") == {
        ("refreshed",): 1,
        ("streamed",): 1,
    }

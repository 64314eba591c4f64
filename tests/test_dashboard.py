"""Tests for dashboard thresholds and tie-breaking, using inputs small enough to verify by hand."""

import pytest

from railpulse.jobs.publish import refresh_dashboard, get_published_folder
from railpulse.operators.filters import filter_lookback_window
from railpulse.plans.catalog import QUERIES
from railpulse.reports import dashboard, history, snapshot
from railpulse.scratch import get_shared_folder
from railpulse.sources.data_folder import read_trips
from tests.building import (
    NOW,
    make_alerts_df,
    at,
    collect_multiset,
    rows,
    trip,
    make_trips_df,
)

THRESHOLD_DELAYS = [None, -61, -60, 0, 1, 60, 61, 180, 181, 300, 301, 600, 601, 659]


@pytest.fixture
def thresholds(spark):
    return make_trips_df(
        spark, [trip(arrival_delay=delay) for delay in THRESHOLD_DELAYS]
    )


def test_dashboard_metrics_at_threshold_boundaries(thresholds):
    assert rows(dashboard.system_overview(thresholds)) == [
        (14, 1, 1, 1, 3.62, 10.0, NOW, NOW, "2026-04-15 08:00", "2026-04-15 08:00")
    ]
    assert rows(dashboard.route_on_time(thresholds)) == [("01", 14, 6, 42.9, 3.62)]
    assert [n for (n,) in rows(dashboard.delay_distribution(thresholds), "count")] == [
        4,
        *[2] * 5,
    ]
    assert rows(dashboard.route_stop_detail(thresholds, "01")) == [
        ("S", 14, 3.62, 10.0, 8)
    ]


def test_snapshot_reports_use_stricter_thresholds(spark, thresholds):
    assert rows(snapshot.delay_stats(thresholds)) == [(13, 3.6, 11.0, -1.0)]
    assert rows(snapshot.system_summary(thresholds, make_alerts_df(spark, []))) == [
        (1, 1, 14, 0, 30.8)
    ]
    assert rows(snapshot.punctuality_bands(thresholds)) == [
        ("on_time", 4, 30.8),
        ("minor_delay", 4, 30.8),
        ("major_delay", 4, 30.8),
        ("early", 1, 7.7),
    ]


def test_avg_delay_rounds_half_away_from_zero(spark):
    updates_df = make_trips_df(
        spark, [trip(arrival_delay=delay) for delay in [-2967] + [0] * 9]
    )
    assert rows(history.avg_delay_by_route(updates_df)) == [("01", -4.95)]


def test_excludes_routes_and_stops_below_min_record_count(spark):
    updates = (
        [trip(route_id="ten")] * 10
        + [trip(stop_id="five")] * 5
        + [trip(stop_id="four")] * 4
    )
    updates = make_trips_df(spark, updates)
    assert rows(dashboard.route_on_time(updates)) == [("ten", 10, 10, 100.0, 0.0)]
    assert rows(dashboard.worst_stops(updates, "01")) == [("five", 0.0)]


def test_top_k_breaks_ties_by_smallest_id(spark):
    updates_df = make_trips_df(
        spark, [trip(route_id=route, arrival_delay=90) for route in "cab"] * 10
    )
    assert rows(dashboard.worst_routes(updates_df, k=2), "route_id") == [("a",), ("b",)]


def test_lookback_cutoff_is_inclusive_only_for_dashboard(spark):
    times = [at(days=-7, microseconds=-1), at(days=-7), at(days=1)]
    updates_df = make_trips_df(spark, [trip(ingestion_ts=time) for time in times])
    assert filter_lookback_window(updates_df, NOW).count() == 2
    assert rows(
        history.recent_route_updates(updates_df, "01", NOW), "ingestion_ts"
    ) == [(times[2],)]


def test_published_panels_match_standalone_queries(spark, samples, folder):
    data_dir = str(samples / "sf0.001")
    scratch_before = get_shared_folder(spark).names()
    refresh_dashboard(read_trips(spark, data_dir), folder, "01", NOW)
    assert get_shared_folder(spark).names() == scratch_before
    published_dir = get_published_folder(folder)
    panels = set(published_dir.names()) & set(QUERIES)
    assert len(panels) == 9
    for name in panels:
        assert collect_multiset(
            spark.read.parquet(f"{published_dir}/{name}")
        ) == collect_multiset(QUERIES[name](spark, data_dir))


def test_refresh_with_empty_lookback_window_overwrites_panels(
    spark, thresholds, folder
):
    assert refresh_dashboard(thresholds, folder, "01", NOW).count() > 1
    refreshed_df = refresh_dashboard(thresholds, folder, "01", at(days=9))
    assert rows(refreshed_df) == [("overview", "all", 0, 0.0)]
    assert spark.read.parquet(f"{get_published_folder(folder)}/route_on_time").isEmpty()


@pytest.mark.parametrize("days", [0, 31])
def test_refresh_rejects_out_of_range_lookback(thresholds, folder, days):
    with pytest.raises(ValueError, match="1 to 30 days"):
        refresh_dashboard(thresholds, folder, "01", NOW, days)

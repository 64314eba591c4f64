"""Test each report's thresholds and tie-breaking against hand-calculated results."""

import math
from collections import Counter

import pytest

from railpulse.plans import snapshots
from railpulse.reports import alerts as notices
from railpulse.reports import (
    dashboard,
    drilldown,
    history,
    network,
    quality,
    raw_files,
    riding,
    running,
    snapshot,
    trends,
)
from railpulse.sources.data_folder import open_raw
from tests.building import (
    NOW,
    alert,
    make_alerts_df,
    at,
    collect_multiset,
    rows,
    trip,
    make_trips_df,
    write_raw,
)

TODAY = NOW.date()


def minute(number, microseconds=0):
    return at(minutes=number, microseconds=microseconds)


def make_trip_run(trip_id, stops, route_id="01", **per_stop_values):
    """Build one trip update per single-letter stop ID, given a list of values for each column."""
    return [
        trip(trip_id=trip_id, route_id=route_id, stop_id=stop, stop_sequence=10 * n + 1)
        | {column: values[n] for column, values in per_stop_values.items()}
        for n, stop in enumerate(stops)
    ]


def make_delayed_trips(*delays, **overrides):
    return [trip(arrival_delay=delay, **overrides) for delay in delays]


def make_active_alert(alert_id, start, end, affected_ids="01"):
    period = {"active_period_start": start, "active_period_end": end}
    return alert(
        alert_id=alert_id,
        affected_routes=affected_ids,
        affected_stops=affected_ids,
        **period,
    )


def test_reverted_alert_has_three_versions(spark):
    observations = [(0, 1), (30, 1), (60, 2), (60, 1), (60, None), (9000, 1)]
    alerts_df = make_alerts_df(
        spark, [alert(ingestion_ts=minute(m), cause=cause) for m, cause in observations]
    )
    columns = "version", "cause", "valid_from", "last_seen", "valid_to", "snapshots"
    assert sorted(rows(notices.alert_versions(alerts_df), *columns)) == [
        (1, 1, NOW, minute(30), minute(60), 2),
        (2, 2, minute(60), minute(60), minute(9000), 1),
        (3, 1, minute(9000), minute(9000), None, 1),
    ]


def test_alert_is_counted_once_under_latest_cause(spark):
    alerts = [
        alert(cause=9),
        alert(cause=3, ingestion_ts=minute(1.5)),
        alert(alert_id=None),
    ]
    alerts.append(alert(alert_id="B", cause=3, active_period_end=NOW))
    summary_df = notices.alert_cause_effect_summary(make_alerts_df(spark, alerts))
    assert rows(summary_df) == [(3, None, 2, 1, 0.75, 1.5)]


def test_alert_periods_merge_when_adjacent_but_not_across_gaps(spark):
    alerts = [
        make_active_alert("A", None, minute(10)),
        make_active_alert("B", minute(10), minute(20), " 01,01"),
    ]
    alerts += [
        make_active_alert(None, minute(20, 1), minute(30)),
        make_active_alert("empty", minute(5), minute(5)),
    ]
    assert sorted(rows(notices.route_alert_periods(make_alerts_df(spark, alerts)))) == [
        ("01", NOW, minute(20), 2),
        ("01", minute(20, 1), minute(30), 0),
    ]


def test_alert_period_includes_start_and_excludes_end(spark):
    alerts_df = make_alerts_df(
        spark,
        [
            make_active_alert("A", NOW, minute(10)),
            make_active_alert("B", NOW, minute(5), "01,x"),
        ],
    )
    delay_by_ts = {minute(0, -1): 300, NOW: 400, minute(10, -1): 60, minute(10): 301}
    stop_updates = [
        make_delayed_trips(d, stop_id="01", ingestion_ts=t, arrival_time=t)
        for t, d in delay_by_ts.items()
    ]
    updates_df = make_trips_df(spark, sum(stop_updates, []))
    assert sorted(rows(notices.delay_during_alerts(updates_df, alerts_df))) == [
        ("01", False, 2, 0, 300.5),
        ("01", True, 2, 1, 230.0),
    ]
    assert rows(notices.unannounced_delays(updates_df, alerts_df)) == [
        ("01", TODAY, 1, 1, 301, minute(10))
    ]
    assert sorted(rows(notices.stop_alert_exposure(updates_df, alerts_df))) == [
        ("01", 2, 600, 2, 1),
        ("x", 1, 300, 0, 0),
    ]


def test_keeps_latest_report_despite_nulls_and_breaks_ties_by_max_value(spark):
    updates = make_delayed_trips(99) + [
        trip(ingestion_ts=minute(1), route_id=route) for route in ("b", "a")
    ]
    latest_df = running.last_stop_reports(make_trips_df(spark, updates))
    assert rows(latest_df) == [(TODAY, "T", "S", 3, NOW, minute(1), None, None, "b")]


def test_trip_becomes_late_when_delay_exceeds_sixty_seconds(spark):
    delay_pairs = [(60, 61), (59, 60), (61, 71), (None, 500)]
    updates = sum(
        (
            make_trip_run(str(n), "AB", arrival_delay=pair)
            for n, pair in enumerate(delay_pairs)
        ),
        [],
    )
    updates += make_delayed_trips(0, trip_id="0", stop_sequence=0)
    assert rows(running.segment_delay_gain(make_trips_df(spark, updates))) == [
        ("A", "B", 3, 4.0, 10, 1)
    ]


def test_carryover_fit_requires_ten_in_range_pairs_with_nonzero_variance(spark):
    segment_delays = [
        ("AB", x, x // 2 + 5) for x in (*range(0, 16, 2), -3600, 3600)
    ] + [("AB", 3601, 0)]
    segment_delays += [("CD", x, x) for x in range(9)] + [
        ("EF", 1, y) for y in range(10)
    ]
    runs = [
        make_trip_run(str(n), stops, arrival_delay=pair)
        for n, (stops, *pair) in enumerate(segment_delays)
    ]
    [fit] = rows(running.delay_carryover_fit(make_trips_df(spark, sum(runs, []))))
    assert fit == ("A", "B", 10, pytest.approx(0.5), pytest.approx(5))


def test_headways_use_lower_median_and_count_bunching_below_two_minutes(spark):
    arrival_times = [NOW, NOW, minute(2, -1), minute(4, -1), minute(14)]
    updates = sum(
        (
            make_trip_run(str(n), "A", arrival_time=[time])
            for n, time in enumerate(arrival_times)
        ),
        [],
    )
    assert rows(running.stop_headways(make_trips_df(spark, updates * 2))) == [
        ("01", "A", 1, 4, 119, 600, 2)
    ]


def test_valid_dwell_time_ranges_from_zero_to_one_hour(spark):
    departure_times = [minute(0, -1), NOW, minute(60), minute(60, 1)]
    common_fields = {"arrival_time": NOW, "arrival_delay": 5, "departure_delay": 8}
    updates = [trip(departure_time=time, **common_fields) for time in departure_times]
    updates.append(trip(departure_time=NOW, schedule_relationship=1, **common_fields))
    assert rows(running.stop_dwell_and_skips(make_trips_df(spark, updates))) == [
        ("S", 5, 1, 2, 1800.0, 3.0)
    ]


def test_prediction_drift_uses_five_minute_buckets_capped_at_one_hour(spark):
    predictions = [
        (minute(-9), 160),
        (minute(5, -1), 39),
        (minute(5), 100),
        (minute(99), 40),
    ]
    updates = [
        trip(arrival_time=time, arrival_delay=delay) for time, delay in predictions
    ]
    updates += make_delayed_trips(90, 100, ingestion_ts=minute(1), arrival_time=NOW)
    assert sorted(rows(running.prediction_drift(make_trips_df(spark, updates)))) == [
        (0, 2, -0.5, 60.5, 1),
        (5, 1, 0.0, 0.0, 1),
        (60, 1, -60.0, 60.0, 1),
    ]


def test_connection_is_scheduled_two_to_thirty_minutes_later_on_another_route(spark):
    def make_departure(stop, route, scheduled_minute, delay=0):
        time = minute(scheduled_minute + delay / 60)
        return make_trip_run(
            f"{scheduled_minute}",
            stop,
            route,
            departure_time=[time],
            departure_delay=[delay],
        )

    # Scheduled for minute 110 and three minutes late, so connections span a time bucket boundary.
    updates = make_trip_run(
        "in", "ABCD", arrival_time=[minute(113)] * 4, arrival_delay=[180] * 4
    )
    updates += (
        make_departure("A", "02", 111.99)
        + make_departure("A", "03", 112, 179)
        + make_departure("A", "04", 112, 900)
    )
    updates += (
        make_departure("B", "01", 113)
        + make_departure("B", "01", 121)
        + make_departure("B", "02", 140)
    )
    updates += make_departure("C", "02", 140.01) + make_departure("D", "02", 112, 180)
    assert sorted(rows(riding.missed_connections(make_trips_df(spark, updates)))) == [
        ("A", "01", "03", 1, 1),
        ("B", "01", "02", 1, 0),
        ("D", "01", "02", 1, 0),
    ]


@pytest.mark.parametrize("block", [2048, 15])
def test_rides_cover_all_downstream_stops_and_last_at_least_one_second(
    spark, monkeypatch, block
):
    monkeypatch.setattr(riding, "DESTINATIONS_PER_BLOCK", block)
    fast_times = [NOW, minute(1), minute(1, 999_999)]
    slow_times = [NOW, minute(2), minute(5)]
    updates = make_trip_run(
        "fast", "ABC", arrival_time=fast_times, departure_time=fast_times
    )
    updates += make_trip_run(
        "slow", "ABC", arrival_time=slow_times, departure_time=slow_times
    )
    assert sorted(
        rows(riding.ride_time_reliability(make_trips_df(spark, updates)))
    ) == [
        ("A", "B", 2, 60, 120, 60),
        ("A", "C", 2, 60, 300, 240),
        ("B", "C", 1, 180, 180, 0),
    ]


def test_stop_patterns_rank_by_run_count_then_prefix_first(spark):
    updates = make_trip_run("1", "Z", arrival_delay=[60]) + make_trip_run(
        "2", "Z", arrival_delay=[61]
    )
    updates += make_trip_run("3", "AA") + make_trip_run("4", "A")
    assert sorted(
        row[1:]
        for row in rows(riding.route_line_profile(make_trips_df(spark, updates)))
    ) == [
        (1, 1, "Z", 2, 60.5, 1),
        (2, 1, "A", 1, None, 0),
        (3, 1, "A", 1, None, 0),
        (3, 2, "A", 1, None, 0),
    ]


def test_only_non_null_routes_connect_stops(spark):
    updates = (
        make_trip_run("1", "CB", "01")
        + make_trip_run("2", "BA", "02")
        + make_trip_run("3", "AZ", None)
    )
    assert sorted(
        rows(network.stop_network_components(make_trips_df(spark, updates)))
    ) == [
        *((stop, "A", 3, 2) for stop in "ABC"),
        ("Z", "Z", 1, 0),
    ]


def test_travel_times_weight_edges_by_lower_median_and_break_ties_by_fewest_hops(spark):
    timings = [("ABC", 0, 1, 2), ("AB", 0, 9), ("AC", 0, 2), ("CD", 0, 0), ("EA", 0, 1)]
    runs = [
        make_trip_run(str(n), t[0], arrival_time=[*map(minute, t[1:])])
        for n, t in enumerate(timings)
    ]
    travel_times_df = network.fastest_travel_times(
        make_trips_df(spark, sum(runs, [])), "A"
    )
    assert sorted(rows(travel_times_df)) == [("A", 0, 0), ("B", 60, 1), ("C", 120, 1)]


def test_runs_exactly_ten_minutes_apart_share_disruption_cluster(spark):
    arrival_by_trip = {"c": NOW, "b": minute(10), "a": minute(20), "d": minute(30, 1)}
    updates = [
        trip(trip_id=i, arrival_time=time, arrival_delay=301)
        for i, time in arrival_by_trip.items()
    ]
    updates += make_delayed_trips(300, trip_id="bridge", arrival_time=minute(25))
    clusters_df = network.disruption_clusters(make_trips_df(spark, updates))
    assert sorted(rows(clusters_df, "trip_id", "cluster_trip", "cluster_runs")) == [
        *((trip_id, "a", 3) for trip_id in "abc"),
        ("d", "d", 1),
    ]


def test_week_rolls_over_at_local_midnight(spark):
    updates = make_delayed_trips(60, 61, arrival_time=at(days=4, hours=14))
    updates += make_delayed_trips(
        None, arrival_time=at(days=4, hours=14, microseconds=-1)
    ) + make_delayed_trips(5)
    profile_df = trends.local_weekday_hour_profile(
        make_trips_df(spark, updates), "Europe/Berlin"
    )
    assert sorted(rows(profile_df)) == [(1, 0, 2, 1, 60.5), (7, 23, 1, 0, None)]


def test_weekly_rolling_window_includes_six_preceding_days(spark):
    updates = make_delayed_trips(60, ingestion_ts=at(days=-7)) + make_delayed_trips(
        61, 61, ingestion_ts=at(days=-6)
    )
    daily_df = trends.daily_tallies(
        make_trips_df(spark, updates + make_delayed_trips(None, 61))
    )
    assert sorted(rows(trends.route_daily_trend(daily_df)))[1:] == [
        ("01", at(days=-6).date(), 2, 0.0, pytest.approx(100 / 3), None),
        ("01", TODAY, 2, 50.0, 25.0, 100.0),
    ]


def test_percentiles_are_not_interpolated(spark):
    updates_df = make_trips_df(spark, make_delayed_trips(None, *range(1, 21)))
    assert rows(trends.delay_percentiles(updates_df)) == [("01", 20, 10, 18, 19, 20)]


def test_anomaly_exceeds_one_minute_and_three_deviations_from_five_day_baseline(spark):
    def make_history(route_id, baseline_delays, current_delay, first_day=-28):
        daily_delays = [*zip(range(first_day, 0), baseline_delays), (0, current_delay)]
        return [
            trip(route_id=route_id, ingestion_ts=at(days=day), arrival_delay=delay)
            for day, delay in daily_delays
        ] * 10

    constant_delays = [0] * 5
    varying_delays = [-30, -30, 0, 30, 30]
    updates = (
        make_history("a", constant_delays, 60)
        + make_history("b", constant_delays, 61)
        + make_history("c", varying_delays, 90)
    )
    updates += (
        make_history("d", varying_delays, 91)
        + make_history("e", constant_delays, 999, -29)
        + make_history("f", [], 999)[:9]
    )
    anomalies_df = trends.route_delay_anomalies(make_trips_df(spark, updates)).filter(
        f"ingestion_date = '{TODAY}'"
    )
    assert sorted(rows(anomalies_df.drop("ingestion_date"))) == [
        ("a", 60, 5, 0, 0, False),
        ("b", 61, 5, 0, 0, True),
        ("c", 90, 5, 0, 30, False),
        ("d", 91, 5, 0, 30, True),
        ("e", 999, 4, None, None, None),
    ]


def test_delay_episode_ends_on_gap_over_thirty_minutes_or_recovery(spark):
    delays_by_ts = {
        NOW: (300, 301),
        minute(30): (400,),
        minute(60, 1): (500,),
        minute(61): (300,),
    }
    delays_by_ts[minute(62)] = (600,)
    updates = [
        row
        for time, delays in delays_by_ts.items()
        for row in make_delayed_trips(*delays, ingestion_ts=time)
    ]
    assert sorted(rows(trends.route_delay_episodes(make_trips_df(spark, updates)))) == [
        ("01", NOW, minute(30), 2, 400),
        ("01", minute(60, 1), minute(60, 1), 1, 500),
        ("01", minute(62), minute(62), 1, 600),
    ]


def test_feed_gap_thresholds_are_exclusive(spark):
    updates = [
        trip(ingestion_ts=time) for time in (NOW, minute(25), minute(25), minute(50, 1))
    ]
    alerts = [alert(ingestion_ts=time) for time in (NOW, minute(75), minute(150, 1))]
    assert sorted(
        rows(
            quality.feed_gaps(
                make_trips_df(spark, updates), make_alerts_df(spark, alerts)
            )
        )
    ) == [
        ("service_alerts", minute(75), minute(150, 1), 4500, 1, 1),
        ("trip_updates", minute(25), minute(50, 1), 1500, 2, 1),
    ]


def test_feed_quality_distinguishes_duplicates_from_conflicts(spark):
    updates = make_delayed_trips(1, 1, 1, stop_sequence=1) + make_delayed_trips(
        1, 2, stop_sequence=2
    )
    updates += make_delayed_trips(1, 2, stop_sequence=3, trip_id=None)
    updates.append(trip(arrival_time=minute(-60), departure_time=minute(-60)))
    updates.append(trip(arrival_time=minute(-60, -1), departure_time=minute(-60, -2)))
    assert rows(quality.daily_feed_quality(make_trips_df(spark, updates))) == [
        (TODAY, 9, 7, 2, 2, 2, 1, 1, 1)
    ]


def test_lookback_sweep_cutoffs_are_inclusive(spark):
    ingestion_times = [
        at(days=3),
        at(days=-1),
        at(days=-1, microseconds=-1),
        at(days=-30),
    ]
    updates = [
        trip(trip_id=trip_id, ingestion_ts=time)
        for trip_id, time in zip("abcd", ingestion_times)
    ]
    updates += [
        trip(trip_id="a", ingestion_ts=at(days=-2)),
        trip(ingestion_ts=at(days=-31)),
    ]
    sweep_df = drilldown.lookback_sweep(make_trips_df(spark, updates), NOW)
    expected = [(1, 2, 2), *((days, 4, 3) for days in range(2, 30)), (30, 5, 4)]
    assert sorted(rows(sweep_df, "days", "total_records", "unique_trips")) == expected


def test_stops_rank_by_rounded_delay_then_id(spark):
    updates = make_delayed_trips(*[60] * 4, 61, stop_id="b") + make_delayed_trips(
        *[60] * 5, stop_id="a"
    )
    updates += make_delayed_trips(*[-119] * 5, stop_id="c") + make_delayed_trips(
        *[900] * 4, stop_id="few"
    )
    assert sorted(
        rows(drilldown.all_routes_stop_detail(make_trips_df(spark, updates), k=2))
    ) == [
        ("01", "a", 1, 5, 1.0, 1.0, 0),
        ("01", "b", 2, 5, 1.0, 1.0, 1),
    ]


def test_delay_matrix_keeps_empty_categories_and_delay_share_drops_them(spark):
    updates_df = make_trips_df(spark, make_delayed_trips(600, *[None] * 15))
    matrix = sorted(
        rows(drilldown.route_delay_matrix(updates_df), "severity", "count", "pct")
    )
    assert matrix == [
        (1, 15, 93.8),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
        (5, 1, 6.3),
        (6, 0, 0),
    ]
    expected_shares = [("Early/On-Time", 1, 15, 93.8), ("5-10 min", 5, 1, 6.3)]
    assert rows(dashboard.delay_share(updates_df)) == expected_shares


def test_grouping_level_distinguishes_null_route_from_subtotal(spark):
    updates_df = make_trips_df(
        spark, make_delayed_trips(60) + make_delayed_trips(61, route_id=None)
    )
    assert collect_multiset(drilldown.route_stop_subtotals(updates_df)) == Counter(
        [
            ("system", None, None, 2, 1, 1, 60.5),
            ("stop", None, "S", 2, 1, 1, 60.5),
            ("route", "01", None, 1, 1, 1, 60.0),
            ("route", None, None, 1, 1, 0, 61.0),
            ("route_stop", "01", "S", 1, 1, 1, 60.0),
            ("route_stop", None, "S", 1, 1, 0, 61.0),
        ]
    )


def test_equal_on_time_rates_have_equal_ranks_under_both_rules(spark):
    delay_by_route = {"a": -61, "b": -60, "c": None, "d": 61}
    updates = [
        row
        for route_id, d in delay_by_route.items()
        for row in make_delayed_trips(*[d] * 10, route_id=route_id)
    ]
    comparison_df = drilldown.on_time_rule_comparison(
        make_trips_df(spark, updates + make_delayed_trips(*[0] * 9))
    )
    assert sorted(rows(comparison_df)) == [
        ("a", 10, 0, 10, 100.0, 0.0, 1, 2),
        ("b", 10, 0, 0, 100.0, 100.0, 1, 1),
        ("c", 10, 10, 0, 100.0, None, 1, None),
        ("d", 10, 0, 0, 0.0, 0.0, 4, 2),
    ]


def test_counts_include_duplicates_and_hourly_reports_use_own_timestamp_column(spark):
    updates = make_delayed_trips(30, 30, arrival_time=minute(60)) + make_delayed_trips(
        None, arrival_time=minute(60, -1)
    )
    earlier_updates = [
        trip(route_id=r, trip_id=r, ingestion_ts=minute(0, -1))
        for r in ("01", "01 ", None)
    ]
    updates = make_trips_df(spark, updates + earlier_updates)
    assert rows(history.record_count(updates)) == [(6,)]
    assert rows(history.load_validation(updates)) == [(6, minute(0, -1), NOW)]
    assert rows(history.hourly_ingestion(updates)) == [(7, 3), (8, 3)]
    assert rows(dashboard.hourly_arrivals(updates)) == [(8, 1, 0.0), (9, 2, 0.5)]
    assert rows(dashboard.route_list(updates)) == [("01",), ("01 ",)]
    assert rows(snapshot.active_trips_by_route(updates)) == [("01", 2), ("01 ", 1)]


def test_history_summary_joins_alerts_as_of_snapshot_time(spark):
    updates = make_delayed_trips(-60, -61, None) + [
        trip(ingestion_ts=t) for t in (minute(0, -1), at(days=9))
    ]
    summary_df = history.snapshot_history_summary(
        make_trips_df(spark, updates), make_alerts_df(spark, [alert()] * 2)
    )
    assert sorted(rows(summary_df)) == [
        (minute(0, -1), 1, 1, 1, None, None, None),
        (NOW, 1, 1, 3, 50.0, NOW, 2),
        (at(days=9), 1, 1, 1, None, NOW, 2),
    ]


def test_raw_delays_near_tie_are_rounded_from_full_precision(spark):
    delays = list(zip("abcde", [10.125, 10.1250000001, 10.13, 2.9999999999, math.nan]))
    raw_df = spark.createDataFrame(delays, "route_id string, arrival_delay double")
    worst_routes = rows(
        snapshot.snapshot_worst_routes(raw_df, k=3), "route_id", "avg_delay_sec"
    )
    assert worst_routes == [("b", 10.13), ("c", 10.13), ("a", 10.12)]
    assert rows(snapshot.delay_stats(raw_df.filter("route_id >= 'd'"))) == [
        (1, 0.0, 0.0, 0.0)
    ]


def test_reconciliation_uses_multiset_difference(spark):
    matching_row = trip(ingestion_ts=minute(1))
    new_row = trip(ingestion_ts=minute(2))
    source_rows = [trip()] * 3 + [matching_row, new_row]
    stored_rows = [trip(), trip(stop_id="S "), matching_row]
    comparison_df = raw_files.reconcile_snapshots(
        make_trips_df(spark, source_rows), make_trips_df(spark, stored_rows)
    )
    assert sorted(rows(comparison_df)) == [
        (NOW, 3, 2, 2, 1, "differs"),
        (minute(1), 1, 1, 0, 0, "equal"),
        (minute(2), 1, 0, 1, 0, "missing"),
    ]


def test_raw_file_reports_handle_invalid_rows_and_missing_timestamp_column(
    spark, raw_dir
):
    invalid_file = "feed_trip_updates_1.parquet"
    no_timestamp_file = "feed_trip_updates_2.parquet"
    delays = [2**31 - 1.0, 2**31 - 0.5, math.inf]
    write_raw(
        raw_dir,
        invalid_file,
        minute(5),
        timestamp=[NOW, minute(1), None],
        arrival_delay=delays,
    )
    write_raw(raw_dir, no_timestamp_file, trip_id=["T"])
    source = open_raw(spark, str(raw_dir))

    def collect_report(report_fn):
        return sorted(row[1:] for row in rows(report_fn(source)))

    assert collect_report(raw_files.validate_snapshots) == [
        (invalid_file, 1, 2, 2, False),
        (no_timestamp_file, 0, 0, 0, True),
    ]
    assert collect_report(raw_files.refusals) == [
        (invalid_file, None, "null_time,out_of_range", "arrival_delay"),
        (invalid_file, None, "out_of_range", "arrival_delay"),
    ]
    assert collect_report(raw_files.delivery_lag) == [
        (invalid_file, minute(5), NOW, minute(1), 240),
        (no_timestamp_file, NOW, None, None, None),
    ]
    assert set(collect_report(raw_files.schema_drift_report)) > {
        ("arrival_delay", "absent", True, 1, 1, NOW),
        ("arrival_delay", "double", True, 1, 3, minute(5)),
        ("ingestion_ts", "absent", True, 2, 4, minute(5)),
        ("timestamp", "timestamp_us", False, 1, 3, minute(5)),
    }
    scanned_rows = collect_multiset(
        snapshots.scan_snapshots(spark, str(raw_dir)), "file_name", "arrival_delay"
    )
    assert scanned_rows == Counter(
        [*((invalid_file, delay) for delay in delays), (no_timestamp_file, None)]
    )

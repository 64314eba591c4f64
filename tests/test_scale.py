"""Test plan efficiency and task retry safety, which timings on small inputs cannot reveal."""

import re

import pytest
from pyspark import TaskContext

from railpulse.feeds import TRIP_UPDATES
from railpulse.jobs.maintenance import merge_trip_snapshots, overwrite_history_tables
from railpulse.operators.conform import get_rejected_rows
from railpulse.operators.filters import filter_lookback_window
from railpulse.plans import dashboard
from railpulse.session import session_options
from railpulse.sources.data_folder import open_raw
from tests.building import NOW, at, collect_multiset, trip, make_trips_df, write_raw


@pytest.fixture
def explain(spark, capsys):
    def get_plan(df):
        with session_options(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return get_plan


def test_route_detail_prunes_columns_and_pushes_down_filters(spark, samples, explain):
    plan = explain(dashboard.route_stop_detail(spark, str(samples / "sf0.001")))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: \[(.*)\], ReadSchema: (.*)", plan
    ).groups()
    assert (
        "EqualTo(route_id,01)" in pushed_filters
        and "GreaterThanOrEqual(ingestion_ts" in pushed_filters
    )
    assert read_schema.count(":") == 4
    assert plan.count("Exchange") == 1 and "TakeOrderedAndProject" in plan


def test_lookback_filter_prunes_date_partitions(spark, warehouse, explain):
    updates_df = make_trips_df(spark, [trip(), trip(ingestion_ts=at(days=-9))])
    overwrite_history_tables(warehouse, {TRIP_UPDATES: updates_df})
    plan = explain(filter_lookback_window(warehouse.read(TRIP_UPDATES), NOW))
    assert re.search(r"PartitionFilters: .*ingestion_date#\d+ >= 2026-04-08", plan)
    assert len(dashboard.route_on_time(spark, warehouse.root.uri).inputFiles()) == 1


def test_rejected_row_filter_is_pushed_down(spark, raw_dir, explain):
    write_raw(
        raw_dir,
        "trip_updates_1",
        timestamp=[NOW],
        stop_sequence=[1],
        arrival_delay=[0.5],
    )
    plan = explain(
        get_rejected_rows(
            open_raw(spark, str(raw_dir)).rows(TRIP_UPDATES), TRIP_UPDATES
        )
    )
    assert re.search(
        r"PushedFilters: .*IsNull\(timestamp\).*GreaterThan\(arrival_delay", plan
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_task_retries_do_not_lose_or_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failure made up for the test")

    updates_df = make_trips_df(
        spark, [trip(ingestion_ts=at(days=-n)) for n in range(3)] * 2
    )
    flaky_df = updates_df.mapInArrow(fail_first_attempt, updates_df.schema)
    warehouse.table(TRIP_UPDATES).append(flaky_df)
    assert collect_multiset(
        warehouse.read(TRIP_UPDATES), *TRIP_UPDATES.columns
    ) == collect_multiset(updates_df)
    merge_trip_snapshots(warehouse, flaky_df)
    assert collect_multiset(
        warehouse.read(TRIP_UPDATES), *TRIP_UPDATES.columns
    ) == collect_multiset(updates_df)

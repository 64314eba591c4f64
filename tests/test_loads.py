"""Tests for loading raw folders into the warehouse."""

import math

import pytest
from pyspark.errors import PySparkException

from railpulse.feeds import FEEDS, SERVICE_ALERTS, TRIP_UPDATES
from railpulse.jobs import load
from railpulse.plans.settings import DEFAULTS
from railpulse.plans.sql import prepend_ctes
from railpulse.sources.data_folder import open_raw
from railpulse.sources.warehouse import Warehouse
from tests.building import NOW, at, collect_multiset, rows, write_raw
from tests.comparing import assert_matches_sql


@pytest.fixture
def source(spark, raw_dir):
    """Return a factory that opens the raw folder with its contents at call time."""
    return lambda: open_raw(spark, str(raw_dir))


@pytest.fixture
def loaded(source, raw_dir, warehouse):
    write_raw(raw_dir, "trip_updates_1", timestamp=[at(days=-3)], trip_id=["old"])
    write_raw(raw_dir, "service_alerts_1", timestamp=[at(days=-3)], alert_id=["old"])
    load.full_refresh(source(), warehouse)
    return warehouse


def stored_ids(warehouse):
    return [
        sorted(i for (i,) in rows(warehouse.read(feed), feed.id_column))
        for feed in FEEDS
    ]


def test_loaded_sample_feeds_match_reference_sql(spark, samples, warehouse):
    data_dir = str(samples / "sf0.001")
    for job, cte_name in (
        (load.load_trip_updates, "accepted_trips"),
        (load.load_service_alerts, "accepted_alerts"),
    ):
        loaded_df = job(open_raw(spark, data_dir), warehouse, DEFAULTS.load_ts)
        assert_matches_sql(
            loaded_df, prepend_ctes(f"SELECT * FROM {cte_name}"), data_dir
        )


def test_load_appends_valid_rows_and_quarantines_rejected_rows(
    spark, source, raw_dir, warehouse
):
    write_raw(
        raw_dir,
        "trip_updates_1",
        trip_id=["a", "a", "b"],
        arrival_delay=[1, 1, math.inf],
    )
    assert collect_multiset(load.load_trip_updates(source(), warehouse), "trip_id") == {
        ("a",): 2
    }
    rejected_df = spark.read.parquet(f"{warehouse.loads(TRIP_UPDATES)}/*/refused")
    files_df = spark.read.parquet(f"{warehouse.loads(TRIP_UPDATES)}/*/files")
    assert rows(rejected_df, "trip_id", "reason") == [("b", "out_of_range")]
    assert rows(files_df, "file_name", "records", "refused") == [
        ("feed_trip_updates_1.parquet", 3, 1)
    ]
    assert collect_multiset(load.load_trip_updates(source(), warehouse), "trip_id") == {
        ("a",): 4
    }


def test_full_refresh_replaces_all_tables_and_empties_feeds_without_files(
    spark, loaded, tmp_path
):
    write_raw(
        tmp_path / "next",
        "trip_updates_1",
        timestamp=[NOW, None],
        trip_id=["new", "bad"],
    )
    summary_df = load.full_refresh(open_raw(spark, str(tmp_path / "next")), loaded)
    assert rows(summary_df) == [
        ("trip_updates", 1, 1, 1, 1, NOW, NOW),
        ("service_alerts", 0, 0, 0, 0, None, None),
    ]
    assert stored_ids(Warehouse(spark, loaded.root)) == [["new"], []]
    assert rows(spark.table("transit.trip_updates"), "trip_id") == [("new",)]
    assert spark.table("transit.service_alerts").schema[:10] == SERVICE_ALERTS.schema
    assert len(loaded.superseded()) == 2


def test_corrupt_file_leaves_tables_unchanged_and_rerun_succeeds(
    source, raw_dir, loaded
):
    # Simulate corruption with a file that is not valid Parquet.
    (raw_dir / "feed_trip_updates_2.parquet").write_text("this file is damaged")
    with pytest.raises(
        PySparkException, match="feed_trip_updates_2.parquet is not a Parquet file"
    ):
        load.full_refresh(source(), loaded)
    assert stored_ids(loaded) == [["old"], ["old"]]
    write_raw(raw_dir, "trip_updates_2", trip_id=["mended"])
    load.full_refresh(source(), loaded)
    assert stored_ids(loaded) == [["mended", "old"], ["old"]]


def test_load_and_report_does_not_modify_alerts(source, raw_dir, loaded):
    write_raw(
        raw_dir, "trip_updates_1", route_id=["01"] * 10, arrival_delay=[0] * 9 + [600]
    )
    report_df = load.load_and_report(source(), loaded, load_ts=NOW, as_of=NOW)
    assert rows(report_df) == [("01", 10, 9, 90.0, 1.0)]
    assert rows(loaded.read(SERVICE_ALERTS), "alert_id") == [("old",)]


def test_tables_are_queryable_by_name_before_and_after_reset(spark, loaded):
    query = "SELECT count(*) FROM trip_updates JOIN service_alerts ON alert_id = :id"
    assert rows(loaded.sql(query, {"id": "old"})) == [(1,)]
    loaded.reset_tables()
    assert rows(loaded.sql(query, {"id": "old"})) == [(0,)]
    assert spark.catalog.currentDatabase() == "default"

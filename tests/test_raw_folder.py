"""Test reading raw files with schema drift in their columns and types."""

import math
import os
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from railpulse.feeds import TRIP_UPDATES
from railpulse.jobs import publish
from railpulse.jobs.load import load_trip_updates
from railpulse.jobs.publish import publish_snapshot_reports
from railpulse.operators.conform import get_valid_rows, get_rejected_rows
from railpulse.reports import raw_files
from railpulse.session import session_options
from railpulse.sources.data_folder import open_raw
from railpulse.streaming.incremental_load import incremental_load
from tests.building import NOW, at, collect_multiset, rows, write_raw

LOAD_TIME = at(hours=9)


def accepted(spark, raw_dir, *columns):
    raw_df = open_raw(spark, str(raw_dir)).rows(TRIP_UPDATES)
    return collect_multiset(get_valid_rows(raw_df, TRIP_UPDATES, LOAD_TIME), *columns)


def test_resolves_timestamp_column_per_file(spark, raw_dir):
    later_ts = at(hours=1)
    write_raw(raw_dir, "trip_updates_1", trip_id=["old name"], timestamp=[later_ts])
    write_raw(
        raw_dir,
        "trip_updates_2",
        trip_id=["both"],
        timestamp=[later_ts],
        ingestion_ts=[NOW],
    )
    write_raw(raw_dir, "trip_updates_3", trip_id=["neither"])
    assert accepted(spark, raw_dir, "trip_id", "ingestion_ts") == Counter(
        [("old name", later_ts), ("both", NOW), ("neither", LOAD_TIME)]
    )


def test_applies_defaults_only_to_missing_columns(spark, raw_dir):
    write_raw(raw_dir, "trip_updates_1", trip_id=["absent"])
    write_raw(
        raw_dir,
        "trip_updates_2",
        trip_id=["null"],
        stop_sequence=pa.nulls(1, pa.int64()),
    )
    write_raw(raw_dir, "trip_updates_3", trip_id=["untyped"], stop_sequence=[None])
    write_raw(
        raw_dir, "trip_updates_4", vehicle_label=["only an extra column"], TRIP_ID=["x"]
    )
    assert accepted(
        spark, raw_dir, "trip_id", "stop_sequence", "arrival_delay"
    ) == Counter(
        [
            ("absent", 0, None),
            ("null", None, None),
            ("untyped", None, None),
            (None, 0, None),
        ]
    )


def test_casts_numbers_to_integers_rounding_half_to_even(spark, raw_dir):
    variants = [[0.5, 1.5, -2.5, math.nan], [7], [Decimal("8.5")], ["9"]]
    variants += [pa.array([10], pa.uint8())]
    variants += [
        pa.array([11], dtype) for dtype in (pa.float32(), pa.uint32(), pa.uint64())
    ]
    for index, delays in enumerate(variants):
        write_raw(raw_dir, f"trip_updates_{index}", arrival_delay=delays)
    expected = [0, 2, -2, None, 7, 8, 9, 10, 11, 11, 11]
    assert accepted(spark, raw_dir, "arrival_delay") == Counter(zip(expected))


def test_casts_dictionary_encoded_and_numeric_ids_to_strings(spark, raw_dir):
    write_raw(raw_dir, "trip_updates_1", route_id=pa.array(["01"]).dictionary_encode())
    write_raw(raw_dir, "trip_updates_2", route_id=pa.array(["02"], pa.large_string()))
    write_raw(raw_dir, "trip_updates_3", route_id=[3])
    assert accepted(spark, raw_dir, "route_id") == Counter(zip(["01", "02", "3"]))


def test_truncates_timestamps_of_any_unit_to_microseconds(spark, raw_dir):
    seconds = int(NOW.timestamp())
    variants = [("ns", "UTC", seconds * 10**9 + 999), ("ns", None, seconds * 10**9)]
    variants += [("us", None, seconds * 10**6), ("ms", "Asia/Tokyo", seconds * 1000)]
    variants += [("s", None, seconds)]
    for index, (unit, tz, value) in enumerate(variants):
        timestamps = pa.array([value], pa.timestamp(unit, tz))
        write_raw(raw_dir, f"trip_updates_{index}", timestamp=timestamps)
    assert accepted(spark, raw_dir, "ingestion_ts") == {(NOW,): 5}


def test_unsupported_type_error_names_file_and_column(spark, raw_dir):
    write_raw(raw_dir, "trip_updates_1", arrival_time=[1.5])
    with pytest.raises(
        ValueError, match="feed_trip_updates_1.parquet: column arrival_time"
    ):
        accepted(spark, raw_dir)


def test_rejected_rows_include_file_name_raw_values_and_reason(spark, raw_dir):
    file_name = "feed_trip_updates_a b+%20[1].parquet"
    delays = [2**31 - 0.75, 2**31 - 0.5, 0.0, -math.inf]
    write_raw(
        raw_dir, file_name, timestamp=[NOW, NOW, None, None], arrival_delay=delays
    )
    rejected_df = get_rejected_rows(
        open_raw(spark, str(raw_dir)).rows(TRIP_UPDATES), TRIP_UPDATES
    )
    assert set(rows(rejected_df, "file_name", "reason", "arrival_delay")) == {
        (file_name, "out_of_range", 2**31 - 0.5),
        (file_name, "null_time", 0.0),
        (file_name, "null_time,out_of_range", -math.inf),
    }
    assert accepted(spark, raw_dir, "arrival_delay") == {(2**31 - 1,): 1}


def test_audit_includes_empty_files_and_ignores_unrelated_files(spark, raw_dir):
    write_raw(raw_dir, "trip_updates_1", trip_id=["a", "a"])
    write_raw(raw_dir, "trip_updates_2", trip_id=pa.array([], pa.string()))
    for ignored_path in (
        "old/feed_trip_updates_3.parquet",
        "day=1/feed_trip_updates_3.parquet",
        "feed_trip_updates_3.parquet/other.parquet",
        "feed_trip_updates_4.PARQUET",
        "feed_trip_updates_5.parquet.tmp",
        "metro_trip_updates_6.parquet",
    ):
        write_raw(raw_dir, ignored_path, trip_id=["stray"])
    assert sorted(rows(raw_files.load_audit(open_raw(spark, str(raw_dir))))) == [
        ("trip_updates", "feed_trip_updates_1.parquet", 2, 2, 2),
        ("trip_updates", "feed_trip_updates_2.parquet", 0, 2, 2),
    ]
    assert raw_files.load_audit(open_raw(spark, str(raw_dir), "metro")).count() == 1


def test_reads_multipart_spark_snapshot_as_one_file(spark, raw_dir):
    updates_df = spark.range(30, numPartitions=3).select(
        col("id").alias("stop_sequence")
    )
    with session_options(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        path = raw_dir / "feed_trip_updates_1.parquet"
        updates_df.withColumn("timestamp", lit(NOW)).write.parquet(str(path))
    source = open_raw(spark, str(raw_dir))
    assert rows(source.files(TRIP_UPDATES), "file_name", "records") == [(path.name, 30)]
    ordered_df = source.rows(TRIP_UPDATES).orderBy("row_id")
    assert rows(ordered_df, "file_name", "timestamp", "stop_sequence") == [
        (path.name, NOW, n) for n in range(30)
    ]


@pytest.mark.parametrize("streamed", [False, True])
def test_load_handles_special_paths_column_case_and_part_files(
    spark, tmp_path, warehouse, streamed
):
    raw_dir = tmp_path / "raw [1] é"
    write_raw(
        raw_dir, "feed_trip_updates_2026-04-15T08:00:00[a].parquet", route_id=["colon"]
    )
    write_raw(raw_dir, "trip_updates_1", Route_ID=["extra"], route_id=["twin"])
    write_raw(raw_dir, "feed_trip_updates_2.parquet/part-0.parquet", route_id=["part"])
    write_raw(
        raw_dir, "feed_trip_updates_2.parquet/part-1.parquet.tmp", route_id=["draft"]
    )
    (raw_dir / "feed_trip_updates_2.parquet/_SUCCESS").touch()
    write_raw(
        raw_dir, "feed_trip_updates_3.parquet/part-0.parquet", route_id=["unfinished"]
    )
    write_raw(raw_dir, "archive/feed_trip_updates_4.parquet", route_id=["subfolder"])
    if streamed:
        incremental_load(str(raw_dir), warehouse, TRIP_UPDATES).awaitTermination()
    else:
        load_trip_updates(open_raw(spark, str(raw_dir)), warehouse)
    assert collect_multiset(warehouse.read(TRIP_UPDATES), "route_id") == Counter(
        zip(["colon", "twin", "part"])
    )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_stream_loads_dataset_once_after_success_marker(spark, raw_dir, warehouse):
    def load_and_count():
        incremental_load(str(raw_dir), warehouse, TRIP_UPDATES).awaitTermination()
        return warehouse.read(TRIP_UPDATES).count()

    write_raw(raw_dir, "feed_trip_updates_1.parquet/part-0.parquet", trip_id=["a"])
    assert load_and_count() == 0
    write_raw(raw_dir, "feed_trip_updates_1.parquet/part-1.parquet", trip_id=["b"])
    (raw_dir / "feed_trip_updates_1.parquet/_SUCCESS").touch()
    assert [load_and_count(), load_and_count()] == [2, 2]


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_raw(spark, str(tmp_path / "mistyped"))


def test_snapshot_reports_read_only_most_recently_modified_files(
    spark, raw_dir, folder
):
    write_raw(
        raw_dir, "trip_updates_1", timestamp=[NOW, at(hours=-1)], trip_id=["a", "b"]
    )
    headers = ["x" * 81, ""]
    write_raw(
        raw_dir, "service_alerts_1", header_text=headers, affected_routes=["2, 1,", "1"]
    )
    # Simulate an older, corrupt file that is not valid Parquet.
    (raw_dir / "feed_trip_updates_2.parquet").write_text("damaged")
    os.utime(raw_dir / "feed_trip_updates_2.parquet", (1, 1))
    counts = rows(publish_snapshot_reports(open_raw(spark, str(raw_dir)), folder))

    def read_report(name):
        return rows(
            spark.read.parquet(f"{publish.get_published_folder(folder)}/{name}")
        )

    assert {("alerts", "total_alerts", 2), ("quality", "with_delay", 0)} < set(counts)
    assert read_report("snapshot_profile") == [(2, 2, 0, NOW)]
    assert read_report("alerts_by_route") == [("1", 2), ("2", 1), ("", 1)]
    assert read_report("alert_digest") == [
        (1, "x" * 80, "2, 1,", None, 2),
        (2, None, "1", None, 2),
    ]


def test_snapshot_reports_log_missing_feed_and_continue(spark, raw_dir, folder, caplog):
    write_raw(raw_dir, "trip_updates_1", trip_id=["a"])
    counts_df = publish_snapshot_reports(open_raw(spark, str(raw_dir)), folder)
    assert set(rows(counts_df, "section")) == {("profile",)}
    assert "no service_alerts file" in caplog.text

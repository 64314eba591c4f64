"""Test that the sliding overview bounds per-task aggregation input, regardless of backlog size."""

import re

import pyarrow.parquet as pq
import pytest

from railpulse.feeds import TRIP_UPDATES
from railpulse.folders import Folder
from railpulse.operators import sizing
from railpulse.streaming import sliding_overview
from railpulse.streaming.overview import with_entries
from railpulse.streaming.runner import read_feed_stream
from tests.building import NOW, at, rows, make_arrow_table, trip


@pytest.fixture
def deliver(spark, folder, raw_dir):
    job = sliding_overview.LiveSlidingOverview(folder, days=2)

    def run_batch(updates):
        file_name = f"{len(list(raw_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(TRIP_UPDATES, updates), raw_dir / file_name)
        job.start(read_feed_stream(spark, raw_dir, TRIP_UPDATES)).awaitTermination()
        return rows(job.read(), "cutoff", "total_records", "unique_trips")

    return run_batch


def test_rows_older_than_cutoff_are_not_aggregated(deliver, monkeypatch):
    captured_timestamps = []

    def spy_with_entries(trips_df, total_id):
        captured_timestamps.append(sorted(rows(trips_df, "ingestion_ts")))
        return with_entries(trips_df, total_id)

    monkeypatch.setattr(sliding_overview, "with_entries", spy_with_entries)
    history = [trip(trip_id=str(n), ingestion_ts=at(days=-n)) for n in range(30)]
    assert deliver(history) == [(at(days=-2), 3, 3)]
    assert captured_timestamps[-1] == [(at(days=-2),), (at(days=-1),), (NOW,)]
    assert deliver(history[2:]) == [(at(days=-2), 4, 3)]
    assert captured_timestamps[-1] == [(at(days=-2),)]


def test_shuffle_partitions_scale_with_batch_size(deliver, monkeypatch, capsys):
    original_write = Folder.write
    bytes_per_task = 10_000
    row_count = 2000

    def explain_and_write(target, state_df):
        state_df.explain()
        return original_write(target, state_df)

    assert deliver([]) == [(None, 0, 0)]
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", bytes_per_task)
    monkeypatch.setattr(Folder, "write", explain_and_write)
    assert deliver([trip(trip_id=str(n)) for n in range(row_count)]) == [
        (at(days=-2), row_count, row_count)
    ]
    partition_counts = re.findall(
        r"hashpartitioning\(kind#\w+, id#\w+, (\d+)\)", capsys.readouterr().out
    )
    assert min(map(int, partition_counts)) * bytes_per_task >= 64 * row_count

"""Streaming aggregations that upsert changed rows into a table after each batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from railpulse.feeds import TRIP_UPDATES
from railpulse.folders import Folder
from railpulse.operators.filters import filter_not_null
from railpulse.operators.frames import create_empty_df
from railpulse.operators.tallies import avg_delay_sec, aggregate_delay_stats
from railpulse.sources.keyed_table import KeyedTable
from railpulse.streaming.runner import start_stream

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"


def route_windows(trips: DataFrame) -> DataFrame:
    """Aggregate punctuality per route over one-hour windows that slide every 15 minutes."""
    window = F.window("ingestion_ts", WINDOW_LENGTH, WINDOW_SLIDE)
    return aggregate_delay_stats(
        filter_not_null(trips, "route_id"), "route_id", window
    ).select(
        "route_id",
        col("window.start").alias("window_start"),
        "records",
        "on_time",
        avg_delay_sec(),
        "max_delay_sec",
    )


def trip_board(trips: DataFrame) -> DataFrame:
    """Return each trip's next stop and delay from its latest snapshot, and its max delay so far."""
    sort_keys = [(-unix_micros("ingestion_ts")).alias("age")]
    for column in ("stop_sequence", "stop_id", "arrival_delay"):
        sort_keys += [isnull(column).alias(f"no_{column}"), col(column)]
    next_stop = F.min(struct(*sort_keys))
    return (
        filter_not_null(trips, "trip_id")
        .groupBy("trip_id")
        .agg(
            count("*").alias("reports"),
            F.max("arrival_delay").alias("max_delay_sec"),
            F.max("ingestion_ts").alias("last_seen"),
            next_stop["stop_id"].alias("next_stop"),
            next_stop["arrival_delay"].alias("current_delay_sec"),
        )
    )


class LiveAggregate:
    """Maintains `table` as a running aggregate of all trip updates streamed so far."""

    def __init__(
        self,
        folder: Folder,
        aggregate: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
    ):
        schema = aggregate(create_empty_df(folder.spark, TRIP_UPDATES.schema)).schema
        self.table = KeyedTable(folder, schema, keys)
        self._aggregate = aggregate

    def start(self, trips: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_stream(
            self._aggregate(trips), self.table.folder, self.table.upsert, interval
        )

    def read(self) -> DataFrame:
        return self.table.read()


class LiveRouteWindows(LiveAggregate):
    def __init__(self, folder: Folder):
        super().__init__(folder, route_windows, ["route_id", "window_start"])


class LiveTripBoard(LiveAggregate):
    def __init__(self, folder: Folder):
        super().__init__(folder, trip_board, ["trip_id"])

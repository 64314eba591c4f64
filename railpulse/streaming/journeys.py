"""Sessionize the trip update stream into journeys to distinguish reuses of a trip id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from railpulse.feeds import LONG, TIMESTAMP, INTEGER, STRING, build_schema
from railpulse.folders import Folder
from railpulse.functions.delays import is_delayed
from railpulse.functions.times import MICROS_PER_MINUTE, time_bucket
from railpulse.operators.filters import filter_not_null
from railpulse.operators.joins import with_join_hint
from railpulse.operators.periods import merge_intervals
from railpulse.scratch import materialize
from railpulse.sources.keyed_table import KeyedTable
from railpulse.streaming.runner import start_stream

SESSION_GAP = 45 * MICROS_PER_MINUTE

JOURNEY_SCHEMA = build_schema(
    trip_id=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    reports=LONG,
    delayed_reports=LONG,
    max_delay_sec=INTEGER,
)


class LiveJourneys:
    """Maintains a table of journeys, including open ones. A gap over 45 minutes starts a new one.

    Spark's session windows emit a session only after a watermark closes it. Here late-arriving rows
    can still extend a journey or bridge two, so each batch is merged with the stored journeys.
    """

    def __init__(self, folder: Folder):
        self.table = KeyedTable(folder, JOURNEY_SCHEMA, ["trip_id", "first_seen"])

    def start(self, trips: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_stream(
            filter_not_null(trips, "trip_id"), self.table.folder, self._merge, interval
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_journeys_df = materialize(
            _build_partial_journeys(batch_df).select(self.table.columns), "pieces"
        )
        stored_df = self._stored_near(partial_journeys_df, batch_id)
        journeys_df = merge_intervals(
            stored_df.union(partial_journeys_df),
            ["trip_id"],
            "first_seen",
            "last_seen",
            # Regardless of row count, a trip has at most 32 partial and 32 stored journeys per day.
            block=None,
            max_gap=SESSION_GAP,
            combiners={
                "reports": F.sum,
                "delayed_reports": F.sum,
                "max_delay_sec": F.max,
            },
        )
        self.table.upsert(journeys_df, batch_id, deleting=stored_df)

    def _stored_near(self, partial_journeys_df: DataFrame, batch_id: int) -> DataFrame:
        """Read stored journeys of the batch's trips that were not closed before its earliest row.

        A journey's `last_seen` never decreases, so the filter can be pushed down to the change scan.
        """
        earliest_micros = (
            partial_journeys_df.agg(F.min(unix_micros("first_seen"))).first()[0] or 0
        )
        recent_changes_df = self.table.changes(before=batch_id).filter(
            col("last_seen") >= timestamp_micros(lit(earliest_micros - SESSION_GAP))
        )
        matched_df = recent_changes_df.join(
            with_join_hint(partial_journeys_df.select("trip_id")),
            "trip_id",
            "left_semi",
        )
        return self.table.resolve(matched_df)


def _build_partial_journeys(trips: DataFrame) -> DataFrame:
    """Pre-aggregate updates by trip and time bucket.

    Buckets are as wide as the session gap, so a trip's rows in one bucket always share a journey.
    """
    delay = col("arrival_delay")
    return trips.groupBy("trip_id", time_bucket("ingestion_ts", SESSION_GAP)).agg(
        F.min("ingestion_ts").alias("first_seen"),
        F.max("ingestion_ts").alias("last_seen"),
        count("*").alias("reports"),
        count_if(is_delayed(delay)).alias("delayed_reports"),
        F.max(delay).alias("max_delay_sec"),
    )

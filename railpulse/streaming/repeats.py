"""Deduplicate the trip update stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import every, lit
from pyspark.sql.streaming import StreamingQuery

from railpulse.feeds import TRIP_UPDATES
from railpulse.folders import Folder
from railpulse.operators.polls import Polls
from railpulse.operators.sizing import FEWEST_TASKS
from railpulse.sources.daily_table import DailyTable
from railpulse.streaming.runner import start_stream


class LiveDistinctUpdates:
    """Appends only new rows, dropping duplicates no matter how late they arrive.

    The output table serves as the deduplication state. Duplicates share an ingestion timestamp, so
    each batch is compared only with stored rows from the same snapshots. A single shuffle both
    co-locates duplicates and partitions the rows for writing.
    """

    def __init__(self, folder: Folder):
        self.table = DailyTable.of_feed(folder, TRIP_UPDATES)

    def start(self, trips: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_stream(trips, self.table.folder, self._append_unseen, interval)

    def read(self) -> DataFrame:
        return self.table.read().select(TRIP_UPDATES.columns)

    def _append_unseen(self, batch_df: DataFrame, batch_id: int) -> None:
        polls = Polls(batch_df)
        columns = TRIP_UPDATES.columns
        stored_df = polls.rows_in(self.table.read(polls.days))
        stored_df = stored_df.select(*columns, lit(False).alias("unseen"))
        combined_df = stored_df.union(batch_df.select(*columns, lit(True)))
        # Avoid writing several small files per date partition for a batch of recent snapshots.
        min_tasks = FEWEST_TASKS if len(polls.days) > 2 else 1
        new_df = (
            self.table.gathered(combined_df, min_tasks)
            .groupBy(self.table.schema.fieldNames())
            .agg(every("unseen").alias("unseen"))
            .filter("unseen")
        )
        self.table.append(new_df, change_id=f"batch-{batch_id}")

"""Incrementally updated aggregate tables by day and route, so reports can avoid full scans."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from railpulse.feeds import TRIP_UPDATES
from railpulse.folders import Folder, Journal
from railpulse.operators.frames import create_empty_df
from railpulse.operators.polls import collect_ingestion_dates
from railpulse.operators.tallies import merged_measures
from railpulse.reports.estimates import daily_trip_sketches, merged_sketch_measures
from railpulse.reports.trends import daily_tallies
from railpulse.scratch import materialize
from railpulse.sources.daily_table import DailyTable
from railpulse.sources.warehouse import Warehouse


class DailySummary:
    """A persisted table of aggregates that can be merged across batches of trip updates."""

    def __init__(
        self,
        folder: Folder,
        summarize: Callable[[DataFrame], DataFrame],
        merged_measures: Callable[[], list[Column]],
    ):
        schema = summarize(create_empty_df(folder.spark, TRIP_UPDATES.schema)).schema
        self._table = DailyTable(folder, schema, ["route_id"])
        self._summarize = summarize
        self._merged_measures = merged_measures
        self._columns = schema.fieldNames()
        self._restarts = Journal(folder / "_restarts")
        self._progress = Journal(folder / "_progress")

    def merge(self, trips: DataFrame, batch_id: str) -> None:
        """Merge a batch's aggregates into the date partitions it covers.

        Replaying a batch is idempotent. Reusing a `batch_id` with different data raises an error.
        """
        batch_df = materialize(self._summarize(trips), "summary")
        change_id = f"{len(self._restarts)}-{batch_id}"
        fingerprint = _fingerprint(batch_df)
        if (self._table.folder.claim() / "_batches").settle(
            change_id, fingerprint
        ) != fingerprint:
            raise ValueError(f"the batch {batch_id} was offered before with other rows")

        def merge_batch(existing_df: DataFrame) -> DataFrame:
            union_df = existing_df.unionByName(batch_df)
            merged_df = union_df.groupBy("ingestion_date", "route_id").agg(
                *self._merged_measures()
            )
            return self._table.clustered(merged_df, at_most=union_df.count())

        self._table.rewrite(collect_ingestion_dates(batch_df), merge_batch, change_id)

    def replace(self, trips: DataFrame) -> None:
        """Rebuild the summary from `trips`, replacing all partitions and resetting batch tracking."""
        self._table.recover()
        self._recompute(trips, self._table.days())
        self._restarts.append({})

    def catch_up(self, trip_table: DailyTable) -> None:
        """Recompute only the partitions that have changed in `trip_table` since the last call."""
        trip_table.recover()
        checkpoint = self._progress.last()
        current = {"table": trip_table.folder.uri, "read_to": len(trip_table.log)}
        if checkpoint == current:
            return
        if checkpoint and checkpoint["table"] == current["table"]:
            changes = trip_table.log.since(checkpoint["read_to"])
            days = {
                date.fromisoformat(day)
                for c in changes
                for day in c["replaced"] + c["filled"]
            }
            self._recompute(trip_table.read(days), days)
        else:
            self.replace(trip_table.read())
        self._progress.append(current)

    def read(self) -> DataFrame:
        return self._table.read().select(self._columns)

    def _recompute(self, trips: DataFrame, days: Iterable[date]) -> None:
        summary = materialize(self._summarize(trips), "summary")
        self._table.rewrite(days, lambda _: self._table.clustered(summary))


def _fingerprint(summary: DataFrame) -> str:
    """Return an order-independent hash of the rows, excluding non-deterministic binary sketches."""
    hash_columns = [name for name, data_type in summary.dtypes if data_type != "binary"]
    return str(summary.agg(bit_xor(xxhash64(*hash_columns))).first()[0])


def daily_rollup(folder: Folder) -> DailySummary:
    """Return the daily delay aggregates used to compute `route_daily_trend`."""
    return DailySummary(folder, daily_tallies, merged_measures)


def trip_sketches(folder: Folder) -> DailySummary:
    """Return the daily trip id sketches used to compute `approx_rolling_trips`."""
    return DailySummary(folder, daily_trip_sketches, merged_sketch_measures)


def get_warehouse_rollup(warehouse: Warehouse) -> DailySummary:
    return daily_rollup(warehouse.root / "daily_rollup")


def refresh_daily_summaries(warehouse: Warehouse) -> None:
    """Sync a warehouse's `daily_rollup` and `trip_sketches` with its trip table."""
    for summary in (
        get_warehouse_rollup(warehouse),
        trip_sketches(warehouse.root / "trip_sketches"),
    ):
        summary.catch_up(warehouse.table(TRIP_UPDATES))

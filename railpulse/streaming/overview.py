"""Update the dashboard's overview metrics incrementally, without rescanning history."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    current_timestamp,
    first,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from railpulse.feeds import LONG, TIMESTAMP, DOUBLE, build_schema
from railpulse.folders import Folder
from railpulse.functions.times import days_before
from railpulse.operators.filters import LOOKBACK_DAYS
from railpulse.operators.tallies import delay_stats_exprs
from railpulse.reports.dashboard import (
    COVERAGE_COLUMNS,
    overview_metrics,
    time_range_exprs,
)
from railpulse.sources.keyed_table import KeyedTable
from railpulse.streaming.runner import start_stream

log = logging.getLogger(__name__)

METRICS_SCHEMA = build_schema(
    total_records=LONG,
    unique_trips=LONG,
    active_routes=LONG,
    stops_tracked=LONG,
    avg_delay_minutes=DOUBLE,
    max_delay_minutes=DOUBLE,
    earliest_data=TIMESTAMP,
    latest_data=TIMESTAMP,
)
ALL_ROWS = "all_rows"
CUTOFF_FILE = "_cutoff"


def with_entries(trips: DataFrame, total_id: Column) -> DataFrame:
    """Explode each row into a (`kind`, `id`) entry per non-null trip, route, stop and total id."""
    ids_by_kind = {name: col(column) for name, column in COVERAGE_COLUMNS.items()} | {
        ALL_ROWS: total_id
    }
    entries = [
        struct(lit(kind).alias("kind"), id_column.alias("id"))
        for kind, id_column in ids_by_kind.items()
    ]
    return trips.select("*", inline(array(*entries))).filter(isnotnull("id"))


def get_latest_metrics(table: KeyedTable, before: int | None = None) -> DataFrame:
    metric_exprs = [first(name).alias(name) for name in table.columns]
    return table.last_batch(before).agg(*metric_exprs).fillna(0)


class LiveOverview:
    """Publishes one metrics row per batch, covering rows since a cutoff fixed on the first run.

    Streaming aggregations do not support exact distinct counts, so the state holds one key per
    trip, route and stop, plus one for the overall totals. Each batch adds its newly seen keys to the
    last published counts, which keeps them exact at a cost that depends only on the batch.
    """

    def __init__(
        self, folder: Folder, as_of: datetime | None = None, days: int = LOOKBACK_DAYS
    ):
        self.table = KeyedTable(folder, METRICS_SCHEMA, keys=[])
        requested_cutoff = days_before(as_of, days)
        self.cutoff = datetime.fromisoformat(
            folder.claim().settle(CUTOFF_FILE, requested_cutoff.isoformat())
        )
        if self.cutoff != requested_cutoff:
            log.warning(
                "%s keeps its cutoff, %s; a sliding overview moves it",
                folder,
                self.cutoff,
            )

    def start(self, trips: DataFrame, interval: str | None = None) -> StreamingQuery:
        # In a streaming query, current_timestamp() is the time the batch was planned.
        is_new = F.min("batch_time") == F.max("batch_time")
        state_df = (
            with_entries(trips.filter(col("ingestion_ts") >= lit(self.cutoff)), lit(""))
            .withColumn("batch_time", current_timestamp())
            .groupBy("kind", "id")
            .agg(
                is_new.alias("is_new"),
                struct(*delay_stats_exprs(), *time_range_exprs()).alias("totals"),
            )
        )
        return start_stream(state_df, self.table.folder, self._publish, interval)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest published metrics row, or zeros if none has been published."""
        return get_latest_metrics(self.table, before)

    def _publish(self, changed_df: DataFrame, batch_id: int) -> None:
        kind = col("kind")
        batch_summary_df = changed_df.agg(
            F.max(when(kind == ALL_ROWS, col("totals"))).alias("totals"),
            *(
                count_if(col("is_new") & (kind == name)).alias(name)
                for name in COVERAGE_COLUMNS
            ),
        )
        previous_metrics = self.read(before=batch_id).select(struct("*")).scalar()
        # A batch with no rows in the lookback window updates no state, so keep the previous metrics.
        updated_metrics = when(isnotnull("records"), struct(*overview_metrics()))
        metrics_df = (
            batch_summary_df.select(
                *COVERAGE_COLUMNS, "totals.*", previous_metrics.alias("last")
            )
            .withColumns(
                {name: col(name) + col("last")[name] for name in COVERAGE_COLUMNS}
            )
            .select(coalesce(updated_metrics, "last").alias("figures"))
        )
        self.table.upsert(metrics_df.select("figures.*"), batch_id)

"""Dashboard overview metrics over a sliding window that ends at the latest snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from railpulse.feeds import TIMESTAMP, build_schema
from railpulse.folders import Folder, read_parquet
from railpulse.functions.times import MICROS_PER_DAY, add_micros
from railpulse.operators.filters import LOOKBACK_DAYS, validate_lookback
from railpulse.operators.sizing import num_partitions_for_bytes
from railpulse.operators.tallies import merged_measures, delay_stats_exprs
from railpulse.reports.dashboard import (
    COVERAGE_COLUMNS,
    overview_metrics,
    time_range_exprs,
)
from railpulse.scratch import materialize
from railpulse.session import session_options
from railpulse.sources.keyed_table import KeyedTable
from railpulse.streaming.overview import (
    ALL_ROWS,
    METRICS_SCHEMA,
    get_latest_metrics,
    with_entries,
)
from railpulse.streaming.runner import start_stream

DAYS_FILE = "_days"

# Approximate size of a state entry during aggregation. Every row may introduce a new trip.
BYTES_PER_ENTRY = 128

_SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"


class LiveSlidingOverview:
    """Publishes the window's `cutoff` (`days` before the latest row) and metrics after each batch.

    The state holds per-snapshot aggregates and the last-seen time of each trip, route and stop.
    Entries older than the cutoff are evicted, so the lookback bounds the state size. State writes
    alternate between two folders, so a replayed batch reads the same state as its first attempt.
    """

    def __init__(self, folder: Folder, days: int = LOOKBACK_DAYS):
        validate_lookback(days)
        if (stored_days := folder.claim().settle(DAYS_FILE, str(days))) != str(days):
            raise ValueError(
                f"{folder} looks back {stored_days} days; use a new folder for {days}"
            )
        schema = StructType([*build_schema(cutoff=TIMESTAMP), *METRICS_SCHEMA])
        self.table = KeyedTable(folder, schema, keys=[])
        self._days = days

    def start(self, trips: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_stream(trips, self.table.folder, self._publish, interval)

    def read(self) -> DataFrame:
        """Return the latest metrics as a single row, or zeros if none have been published."""
        return get_latest_metrics(self.table)

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        state = self._next_state(batch, batch_id)
        kind = col("kind")
        coverage = state.agg(
            struct(*(count_if(kind == name).alias(name) for name in COVERAGE_COLUMNS))
        )
        totals = state.filter(kind == ALL_ROWS).agg(
            *merged_measures(),
            *time_range_exprs("last_seen", "last_seen"),
            self._cutoff(),
        )
        totals = totals.withColumn("coverage", coverage.scalar()).select(
            "*", "coverage.*"
        )
        self.table.upsert(totals.select("cutoff", *overview_metrics()), batch_id)

    def _next_state(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Update the state, computing the cutoff first so only rows in the window are grouped."""
        spark = batch.sparkSession
        folders = [self._state_folder(batch_id - 1)] if batch_id else []
        previous_state = read_parquet(
            spark, _build_state_entries(batch).schema, folders
        )
        timestamps = previous_state.select("last_seen").union(
            batch.select("ingestion_ts")
        )
        row_count, cutoff_micros = timestamps.agg(
            count("*"), unix_micros(self._cutoff())
        ).first()
        cutoff = timestamp_micros(lit(cutoff_micros).cast("long"))

        # A streaming query keeps its initial partition count, however large its batches become.
        num_partitions = num_partitions_for_bytes(
            row_count * BYTES_PER_ENTRY,
            int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF_KEY)),
        )
        with session_options(
            spark, {_SHUFFLE_PARTITIONS_CONF_KEY: str(num_partitions)}
        ):
            entries = materialize(
                _build_state_entries(batch.filter(col("ingestion_ts") >= cutoff)),
                "entries",
            )
            window_entries = entries.union(
                previous_state.filter(col("last_seen") >= cutoff)
            )
            last_seen = F.max("last_seen").alias("last_seen")
            state = window_entries.groupBy("kind", "id").agg(
                last_seen, *merged_measures()
            )
            return self._state_folder(batch_id).write(state)

    def _cutoff(self) -> Column:
        return add_micros(F.max("last_seen"), -self._days * MICROS_PER_DAY).alias(
            "cutoff"
        )

    def _state_folder(self, batch_id: int) -> Folder:
        return self.table.folder / f"state-{batch_id % 2}"


def _build_state_entries(trips: DataFrame) -> DataFrame:
    snapshot_id = unix_micros("ingestion_ts").cast("string")
    entries = with_entries(trips, snapshot_id).groupBy("kind", "id")
    return entries.agg(F.max("ingestion_ts").alias("last_seen"), *delay_stats_exprs())

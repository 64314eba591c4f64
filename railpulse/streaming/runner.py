"""Helpers for reading stored rows as a stream and writing a stream to a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from railpulse.feeds import Feed
from railpulse.folders import Folder
from railpulse.scratch import scratch_scope
from railpulse.session import session_options
from railpulse.sources.warehouse import is_warehouse

# Use RocksDB because per-trip state outgrows the JVM heap, where the default state store keeps it.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A file stream ignores files this much older than the latest one seen. Set high so backfills load.
MAX_FILE_AGE = "36500d"
# Maximum files per micro-batch, so that a large backlog is processed incrementally.
FILES_PER_BATCH = 1000


def read_feed_stream(
    spark: SparkSession, folder: object, feed: Feed, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream rows from the Parquet files added to a folder, using the feed's schema."""
    if is_warehouse(spark, folder):
        raise ValueError(
            f"the days of {folder} may be rewritten; use a WarehouseFollower for it"
        )
    reader = spark.readStream.schema(feed.schema)
    reader.options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE, maxFilesPerTrigger=max_files
    )
    return reader.parquet(str(folder))


def start_stream(
    stream_df: DataFrame,
    folder: Folder,
    handle_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each batch of new or updated rows to `handle_batch`.

    Batches may be replayed, so the handler must be idempotent. With a trigger interval such as
    '10 minutes' the query keeps running; otherwise it stops once it has caught up. The checkpoint is
    stored in the output folder so the two stay in sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handle_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with session_options(stream_df.sparkSession, ROCKSDB_STATE_STORE_CONF):
        return writer.start(checkpointLocation=(folder.claim() / "_checkpoint").uri)

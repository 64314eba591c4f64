"""Append each raw snapshot to the warehouse exactly once as it arrives."""

from __future__ import annotations

from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from railpulse.feeds import Feed
from railpulse.folders import Folder, escape_glob
from railpulse.jobs.load import get_loaded_files, validate_feed_files
from railpulse.jobs.screening import screen
from railpulse.scratch import scratch_scope
from railpulse.sources.raw import FILE_PREFIX, name_pattern
from railpulse.sources.raw_folder import (
    RAW_FILE_READ_OPTIONS,
    SUCCESS_MARKER,
    RawFolder,
    is_part_file,
    list_snapshots,
    snapshot_files,
)
from railpulse.sources.warehouse import Warehouse
from railpulse.streaming.runner import MAX_FILE_AGE, FILES_PER_BATCH, start_stream

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def incremental_load(
    raw_folder: str,
    warehouse: Warehouse,
    feed: Feed,
    load_ts: datetime | None = None,
    strict: bool = False,
    interval: str | None = None,
    prefix: str = FILE_PREFIX,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Load a feed's new files until caught up, or continuously at the given trigger interval.

    A stream has a fixed schema but file schemas vary, so the stream carries only file paths and
    each micro-batch reads its files the same way a batch load does. Files already ingested by a
    batch load are skipped, so the stream can continue from a full refresh.

    A multi-part dataset is loaded in full on the first batch or restart after its success marker
    appears.
    """
    spark = warehouse.spark
    table = warehouse.table(feed)
    root = Folder(warehouse.spark, raw_folder)
    listing_df = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(maxFileAge=MAX_FILE_AGE, maxFilesPerTrigger=files_per_batch)
        .options(pathGlobFilter="*.parquet", **RAW_FILE_READ_OPTIONS)
        .load(escape_glob(root.uri))
    )
    is_feed_file = col("file_name").rlike(rf"\A{name_pattern(prefix, feed)}\z")
    loaded_files_df = get_loaded_files(warehouse, feed)
    pending_datasets = _PendingDatasets(root, table.folder)

    def exclude_loaded_files(files_df: DataFrame, loaded_df: DataFrame) -> RawFolder:
        return RawFolder(
            spark, lambda _: files_df.join(loaded_df, "file_name", "left_anti"), prefix
        )

    def load_completed_datasets() -> None:
        if names := pending_datasets.finished():
            source = exclude_loaded_files(
                list_snapshots(root, names), get_loaded_files(warehouse, feed)
            )
            validate_feed_files(warehouse, source, feed, load_ts, strict).append_to(
                table
            )
            pending_datasets.mark_loaded(names)
            warehouse.register(feed)

    def load_batch(files_df: DataFrame, batch_id: int) -> None:
        if warehouse.table(feed).folder.uri != table.folder.uri:
            raise RuntimeError(
                f"{feed.name} was replaced by a refresh; start the stream again"
            )
        load_folder = (
            warehouse.loads(feed) / f"stream-{table.folder.name}-{batch_id:09d}"
        )
        table.recover()
        standalone_files_df = files_df.filter(~is_part_file())
        if (
            not table.has_applied(load_folder.name)
            and not standalone_files_df.isEmpty()
        ):
            screen(
                exclude_loaded_files(standalone_files_df, loaded_files_df),
                feed,
                load_folder,
                load_ts,
                strict,
            ).append_to(table)
        warehouse.register(feed)
        for (name,) in (
            files_df.filter(is_part_file()).select("file_name").distinct().collect()
        ):
            pending_datasets.expect(name)
        load_completed_datasets()

    with scratch_scope():
        load_completed_datasets()
    new_files_df = snapshot_files(listing_df, root).filter(is_feed_file)
    return start_stream(new_files_df, table.folder, load_batch, interval)


class _PendingDatasets:
    """Tracks multi-part datasets that have not been loaded yet.

    The stream reports each part file only once, possibly before its dataset is complete.
    """

    def __init__(self, raw_folder: Folder, table: Folder):
        self._raw = raw_folder
        self._waiting = table / "_waiting"
        self._loaded = table / "_applied"

    def expect(self, name: str) -> None:
        if not (self._loaded / _dataset_marker_name(name)).exists():
            self._waiting.settle(_dataset_marker_name(name), name)

    def finished(self) -> list[str]:
        markers = [
            marker for marker in self._waiting.names() if not marker.startswith(".")
        ]
        names = map(self._waiting.read_text, markers)
        return [name for name in names if (self._raw / name / SUCCESS_MARKER).exists()]

    def mark_loaded(self, names: list[str]) -> None:
        for marker in map(_dataset_marker_name, names):
            (self._waiting / marker).move_to(self._loaded / marker)


def _dataset_marker_name(name: str) -> str:
    return f"dataset-{sha256(name.encode()).hexdigest()}"

"""Keep a live table in sync with a warehouse subject to retention, compaction and corrections.

A file stream treats every new file as new rows, so it would double-count a rewritten partition. The
follower skips files from later rewrites and checks the tables' change logs to confirm this is safe.
It is unsafe after a full refresh or a correction, or if a partition was rewritten before its new
rows were read. In those cases the live table is rebuilt in a new folder.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from railpulse.feeds import TRIP_UPDATES, Feed
from railpulse.folders import Folder, Journal, ManagedFolder
from railpulse.sources.daily_table import DailyTable, is_rewrite_since
from railpulse.sources.warehouse import Warehouse
from railpulse.streaming.runner import FILES_PER_BATCH, read_feed_stream

log = logging.getLogger(__name__)


class LiveJob(Protocol):
    def start(self, *streams: DataFrame) -> StreamingQuery: ...

    def read(self) -> DataFrame: ...


class WarehouseFollower:
    """Streams warehouse feeds into the live job that `job_factory` creates for an output folder."""

    def __init__(
        self,
        warehouse: Warehouse,
        target: Folder,
        job_factory: Callable[[Folder], LiveJob],
        feeds: Sequence[Feed] = (TRIP_UPDATES,),
    ):
        self._warehouse = warehouse
        self._target = target.claim()
        self._make_job, self._feeds = job_factory, feeds
        self._progress = Journal(target / "_progress")

    def catch_up(self, max_files: int = FILES_PER_BATCH) -> DataFrame:
        """Process the rows written since the last call and return the live table.

        Rows removed by retention remain counted until the live table is rebuilt.
        """
        tables = [self._warehouse.table(feed) for feed in self._feeds]
        current_versions = [len(table.log) for table in tables]
        progress = self._progress.last()
        if not progress or not all(map(_can_resume, tables, progress["sources"])):
            progress = self._start_afresh(tables, current_versions, former=progress)
        sources = progress["sources"]
        job = self._make_job(self._target / progress["folder"])

        streams = [
            read_feed_stream(table.spark, table.folder.claim(), feed, max_files).filter(
                ~is_rewrite_since(col("_metadata.file_name"), source["began_at"])
            )
            for feed, table, source in zip(self._feeds, tables, sources)
        ]
        job.start(*streams).awaitTermination()
        if not all(map(_can_resume, tables, sources)):
            raise RuntimeError(
                "a day was rewritten while it was read; catch up again afterwards"
            )
        updated_sources = [
            {**source, "read_to": version}
            for source, version in zip(sources, current_versions)
        ]
        if updated_sources != sources:
            self._progress.append({**progress, "sources": updated_sources})
        return job.read()

    def _start_afresh(
        self, tables: list[DailyTable], current_versions: list[int], former: dict | None
    ) -> dict:
        if former:
            log.info(
                "rebuilding; %s can be removed afterwards",
                self._target / former["folder"],
            )
        sources = [
            {"table": table.folder.uri, "began_at": version, "read_to": None}
            for table, version in zip(tables, current_versions)
        ]
        progress = {
            "folder": ManagedFolder(self._target, "live").name,
            "sources": sources,
        }
        self._progress.append(progress)
        return progress


def _can_resume(table: DailyTable, source: dict) -> bool:
    """Check that no rows were corrected and any unread rows are still in their original files."""
    if table.folder.uri != source["table"]:
        return False
    if source["read_to"] is None:
        return not any(
            change["replaced"] for change in table.changes_since(source["began_at"])
        )
    unread_days: set[str] = set()
    for change in table.changes_since(source["read_to"]):
        if change["corrects"] or unread_days.intersection(change["replaced"]):
            return False
        if not change["replaced"]:
            unread_days.update(change["filled"])
    return True

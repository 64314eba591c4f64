"""Historical storage for both feeds, as date-partitioned Parquet tables under one root."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from railpulse.feeds import FEEDS, FEEDS_BY_NAME, Feed
from railpulse.folders import Folder, Journal, ManagedFolder
from railpulse.sources.daily_table import DailyTable

log = logging.getLogger(__name__)

CATALOG_DATABASE = "transit"

_WAREHOUSE_MARKER = "_warehouse"


def is_warehouse(spark: SparkSession, root: object) -> bool:
    return (Folder(spark, root) / _WAREHOUSE_MARKER).exists()


class Warehouse:
    """Manages the feed tables under one root.

    Appends, merges and retention modify a table in place; a full refresh writes to a new folder.
    Readers switch to the new folders atomically once they are complete. Superseded folders stay on
    disk for in-flight queries until an operator removes them.
    """

    def __init__(
        self, spark: SparkSession, root: object, database: str = CATALOG_DATABASE
    ):
        self.spark = spark
        self.root = Folder(spark, root).claim()
        self.root.touch(_WAREHOUSE_MARKER)
        self.database = database
        self._switches = Journal(self.root / "_switches")

    @classmethod
    def existing(
        cls, spark: SparkSession, root: object, database: str = CATALOG_DATABASE
    ) -> Warehouse:
        """Open an existing warehouse. A mistyped root raises instead of creating an empty one."""
        if not is_warehouse(spark, root):
            raise FileNotFoundError(f"there is no warehouse in {root}")
        return cls(spark, root, database)

    def table(self, feed: Feed) -> DailyTable:
        return DailyTable.of_feed(self.root / self._table_folders()[feed.name], feed)

    def read(self, feed: Feed, since: date = date.min) -> DataFrame:
        """Read the feed's ten columns and `ingestion_date`.

        Partitions before `since` are pruned without listing their files.
        """
        table = self.table(feed)
        return table.read(day for day in table.days() if day >= since)

    def loads(self, feed: Feed) -> Folder:
        """Return the folder where each load of a feed writes its manifest and rejected rows."""
        return self.root / f"loads/{feed.name}"

    def superseded(self) -> list[Folder]:
        """Return the table folders that are no longer referenced."""
        folder_names = {
            name for name in self.root.names() if name.startswith(tuple(FEEDS_BY_NAME))
        }
        return [
            self.root / name
            for name in sorted(folder_names - set(self._table_folders().values()))
        ]

    def leftovers(self, feed: Feed) -> list[DailyTable]:
        """Return a feed's unused library-managed data: superseded tables and abandoned changes."""
        folders = [
            f
            for f in self.superseded()
            if f.name.startswith(feed.name) and f.is_claimed()
        ]
        superseded_tables = [DailyTable.of_feed(folder, feed) for folder in folders]
        staged_tables = [
            staged
            for table in (self.table(feed), *superseded_tables)
            for staged in table.abandoned()
        ]
        return superseded_tables + staged_tables

    @contextmanager
    def rebuild(self, *feeds: Feed) -> Iterator[dict[Feed, DailyTable]]:
        """Yield empty tables that replace the feeds' current tables if the block succeeds."""
        folders = {feed: ManagedFolder(self.root, feed.name) for feed in feeds}
        try:
            yield {
                feed: DailyTable.of_feed(folder, feed)
                for feed, folder in folders.items()
            }
        except Exception:
            for folder in folders.values():
                folder.remove()
            raise
        folder_names = self._table_folders() | {
            feed.name: folder.name for feed, folder in folders.items()
        }
        self._switches.append(folder_names)
        self.register(*feeds)
        for superseded_folder in self.superseded():
            log.info("%s is no longer used and can be removed", superseded_folder)

    def reset_tables(self) -> None:
        """Replace both tables with empty ones."""
        with self.rebuild(*FEEDS):
            pass

    def register(self, *feeds: Feed) -> None:
        """Register the tables' current state in the catalog as `<database>.<feed>`."""
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [self.database])
        for feed in feeds or FEEDS:
            self.table(feed).register(f"{self.database}.{feed.name}")

    def sql(self, query: str, args: Mapping[str, object] | None = None) -> DataFrame:
        """Run Spark SQL with unqualified table names, binding `:name` parameters from `args`."""
        self.register()
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query, dict(args or {}))
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def _table_folders(self) -> dict[str, str]:
        return self._switches.last() or {name: name for name in FEEDS_BY_NAME}

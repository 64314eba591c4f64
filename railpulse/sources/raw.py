"""The interface to raw snapshot files, used by the load jobs and the explorer."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from railpulse.feeds import Feed

FILE_PREFIX = "feed"


def name_pattern(prefix: str, feed: Feed) -> str:
    return re.escape(f"{prefix}_{feed.name}_") + r"[^/]*\.parquet"


@dataclass(frozen=True)
class Snapshot:
    """A raw file and its rows. If the feed has no file, `file_name` is None and `rows` is empty."""

    file_name: str | None
    rows: DataFrame

    @property
    def exists(self) -> bool:
        return self.file_name is not None


def run_snapshot_report(
    report: Callable[..., DataFrame], *snapshots: Snapshot
) -> DataFrame:
    """Run a report on the snapshots. Return no rows if any file is missing (not merely empty)."""
    result = report(*(snapshot.rows for snapshot in snapshots))
    return result if all(snapshot.exists for snapshot in snapshots) else result.limit(0)


class RawSource(ABC):
    """Snapshot files named `<prefix>_<feed>_<anything>.parquet`, each with its own schema."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self.prefix = prefix

    @abstractmethod
    def listing(self, feed: Feed) -> DataFrame:
        """List the feed's files (`file_name`, `modified_at`) without opening them."""

    @abstractmethod
    def files(self, feed: Feed) -> DataFrame:
        """Return the listing with each file's `file_columns` (name, dtype) and `records` count."""

    @abstractmethod
    def rows(self, feed: Feed) -> DataFrame:
        """Read all the feed's files into its raw schema, filling missing columns with null.

        Adds `file_name`, `row_id` (row order within a file), `file_has` (a presence flag per raw
        column) and `in_doubt` (false only if the row is known to be valid for storage).
        """

    @abstractmethod
    def only(self, file_name: str | None) -> RawSource:
        """Return this source filtered to one file, or an empty source if `file_name` is None."""

    def newest_name(self, feed: Feed) -> str | None:
        """Return the name of the most recently modified file, breaking ties by file name."""
        sorted_files_df = self.listing(feed).orderBy(
            desc("modified_at"), desc("file_name")
        )
        latest_file = sorted_files_df.select("file_name").first()
        return latest_file.file_name if latest_file else None

    def newest(self, feed: Feed) -> Snapshot:
        file_name = self.newest_name(feed)
        return Snapshot(file_name, self.only(file_name).rows(feed))

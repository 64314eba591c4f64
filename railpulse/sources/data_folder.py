"""Readers that auto-detect the layout of a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from railpulse.feeds import SERVICE_ALERTS, TRIP_UPDATES, Feed
from railpulse.folders import Folder, read_parquet
from railpulse.sources.raw import FILE_PREFIX, RawSource
from railpulse.sources.raw_archive import LISTING_TABLE, RawArchive
from railpulse.sources.raw_folder import RawFolder
from railpulse.sources.warehouse import Warehouse, is_warehouse


def read_history(
    spark: SparkSession, folder: str, feed: Feed, since: date = date.min
) -> DataFrame:
    """Read a feed's history from a warehouse root or an export named `<feed>.parquet`.

    Warehouse partitions before `since` are pruned to avoid listing them. Exports are read in full.
    """
    if is_warehouse(spark, folder):
        return Warehouse(spark, folder).read(feed, since)
    return read_parquet(spark, feed.schema, [f"{folder}/{feed.name}.parquet"])


def read_trips(spark: SparkSession, folder: str, since: date = date.min) -> DataFrame:
    return read_history(spark, folder, TRIP_UPDATES, since)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return read_history(spark, folder, SERVICE_ALERTS)


def open_raw(spark: SparkSession, folder: str, prefix: str = FILE_PREFIX) -> RawSource:
    """Open a raw source from a folder of either snapshot files or archive tables."""
    is_archive = (Folder(spark, folder) / LISTING_TABLE).exists()
    return (RawArchive if is_archive else RawFolder).open(spark, folder, prefix)

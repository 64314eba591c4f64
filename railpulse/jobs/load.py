"""Jobs that load raw snapshot files into the warehouse.

In every load, `load_ts` is the fallback timestamp for files that have none, and `strict` fails the
load on any rejected row before any table is modified.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from railpulse.feeds import (
    FEEDS,
    SERVICE_ALERTS,
    STRING,
    TRIP_UPDATES,
    Feed,
    build_schema,
)
from railpulse.folders import ManagedFolder, read_parquet
from railpulse.functions.times import as_utc
from railpulse.jobs.screening import Screened, screen
from railpulse.operators.filters import LOOKBACK_DAYS, filter_lookback_window
from railpulse.operators.frames import union_all
from railpulse.reports.dashboard import route_on_time
from railpulse.reports.history import summarize_table
from railpulse.session import run_in_parallel
from railpulse.sources.raw import RawSource
from railpulse.sources.warehouse import Warehouse

LOAD_LABEL = "load"


def load_feed(
    source: RawSource,
    warehouse: Warehouse,
    feed: Feed,
    load_ts: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append all of a feed's files to its table and return the updated table."""
    validate_feed_files(warehouse, source, feed, load_ts, strict).append_to(
        warehouse.table(feed)
    )
    warehouse.register(feed)
    return warehouse.read(feed).select(feed.columns)


def load_trip_updates(
    source: RawSource,
    warehouse: Warehouse,
    load_ts: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    return load_feed(source, warehouse, TRIP_UPDATES, load_ts, strict)


def load_service_alerts(
    source: RawSource,
    warehouse: Warehouse,
    load_ts: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    return load_feed(source, warehouse, SERVICE_ALERTS, load_ts, strict)


def full_refresh(
    source: RawSource,
    warehouse: Warehouse,
    load_ts: datetime | None = None,
    strict: bool = False,
    feeds: tuple[Feed, ...] = FEEDS,
) -> DataFrame:
    """Rebuild the tables from the raw files and return a summary of each.

    The old tables stay in use until all the new ones are complete.
    """
    load_ts = as_utc(load_ts)
    with warehouse.rebuild(*feeds) as tables:

        def populate_table(feed: Feed) -> Screened:
            validated = validate_feed_files(warehouse, source, feed, load_ts, strict)
            validated.append_to(tables[feed])
            return validated

        loads = run_in_parallel(warehouse.spark, populate_table, feeds)
    return union_all(
        summarize_table(warehouse.read(load.feed), load.feed).select(
            lit(load.feed.name).alias("table_name"),
            lit(load.files).cast("long").alias("files"),
            lit(load.refused).cast("long").alias("refused"),
            "*",
        )
        for load in loads
    )


def load_and_report(
    source: RawSource,
    warehouse: Warehouse,
    load_ts: datetime | None = None,
    strict: bool = False,
    as_of: datetime | None = None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Reload the trip table, then report each route's on-time performance from it."""
    full_refresh(source, warehouse, load_ts, strict, feeds=(TRIP_UPDATES,))
    return route_on_time(
        filter_lookback_window(warehouse.read(TRIP_UPDATES), as_of, days)
    )


def validate_feed_files(
    warehouse: Warehouse,
    source: RawSource,
    feed: Feed,
    load_ts: datetime | None,
    strict: bool,
) -> Screened:
    """Validate a feed's files and record the result in the warehouse's load history."""
    load_folder = ManagedFolder(
        warehouse.loads(feed), f"{LOAD_LABEL}-{as_utc(None):%Y%m%d-%H%M%S}"
    )
    return screen(source, feed, load_folder, load_ts, strict)


def get_loaded_files(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the `file_name` of every file that a batch job has loaded into the current table."""
    table = warehouse.table(feed)
    loads_folder = warehouse.loads(feed)
    table.recover()
    applied_ids = [
        n
        for n in loads_folder.names()
        if n.startswith(LOAD_LABEL) and table.has_applied(n)
    ]
    manifest_paths = [loads_folder / load_id / "files" for load_id in applied_ids]
    return read_parquet(warehouse.spark, build_schema(file_name=STRING), manifest_paths)

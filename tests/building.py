"""Helpers for building small test inputs and collecting results as plain tuples."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from railpulse.feeds import SERVICE_ALERTS, TRIP_UPDATES, Feed

NOW = datetime(2026, 4, 15, 8, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    """Return a timestamp relative to `NOW`, such as `at(days=-7, microseconds=1)`."""
    return NOW + timedelta(**offset)


def trip(**overrides: object) -> dict:
    return {
        "ingestion_ts": NOW,
        "trip_id": "T",
        "route_id": "01",
        "stop_id": "S",
        **overrides,
    }


def alert(**overrides: object) -> dict:
    return {"ingestion_ts": NOW, "alert_id": "A", **overrides}


def make_arrow_table(feed: Feed, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(feed.schema))


def make_trips_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(TRIP_UPDATES, rows))


def make_alerts_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(SERVICE_ALERTS, rows))


def write_raw(
    folder: Path, name: str, modified_at: datetime = NOW, **columns: object
) -> None:
    """Write a raw file with only these columns; a name with no dot becomes 'feed_<name>.parquet'."""
    path = folder / (name if "." in name else f"feed_{name}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    os.utime(path, (modified_at.timestamp(),) * 2)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting timestamps to UTC."""

    def normalize_value(value: object) -> object:
        return value.astimezone(timezone.utc) if isinstance(value, datetime) else value

    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(map(normalize_value, row.values())) for row in table.to_pylist()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset, ignoring order but counting duplicates."""
    return Counter(rows(df, *columns))


def data_files(folder: object) -> dict[str, int]:
    """Map each Parquet file under a local folder, including hidden files, to its mtime."""
    root = Path(str(folder).removeprefix("file:"))
    return {
        str(p.relative_to(root)): p.stat().st_mtime_ns for p in root.rglob("*.parquet")
    }


def stored_values(folder: object, column: str) -> set:
    """Return a column's distinct values in all Parquet files under a local folder, live or stale."""
    root = Path(str(folder).removeprefix("file:"))
    tables = [pq.ParquetFile(root / name).read() for name in data_files(folder)]
    return {
        v
        for table in tables
        if column in table.column_names
        for v in table[column].to_pylist()
    }

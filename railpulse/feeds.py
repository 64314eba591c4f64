"""Definitions and storage schemas for the two feeds a transit network publishes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INTEGER = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """A real-time feed. Each poll produces a snapshot; the stored snapshots form its history."""

    name: str
    schema: StructType
    id_column: str
    sort_columns: tuple[str, ...]
    insert_batch_rows: int
    # Defaults for columns missing from a raw file. Nulls in existing columns are not filled.
    defaults: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def columns_of(self, data_type: DataType) -> list[str]:
        return [column.name for column in self.schema if column.dataType == data_type]

    @property
    def raw_schema(self) -> StructType:
        """Read schema for raw files: both timestamp column names, integers widened to doubles."""
        widened = {
            c.name: DOUBLE if c.dataType == INTEGER else c.dataType for c in self.schema
        }
        return build_schema(timestamp=TIMESTAMP, **widened)


TRIP_UPDATES = Feed(
    name="trip_updates",
    schema=build_schema(
        ingestion_ts=TIMESTAMP,
        trip_id=STRING,
        route_id=STRING,
        stop_id=STRING,
        stop_sequence=INTEGER,
        arrival_delay=INTEGER,
        arrival_time=TIMESTAMP,
        departure_delay=INTEGER,
        departure_time=TIMESTAMP,
        schedule_relationship=INTEGER,
    ),
    id_column="trip_id",
    sort_columns=("route_id", "stop_id"),
    insert_batch_rows=10_000,
    defaults={"stop_sequence": 0, "schedule_relationship": 0},
)

SERVICE_ALERTS = Feed(
    name="service_alerts",
    schema=build_schema(
        ingestion_ts=TIMESTAMP,
        alert_id=STRING,
        cause=INTEGER,
        effect=INTEGER,
        header_text=STRING,
        description_text=STRING,
        affected_routes=STRING,
        affected_stops=STRING,
        active_period_start=TIMESTAMP,
        active_period_end=TIMESTAMP,
    ),
    id_column="alert_id",
    sort_columns=("ingestion_ts",),
    insert_batch_rows=5_000,
)

FEEDS = (TRIP_UPDATES, SERVICE_ALERTS)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

"""Helpers for comparing a DataFrame with DuckDB results computed from the same files."""

from __future__ import annotations

import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from railpulse.plans.sql import SQL_DIR, load_statements

TABLES = (
    "trip_updates",
    "service_alerts",
    "snapshot_files",
    "raw_trip_updates",
    "raw_service_alerts",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def query_ground_truth(name: str, data_dir: str) -> list[tuple]:
    """Run the named exact query and return its rows as ground truth for estimates and models."""
    table = pa.table(connect(data_dir).sql(load_statements(SQL_DIR / "exact")[name]))
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match, in order if the SQL ends with ORDER BY."""
    actual, expected = _normalize_timezones(df.toArrow()), _normalize_timezones(
        pa.table(connect(data_dir).sql(sql))
    )
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    if not re.search(r"^ORDER BY .*\n\)?\Z", sql, re.MULTILINE):
        fields_floats_last = sorted(
            actual.schema, key=lambda column: pa.types.is_floating(column.type)
        )
        sort_keys = [(column.name, "ascending") for column in fields_floats_last]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            for i, (actual_value, expected_value) in enumerate(pairs):
                assert _values_equal(
                    actual_value, expected_value
                ), f"{name} in {actual.slice(i, 1).to_pylist()}"


def _normalize_timezones(table: pa.Table) -> pa.Table:
    """Cast timezone-aware timestamps to UTC so that comparisons ignore the original time zone."""
    utc = pa.timestamp("us", "UTC")
    fields = [
        (c.name, utc if getattr(c.type, "tz", None) else c.type) for c in table.schema
    ]
    return table.cast(pa.schema(fields))


def _values_equal(actual: object, expected: object) -> bool:
    if actual != expected and isinstance(actual, float) and isinstance(expected, float):
        return actual == pytest.approx(expected, rel=1e-11, abs=1e-9, nan_ok=True)
    return actual == expected

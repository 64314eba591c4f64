"""Tables made up for the tests, drawn from few and awkward values so that ties and edges abound."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from railpulse.feeds import (
    FEEDS,
    TIMESTAMP,
    INTEGER,
    SERVICE_ALERTS,
    STRING,
    TRIP_UPDATES,
    Feed,
)
from tests.building import at, make_arrow_table

# The last two ids sort in opposite orders in UTF-8 and UTF-16.
ROUTES = ["01"] * 5 + ["1", " 01", "01 ", "", None, "N'15", "ü", "\uff5e", "\U0001f686"]
STOPS = ["S0010"] * 3 + ["S1", "S1 ", "s1", "S2", "", None, "\uff5e", "\U0001f686"]
DELAYS = [
    None,
    -119,
    -61,
    -60,
    0,
    1,
    60,
    61,
    180,
    181,
    300,
    301,
    301,
    600,
    601,
    659,
    3600,
    3601,
]
INT32_BOUNDS = [-(2**31), 2**31 - 1]
RAW_NUMBERS = [math.nan, math.inf, -math.inf, 0.5, 1.5, -2.5, 60.25, -0.0, 1e15]
RAW_NUMBERS += [2**31 - 0.5, 2**31 - 0.75, -(2**31) - 0.5, -(2**31) - 0.75]
TEXTS = [
    None,
    "",
    " ",
    "Delay",
    "delay ",
    "e\u0301" * 41,
    "\U0001f6a7" * 81,
    "a\nb",
    "x" * 40_000,
]
BLANKS = ["", "", " ", "\t", "\n", "\xa0", "\u3000", "\u200b"]

DST_START = datetime(2026, 3, 29, 1, tzinfo=timezone.utc)
ANCHOR_TIMES = [at(days=-d) for d in (0, 1, 2, 3, 4, 5, 7, 8, 30, 90, 91)] + [
    at(hours=-8),
    DST_START,
]
EXTREME_TIMES = [
    datetime(year, 12, 31, 23, 59, 59, 5, timezone.utc) for year in (1969, 2400)
]
DTYPES = {
    STRING: ["string", None],
    INTEGER: ["double", "int32", "int64"],
    TIMESTAMP: ["timestamp_us", "timestamp_ns"],
}


def write_tables(folder: Path, empty: bool = False, seed: int = 1) -> None:
    """Write the history and raw tables for both feeds, plus the snapshot file listing."""
    rng = random.Random(seed)
    tables, listing = {}, []
    for feed in FEEDS:
        history = [
            _random_row(rng, feed) for _ in range(2500 if feed is TRIP_UPDATES else 150)
        ]
        history += rng.choices(history, k=len(history) // 5)
        tables[feed.name] = make_arrow_table(feed, history)
        files = _random_file_listing(rng, feed)
        tables[f"raw_{feed.name}"] = _build_raw_table(rng, feed, history, files)
        listing += files
    column_struct = pa.struct([("name", pa.string()), ("dtype", pa.string())])
    schema = [
        ("file_name", pa.string()),
        ("modified_at", pa.timestamp("us", "UTC")),
        ("file_columns", pa.list_(column_struct)),
    ]
    tables["snapshot_files"] = pa.Table.from_pylist(listing, pa.schema(schema))
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, folder / f"{name}.parquet"
        )


def _jitter_time(rng: random.Random, time: datetime) -> datetime:
    minutes = rng.choice([0, 0, 10, 25, 30, 45, 60, 75, 120, -60])
    return time + timedelta(
        minutes=minutes, microseconds=rng.choice([0, 0, 0, 0, 1, -1])
    )


def _random_optional_time(rng: random.Random, time: datetime) -> datetime | None:
    return rng.choices(
        [_jitter_time(rng, time), None, rng.choice(EXTREME_TIMES)], [30, 4, 1]
    )[0]


def _random_id_list(rng: random.Random, ids: list) -> str | None:
    items = [
        f"{rng.choice(BLANKS)}{i or ''}{rng.choice(BLANKS)}"
        for i in rng.choices(ids, k=3)
    ]
    return rng.choice([None, "", items[0], ",".join(items), ",".join(items)])


def _random_row(rng: random.Random, feed: Feed) -> dict:
    time = _jitter_time(rng, rng.choice(ANCHOR_TIMES))
    if feed is SERVICE_ALERTS:
        # Reuse a few payloads so alerts stay unchanged for a while and revert to earlier versions.
        content_rng = random.Random(rng.randrange(3)) if rng.random() < 0.5 else rng
        anchor = time if content_rng is rng else ANCHOR_TIMES[1]
        return {
            "ingestion_ts": time,
            "alert_id": rng.choice([None, "", "A", "a", "A ", "B"]),
            "cause": content_rng.choice([None, 1, 3, 8, 99]),
            "effect": content_rng.choice([None, 3, *INT32_BOUNDS]),
            "header_text": content_rng.choice(TEXTS),
            "description_text": content_rng.choice(TEXTS),
            "affected_routes": _random_id_list(content_rng, ROUTES),
            "affected_stops": _random_id_list(content_rng, STOPS),
            "active_period_start": _random_optional_time(content_rng, anchor),
            "active_period_end": _random_optional_time(content_rng, anchor),
        }
    arrival = _random_optional_time(rng, time)
    return {
        "ingestion_ts": time,
        "trip_id": rng.choice([None, "", "T ", "t", "T", "T", *"ABCDEFGH"]),
        "route_id": rng.choice(ROUTES),
        "stop_id": rng.choice(STOPS),
        "stop_sequence": rng.choice([None, 0, 1, 1, 2, 3, 10, *INT32_BOUNDS]),
        "arrival_delay": rng.choice(INT32_BOUNDS if rng.random() < 0.02 else DELAYS),
        "arrival_time": arrival,
        "departure_delay": rng.choice(DELAYS + INT32_BOUNDS),
        "departure_time": _random_optional_time(rng, arrival or time),
        "schedule_relationship": rng.choice([None, 0, 0, 1, 2]),
    }


def _random_file_listing(rng: random.Random, feed: Feed) -> list[dict]:
    column_types = {
        "timestamp": TIMESTAMP,
        **{column.name: column.dataType for column in feed.schema},
    }

    def describe_columns(names: list[str]) -> list[dict]:
        return [
            {"name": name, "dtype": rng.choice(DTYPES[column_types[name]])}
            for name in names
        ]

    edge_case_columns = [
        None,
        {"name": None, "dtype": "string"},
        {"name": "Extra", "dtype": None},
    ]
    edge_case_columns.append({"name": feed.id_column.upper(), "dtype": "string"})
    stem = f"feed_{feed.name}_"
    file_schemas = {
        f"{stem}.parquet": None,
        f"{stem}0.parquet": [],
        f"{stem}empty.parquet": describe_columns(feed.columns),
        f"{stem}timeless.parquet": describe_columns(feed.columns[1:]),
        f"{stem}a b+%20[ü]{{*}}.parquet": describe_columns(feed.columns * 2)
        + edge_case_columns,
        **{
            f"{stem}{n}.parquet": describe_columns(rng.sample(list(column_types), 7))
            for n in (1, 2)
        },
        f"{stem}z.parquet": describe_columns(feed.columns[:3]),
        f"{stem}tied1.parquet": describe_columns(feed.columns[:3]),
        f"{stem}tied2.parquet": describe_columns(list(column_types)),
    }
    invalid_names = [
        f"old/{stem}1.parquet",
        f"{stem}x/1.parquet",
        f"{stem}y.parquet/1.parquet",
    ]
    invalid_names += [
        f"{stem}1.PARQUET",
        f"{stem}1.parquet\n",
        f"x{stem}1.parquet",
        f"{stem}1xparquet",
    ]
    mtimes = {f"{stem}z.parquet": at(microseconds=1)}
    mtimes |= {f"{stem}tied{n}.parquet": at(microseconds=2) for n in (1, 2)}
    mtimes |= dict.fromkeys(invalid_names, at(days=1))
    return [
        {
            "file_name": name,
            "modified_at": mtimes.get(name, at(days=-40)),
            "file_columns": columns,
        }
        for name, columns in (
            file_schemas | dict.fromkeys(invalid_names, describe_columns(feed.columns))
        ).items()
    ]


def _build_raw_table(
    rng: random.Random, feed: Feed, history: list[dict], files: list[dict]
) -> pa.Table:
    file_names = [
        file["file_name"] for file in files if "empty" not in file["file_name"]
    ]
    file_names += [
        f"feed_{feed.name}_unlisted.parquet",
        *(f"feed_{f.name}_1.parquet" for f in FEEDS),
    ]
    int64_columns = [name for name in feed.columns if name in feed.defaults]
    raw_rows = []
    for row_id in rng.sample(range(-(10**12), 10**12), 1200):
        row = (
            dict(rng.choice(history)) if rng.random() < 0.5 else _random_row(rng, feed)
        )
        row |= {"row_id": row_id, "file_name": rng.choice(file_names)}
        row["timestamp"] = rng.choice(
            [None, *[_jitter_time(rng, row["ingestion_ts"])] * 9]
        )
        if rng.random() < 0.4:
            name = rng.choice(feed.columns_of(INTEGER))
            row[name] = rng.choice(
                [2**31, -(2**63)] if name in int64_columns else RAW_NUMBERS
            )
        if rng.random() < 0.05:
            row["ingestion_ts"] = None
        if rng.random() < 0.05:
            row[feed.id_column] = "new"
        raw_rows.append(row)
    schema = [pa.field("row_id", pa.int64()), pa.field("file_name", pa.string())]
    schema += [
        column.with_type(pa.int64()) if column.name in int64_columns else column
        for column in to_arrow_schema(feed.raw_schema)
    ]
    return pa.Table.from_pylist(raw_rows, pa.schema(schema))

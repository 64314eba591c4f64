"""Tests for the JDBC source and sink against an embedded database."""

import math

import pytest

from railpulse.feeds import SERVICE_ALERTS, TRIP_UPDATES
from railpulse.jobs.publish import refresh_dashboard
from railpulse.sources.database import Database, embedded_database
from tests.building import (
    alert,
    make_alerts_df,
    at,
    collect_multiset,
    rows,
    trip,
    make_trips_df,
)


@pytest.fixture(scope="module")
def database(spark):
    with embedded_database(spark) as db:
        yield db


def test_round_trip_preserves_rows(spark, database):
    texts = [None, "", "a ", "it's", "\U0001f6a7\n" * 30_000]
    times = [at(days=-n, microseconds=n) for n in range(5)]
    alerts_df = make_alerts_df(
        spark, [alert(header_text=h, ingestion_ts=t) for h, t in zip(texts, times)]
    )
    database.replace(SERVICE_ALERTS, alerts_df, expected=5)
    database.append(SERVICE_ALERTS, alerts_df)
    assert collect_multiset(database.read(SERVICE_ALERTS)) == collect_multiset(
        alerts_df.union(alerts_df)
    )


def test_duplicate_inserts_from_task_retry_trigger_reload(spark, database, monkeypatch):
    original_write = Database._write
    copies = iter([2, 1])

    def write_with_duplicates(self, feed, df, mode):
        original_write(self, feed, df.union(df) if next(copies) == 2 else df, mode)

    monkeypatch.setattr(Database, "_write", write_with_duplicates)
    database.replace(TRIP_UPDATES, make_trips_df(spark, [trip()]), expected=1)
    assert database.read(TRIP_UPDATES).count() == 1


def test_defaults_apply_to_omitted_columns_but_not_explicit_nulls(spark, database):
    database.replace(TRIP_UPDATES, make_trips_df(spark, [trip()]), expected=1)
    make_trips_df(spark, [trip()]).select("ingestion_ts").write.jdbc(
        database.url, "trip_updates", "append"
    )
    stored = collect_multiset(
        database.read(TRIP_UPDATES), "stop_sequence", "schedule_relationship"
    )
    assert stored == {(None, None): 1, (0, 0): 1}


def test_text_literal_escapes_or_rejects_backslash_by_dialect(spark):
    assert (
        Database(spark, "jdbc:postgresql:transit").text_literal("a\\'") == "E'a\\\\'''"
    )
    with pytest.raises(ValueError, match="backslash"):
        Database(spark, "jdbc:other:transit").text_literal("a\\'")


def test_repr_omits_credentials(spark):
    # Dummy password used only for this test.
    assert "sesame" not in repr(
        Database(spark, "jdbc:x:?password=sesame", {"password": "sesame"})
    )

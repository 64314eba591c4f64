"""Query configuration, other than the data directory."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from railpulse.folders import Folder
from railpulse.functions.times import as_utc, days_before
from railpulse.operators.filters import LOOKBACK_DAYS
from railpulse.scratch import create_scratch_folder
from railpulse.sources.data_folder import open_raw
from railpulse.sources.database import Database, embedded_database
from railpulse.sources.raw import FILE_PREFIX, RawSource


@dataclass(frozen=True)
class Settings:
    """Query settings. Defaults use the sample network and a fixed date for reproducible results.

    For current data, use `Settings.now()`.
    """

    as_of: datetime = datetime(2026, 4, 15, 8, tzinfo=timezone.utc)
    days: int = LOOKBACK_DAYS
    route_id: str = "01"
    hub_stop: str = "S0010"
    time_zone: str = "Europe/Berlin"
    # Fallback timestamp for rows from raw files that have none.
    load_ts: datetime = datetime(2026, 4, 15, 17, tzinfo=timezone.utc)
    file_prefix: str = FILE_PREFIX
    # Location of the raw snapshots, if they are not in the data directory.
    raw_dir: str | None = None
    # Job output path. Defaults to a scratch folder that lasts until the application ends.
    target: str | None = None
    # JDBC URL and properties of the target database. Defaults to a temporary embedded database.
    database_url: str | None = field(default=None, repr=False)
    database_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def now(cls, **overrides: object) -> Settings:
        """Create settings with `as_of` and `load_ts` defaulting to the current time."""
        current_ts = as_utc(None)
        return cls(**{"as_of": current_ts, "load_ts": current_ts, **overrides})

    @property
    def cutoff(self) -> datetime:
        return days_before(self.as_of, self.days)

    def raw_source(self, spark: SparkSession, data_dir: str) -> RawSource:
        return open_raw(spark, self.raw_dir or data_dir, self.file_prefix)

    def database(self, spark: SparkSession) -> AbstractContextManager[Database]:
        if self.database_url is None:
            return embedded_database(spark)
        return nullcontext(Database(spark, self.database_url, self.database_options))

    def target_folder(self, spark: SparkSession) -> Folder:
        return (
            Folder(spark, self.target)
            if self.target
            else create_scratch_folder(spark, "output")
        )


DEFAULTS = Settings()

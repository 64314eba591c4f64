"""Find the rows of a large history table that match a small batch of incoming snapshots."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from railpulse.functions.times import ingestion_date
from railpulse.operators.joins import with_join_hint
from railpulse.scratch import materialize


def collect_ingestion_dates(df: DataFrame) -> list[date]:
    """Return the sorted, distinct UTC ingestion dates. One row per day is safe to collect."""
    date_col = "ingestion_date" if "ingestion_date" in df.columns else ingestion_date()
    return sorted(row[0] for row in df.select(date_col).distinct().collect())


class Polls:
    """The distinct ingestion timestamps (`times`) and dates (`days`) in a DataFrame."""

    def __init__(self, df: DataFrame):
        self.times = materialize(df.select("ingestion_ts").distinct(), "polls")
        self.days = collect_ingestion_dates(self.times)
        self._lookup = with_join_hint(self.times)

    def rows_in(self, history_df: DataFrame) -> DataFrame:
        """Return the history rows at these timestamps, pruning unrelated date partitions."""
        if not self.days:
            return history_df.limit(0)
        if "ingestion_date" in history_df.columns:
            history_df = history_df.filter(col("ingestion_date").isin(self.days))
        start = datetime.combine(self.days[0], time.min, timezone.utc)
        end = datetime.combine(self.days[-1], time.max, timezone.utc)
        pruned_df = history_df.filter(col("ingestion_ts").between(start, end))
        return pruned_df.join(self._lookup, "ingestion_ts", "left_semi")

    def other_rows_in(self, history_df: DataFrame) -> DataFrame:
        return history_df.join(self._lookup, "ingestion_ts", "left_anti")

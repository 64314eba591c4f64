"""Join the two live feeds to match alerts to trips with major delays."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from railpulse.feeds import TIMESTAMP, INTEGER, STRING, build_schema
from railpulse.folders import Folder
from railpulse.functions.delays import is_major_delay
from railpulse.functions.text import parse_distinct_ids
from railpulse.functions.times import (
    MICROS_PER_MINUTE,
    ingestion_date,
    micros_between,
    time_bucket,
)
from railpulse.operators.filters import filter_not_null
from railpulse.scratch import materialize
from railpulse.sources.daily_table import DailyTable
from railpulse.sources.keyed_table import KeyedTable
from railpulse.streaming.runner import start_stream

# A delay matches an alert observed on the same route at most this long before it.
MATCH_WINDOW = 30 * MICROS_PER_MINUTE

TRIP_SALT_BUCKETS = 256
# Caps the range filters on stored observations; a batch with many days uses multi-day ranges.
MAX_TIME_RANGES = 16

# An observation is either a delayed trip or an alert; the other id is null.
OBSERVATION_KEY = ["ingestion_ts", "route_id", "trip_id", "alert_id"]
OBSERVATION_SCHEMA = build_schema(
    ingestion_ts=TIMESTAMP,
    route_id=STRING,
    trip_id=STRING,
    alert_id=STRING,
    max_delay_sec=INTEGER,
)
MATCH_SCHEMA = build_schema(
    alert_id=STRING,
    route_id=STRING,
    trip_id=STRING,
    first_match=TIMESTAMP,
    last_match=TIMESTAMP,
    max_delay_sec=INTEGER,
)


class LiveAlertMatches:
    """Matches alerts to delayed trips regardless of arrival order or lateness.

    A stream-stream join without a watermark would keep both sides in state indefinitely. Instead,
    observations are partitioned by date, and each batch joins only those near its own timestamps.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._sightings = DailyTable(
            folder / "sightings", OBSERVATION_SCHEMA, ["ingestion_ts"]
        )
        self.table = KeyedTable(
            folder / "matches",
            MATCH_SCHEMA,
            keys=["alert_id", "route_id", "trip_id"],
            combiners={
                "first_match": F.min,
                "last_match": F.max,
                "max_delay_sec": F.max,
            },
        )

    def start(
        self, trips: DataFrame, alerts: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        delayed_df = filter_not_null(trips, "route_id", "trip_id").filter(
            is_major_delay(col("arrival_delay"))
        )
        route_id = explode(parse_distinct_ids(col("affected_routes"))).alias("route_id")
        observations_df = delayed_df.select(
            "ingestion_ts", "route_id", "trip_id", "arrival_delay"
        ).unionByName(
            filter_not_null(alerts, "alert_id").select(
                "ingestion_ts", route_id, "alert_id"
            ),
            allowMissingColumns=True,
        )
        return start_stream(observations_df, self._folder, self._match_batch, interval)

    def read(self) -> DataFrame:
        return self.table.read()

    def _match_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.groupBy(OBSERVATION_KEY).agg(
            F.max("arrival_delay").alias("max_delay_sec")
        )
        new_df = materialize(new_df, "sightings")
        stored_df = self._stored_near(new_df).select(
            *new_df.columns, lit(False).alias("is_fresh")
        )
        observations_df = stored_df.union(new_df.withColumn("is_fresh", lit(True)))
        self.table.upsert(
            self.table.resolve(_find_new_matches(observations_df)), batch_id
        )
        self._sightings.append(
            self._sightings.clustered(new_df), change_id=f"batch-{batch_id}"
        )

    def _stored_near(self, new_df: DataFrame) -> DataFrame:
        """Read stored observations close enough in time to match, using predicate pushdown."""
        ingestion_micros = unix_micros("ingestion_ts")
        daily_bounds = sorted(
            new_df.groupBy(ingestion_date())
            .agg(F.min(ingestion_micros), F.max(ingestion_micros))
            .collect()
        )
        days = {
            day + timedelta(offset)
            for day, _, _ in daily_bounds
            for offset in (-1, 0, 1)
        }
        chunk_size = len(daily_bounds) // MAX_TIME_RANGES + 1
        range_filters = [
            col("ingestion_ts").between(
                timestamp_micros(lit(chunk[0][1] - MATCH_WINDOW)),
                timestamp_micros(lit(chunk[-1][2] + MATCH_WINDOW)),
            )
            for chunk in (
                daily_bounds[i : i + chunk_size]
                for i in range(0, len(daily_bounds), chunk_size)
            )
        ]
        return self._sightings.read(days).filter(reduce(or_, range_filters, lit(False)))


def _find_new_matches(observations_df: DataFrame) -> DataFrame:
    """Return matching trip and alert observations where at least one side is new.

    The join key is the route and a 30-minute time bucket; each alert covers its own bucket and the
    next. Trips are salted by id, and alerts are replicated only to the salt values that occur. This
    spreads a skewed route across many tasks without adding overhead for low-volume routes.
    """
    ingestion_ts = col("ingestion_ts")
    bucket = time_bucket("ingestion_ts", MATCH_WINDOW)
    delayed_df = filter_not_null(observations_df, "trip_id").drop("alert_id")
    delayed_df = delayed_df.withColumns(
        {"slot": bucket, "share": pmod(F.hash("trip_id"), lit(TRIP_SALT_BUCKETS))}
    )
    salted_join_keys = ["route_id", "slot", "share", "is_fresh"]
    alerts_df = filter_not_null(observations_df, "alert_id").select(
        "alert_id",
        "route_id",
        explode(array(bucket, bucket + 1)).alias("slot"),
        ingestion_ts.alias("listed"),
        col("is_fresh").alias("is_fresh_alert"),
    )
    return (
        alerts_df.join(
            delayed_df.select(salted_join_keys).distinct(), ["route_id", "slot"]
        )
        .filter(col("is_fresh") | col("is_fresh_alert"))
        .join(delayed_df.hint("merge"), salted_join_keys)
        .filter(micros_between("listed", ingestion_ts).between(0, MATCH_WINDOW))
        .withColumns({"first_match": ingestion_ts, "last_match": ingestion_ts})
    )

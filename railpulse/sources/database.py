"""JDBC access to a SQL database, used as a secondary store for the two feed tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    now,
    percentile,
    raise_error,
    unix_seconds,
)

from railpulse.feeds import Feed
from railpulse.functions.times import as_utc
from railpulse.scratch import create_scratch_folder

log = logging.getLogger(__name__)

LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database client. `options` are connection properties, such as user and password."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def query(self, sql: str, **options: str) -> DataFrame:
        """Push a query down to the database and return its result. Column names must be quoted."""
        options = {**self.options, **options}
        return self.spark.read.load(format="jdbc", url=self.url, query=sql, **options)

    def read(self, feed: Feed, cutoff: datetime | None = None) -> DataFrame:
        """Read a feed's table in parallel, partitioned into time ranges of similar row counts.

        Rows ingested before `cutoff` are filtered out in the database.
        """
        cutoff_predicate = (
            f'"ingestion_ts" >= {self.time_literal(cutoff)}' if cutoff else "1 = 1"
        )
        snapshot_counts = self.query(
            f'SELECT "ingestion_ts", COUNT(*) AS "records" FROM {feed.name} '
            f'WHERE {cutoff_predicate} GROUP BY "ingestion_ts"'
        )
        fractions = [n / self.max_connections for n in range(self.max_connections)]
        quantiles = percentile(unix_seconds("ingestion_ts"), fractions, col("records"))
        split_points = sorted(
            set(map(int, snapshot_counts.agg(quantiles).first()[0] or []))
        )[1:]
        bounds = [
            self.time_literal(datetime.fromtimestamp(s, timezone.utc))
            for s in split_points
        ]
        lower_predicates = [
            cutoff_predicate,
            *(f'"ingestion_ts" >= {bound}' for bound in bounds),
        ]
        upper_predicates = [*(f'"ingestion_ts" < {bound}' for bound in bounds), "1 = 1"]
        # String comparison varies between databases, so disable pushdown of any further filters.
        options = {
            "pushDownPredicate": "false",
            "fetchsize": str(feed.insert_batch_rows),
        }
        return self.spark.read.jdbc(
            self.url,
            feed.name,
            predicates=[
                f"{lower} AND {upper}"
                for lower, upper in zip(lower_predicates, upper_predicates)
            ],
            properties={**options, **self.options},
        )

    def append(self, feed: Feed, df: DataFrame) -> None:
        """Insert rows using the feed's batch size. Task retries may insert duplicates."""
        self._write(feed, df, "append")

    def replace(self, feed: Feed, df: DataFrame, expected: int) -> None:
        """Drop, recreate and load the feed's table, verifying the `expected` row count.

        Losing an executor just after it commits causes duplicate inserts. The row count check
        detects this, and the full load is retried.
        """
        for _ in range(LOAD_ATTEMPTS):
            self._write(feed, df, "overwrite")
            row_count = (
                self.query(f'SELECT COUNT(*) AS "stored" FROM {feed.name}')
                .first()
                .stored
            )
            if row_count == expected:
                self._set_defaults(feed)
                return
            log.warning(
                "%s holds %d rows instead of %d", feed.name, row_count, expected
            )
        raise RuntimeError(f"{feed.name} did not receive exactly {expected} rows")

    def text_literal(self, text: str) -> str:
        """Escape a string as a SQL literal, since Spark's JDBC source cannot bind parameters."""
        quoted = "'" + text.replace("'", "''") + "'"
        if self.url.startswith("jdbc:postgresql:"):
            return "E" + quoted.replace("\\", "\\\\")
        if "\\" in text and not self.url.startswith("jdbc:derby:"):
            raise ValueError("cannot tell how this database reads a backslash in text")
        return quoted

    def time_literal(self, timestamp: datetime) -> str:
        """Format a timestamp as a SQL literal in the JVM time zone, as JDBC does."""
        java = self.spark._jvm.java
        instant = java.time.OffsetDateTime.parse(
            as_utc(timestamp).isoformat()
        ).toInstant()
        local_time = java.time.LocalDateTime.ofInstant(
            instant, java.time.ZoneId.systemDefault()
        )
        return f"{{ts '{java.sql.Timestamp.valueOf(local_time).toString()}'}}"

    def _set_defaults(self, feed: Feed) -> None:
        """Set column defaults for other writers.

        Spark can only run DDL as the `sessionInitStatement` of a query, so an empty one is used.
        """
        empty_query = f"SELECT * FROM {feed.name} WHERE 1 = 0"
        for column, value in feed.defaults.items():
            alter_sql = (
                f'ALTER TABLE {feed.name} ALTER COLUMN "{column}" SET DEFAULT {value}'
            )
            self.query(empty_query, sessionInitStatement=alter_sql).collect()

    def _write(self, feed: Feed, df: DataFrame, mode: str) -> None:
        options = {
            "batchsize": feed.insert_batch_rows,
            "numPartitions": self.max_connections,
        }
        if self.url.startswith("jdbc:postgresql:"):
            options["reWriteBatchedInserts"] = True
        # The last value is never reached. It lets Spark declare the column NOT NULL.
        non_null_ts = coalesce(
            "ingestion_ts", raise_error("ingestion_ts is null"), now()
        )
        writer = df.withColumn("ingestion_ts", non_null_ts).select(feed.columns).write
        writer.options(url=self.url, dbtable=feed.name, **{**options, **self.options})
        writer.save(format="jdbc", mode=mode)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary embedded Apache Derby database for testing in local mode.

    It opens no port, so executors in other processes cannot reach it. Materialize any result that
    is needed after the block exits.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "only its own process sees an embedded database; name a shared one"
        )
    folder = create_scratch_folder(spark, "database")
    local_path = folder.uri.removeprefix("file:")
    java = spark._jvm.java
    properties = java.lang.System.getProperties()
    properties.putIfAbsent("derby.stream.error.file", f"{local_path}/derby.log")
    # Disable the lock timeout: a large insert may lock the whole table and block other tasks.
    properties.putIfAbsent("derby.locks.waitTimeout", "-1")
    try:
        yield Database(spark, f"jdbc:derby:{local_path}/data;create=true")
    finally:
        # Derby reports a successful shutdown by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(
                f"jdbc:derby:{local_path}/data;shutdown=true"
            )
        folder.remove()

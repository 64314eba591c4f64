"""A raw folder archived as tables: a file listing and one data table per feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from railpulse.feeds import Feed
from railpulse.functions.numbers import coalesce_zero
from railpulse.operators.joins import with_join_hint
from railpulse.sources.footers import FILE_COLUMNS_TYPE
from railpulse.sources.raw import FILE_PREFIX, RawSource, name_pattern

LISTING_TABLE = "snapshot_files.parquet"
LISTING_SCHEMA = (
    f"file_name string, modified_at timestamp, file_columns {FILE_COLUMNS_TYPE}"
)


class RawArchive(RawSource):
    """A raw source that rebuilds each file by `file_name`, using the columns in the listing."""

    def __init__(
        self,
        listing_df: DataFrame,
        read_feed: Callable[[Feed], DataFrame],
        prefix: str = FILE_PREFIX,
    ):
        super().__init__(listing_df.sparkSession, prefix)
        self._listing = listing_df
        self._rows_of = read_feed

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, prefix: str = FILE_PREFIX
    ) -> RawArchive:
        listing_df = spark.read.schema(LISTING_SCHEMA).parquet(
            f"{folder}/{LISTING_TABLE}"
        )
        return cls(
            listing_df,
            lambda feed: spark.read.parquet(f"{folder}/raw_{feed.name}.parquet"),
            prefix,
        )

    def listing(self, feed: Feed) -> DataFrame:
        pattern = rf"\A{name_pattern(self.prefix, feed)}\z"
        return self._listing.filter(col("file_name").rlike(pattern))

    def files(self, feed: Feed) -> DataFrame:
        counts_df = (
            self._rows_of(feed).groupBy("file_name").agg(count("*").alias("records"))
        )
        files_df = self.listing(feed).join(counts_df, "file_name", "left")
        return files_df.withColumn("records", coalesce_zero(col("records")))

    def rows(self, feed: Feed) -> DataFrame:
        presence_flags = ", ".join(
            f"array_contains(file_columns.name, '{name}') IS TRUE AS `{name}`"
            for name in feed.raw_schema.fieldNames()
        )
        cast_exprs = [
            f"CAST(if(file_has.`{c.name}`, `{c.name}`, NULL) AS {c.dataType.simpleString()})"
            f" AS `{c.name}`"
            for c in feed.raw_schema
        ]
        files_df = self.listing(feed).selectExpr(
            "file_name", f"struct({presence_flags}) AS file_has"
        )
        joined_df = self._rows_of(feed).join(with_join_hint(files_df), "file_name")
        return joined_df.selectExpr(
            "file_name", "row_id", "file_has", "true AS in_doubt", *cast_exprs
        )

    def only(self, file_name: str | None) -> RawArchive:
        file_filter = col("file_name") == lit(file_name)
        return RawArchive(
            self._listing.filter(file_filter),
            lambda feed: self._rows_of(feed).filter(file_filter),
            self.prefix,
        )

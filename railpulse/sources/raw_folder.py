"""Raw source for a folder where a collector writes one Parquet file per feed and poll."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    substr,
    to_json,
    url_decode,
)
from pyspark.sql.types import StructType

from railpulse.feeds import LONG, TIMESTAMP, INTEGER, STRING, Feed, build_schema
from railpulse.folders import Folder, batched_listing
from railpulse.operators.frames import create_empty_df, union_all
from railpulse.scratch import materialize
from railpulse.sources.footers import (
    NULL_DTYPE,
    build_cast_sql,
    resolve_read_type,
    with_footer_metadata,
)
from railpulse.sources.raw import FILE_PREFIX, RawSource, name_pattern

# Far enough below the int32 limit that rounding in any numeric type cannot cause an overflow.
SAFE_INT_BOUND = 2_000_000_000

# Placeholder for Spark's `_metadata` column when there are no files to scan.
_EMPTY_FILE_METADATA_SCHEMA = build_schema(
    file_path=STRING, file_name=STRING, row_index=LONG
)

# Raw file names contain timestamps. Hadoop's globbing and local checksum handling both parse a
# colon in a file name as a URI scheme delimiter, so both are disabled when reading raw files.
RAW_FILE_READ_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "recursiveFileLookup": "true",
}
_EXACT_PATH_OPTIONS = {**RAW_FILE_READ_OPTIONS, "__globPaths__": "false"}
_URI_PREFIX_PATTERN = r"^[^:/]+:(//[^/]*)?"
SUCCESS_MARKER = "_SUCCESS"


def is_part_file() -> Column:
    """Return whether `path` is a part file of the snapshot named `file_name`."""
    return ~col("path").endswith(concat(lit("/"), "file_name"))


def snapshot_files(listing_df: DataFrame, root: Folder) -> DataFrame:
    """Filter a recursive listing to files directly under `root` and its datasets' part files."""
    # Strip the scheme and authority, which a file system may format differently in a listing.
    path = regexp_replace("path", _URI_PREFIX_PATTERN, "")
    root_path = re.sub(_URI_PREFIX_PATTERN, "", (root / "").uri)
    relative_path = substr(path, lit(len(root_path) + 1))
    file_name = regexp_extract(
        relative_path, r"\A([^/]*)(?:/part-[^/]*\.parquet)?\z", 1
    )
    files_df = listing_df.select(
        "path", "modificationTime", file_name.alias("file_name")
    )
    return files_df.filter(col("file_name") != "")


def list_snapshots(root: Folder, names: Iterable[str]) -> DataFrame:
    """List the physical files of the named snapshots, excluding incomplete datasets."""
    requested_names = set(names)
    files_df = _load_file_listing(root, requested_names)
    datasets = files_df.filter(is_part_file()).select("file_name").distinct().collect()
    incomplete_names = {
        name for (name,) in datasets if not (root / name / SUCCESS_MARKER).exists()
    }
    # List again: only a listing taken after seeing the success marker is sure to include all parts.
    return (
        _load_file_listing(root, requested_names - incomplete_names)
        if datasets
        else files_df
    )


def _load_file_listing(root: Folder, names: set[str]) -> DataFrame:
    spark = root.spark
    paths = [(root / name).uri for name in sorted(names)]
    if not paths:
        return create_empty_df(
            spark,
            build_schema(path=STRING, modificationTime=TIMESTAMP, file_name=STRING),
        )
    with batched_listing(spark):
        return snapshot_files(
            spark.read.load(paths, "binaryFile", **_EXACT_PATH_OPTIONS), root
        )


class RawFolder(RawSource):
    """Reads snapshots directly under a folder, ignoring other subfolders and non-matching files.

    A snapshot too large for one writer may be a Parquet dataset: a folder named after the snapshot
    that contains `part-*.parquet` files and a `_SUCCESS` marker. It is treated as one logical file,
    ordered by part file name.

    An instance caches its file listing on first read, so open a new one for each job.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths_of: Callable[[Feed], DataFrame],
        prefix: str = FILE_PREFIX,
    ):
        """`paths_of` returns the `path` and `modificationTime` of a feed's candidate files."""
        super().__init__(spark, prefix)
        self._paths_of = paths_of
        self._footers: dict[Feed, DataFrame] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, prefix: str = FILE_PREFIX
    ) -> RawFolder:
        root = Folder(spark, folder)
        if not root.exists():
            raise FileNotFoundError(f"raw folder {root} does not exist")

        @cache
        def list_feed_files(feed: Feed) -> DataFrame:
            is_snapshot = re.compile(name_pattern(prefix, feed)).fullmatch
            return list_snapshots(root, filter(is_snapshot, root.names()))

        return cls(spark, list_feed_files, prefix)

    def parts(self, feed: Feed) -> DataFrame:
        """Return the physical files, each with its snapshot's `file_name`."""
        file_name = self._file_name(feed, col("path"))
        parts_df = self._paths_of(feed).select("path", "modificationTime", file_name)
        return parts_df.filter(col("file_name") != "")

    def listing(self, feed: Feed) -> DataFrame:
        parts_by_snapshot = self.parts(feed).groupBy("file_name")
        return parts_by_snapshot.agg(F.max("modificationTime").alias("modified_at"))

    def files(self, feed: Feed) -> DataFrame:
        parts_by_snapshot = self._parts_with_footers(feed).groupBy("file_name")
        return parts_by_snapshot.agg(
            F.max("modificationTime").alias("modified_at"),
            min_by("file_columns", "path").alias("file_columns"),
            F.sum("records").alias("records"),
        )

    def rows(self, feed: Feed) -> DataFrame:
        """Read with one scan per distinct schema. Collects only paths, which any scan requires."""
        column_names = feed.raw_schema.fieldNames()
        feed_columns = F.filter(
            "file_columns", lambda c: lower(c["name"]).isin(column_names)
        )
        parts_by_schema = self._parts_with_footers(feed).groupBy(
            to_json(sort_array(feed_columns))
        )
        df = union_all(
            self._scan(
                feed,
                {c["name"]: c["dtype"] for c in json.loads(schema_json)},
                sorted(paths),
            )
            for schema_json, paths in sorted(
                parts_by_schema.agg(collect_list("path")).collect()
            )
            or [("[]", [])]
        )
        if df.sparkSession is not self.spark:
            df = create_empty_df(self.spark, df.schema).union(df)
        # Spark percent-encodes the path but leaves plus signs literal, so escape them first.
        path = url_decode(replace("file_name", lit("+"), lit("%2B")))
        return df.withColumn("file_name", self._file_name(feed, path))

    def only(self, file_name: str | None) -> RawFolder:
        matches_name = col("file_name") == lit(file_name)
        return RawFolder(
            self.spark, lambda feed: self.parts(feed).filter(matches_name), self.prefix
        )

    def _file_name(self, feed: Feed, path: Column) -> Column:
        pattern = rf"/({name_pattern(self.prefix, feed)})(?:/part-[^/]*)?\z"
        return regexp_extract(path, pattern, 1).alias("file_name")

    def _parts_with_footers(self, feed: Feed) -> DataFrame:
        """Cache the listing so a job counts and reads the same files even as new ones arrive."""
        if feed not in self._footers:
            parts_df = self.parts(feed).coalesce(
                self.spark.sparkContext.defaultParallelism
            )
            self._footers[feed] = materialize(with_footer_metadata(parts_df), "footers")
        return self._footers[feed]

    def _scan(
        self, feed: Feed, file_dtypes: Mapping[str, str], paths: list[str]
    ) -> DataFrame:
        """Scan files of one schema. `file_dtypes` covers feed columns and their case variants."""
        dtypes = {
            name: dtype
            for name, dtype in file_dtypes.items()
            if name in feed.raw_schema.names
        }
        read_types = {} if paths else {"_metadata": _EMPTY_FILE_METADATA_SCHEMA}
        for name, dtype in dtypes.items():
            if dtype == NULL_DTYPE:
                continue
            read_types[name] = resolve_read_type(feed.raw_schema[name], dtype)
            if read_types[name] is None:
                raise ValueError(f"{paths[0]}: column {name} cannot be of type {dtype}")
        df = self._read(
            build_schema(**read_types), paths, exact_case=dtypes != file_dtypes
        )
        presence_flags = ", ".join(
            f"{name in dtypes} AS `{name}`" for name in feed.raw_schema.fieldNames()
        )
        return df.selectExpr(
            "_metadata.file_path AS file_name",
            "struct(_metadata.file_name, _metadata.row_index) AS row_id",
            f"struct({presence_flags}) AS file_has",
            f"{_build_reject_prefilter(feed, dtypes)} AS in_doubt",
            *(
                build_cast_sql(field, dtypes.get(field.name, NULL_DTYPE))
                for field in feed.raw_schema
            ),
        )

    def _read(
        self, schema: StructType, paths: list[str], exact_case: bool
    ) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        # A scan keeps the case sensitivity of the session that created it, wherever it runs later.
        session = self.spark.newSession() if exact_case else self.spark
        if exact_case:
            session.conf.set("spark.sql.caseSensitive", "true")
        with batched_listing(session):
            return session.read.load(paths, "parquet", schema, **_EXACT_PATH_OPTIONS)


def _build_reject_prefilter(feed: Feed, dtypes: Mapping[str, str]) -> str:
    """Build a SQL predicate that matches every row that might be rejected.

    The predicate uses the file's native column types so it can be pushed down to Parquet
    statistics. The scan for rejected rows then skips a clean file after reading its footer.
    """
    timestamp_columns = [
        name for name in ("ingestion_ts", "timestamp") if name in dtypes
    ]
    integer_columns = [name for name in feed.columns_of(INTEGER) if name in dtypes]
    if any(
        dtypes[name] in (NULL_DTYPE, "string")
        for name in timestamp_columns + integer_columns
    ):
        return "true"
    predicates = [f"`{name}` IS NULL" for name in timestamp_columns]
    predicates += [
        f"`{name}` NOT BETWEEN -{SAFE_INT_BOUND} AND {SAFE_INT_BOUND}"
        for name in integer_columns
    ]
    return " OR ".join(predicates) or "false"

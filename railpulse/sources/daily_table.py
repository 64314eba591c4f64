"""A date-partitioned Parquet table with crash-safe writes.

Spark's append duplicates rows on retry, and an interrupted overwrite can lose a partition.
Each change is therefore fully staged, recorded in a manifest, and then moved into the table.
The next writer completes any recorded but unapplied change. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import DateType, StructField, StructType

from railpulse.feeds import Feed
from railpulse.folders import Folder, Journal, ManagedFolder, read_parquet
from railpulse.functions.times import ingestion_date
from railpulse.operators.frames import create_empty_df
from railpulse.operators.sizing import (
    FEWEST_TASKS,
    MOST_TASKS,
    estimate_size,
    estimate_num_partitions,
    num_partitions_for_bytes,
)
from railpulse.session import MICROSECOND_TIMESTAMP_CONF, session_options

PARTITION_COLUMN = "ingestion_date"

# Ten million trip updates make a file of about 150 MB.
ROWS_PER_TASK = 5_000_000
MAX_ROWS_PER_FILE = 20_000_000

_NOTE, _EMPTIED = "change.json", "emptied"
_REWRITE_PREFIX = "rewrite-"
_STATIC_OVERWRITE_CONF = {"spark.sql.sources.partitionOverwriteMode": "static"}
_CATALOG_COMMENT = "Written by railpulse to "


def is_rewrite_since(file_name: Column, change_number: int) -> Column:
    """Check whether a file comes from a rewrite of existing rows at or after `change_number`."""
    return file_name.startswith(_REWRITE_PREFIX) & (
        file_name >= f"{_REWRITE_PREFIX}{change_number:09d}"
    )


class DailyTable:
    """A table partitioned by UTC ingestion date, with each file sorted by `sort_columns`.

    `log` holds a manifest per committed change: the partitions it `replaced` and `filled`, and
    whether it `corrects` rows. Summaries and live tables use it to refresh incrementally.
    """

    def __init__(self, folder: Folder, schema: StructType, sort_columns: Sequence[str]):
        self.spark = folder.spark
        self.folder = folder
        self.log = Journal(folder / "_log")
        data_fields = [field for field in schema if field.name != PARTITION_COLUMN]
        self.schema = StructType(
            [*data_fields, StructField(PARTITION_COLUMN, DateType())]
        )
        self._order = [PARTITION_COLUMN, *sort_columns]

    @classmethod
    def of_feed(cls, folder: Folder, feed: Feed) -> DailyTable:
        return cls(folder, feed.schema, feed.sort_columns)

    def days(self) -> list[date]:
        return _parse_partition_dates(self.folder.names())

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only `days` without listing files in other partitions."""
        stored_days = set(self.days())
        selected_days = sorted(stored_days if days is None else stored_days & set(days))
        paths = [_partition_folder(self.folder, day) for day in selected_days]
        return read_parquet(self.spark, self.schema, paths, basePath=self.folder.uri)

    def clustered(
        self,
        df: DataFrame,
        at_most: int | None = None,
        fewest_tasks: int = FEWEST_TASKS,
    ) -> DataFrame:
        """Range-partition rows for writing, so a large day gets many files with few routes each.

        By default, partitions are sized by estimated bytes, regardless of row count or width. Given
        the row count bound `at_most`, each task gets `ROWS_PER_TASK` instead, for large files. The
        input partition ID breaks ties, so duplicates stay as distributed as they were when read.
        """
        if at_most is None:
            num_partitions = estimate_num_partitions(df, fewest_tasks)
        else:
            num_partitions = min(
                max(at_most // ROWS_PER_TASK, fewest_tasks), MOST_TASKS
            )
        return self._with_day(df).repartitionByRange(
            num_partitions, *self._order, spark_partition_id()
        )

    def gathered(self, df: DataFrame, fewest_tasks: int = FEWEST_TASKS) -> DataFrame:
        """Range-partition like `clustered`, but co-locate duplicates and keep extra columns.

        Grouping the result by all of the table's columns needs no additional shuffle.
        """
        other_columns = [
            name for name in self.schema.fieldNames() if name not in self._order
        ]
        dated_df = df.withColumn(PARTITION_COLUMN, ingestion_date())
        _, size_bytes = estimate_size(dated_df)
        # Each task buffers its rows twice: once for the aggregation and once for the sort.
        num_partitions = num_partitions_for_bytes(2 * size_bytes, fewest_tasks)
        return dated_df.repartitionByRange(num_partitions, *self._order, *other_columns)

    def append(self, df: DataFrame, change_id: str | None = None) -> None:
        """Append rows. This is a no-op if `change_id` has already been applied.

        Each task writes a file per day it holds, so repartition multi-day input with `clustered`.
        """
        self.rewrite([], lambda _: df, change_id, corrects=False)

    def rewrite(
        self,
        days: Iterable[date],
        transform: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
        corrects: bool = True,
    ) -> None:
        """Overwrite only the partitions for `days` with the result of applying `transform` to them.

        The result is written once, without repartitioning. Pass `corrects=False` for changes that
        only reorganize or expire rows, such as compaction or retention.
        """
        self.recover()
        if change_id and self.has_applied(change_id):
            return
        replaced_days = set(days) & set(self.days())
        df = self._with_day(transform(self.read(replaced_days)))
        change_folder = ManagedFolder(self.folder / "_changes", "change")
        change_number = len(self.log)
        try:
            written_days = self._write(df, change_folder / "rows")
        except Exception:
            change_folder.remove()
            raise
        for day in written_days if replaced_days else ():
            partition = _partition_folder(change_folder / "rows", day)
            for name in partition.names():
                (partition / name).move_to(
                    partition / f"{_REWRITE_PREFIX}{change_number:09d}-{name}"
                )
        manifest = {
            "id": change_id or change_folder.name,
            "number": change_number,
            "replaced": sorted(map(str, replaced_days)),
            "filled": sorted(map(str, written_days)),
            "corrects": corrects and bool(replaced_days),
        }
        change_folder.write_text(_NOTE, json.dumps(manifest))
        self._apply(change_folder, manifest)
        change_folder.remove()

    def has_applied(self, change_id: str) -> bool:
        return (self.folder / f"_applied/{change_id}").exists()

    def changes_since(self, number: int) -> list[dict]:
        """Return the manifests from change `number` onward, including any pending change."""
        pending = [manifest for _, manifest in self._unfinished()]
        return self.log.since(number) + pending

    def recover(self) -> None:
        """Apply any pending changes left by an interrupted writer."""
        self.folder.claim()
        for change_folder, manifest in self._unfinished():
            self._apply(change_folder, manifest)

    def abandoned(self) -> list[DailyTable]:
        """Return the staged data that interrupted writers left without a manifest, as tables."""
        staging_folders = [
            folder / "rows"
            for folder in self._changes()
            if not (folder / _NOTE).exists()
        ]
        tables = [
            DailyTable(folder, self.schema, self._order[1:])
            for folder in staging_folders
        ]
        return [
            orphan
            for t in tables
            if t.folder.is_claimed()
            for orphan in (t, *t.abandoned())
        ]

    def register(self, name: str) -> None:
        """Register the table in the catalog as `name` and sync its current partitions.

        The table is external, so dropping it does not delete the files.
        """
        catalog = self.spark.catalog
        comment = f"{_CATALOG_COMMENT}{self.folder.claim()}"
        existing_comment = (
            catalog.getTable(name).description if catalog.tableExists(name) else comment
        )
        if existing_comment != comment:
            if not (existing_comment or "").startswith(_CATALOG_COMMENT):
                raise FileExistsError(
                    f"the name {name} is taken by somebody else's table"
                )
            self.spark.sql("DROP TABLE IDENTIFIER(?)", [name])
        self._create(name, self.folder)
        partition_rows = self.spark.sql(
            "SHOW PARTITIONS IDENTIFIER(?)", [name]
        ).collect()
        catalog_days = set(_parse_partition_dates(row[0] for row in partition_rows))
        stored_days = set(self.days())
        for action, separator, days in (
            ("ADD", " ", stored_days - catalog_days),
            ("DROP", ",", catalog_days - stored_days),
        ):
            if days:
                partition_specs = separator.join(map(_partition_spec, days))
                self.spark.sql(
                    f"ALTER TABLE IDENTIFIER(?) {action} {partition_specs}", [name]
                )
        catalog.refreshTable(name)

    def _create(self, name: str, location: Folder) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({self.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION ? COMMENT ?",
            [name, location.uri, f"{_CATALOG_COMMENT}{location}"],
        )

    def _with_day(self, df: DataFrame) -> DataFrame:
        if PARTITION_COLUMN not in df.columns:
            df = df.select("*", ingestion_date())
        return df.select(self.schema.fieldNames())

    def _write(self, df: DataFrame, folder: Folder) -> list[date]:
        writer = df.sortWithinPartitions(*self._order).write
        writer.options(maxRecordsPerFile=MAX_ROWS_PER_FILE)
        with session_options(df.sparkSession, MICROSECOND_TIMESTAMP_CONF):
            writer.parquet(folder.claim().uri, "append", partitionBy=PARTITION_COLUMN)
        return _parse_partition_dates(folder.names())

    def _changes(self) -> list[Folder]:
        changes_root = self.folder / "_changes"
        return [changes_root / name for name in changes_root.names()]

    def _unfinished(self) -> list[tuple[Folder, dict]]:
        manifest_folders = [
            folder for folder in self._changes() if (folder / _NOTE).exists()
        ]
        changes = [
            (folder, json.loads(folder.read_text(_NOTE))) for folder in manifest_folders
        ]
        return [
            (folder, manifest)
            for folder, manifest in changes
            if not self.has_applied(manifest["id"])
        ]

    def _apply(self, change_folder: Folder, manifest: dict) -> None:
        """Commit a staged change. Every step is idempotent, so it is safe to retry."""
        if manifest["replaced"] and not (change_folder / _EMPTIED).exists():
            self._empty([date.fromisoformat(day) for day in manifest["replaced"]])
            change_folder.touch(_EMPTIED)
        staging_folder = change_folder / "rows"
        for day in _parse_partition_dates(staging_folder.names()):
            self._move_in(staging_folder, day)
        if len(self.log) == manifest["number"]:
            self.log.append(manifest)
        (self.folder / "_applied").touch(manifest["id"])

    def _move_in(self, staging_folder: Folder, day: date) -> None:
        source = _partition_folder(staging_folder, day)
        target = _partition_folder(self.folder, day)
        if not target.exists():
            source.move_to(target)
            return
        for file_name in source.names():
            (source / file_name).move_to(target / file_name)

    def _empty(self, days: Collection[date]) -> None:
        """Delete partitions with a single empty overwrite of a temporary table over just `days`."""
        temp_table = f"railpulse_{uuid.uuid4().hex}"
        temp_folder = ManagedFolder(self.folder / "_changes", "days")
        self._create(temp_table, temp_folder)
        try:
            partition_specs = " ".join(
                f"{_partition_spec(day)} LOCATION ?" for day in days
            )
            locations = [_partition_folder(self.folder, day).uri for day in days]
            self.spark.sql(f"ALTER TABLE {temp_table} ADD {partition_specs}", locations)
            with session_options(self.spark, _STATIC_OVERWRITE_CONF):
                create_empty_df(self.spark, self.schema).write.insertInto(
                    temp_table, overwrite=True
                )
        finally:
            self.spark.sql(f"DROP TABLE {temp_table}")
            temp_folder.remove()
        if set(days) & set(self.days()):
            raise OSError(f"could not empty all the days to replace in {self.folder}")


def _partition_folder(table: Folder, day: date) -> Folder:
    return table / f"{PARTITION_COLUMN}={day}"


def _partition_spec(day: date) -> str:
    return f"PARTITION ({PARTITION_COLUMN} = '{day}')"


def _parse_partition_dates(folder_names: Iterable[str]) -> list[date]:
    parts = (name.partition("=") for name in folder_names)
    return [
        date.fromisoformat(day)
        for column, _, day in parts
        if column == PARTITION_COLUMN
    ]

"""A merge-on-read table with one row per key, where an upsert writes only the changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, LongType, StructType

from railpulse.feeds import build_schema
from railpulse.folders import Folder, ManagedFolder, read_parquet
from railpulse.operators.ordered import Combiners, build_aggregations, max_row_per_key
from railpulse.session import MICROSECOND_TIMESTAMP_CONF, session_options

# Number of folders merged into one at each level of tiered compaction.
COMPACTION_FACTOR = 8
_SPANS = [COMPACTION_FACTOR**level for level in range(8)]


class KeyedTable:
    """A table with one numbered batch folder per upsert. Reads return the latest row per key.

    Keys such as trips and alerts are scattered over the whole table, so rewriting their partitions
    would rewrite nearly everything each time. With `combiners`, a key's rows are aggregated
    rather than replaced.

    Batches are numbered consecutively from 0. Older ones are compacted as the table grows,
    so a read opens a logarithmic number of folders and lists none of the others.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        combiners: Combiners | None = None,
    ):
        self.folder = folder
        self.keys = list(keys)
        self.columns = schema.fieldNames()
        self._combiners = combiners
        self._schema = StructType(
            [*schema, *build_schema(batch=LongType(), is_live=BooleanType())]
        )

    def next_batch(self) -> int:
        return max((batches.stop for batches in self._in_use()), default=0)

    def upsert(
        self, df: DataFrame, batch: int, deleting: DataFrame | None = None
    ) -> None:
        """Delete the keys in `deleting`, then upsert `df`. Replaying a batch is idempotent."""
        if batch > self.next_batch():
            raise ValueError(f"{self.folder} lacks the batch before {batch}")
        changes = self._as_changes(df, batch, is_live=True)
        if deleting is not None:
            changes = changes.union(self._as_changes(deleting, batch, is_live=False))
        self._publish(changes, _batch_folder_name(range(batch, batch + 1)))
        # Exclude the new batch from compaction, because a stream may still need to replay it.
        for span in _SPANS[1:]:
            if batch and batch % span == 0:
                self._fold(range(batch - span, batch))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state `before` a batch that is being replayed."""
        return self.resolve(self.changes(before))

    def last_batch(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch folder, for jobs that write all keys in every batch."""
        return self.resolve(self._read(self._in_use(before)[-1:]))

    def changes(self, before: int | None = None) -> DataFrame:
        """Read the change records with their `batch`. Tombstones have `is_live` set to false."""
        return self._read(self._in_use(before))

    def resolve(self, changes: DataFrame) -> DataFrame:
        """Merge change records into the resulting table state."""
        if self._combiners:
            return (
                changes.groupBy(self.keys)
                .agg(*build_aggregations(self._combiners))
                .select(self.columns)
            )
        return self._folded(changes).filter("is_live").select(self.columns)

    def unused(self) -> list[Folder]:
        """List the folders superseded by compaction. They are retained for in-flight queries."""
        folder_names = {
            name for name in self.folder.names() if name.startswith("batch")
        }
        return [
            self.folder / name
            for name in sorted(
                folder_names - set(map(_batch_folder_name, self._in_use()))
            )
        ]

    def _fold(self, batches: range) -> None:
        input_ranges = [r for r in self._in_use(batches.stop) if r.start in batches]
        if len(input_ranges) > 1:
            self._publish(
                self._folded(self._read(input_ranges)), _batch_folder_name(batches)
            )

    def _folded(self, changes: DataFrame) -> DataFrame:
        """Compact changes to one record per key, keeping tombstones to mask older rows."""
        if self._combiners:
            aggregations = build_aggregations(
                {**self._combiners, "batch": F.max, "is_live": F.max}
            )
            compacted_df = changes.groupBy(self.keys).agg(*aggregations)
        else:
            value_columns = [name for name in self.columns if name not in self.keys]
            compacted_df = max_row_per_key(
                changes, self.keys, ["batch", "is_live", *value_columns]
            )
        return compacted_df.select(self._schema.fieldNames())

    def _in_use(self, before: int | None = None) -> list[range]:
        """Return contiguous stored batch ranges from batch 0, preferring the most compacted."""
        active_ranges: list[range] = []
        while True:
            start = active_ranges[-1].stop if active_ranges else 0
            candidates = [
                range(start, start + n) for n in reversed(_SPANS) if start % n == 0
            ]
            eligible = (r for r in candidates if before is None or r.stop <= before)
            stored_range = next(
                (r for r in eligible if (self.folder / _batch_folder_name(r)).exists()),
                None,
            )
            if stored_range is None:
                return active_ranges
            active_ranges.append(stored_range)

    def _read(self, batch_ranges: list[range]) -> DataFrame:
        folders = [self.folder / _batch_folder_name(r) for r in batch_ranges]
        return read_parquet(self.folder.spark, self._schema, folders)

    def _as_changes(self, df: DataFrame, batch: int, is_live: bool) -> DataFrame:
        metadata_columns = {"batch": lit(batch).cast("long"), "is_live": lit(is_live)}
        return df.select(self.columns).withColumns(metadata_columns)

    def _publish(self, changes: DataFrame, name: str) -> None:
        """Stage changes and publish them with a single rename, unless the target exists."""
        target = self.folder.claim() / name
        staging_folder = ManagedFolder(self.folder, "draft")
        try:
            # Write even if the target exists: a stream commits its state as its rows are consumed.
            with session_options(changes.sparkSession, MICROSECOND_TIMESTAMP_CONF):
                changes.write.parquet(staging_folder.uri, "append")
            if not target.exists():
                staging_folder.move_to(target)
        finally:
            staging_folder.remove()


def _batch_folder_name(batches: range) -> str:
    return (
        f"batch-{batches[0]}"
        if len(batches) == 1
        else f"batches-{batches[0]}-{batches[-1]}"
    )

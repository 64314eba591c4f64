"""Detect skewed keys so that only those keys incur the cost of skew handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from railpulse.operators.joins import fits_broadcast, with_join_hint
from railpulse.scratch import materialize

# Detection is guaranteed for keys with at least this many rows and over 0.1% of all rows. The
# sketch's error grows with table size, so a key with a smaller share may end up in a single task.
CROWDED_FROM_ROWS = 100_000
MAX_FREQUENT_KEYS = 1000


class SkewAwareLookup:
    """The smaller side of a join on `keys`, broadcast or salted to handle skew.

    `table` is broadcast if it fits the limits. Otherwise, skewed keys are detected with a sketch of
    the materialized `probe_df`. Rows with those keys are salted, with one salt value per shuffle
    partition, and matching lookup rows are replicated for each. The result is the same either way.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        probe_df: DataFrame,
        at_most: int | None = None,
    ):
        self._keys, self._parts = list(keys), None
        if fits_broadcast(table, at_most):
            self._table = broadcast(table)
            return
        if skewed_hashes := _find_skewed_key_hashes(probe_df, keys):
            # Equal numbers of different widths match in a join but hash differently.
            cast_keys = (
                col(key).try_cast(dtype) for key, dtype in probe_df.select(*keys).dtypes
            )
            num_partitions = int(
                table.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            self._parts = when(
                xxhash64(*cast_keys).isin(skewed_hashes), num_partitions
            ).otherwise(1)
            table = table.withColumn(
                "_part", explode(sequence(lit(0), self._parts - 1))
            )
        self._table = table.hint("merge")

    def join(self, df: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Run an inner or any left join. The salt column `spread_by` should vary within a key."""
        if self._parts is None:
            return df.join(self._table, self._keys, how)
        salted_df = df.withColumn("_part", pmod(F.hash(spread_by), self._parts))
        return salted_df.join(self._table, [*self._keys, "_part"], how).drop("_part")


def with_group_max(
    df: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add each group's maximum `value` as column `name`. Keys must not be null.

    Non-skewed groups use a window, which takes one shuffle. Skewed groups, detected by a sketch,
    are joined to their aggregate instead to avoid shuffling their rows. The sketch only selects
    the strategy; the result is exact either way.
    """
    window_max = F.max(value).over(Window.partitionBy(*keys))
    skewed_hashes = _find_skewed_key_hashes(df, keys)
    if not skewed_hashes:
        return df.withColumn(name, window_max)
    is_skewed = xxhash64(*keys).isin(skewed_hashes)
    max_df = df.filter(is_skewed).groupBy(*keys).agg(F.max(value).alias(name))
    joined_df = df.filter(is_skewed).join(
        with_join_hint(materialize(max_df, "maxima")), list(keys)
    )
    return df.filter(~is_skewed).withColumn(name, window_max).unionByName(joined_df)


def has_skewed_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check for skewed keys with a single-pass sketch that does not shuffle the rows."""
    return bool(_find_skewed_key_hashes(df, keys))


def _find_skewed_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    top_k = call_function("approx_top_k", xxhash64(*keys), lit(MAX_FREQUENT_KEYS))
    return [
        key_hash
        for key_hash, count in df.agg(top_k).first()[0]
        if count >= CROWDED_FROM_ROWS
    ]

"""Order-dependent operators that avoid sorting all of a key's rows in one task.

A plain window sends every row of a key, or of the table, to a single task. These operators split
each key into blocks using an expression that increases with the sort order. One window runs within
each block, and another over the boundary rows (the first and last of each block). The sort order
must be unique within a key. Blocks add shuffles, so pass `block=None` for keys known to be small.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from railpulse.functions.times import MICROS_PER_HOUR, micros_between, time_bucket
from railpulse.scratch import materialize

# Aggregate function per column. Each must be safe to reapply to partial results, like sum or max.
Combiners = Mapping[str, Callable[[str], Column]]

# Gives a few dozen polls per block and about 3,000 boundary rows per year.
TIME_BLOCK = 6 * MICROS_PER_HOUR

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def build_aggregations(combiners: Combiners) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in combiners.items()]


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_cols: Sequence[str],
    *agg_exprs: Column,
) -> DataFrame:
    """Return the `order_cols` of the last row per key, sorting by those columns with nulls first.

    Partial aggregation means each task shuffles only one row per key. The aggregate sorts by the
    keys, so it is fastest with the highest-cardinality key first.
    """
    aggregated_df = df.groupBy(*keys).agg(
        F.max(struct(*order_cols)).alias("_row"), *agg_exprs
    )
    return aggregated_df.select("*", "_row.*").drop("_row")


def cumulative_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Build a histogram per key, with `count`, `count_up_to` and `count_all` per distinct value.

    For 32-bit values, no window partition exceeds 65,536 rows.
    """
    counts_df = df.groupBy(*keys, value_col).agg(F.sum(weight or lit(1)).alias("count"))
    return running_count(
        counts_df,
        keys,
        value_col,
        shiftright(value_col, 16),
        weight="count",
        tasks=tasks,
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate `cumulative_counts` to the exact value at rank ceiling(percent * n / 100)."""
    return F.min(
        when(col("count_up_to") * 100 >= col("count_all") * percent, col(value_col))
    )


def number_rows(df: DataFrame, order_col: str, position: str, total: str) -> DataFrame:
    """Add a global 1-based row number, ordered by a unique column, and the total row count.

    Rows are numbered within range partitions, then offset by the sizes of the preceding
    partitions. Materializing the partitions keeps the numbering stable across task retries.
    """
    sorted_df = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    sorted_df = materialize(
        sorted_df.withColumn("_id", monotonically_increasing_id()), "numbered"
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate((sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=1)
    )
    row_index = col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumns(
        {
            position: lit(offsets)[partition_id] + row_index,
            total: lit(sum(sizes.values())).cast("long"),
        }
    ).drop("_id")


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column | None,
    weight: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add running (`count_up_to`) and total (`count_all`) row counts per key, optionally weighted.

    Counts are computed per block, accumulated over each block's last row, then propagated back to
    the blocks. `tasks` sets the partition count for each window and defaults to the session's.
    """

    def maybe_repartition(input_df: DataFrame, *extra_keys: str) -> DataFrame:
        return input_df.repartition(tasks, *keys, *extra_keys) if tasks else input_df

    count = F.sum(weight or lit(1))
    if block is None:
        window = Window.partitionBy(*keys).orderBy(order_col)
        count_exprs = {
            "count_up_to": count.over(window),
            "count_all": count.over(_unbounded_window(window)),
        }
        return maybe_repartition(df).withColumns(count_exprs)

    block_window, boundary_window = _block_windows(keys, order_col)
    is_block_end = isnull("_inner")
    block_exprs = {
        "count_up_to": count.over(block_window),
        "_inner": when(lead(order_col).over(block_window).isNotNull(), col("_block")),
    }
    boundary_exprs = {
        "_below": when(
            is_block_end,
            F.sum("count_up_to").over(boundary_window) - col("count_up_to"),
        ),
        "count_all": when(
            is_block_end, F.sum("count_up_to").over(_unbounded_window(boundary_window))
        ),
    }
    final_exprs = {
        "count_up_to": col("count_up_to")
        + F.max("_below").over(_unbounded_window(block_window)),
        "count_all": F.max("count_all").over(_unbounded_window(block_window)),
    }
    df = maybe_repartition(df.withColumn("_block", block), "_block").withColumns(
        block_exprs
    )
    df = maybe_repartition(df, "_inner").withColumns(boundary_exprs)
    return (
        maybe_repartition(df, "_block")
        .withColumns(final_exprs)
        .drop("_block", "_inner", "_below")
    )


def with_next_value(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    block: Column | None,
) -> DataFrame:
    """Add a `next` column holding `value_col` from the following row of the same key."""
    if block is None:
        return df.withColumn(
            "next", lead(value_col).over(Window.partitionBy(*keys).orderBy(order_col))
        )
    block_window, boundary_window = _block_windows(keys, order_col)
    return (
        _mark_inner_rows(df.withColumn("_block", block), keys, order_col)
        .withColumn("next", lead(value_col).over(block_window))
        .withColumn("next", coalesce("next", lead(value_col).over(boundary_window)))
        .drop("_block", "_inner")
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    block: Column | None,
) -> DataFrame:
    """Replace `value_col` with its running maximum per key.

    The maximum is computed within blocks, then across boundary rows, then within blocks again.
    """
    if block is None:
        return df.withColumn(
            value_col,
            F.max(value_col).over(Window.partitionBy(*keys).orderBy(order_col)),
        )
    df = _mark_inner_rows(df.withColumn("_block", block), keys, order_col)
    block_window, boundary_window = _block_windows(keys, order_col)
    for window in (block_window, boundary_window, block_window):
        df = df.withColumn(value_col, F.max(value_col).over(window))
    return df.drop("_block", "_inner")


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    block: Column | None,
    combiners: Combiners,
    state: str | None = None,
    max_gap: int | None = None,
) -> DataFrame:
    """Merge consecutive rows per key into sessions, from the earliest `start` to the latest `end`.

    A change of `state`, or a gap of over `max_gap` microseconds, starts a new session. Blocks are
    sessionized independently, then adjacent sessions are merged across block boundaries.
    """
    combiners = {
        start: F.min,
        end: F.max,
        **({state: first} if state else {}),
        **combiners,
    }

    def merge_sessions(
        sessions_df: DataFrame, *extra_keys: str, across_blocks: bool = False
    ) -> DataFrame:
        window = Window.partitionBy(*keys, *extra_keys).orderBy(start)
        is_same_session = lit(True)
        if state:
            is_same_session &= lag(state).over(window).eqNullSafe(col(state))
        if max_gap is not None:
            is_same_session &= micros_between(lag(end).over(window), start) <= max_gap
        if across_blocks:
            is_same_session &= lag("_block").over(window) != col("_block")
        return (
            sessions_df.withColumn("_opens", when(is_same_session, 0).otherwise(1))
            .withColumn("_spell", F.sum("_opens").over(window))
            .groupBy(*keys, *extra_keys, "_spell")
            .agg(*build_aggregations(combiners))
        )

    if block is None:
        return merge_sessions(df).drop("_spell")
    block_sessions_df = merge_sessions(df.withColumn("_block", block), "_block")
    block_sessions_df = _mark_inner_rows(block_sessions_df, keys, start)
    return merge_sessions(block_sessions_df, "_inner", across_blocks=True).drop(
        "_inner", "_spell"
    )


def time_block(time: str) -> Column:
    return time_bucket(time, TIME_BLOCK)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _block_windows(
    keys: Sequence[str], order_col: str
) -> tuple[WindowSpec, WindowSpec]:
    """Return a window over each `_block` of a key and a window over all its boundary rows."""
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    boundary_window = Window.partitionBy(*keys, "_inner").orderBy(order_col)
    return block_window, boundary_window


def _mark_inner_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Set `_inner` to `_block` for interior rows and to null for a block's first and last rows."""
    block_window, _ = _block_windows(keys, order_col)
    is_inner = (
        lag(order_col).over(block_window).isNotNull()
        & lead(order_col).over(block_window).isNotNull()
    )
    return df.withColumn("_inner", when(is_inner, col("_block")))

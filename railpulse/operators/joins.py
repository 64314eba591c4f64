"""Choose a join strategy from measured data size rather than optimizer estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from railpulse.operators.sizing import estimate_size

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 << 20


def with_join_hint(df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a hint to the smaller side of a join: broadcast if it fits, otherwise sort-merge.

    If the other side may have skewed join keys, use `crowded.SkewAwareLookup` instead.
    """
    return broadcast(df) if fits_broadcast(df, at_most) else df.hint("merge")


def fits_broadcast(df: DataFrame, at_most: int | None = None) -> bool:
    """Check whether a DataFrame is within the broadcast row and byte limits.

    Measuring takes a full scan, so `df` should be materialized or cheap to compute. For narrow rows
    of ids and numbers, pass an upper bound on the row count as `at_most` to skip the scan.
    """
    if at_most is not None:
        return at_most <= BROADCAST_ROWS
    num_rows, size_bytes = estimate_size(df)
    return num_rows <= BROADCAST_ROWS and size_bytes <= BROADCAST_BYTES

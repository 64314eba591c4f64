"""Estimate DataFrame sizes to scale the partition count while keeping partition size stable."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# Target input per sort or aggregation task: just over 1M trip updates, or a quarter as many alerts.
BYTES_PER_TASK = 128 << 20
FEWEST_TASKS, MOST_TASKS = 8, 50_000

_FIELD_BYTES = 8


def estimate_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and approximate in-memory size in bytes, using a single pass."""
    row_sizes_df = df.select(struct("*").alias("row")).select(
        _estimate_value_bytes(col("row"), df.schema)
    )
    num_rows, size = row_sizes_df.toDF("width").agg(count("*"), F.sum("width")).first()
    return num_rows, size or 0


def estimate_num_partitions(df: DataFrame, min_partitions: int = FEWEST_TASKS) -> int:
    """Estimate the shuffle partition count. `df` should be materialized or cheap to compute."""
    _, size = estimate_size(df)
    return num_partitions_for_bytes(size, min_partitions)


def num_partitions_for_bytes(size: int, min_partitions: int = FEWEST_TASKS) -> int:
    return min(max(ceil(size / BYTES_PER_TASK), min_partitions), MOST_TASKS)


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size as one 8-byte word plus any variable-length or nested data."""
    base_bytes = lit(_FIELD_BYTES).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        return base_bytes + zeroifnull(octet_length(value))
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            base_bytes,
        )
    if isinstance(kind, ArrayType):
        total = aggregate(
            value,
            base_bytes,
            lambda size, item: size + _estimate_value_bytes(item, kind.elementType),
        )
        return coalesce(total, base_bytes)
    return base_bytes

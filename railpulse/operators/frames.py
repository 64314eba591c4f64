"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def with_label_columns(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal string columns that identify each row's source after a union."""
    return df.select(*(lit(label).alias(name) for name, label in labels.items()), "*")


def with_placeholder_row(df: DataFrame, **keys: object) -> DataFrame:
    """Append a row that is null except for `keys`, so that their group exists even without data."""
    placeholder_df = df.sparkSession.range(1, numPartitions=1)
    placeholder_df = placeholder_df.select(
        [lit(value).alias(name) for name, value in keys.items()]
    )
    return df.unionByName(placeholder_df, allowMissingColumns=True)

"""What the corpus operators share on Spark's side: stored steps, salted joins, dropping rows."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from railpulse.folders import escape_glob, read_parquet
from railpulse.operators.joins import with_join_hint
from railpulse.scratch import materialize, create_scratch_folder, scratch_scope
from railpulse.session import session_options

# A group is cut into parts of at least this many rows, and at most this many groups are cut.
MIN_ROWS_PER_SALT = 256
MAX_SALTED_GROUPS = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def text_or_empty() -> Column:
    """A document's text, with null as the empty text."""
    return coalesce(col("text"), lit(""))


def in_fold(fold: int, folds: int) -> Column:
    """Whether the checksum of `doc_id` leaves this remainder. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def row_key() -> Column:
    """Tells apart the rows that share an id, unless their texts are the same too."""
    return xxhash64("doc_id", text_or_empty())


def unique_column_name(frame: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name = f"_{name}"
    return name


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within a block, have Spark drop the shuffle files of each action as soon as it has ended."""
    option = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_options(spark, {option: "true"})


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run an operator on a frame at once, keep its result in shared storage and free its steps."""

    @wraps(operator)
    def run(frame: DataFrame, *args: object, **options: object) -> DataFrame:
        spark = frame.sparkSession
        folder = create_scratch_folder(spark, operator.__name__.strip("_"))
        with scratch_scope(), eager_shuffle_cleanup(spark):
            result = operator(frame, *args, **options)
            result.write.mode("append").parquet(folder.uri)
        # Spark lets go of a step's broadcasts only after a collection has found them unused.
        spark._jvm.System.gc()
        return read_parquet(spark, result.schema, [folder])

    return run


def join_skewed_groups(
    rows: DataFrame, groups: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join rows to the one row of their group, without bringing a large group into one task."""
    salted, repeated = salt_groups(rows, groups, key, spread_by)
    return salted.join(repeated, [key, "_salt"]).drop("_salt")


def salt_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    spread_by: str,
    min_part: int = MIN_ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Cut the rows of large groups into parts by a `_salt`, and repeat each group for its parts.

    `groups` is a stored frame with the `key` and a `group_size`. A group is large if it holds more
    than a fixed share of the rows, which bounds the list of large groups that is broadcast.
    """
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    part_rows = max(min_part, total // MAX_SALTED_GROUPS + 1)
    parts = ceil(col("group_size") / part_rows)
    large = groups.filter(col("group_size") > part_rows).select(
        key, parts.alias("_parts")
    )
    salt = pmod(xxhash64(spread_by), coalesce("_parts", lit(1)))
    salted = rows.join(broadcast(large), key, "left").withColumn("_salt", salt)
    repeated = groups.withColumn("_salt", explode(sequence(lit(0), parts - 1)))
    return salted.drop("_parts"), repeated


def filter_by_keep_flags(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose mark (`doc_id`, `row_key`, `kept`) says so.

    Of rows that agree in id and text, one stays if any of their marks is kept. While the losers
    are few enough to broadcast, no text is shuffled.
    """
    ids, keys, spared = (
        unique_column_name(docs, name) for name in ("loser", "loser_key", "spared")
    )
    outcomes = marks.groupBy(col("doc_id").alias(ids), col("row_key").alias(keys)).agg(
        bool_or("kept").alias(spared), bool_and("kept").alias("untouched")
    )
    losers = materialize(outcomes.filter("NOT untouched").drop("untouched"), "losers")
    n_losers, n_spared = losers.agg(count("*"), count_if(spared)).first()
    same = col("doc_id").eqNullSafe(col(ids)) & (row_key() == col(keys))
    kept = docs.join(with_join_hint(losers, n_losers), same, "left_anti")
    if not n_spared:
        return kept
    repeats = docs.join(with_join_hint(losers.filter(spared), n_spared), same)
    return kept.union(repeats.dropDuplicates([ids, keys]).drop(ids, keys, spared))

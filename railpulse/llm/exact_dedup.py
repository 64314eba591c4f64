"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Candidates are narrowed down by text length, then by a hash of the text prefix. Only the remaining
candidates have their full text hashed. Text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from railpulse.llm.corpus import (
    join_skewed_groups,
    filter_by_keep_flags,
    row_key,
    stores_result,
    text_or_empty,
)
from railpulse.operators.crowded import SkewAwareLookup
from railpulse.scratch import materialize

PREFIX_CHARS = 256
# Candidate groups are broadcast to the scan as a Bloom filter of at most this many 64-bit words.
BLOOM_FILTER_WORDS = 1 << 20


@stores_result
def find_copies(
    docs: DataFrame,
    carry: Mapping[str, Column] | None = None,
    prefix_chars: int = PREFIX_CHARS,
    sieve_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Flag exact duplicates, returning one row per input row.

    The output has `doc_id`, `keep_id`, `group_size` and `kept`, followed by the passthrough columns
    in `carry`. Other input columns are ignored, and empty input yields empty output.

    Texts must be identical to match, with null treated as an empty string. Exactly one row per
    group is kept, even among identical rows: one with the largest id, with null ids ordered lowest.

    `sieve_words` sets the Bloom filter size. An undersized filter causes more texts to be hashed,
    but never changes the result.
    """
    carry = carry or {}
    df = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        octet_length(text_or_empty()).alias("length"),
        xxhash64(substring(text_or_empty(), 1, prefix_chars)).alias("prefix"),
        struct(lit(0), *(value.alias(name) for name, value in carry.items())).alias(
            "carried"
        ),
    )
    hashed = _hash_candidates(df, _find_candidate_groups(df), sieve_words)
    hashed = materialize(
        hashed.withColumn("row", monotonically_increasing_id()), "digests"
    )

    row_ref = struct("doc_id", "row")
    candidates = hashed.filter("digest IS NOT NULL")
    groups = candidates.groupBy("digest").agg(
        count("*").alias("group_size"), F.max(row_ref).alias("keeper")
    )
    candidates = join_skewed_groups(
        candidates, materialize(groups, "copies"), "digest", spread_by="row"
    )
    singletons = hashed.filter("digest IS NULL").withColumns(
        {"group_size": lit(1), "keeper": row_ref}
    )
    return candidates.unionByName(singletons).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("keeper.row")).alias("kept"),
        *(col("carried")[name].alias(name) for name in carry),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_copies` flags as kept, preserving all columns."""
    return filter_by_keep_flags(docs, find_copies(docs, carry={"row_key": row_key()}))


def _find_candidate_groups(df: DataFrame) -> DataFrame:
    """Return the combinations of `length` and `prefix` hash that occur in more than one row."""
    partition_id = spark_partition_id().alias("task")
    signatures = materialize(df.select("length", "prefix", partition_id), "outlines")
    duplicate_lengths = materialize(
        signatures.groupBy("length").count().filter("count > 1"), "lengths"
    )
    length_matches = SkewAwareLookup(duplicate_lengths, ["length"], signatures).join(
        signatures, "task", "left_semi"
    )
    return length_matches.groupBy("length", "prefix").count().filter("count > 1")


def _hash_candidates(df: DataFrame, groups: DataFrame, sieve_words: int) -> DataFrame:
    """Replace `text` with its SHA-256 `digest`, or null if the Bloom filter rules out a duplicate."""
    bit_index = pmod(xxhash64("length", "prefix"), lit(64 * sieve_words))
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bloom_filter = groups.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    digest = when(col("bits").bitwiseAND(bit_mask) != 0, unhex(sha2("text", 256)))
    joined = df.join(broadcast(bloom_filter), word_index == col("word"), "left")
    return joined.select("doc_id", "carried", digest.alias("digest"))

"""Size-aware candidate generation for the Jaccard join.

Matching sets share at least two prefix shingles. Small sets enumerate the shingle pairs in their
prefix and are joined on those pairs. Large sets scan the posting lists of their prefix shingles.
Join keys and posting lists refer to families of sets rather than individual sets, so even a very
large group of near-duplicates adds few entries to either.

This applies the method of Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees" (SIGMOD 2018), to prefixes.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, struct

from railpulse.llm.corpus import stores_result
from railpulse.scratch import materialize

# Larger sets always scan posting lists, which bounds the size of each set's pair array.
MAX_SIZE_THRESHOLD = 2048

# Candidates need a total weight of 2: one shared pair, or two shared posting lists.
_PAIR_KEYS = """flatten(transform(prefix, (x, at) -> transform(
    slice(prefix, 1, at), y -> struct(xxhash64(y, x) AS key, 2 AS weight, true AS seeks)
)))"""
_LIST_KEYS = "transform(prefix, x -> struct(x AS key, 1 AS weight, large AS seeks))"
_FAMILY_COLUMNS = ("group_size", "blocks", "all_loose", "family")


def choose_size_threshold(sets: DataFrame) -> int:
    """Return the size threshold between small and large sets that minimizes the estimated cost.

    Sets below the threshold enumerate pairs, at one key per pair. The rest scan posting lists, at
    one key per shingle plus the list entries, which are amortized across the sets in a family.
    """
    prefix_length = col("prefix_length").cast("long")
    pair_cost = prefix_length * (prefix_length - 1) / 2
    scan_cost = prefix_length + col("list_entries") / col("group_size")
    by_size = sets.filter(col("size") < MAX_SIZE_THRESHOLD).groupBy("size")
    cost_deltas = [
        (-1, 0.0),
        *sorted(by_size.agg(F.sum(pair_cost - scan_cost)).collect()),
    ]
    cumulative_costs = accumulate(delta for _, delta in cost_deltas)
    return min(zip(cumulative_costs, (size + 1 for size, _ in cost_deltas)))[1]


@stores_result
def family_pairs(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Return candidate family pairs, including self-pairs, with `a` no larger than `b`."""
    keys = sets.select(
        *_FAMILY_COLUMNS,
        F.slice("shingles", 1, col("prefix_length")).alias("prefix"),
        (col("size") >= boundary).alias("large"),
        # Add a small set to the posting lists only if it could match a large set.
        (col("size") * 100 >= boundary * percent).alias("listed"),
    ).selectExpr(
        *_FAMILY_COLUMNS,
        f"inline(concat(if(large, array(), {_PAIR_KEYS}), if(listed, {_LIST_KEYS}, array())))",
    )
    keys = keys.groupBy("key", "weight", *_FAMILY_COLUMNS).agg(
        bool_or("seeks").alias("seeks"), count("*").alias("holders")
    )
    keys = materialize(keys, "keys")
    # Count each key once per family pair. A self-pair needs at least two sets with that key.
    matches = keys.filter("seeks").alias("x").join(keys.alias("y"), ["key", "weight"])
    matches = matches.filter("NOT (x.all_loose AND y.all_loose)").filter(
        "if(x.family = y.family, x.holders > 1, x.family < y.family OR NOT y.seeks)"
    )
    families = [
        struct(*(f"{side}.{name}" for name in _FAMILY_COLUMNS)) for side in "xy"
    ]
    pairs = matches.groupBy(least(*families).alias("a"), greatest(*families).alias("b"))
    return (
        pairs.agg(F.sum("weight").alias("weight")).filter("weight >= 2").drop("weight")
    )

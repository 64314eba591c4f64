"""Verify candidate family pairs on their full shingle sets, without materializing document pairs.

Families are split into blocks of bounded size. A tile is a pair of blocks, compared with one matrix
product, and emits only its link counts and a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    collect_list,
    count,
    explode,
    greatest,
    pmod,
    size,
    struct,
    xxhash64,
)

from railpulse.llm.corpus import join_skewed_groups, salt_groups, stores_result
from railpulse.llm.shingles import find_component_roots, pairwise_intersection_sizes
from railpulse.scratch import materialize

# Approximate upper bounds on the number of sets and shingles in each block of a family.
SETS_PER_BLOCK = 256
SHINGLES_PER_BLOCK = 1 << 17
# A block that appears in more tiles than this is replicated across several tasks.
TILES_PER_PARTITION = 8


@stores_result
def cut_into_blocks(sets: DataFrame, block_sets: int) -> DataFrame:
    """Add each set's `block`, and its family's `group_size`, `blocks` and `all_loose` flag."""
    blocks_needed = greatest(
        count("*") / block_sets, F.sum(size("shingles")) / SHINGLES_PER_BLOCK
    )
    families = sets.groupBy("family").agg(
        count("*").alias("group_size"),
        ceil(blocks_needed).alias("blocks"),
        bool_and("loose").alias("all_loose"),
    )
    with_stats = join_skewed_groups(
        sets, materialize(families, "families"), "family", spread_by="set_id"
    )
    block_number = pmod(xxhash64("set_id"), "blocks").alias("number")
    return with_stats.withColumn("block", struct("family", block_number))


def all_tiles(pairs: DataFrame) -> DataFrame:
    """Pair every `block` of family `a` with every `other_block` of `b`, once per unordered pair."""
    exploded = pairs.selectExpr("a", "b", "explode(sequence(0, a.blocks - 1)) AS i")
    other_blocks_expr = "explode(sequence(if(a = b, i, 0), b.blocks - 1)) AS j"
    return _select_tile_keys(
        exploded.repartition("a", "b", "i").selectExpr("*", other_blocks_expr)
    )


def spanning_tiles(pairs: DataFrame) -> DataFrame:
    """Return one tile per block of the larger family; within a family they form a spanning tree."""
    exploded = pairs.selectExpr("a", "b", "explode(sequence(0, b.blocks - 1)) AS j")
    return _select_tile_keys(
        exploded.selectExpr("*", "if(a = b, j div 8, j % a.blocks) AS i")
    )


def _select_tile_keys(block_pairs: DataFrame) -> DataFrame:
    return block_pairs.selectExpr(
        "struct(a.family, i AS number) AS block",
        "struct(b.family, j AS number) AS other_block",
    )


@stores_result
def verify(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the sets in each tile, returning one row per tile and matched `set_id`.

    `leader` is the set's component root within the tile, and `links` counts its matching documents.
    """
    tiles = materialize(
        tiles.withColumn("lot", xxhash64("block", "other_block")), "tiles"
    )
    block_refs = tiles.select(explode(array("block", "other_block")).alias("block"))
    ref_counts = block_refs.groupBy("block").agg(count("*").alias("group_size"))
    members = collect_list(struct("set_id", "copies", "size", "shingles")).alias("sets")
    blocks = materialize(
        sets.groupBy("block").agg(members).join(ref_counts, "block"), "blocks"
    )
    other_blocks = blocks.toDF("other_block", "other_sets", "group_size")

    tiles = _join_block_sets(
        _join_block_sets(tiles, blocks, "block"), other_blocks, "other_block"
    )
    tiles = tiles.selectExpr("sets", "other_sets", "block = other_block AS diagonal")
    compare = partial(_compare_tiles, percent=percent)
    return tiles.mapInArrow(compare, "set_id long, leader long, links long")


def _join_block_sets(tiles: DataFrame, blocks: DataFrame, key: str) -> DataFrame:
    """Attach each block's sets using a salted sort-merge join with a fixed partition count.

    Tiles are small but expensive to process, so Spark must not plan this join by their byte size.
    """
    spark = tiles.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    salted, replicated = salt_groups(tiles, blocks, key, "lot", TILES_PER_PARTITION)
    joined = salted.repartition(n_partitions, key, "_salt").join(
        replicated.hint("merge"), [key, "_salt"]
    )
    return joined.drop("_salt", "group_size")


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            side
            for tile in batch.to_struct_array()
            for side in _compare_tile(tile, percent)
        ]
        if results:
            yield pa.record_batch(
                list(np.hstack(results)), names=["set_id", "leader", "links"]
            )


def _compare_tile(tile: pa.StructScalar, percent: int) -> Iterator[np.ndarray]:
    sides = tile["sets"].values, tile["other_sets"].values
    ids, doc_counts, sizes = (
        [side.field(name).to_numpy() for side in sides]
        for name in ("set_id", "copies", "size")
    )
    intersection_sizes = pairwise_intersection_sizes(
        *(side.field("shingles") for side in sides)
    )
    adjacency = 100 * intersection_sizes >= percent * (
        np.add.outer(*sizes) - intersection_sizes
    )
    adjacency &= np.not_equal.outer(*ids)
    results = list(
        zip(
            ids,
            find_component_roots(adjacency, *ids),
            (adjacency @ doc_counts[1], doc_counts[0] @ adjacency),
        )
    )
    for set_ids, roots, link_counts in (
        results[:1] if tile["diagonal"].as_py() else results
    ):
        yield np.stack([set_ids, roots, link_counts])[:, link_counts > 0]

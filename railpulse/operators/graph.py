"""Compute connected components and shortest paths by iterating joins until convergence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from railpulse.operators.crowded import SkewAwareLookup
from railpulse.operators.joins import BROADCAST_ROWS, with_join_hint
from railpulse.scratch import materialize

# Number of edge relaxation rounds between checkpoints of the distances.
HOPS_PER_CHECKPOINT = 5


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    canonical_edges = non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct(), "edges")


def _select_representatives(edges: DataFrame, seed: int | None) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, by id or, if seeded, by hash."""

    def build_sort_key(node_col: str) -> Column:
        priority = lit(0) if seed is None else xxhash64(lit(seed), node_col)
        return struct(priority.alias("chance"), col(node_col).alias("node"))

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(build_sort_key("a"), build_sort_key("b")).alias("lot"),
    )
    return endpoints.groupBy("node").agg(F.min("lot")["node"].alias("component"))


def _relabel(
    df: DataFrame, columns: list[str], labels: DataFrame, at_most: int
) -> DataFrame:
    """Replace the node ids in `columns` with their labels, leaving unlabelled nodes unchanged.

    The join may be skewed: a hub or a giant component's representative can appear in most rows.
    """
    probe_df = df.select(explode(array(*columns)).alias("_node"))
    labels = labels.select(col("node").alias("_node"), col("component").alias("_label"))
    lookup = SkewAwareLookup(labels, ["_node"], probe_df, at_most)
    df = df.withColumn("_lot", xxhash64("*"))
    for column in columns:
        labelled_df = lookup.join(df.withColumn("_node", col(column)), "_lot", "left")
        df = labelled_df.withColumn(column, coalesce("_label", column)).select(
            df.columns
        )
    return df.drop("_lot")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its connected `component`, given undirected edges (`a`, `b`).

    Nodes may have any orderable type, and a component is identified by one of its nodes. Each
    iteration contracts every node into its representative. Selecting by id collapses stars and
    cliques quickly but is slow on chains, so selection switches to hashing once the edge count fails
    to halve. That shrinks any graph by a constant factor, so the iteration count is logarithmic.
    """
    contractions: list[tuple[DataFrame, int]] = []
    edges = _deduplicate_edges(edges)
    select_by_id = True
    num_edges = edges.count()
    while num_edges:
        representatives = _select_representatives(
            edges, None if select_by_id else len(contractions)
        )
        if 2 * num_edges > BROADCAST_ROWS:
            representatives = materialize(representatives, "leaders")
        contractions.append((representatives, 2 * num_edges))
        edges = _deduplicate_edges(
            _relabel(edges, ["a", "b"], representatives, at_most=2 * num_edges)
        )
        num_edges, prev_num_edges = edges.count(), num_edges
        select_by_id = select_by_id and 2 * num_edges <= prev_num_edges

    if not contractions:
        return materialize(nodes.withColumn("component", col("node")), "components")
    # Compose the mappings in reverse, smallest first, so the full node set is processed only once.
    labels, at_most = contractions.pop()
    for prev_labels, prev_max_rows in reversed(contractions):
        labels = _relabel(prev_labels, ["component"], labels, at_most)
        at_most = prev_max_rows
    labelled_df = nodes.join(with_join_hint(labels, at_most), "node", "left")
    component = coalesce("component", "node").alias("component")
    return materialize(labelled_df.select(*nodes.columns, component), "components")


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax the outgoing edges of nodes improved in the last round, keeping each node's best path."""
    candidates_expr = """inline(array(
        struct(node, struct(cost, hops, false AS improved) AS path),
        struct(target AS node, struct(cost + link_cost AS cost, hops + 1 AS hops, improved) AS path)
    ))"""
    return (
        paths.join(edges, expr("improved AND node = source"), "left")
        .selectExpr(candidates_expr)
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min("path").alias("path"))
        .select("node", "path.*")
    )


def find_shortest_paths(edges: DataFrame, origin: str) -> DataFrame:
    """Return each `node` reachable from `origin`, its minimum `cost` and fewest `hops` at that cost.

    Edges are directed from `source` to `target` and must have a positive `link_cost`.
    """
    paths = edges.sparkSession.range(1, numPartitions=1).select(
        lit(origin).alias("node"),
        lit(0).cast("long").alias("cost"),
        lit(0).alias("hops"),
        lit(True).alias("improved"),
    )
    edges = with_join_hint(materialize(edges, "links"))
    while not paths.filter("improved").isEmpty():
        for _ in range(HOPS_PER_CHECKPOINT):
            paths = _extend_paths(paths, edges)
        paths = materialize(paths, "paths")
    return paths.drop("improved")

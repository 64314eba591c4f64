"""Exact Jaccard similarity self-join over word shingles, using the size-aware heavy-light method.

1. Group documents with identical shingle sets into equivalence classes.
2. Prune sets with too many unique shingles to reach the similarity threshold.
3. Sort each remaining set by ascending shingle frequency, so that matching sets share at least two
   shingles within short prefixes (prefix filtering).
4. Group sets into families by a representative prefix shingle. `heavy_light` generates candidate
   family pairs from subsets of the small sets and posting lists of the large ones.
5. Verify candidates against their full sets in `tiles`, then compute connected components over the
   resulting edges.

Document pairs are never materialized as rows, and exact duplicates add no comparisons. Counting
every edge in a group of near-duplicates takes work that grows with the edge count, distributed
across all tasks. Computing only the components is much cheaper, because sets already known to be
connected are not compared.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from railpulse.llm import tiles
from railpulse.llm.batches import map_texts
from railpulse.llm.corpus import (
    join_skewed_groups,
    filter_by_keep_flags,
    row_key,
    stores_result,
)
from railpulse.llm.heavy_light import choose_size_threshold, family_pairs
from railpulse.llm.shingles import SHINGLE_SET_SCHEMA, shingle_sets
from railpulse.operators.frames import union_all
from railpulse.operators.graph import connected_components
from railpulse.operators.joins import with_join_hint
from railpulse.scratch import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
# Try spanning tiles first if verifying all tiles would take over this many times more comparisons.
SPANNING_GAIN = 16

_MAX_BATCH_BYTES = 1 << 21


@stores_result
def find_near_copies(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    boundary: int | None = None,
    block_sets: int = tiles.SETS_PER_BLOCK,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicates into connected components, returning one row per input row.

    The output has `doc_id`, `n_shingles`, `component_id`, `n_links`, `kept` and `row_key`. Other
    input columns are ignored, and empty input yields empty output.

    Two rows match if their Jaccard similarity is at least `percent` percent. The component id is
    its smallest `doc_id`, with nulls last, and exactly one row with that id is flagged as `kept`.
    Text that is null or has no words yields an empty set and matches nothing. Otherwise, duplicate
    rows match each other. Shingles are compared by their 64-bit hashes.

    Sets below the size threshold `boundary` are treated as small; the default is cost-based.
    Neither it nor `block_sets` affects the result. `n_links` is omitted if `count_links` is false.
    """
    if not 50 < percent <= 100:
        raise ValueError(
            "percent must be above 50, so that linked sets share two shingles"
        )
    summaries = _summarize_shingle_sets(docs, width, percent)
    row_ref = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row", "row_key")
    non_empty_docs = summaries.filter("size > 0").select(
        "digest", "size", row_ref.alias("itself")
    )
    classes = non_empty_docs.groupBy("digest", "size").agg(
        count("*").alias("copies"), F.min("itself").alias("first")
    )
    classes = materialize(classes.withColumn("set_id", col("first.row")), "classes")

    sets = _recompute_shingle_sets(
        docs, _filter_candidate_classes(classes, summaries, percent), width
    )
    candidates = _Candidates(_ranked_sets(sets, percent), percent, boundary, block_sets)
    edges = candidates.all_links() if count_links else _find_spanning_edges(candidates)

    members = join_skewed_groups(
        non_empty_docs,
        _assign_components(classes, edges),
        "digest",
        spread_by="itself.row",
    )
    empty_docs = summaries.filter("size = 0").select(
        "size", row_ref.alias("itself"), row_ref.alias("head"), lit(0).alias("n_links")
    )
    return empty_docs.unionByName(members.select(empty_docs.columns)).select(
        "itself.doc_id",
        col("size").alias("n_shingles"),
        col("head.doc_id").alias("component_id"),
        *(["n_links"] if count_links else []),
        (col("itself.row") == col("head.row")).alias("kept"),
        "itself.row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Return one row per component found by `find_near_copies`, preserving all columns."""
    return filter_by_keep_flags(
        docs, find_near_copies(docs, width, percent, count_links=False)
    )


def _min_overlap(percent: int) -> Column:
    """Return the minimum number of shingles a set of this `size` must share with any match."""
    return expr(f"(size * {percent} + 99) div 100")


def _shingle_texts(docs: DataFrame, width: int, share: float) -> Column:
    shingle_func = partial(shingle_sets, width=width, share=share)
    return map_texts(
        docs.sparkSession,
        col("text"),
        shingle_func,
        SHINGLE_SET_SCHEMA,
        _MAX_BATCH_BYTES,
    )


def _summarize_shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Assign row ids and materialize each set's size, digest and shingle sample, without the text.

    The sample holds the shingles in a fixed part of the hash range, sized at 1.5 times the fraction
    of a set that a match may leave out. Most sets can be pruned using the sample alone.
    """
    summary = _shingle_texts(docs, width, share=1.5 * (100 - percent) / 100)
    summaries = docs.select("doc_id", row_key().alias("row_key"), summary.alias("set"))
    row_id = monotonically_increasing_id().alias("row")
    return materialize(
        summaries.select(row_id, "doc_id", "row_key", "set.*"), "summaries"
    )


def _filter_candidate_classes(
    classes: DataFrame, summaries: DataFrame, percent: int
) -> DataFrame:
    """Keep classes that can reach the minimum overlap without their unique sampled shingles."""
    sampled_shingles = summaries.select("row", explode("shingles").alias("shingle"))
    frequencies = sampled_shingles.groupBy("shingle").agg(
        count("*").alias("n"), F.max("row").alias("set_id")
    )
    unique_counts = (
        frequencies.filter("n = 1").groupBy("set_id").agg(count("*").alias("unshared"))
    )
    can_match = col("size") - zeroifnull("unshared") >= _min_overlap(percent)
    candidates = classes.join(unique_counts, "set_id", "left").filter(can_match)
    return materialize(
        candidates.select("first.row_key", "digest", "set_id", "copies"), "linkable"
    )


def _recompute_shingle_sets(
    docs: DataFrame, classes: DataFrame, width: int
) -> DataFrame:
    """Recompute shingles from each class's first document, which is cheaper than storing all sets."""
    texts = docs.select(row_key().alias("row_key"), "text").join(
        with_join_hint(classes), "row_key"
    )
    sets = texts.withColumn("set", _shingle_texts(docs, width, share=1.0))
    verified_set = when(col("set.digest") == col("digest"), col("set")).alias("set")
    deduplicated = sets.groupBy("set_id", "copies").agg(
        first(verified_set, ignorenulls=True).alias("set")
    )
    return deduplicated.select("set_id", "copies", "set.size", "set.shingles")


@stores_result
def _ranked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Keep each set's shared `shingles`, rarest first, and add its prefix length and `family`.

    Unique shingles would sort first and match nothing, so they only shorten the prefix. A set is
    `loose` if it has too many to match another set with the same proportion of them. Two loose sets
    never match, which avoids comparing the many documents that mostly consist of one template.
    """
    sets = materialize(sets, "sets")
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(count("*").alias("group_size"))
    frequencies = materialize(frequencies.filter("group_size > 1"), "lists")
    entry = struct(col("group_size").alias("holders"), "shingle")
    entries = join_skewed_groups(
        postings, frequencies, "shingle", spread_by="set_id"
    ).repartition("set_id")
    sorted_sets = entries.groupBy("set_id").agg(
        sort_array(collect_list(entry)).alias("entries")
    )

    overlap_slack = size("entries") - _min_overlap(percent)
    sorted_sets = sorted_sets.join(sets.drop("shingles"), "set_id").filter(
        overlap_slack >= 0
    )
    sorted_sets = sorted_sets.withColumn(
        "prefix", F.slice("entries", 1, (overlap_slack + 2).cast("int"))
    )
    # Near-duplicates differ in their rarest shingles and in where their prefixes end, but usually
    # share the first prefix shingle that is more than half as frequent as the last one.
    representative = expr(
        "filter(prefix, e -> 2 * e.holders > element_at(prefix, -1).holders)[0]"
    )
    n_postings = expr(
        "aggregate(prefix.holders, 0L, (total, holders) -> total + holders)"
    )
    is_loose = 100 * size("entries") < percent * (2 * col("size") - size("entries"))
    return sorted_sets.select(
        "set_id",
        "copies",
        "size",
        col("entries.shingle").alias("shingles"),
        size("prefix").alias("prefix_length"),
        n_postings.alias("list_entries"),
        is_loose.alias("loose"),
        shiftrightunsigned(xxhash64(representative["shingle"], is_loose), 1).alias(
            "family"
        ),
    )


class _Candidates:
    """Blocked sets and their candidate family pairs. A negative family id means already connected."""

    def __init__(
        self, sets: DataFrame, percent: int, boundary: int | None, block_sets: int
    ):
        self._sets = sets
        self._percent = percent
        self._block_sets = block_sets
        self._blocked = tiles.cut_into_blocks(sets, block_sets)
        self._boundary = (
            choose_size_threshold(self._blocked) if boundary is None else boundary
        )
        pairs = family_pairs(self._blocked, self._boundary, percent)
        self._pairs = pairs.filter("a != b OR a.family >= 0")

    def all_links(self) -> DataFrame:
        return tiles.verify(tiles.all_tiles(self._pairs), self._blocked, self._percent)

    def spanning_links(self) -> DataFrame:
        return tiles.verify(
            tiles.spanning_tiles(self._pairs), self._blocked, self._percent
        )

    def costs(self) -> tuple[float, float]:
        """Estimate the number of set comparisons for all tiles and for the spanning tiles only."""
        comparisons = col("a.group_size").cast("double") * col("b.group_size")
        totals = self._pairs.agg(
            F.sum(comparisons), F.sum(comparisons / col("a.blocks"))
        ).first()
        return totals[0] or 0, totals[1] or 0

    def regrouped(self, edges: DataFrame) -> _Candidates:
        """Return the candidates left after making each connected component of `edges` a family."""
        components = _summarize_linked_sets(edges).selectExpr(
            "node AS set_id", "-1 - component AS joint"
        )
        sets = self._sets.join(components, "set_id", "left")
        sets = sets.withColumn("family", coalesce("joint", "family")).drop("joint")
        return _Candidates(sets, self._percent, self._boundary, self._block_sets)


def _find_spanning_edges(candidates: _Candidates) -> DataFrame:
    """Return a subset of edges with the same connected components as the full graph.

    A few spanning tiles connect most of a large group. Spanning passes repeat while each at least
    halves the estimated cost, and then all remaining candidates are verified.
    """
    edge_dfs, (cost, spanning_cost) = [], candidates.costs()
    while cost > SPANNING_GAIN * spanning_cost:
        edge_dfs.append(candidates.spanning_links())
        remaining = candidates.regrouped(union_all(edge_dfs))
        previous_cost = cost
        cost, spanning_cost = remaining.costs()
        if cost < previous_cost:
            candidates = remaining
        if 2 * cost > previous_cost:
            break
    return union_all([*edge_dfs, candidates.all_links()])


def _summarize_linked_sets(edges: DataFrame) -> DataFrame:
    """Return each matched set as a `node`, with its total `links` and its `component`."""
    nodes = edges.groupBy(col("set_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    return connected_components(nodes, edges.selectExpr("set_id AS a", "leader AS b"))


def _assign_components(classes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each class's `digest`, `group_size`, component representative (`head`) and `n_links`."""
    nodes = _summarize_linked_sets(edges).join(
        classes.selectExpr("set_id AS node", "first"), "node"
    )
    representatives = nodes.groupBy("component").agg(
        count("*").alias("group_size"), F.min("first").alias("head")
    )
    nodes = join_skewed_groups(
        nodes, materialize(representatives, "heads"), "component", spread_by="node"
    )
    assignments = classes.join(
        nodes.selectExpr("node AS set_id", "head", "links"), "set_id", "left"
    )
    assignments = assignments.select(
        "digest",
        col("copies").alias("group_size"),
        coalesce("head", "first").alias("head"),
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
    )
    return materialize(assignments, "outcomes")

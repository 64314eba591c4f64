"""Build a trigram inverted index and translate regular expressions into Boolean trigram queries.

A text can match a regex only if its trigrams satisfy the query, so the index narrows a search to
candidates with no false negatives. Trigrams are lowercase ASCII.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    lit,
    lower,
    map_from_entries,
    struct,
)

from railpulse.llm.corpus import text_or_empty

# A subexpression that expands to more strings than this is treated as matching anything.
MAX_EXPANSIONS = 32

_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)
# Regex syntax that Spark and Python interpret differently: nested character classes, class
# intersections, \v, octal escapes, and the u and x flags.
_DIALECT_SPECIFIC_SYNTAX = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0-9]|\(\?[a-z]*[ux]"
)


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean AND (if `needs_all`) or OR of trigrams and subqueries."""

    needs_all: bool
    parts: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams() for p in self.parts)
        )


MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return the query a matching text must satisfy, or `MATCH_ALL` if no trigram is required."""
    if _DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def _all_of(clauses: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(clause for clause in clauses if clause != MATCH_ALL))
    )


def _any_of(clauses: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = tuple(dict.fromkeys(clauses))
    return MATCH_ALL if MATCH_ALL in alternatives else TrigramQuery(False, alternatives)


def _contains_one_of(strings: set[str]) -> TrigramQuery:
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(strings)
    )


def _sequence_query(nodes: Iterable[tuple]) -> TrigramQuery:
    """Expand consecutive nodes in groups of up to `MAX_EXPANSIONS` strings and AND the groups."""
    clauses, current = [], {""}
    for node in nodes:
        expansions = _expand_node(*node)
        extended = _concat_expansions(current, expansions)
        if extended is None:
            clauses.append(_contains_one_of(current))
            if expansions is None:
                clauses.append(_inner_query(*node))
        current = extended or expansions or {""}
    return _all_of([*clauses, _contains_one_of(current)])


def _inner_query(opcode: object, args: tuple) -> TrigramQuery:
    if opcode is syntax.BRANCH:
        return _any_of(map(_sequence_query, args[1]))
    if opcode is syntax.SUBPATTERN or (opcode in _REPEATS and args[0] > 0):
        return _sequence_query(args[-1])
    return MATCH_ALL


def _expand_node(opcode: object, args: tuple | int) -> set[str] | None:
    """Return every string a node can match, or None if there are too many."""
    if opcode is syntax.LITERAL:
        return {chr(args).lower()} if args < 128 else None
    if opcode in _ZERO_WIDTH:
        return {""}
    if opcode is syntax.RANGE:
        return _union_expansions(
            _expand_node(syntax.LITERAL, c) for c in range(args[0], args[1] + 1)
        )
    if opcode is syntax.IN:
        return _union_expansions(_expand_node(*member) for member in args)
    if opcode is syntax.BRANCH:
        return _union_expansions(map(_expand_sequence, args[1]))
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(args[-1])
    if opcode in _REPEATS and args[1] <= MAX_EXPANSIONS:
        min_count, max_count, body = args
        return _union_expansions(
            _expand_sequence(list(body) * n) for n in range(min_count, max_count + 1)
        )
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_expansions, (_expand_node(*node) for node in nodes), {""})


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    expansions: set[str] = set()
    for alternative in alternatives:
        if (
            alternative is None
            or len(expansions := expansions | alternative) > MAX_EXPANSIONS
        ):
            return None
    return expansions


def posting_block() -> Column:
    """Return the block of `doc_id`. Postings are bitsets over blocks of 64 ids; null maps to 0."""
    return expr("shiftright(coalesce(bigint(doc_id), 0), 6)")


def posting_bit() -> Column:
    return expr("shiftleft(1L, int(coalesce(doc_id, 0) & 63))")


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build the postings (`trigram`, `block`, `docs`) for all trigrams, or only the given ones.

    Rows with the same id share a bit, which can only add false positives.
    """
    # Slicing bytes takes constant time, whereas slicing a string scans it from the start.
    texts = docs.select(
        posting_block().alias("block"),
        posting_bit().alias("bit"),
        lower(text_or_empty()).cast("binary").alias("bytes"),
    )
    positions = texts.withColumn(
        "at", expr("explode(sequence(1, greatest(length(bytes) - 2, 1)))")
    )
    occurrences = positions.selectExpr(
        "string(substring(bytes, at, 3)) AS trigram", "block", "bit"
    )
    if trigrams is None:
        occurrences = occurrences.filter(col("trigram").rlike(r"\p{ASCII}{3}"))
    else:
        occurrences = occurrences.filter(col("trigram").isin(sorted(trigrams)))
    return occurrences.groupBy("trigram", "block").agg(bit_or("bit").alias("docs"))


def find_candidate_blocks(
    index: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Return each `block` that has a candidate, with one bitset per query in `candidates`."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = map_from_entries(collect_list(struct("trigram", "docs"))).alias(
        "postings"
    )
    blocks = (
        index.filter(col("trigram").isin(query_trigrams)).groupBy("block").agg(postings)
    )
    candidates = blocks.select(
        "block", array(*map(_match_bitset, queries)).alias("candidates")
    )
    return candidates.filter(exists("candidates", lambda bits: bits != 0))


def _match_bitset(query: TrigramQuery | str) -> Column:
    if isinstance(query, str):
        return coalesce(col("postings")[query], lit(0))
    bitsets = map(_match_bitset, query.parts)
    return reduce(
        lambda a, b: a.bitwiseAND(b) if query.needs_all else a.bitwiseOR(b), bitsets
    )

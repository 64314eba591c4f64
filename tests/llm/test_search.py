from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from railpulse.llm import queries
from railpulse.llm.search import build_search_index
from railpulse.llm.wand import QueryBlock, Searcher, Shard
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)


def terms(text: str | None) -> Counter[str]:
    lowered = "".join(character.lower()[0] for character in text or "")
    return Counter(regex.findall(r"[\p{L}\p{N}]+", lowered))


def nulls_first(doc_id: int | None) -> float:
    return -math.inf if doc_id is None else doc_id


def brute_force_search(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    docs = [(row[0], terms(row[1])) for row in rows]
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = sum(counts.total() for _, counts in docs) / len(docs)
    hits = []
    for query_id, query in ((row[0], terms(row[1])) for row in query_rows):
        scored = []
        for doc_id, counts in docs:
            length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
            shared_terms = query.keys() & counts.keys()
            term_scores = [
                query[t] * idf[t] * counts[t] * 2.2 / (counts[t] + length_norm)
                for t in shared_terms
            ]
            scored += [(doc_id, math.fsum(term_scores))] if term_scores else []
        scored.sort(key=lambda hit: (-hit[1], nulls_first(hit[0])))
        hits += [(query_id, rank, *hit) for rank, hit in enumerate(scored[:k], 1)]
    return hits


def assert_same_hits(actual, expected: list[tuple]) -> None:
    def sort_hits(hits):
        return sorted(map(tuple, hits), key=lambda hit: (*map(nulls_first, hit),))

    actual, expected = sort_hits(actual.collect()), sort_hits(expected)
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], rel=1e-5
    )


@pytest.mark.parametrize(
    "k, shard_bytes", [(10, 1 << 24), (3, 20_000), (2000, 1 << 24)]
)
def test_search_hits_match_brute_force(spark, tmp_path, k, shard_bytes):
    rng = random.Random(5)
    rows = make_edge_case_rows() + [
        (n, generate_text(rng, rng.randint(1, 60))) for n in range(100, 800)
    ]
    rows += [(n, rows[-1][1]) for n in rng.sample(range(800, 2000), 350)]
    query_rows = make_edge_case_rows() + rows[::40] + [(7, "unheard-of")]
    index = build_search_index(documents(spark, rows), str(tmp_path), shard_bytes)
    result = index.search(
        documents(spark, query_rows), k, block_text_bytes=4 * shard_bytes
    )
    assert_same_hits(result, brute_force_search(rows, query_rows, k))


def test_sample_search_is_exact(spark, samples):
    rows = read_stored_rows(samples / "sf0.01")
    expected = brute_force_search(rows, [row for row in rows if row[0] % 100 == 0], 10)
    assert_same_hits(queries.bm25_search(spark, str(samples / "sf0.01")), expected)


def test_skips_blocks_that_cannot_reach_threshold():
    texts = pa.array(["common common" + " rare" * (n % 1000 == 0) for n in range(6400)])
    shard = Shard.build(pa.array(range(6400)), texts)
    query_shard = Shard.build(pa.array([1]), pa.array(["common rare"]))
    searcher = Searcher(
        shard, QueryBlock(query_shard, np.array([0.1, 5.0]), 2.0, 1.2, 0.75)
    )
    [hits] = searcher.search(3, np.ones(1))
    assert [hit["doc_id"] for hit in hits[0].as_py()] == [0, 1000, 2000]
    assert (searcher.blocks_scored, searcher.blocks_skipped) == (1, 99)


@pytest.mark.parametrize(
    "rows, asked",
    [([], ["a"]), ([None], ["a"]), (["a"], []), (["a", ""], ["!"])],
)
def test_empty_corpus_or_query_returns_no_rows(spark, tmp_path, rows, asked):
    index = build_search_index(documents(spark, enumerate(rows)), str(tmp_path))
    assert index.search(documents(spark, enumerate(asked))).collect() == []

from __future__ import annotations

import random
from collections import Counter

import pytest

from railpulse.llm import jaccard, tiles
from railpulse.llm.heavy_light import choose_size_threshold
from railpulse.llm.jaccard import drop_near_duplicates, find_near_copies
from tests.llm.corpora import (
    collect_multiset,
    documents,
    apply_random_edits,
    brute_force_near_duplicates,
    make_edge_case_rows,
    generate_text,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links", "kept")


def make_text_span(prefix: str, start: int, num_shingles: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, start + num_shingles + 4))


def make_overlapping_rows() -> list[tuple]:
    """Build clusters of edited texts, a chain of sliding windows, and texts sharing a passage."""
    rng, texts = random.Random(2), []
    for num_words in (9, 12, 25, 40, 60, 120):
        original = generate_text(rng, num_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + num_words // 40))
            for _ in range(15)
        ]
        texts += [
            f"{original} {generate_text(rng, extra)}"
            for extra in range(1, num_words // 2, 3)
        ]
    texts += [make_text_span("chain", 3 * step, 21) for step in range(25)]
    passage = generate_text(rng, 60)
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 30))}" for _ in range(30)]
    ids = rng.sample(range(100, 1000), len(texts))
    return make_edge_case_rows() + list(zip(ids, texts))


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"boundary": 0},
        {"boundary": 1000, "block_sets": 4},
        {"boundary": 40, "block_sets": 2},
    ],
    ids=["by cost", "all large", "all small", "boundary within families"],
)
def test_links_and_components_match_brute_force(spark, options):
    rows = make_overlapping_rows()
    assert collect_multiset(
        find_near_copies(documents(spark, rows), **options), *COLUMNS
    ) == brute_force_near_duplicates(rows)


def test_dense_unigram_sets_match_brute_force_at_low_threshold(spark):
    rng = random.Random(3)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmn", rng.randint(1, 9))))
        for n in range(200)
    ]
    result = find_near_copies(
        documents(spark, rows), width=1, percent=51, boundary=5, block_sets=8
    )
    assert collect_multiset(result, *COLUMNS) == brute_force_near_duplicates(
        rows, width=1, percent=51
    )


def test_near_duplicates_require_at_least_75_percent_similarity(spark):
    texts = [
        make_text_span("a", 0, 3),
        make_text_span("a", 0, 4),
        make_text_span("b", 0, 75),
        make_text_span("B", 0, 100),
    ]
    texts += [
        make_text_span("c", 0, 74),
        make_text_span("c", 0, 99),
        "Two words",
        "two\tWORDS\n",
        "É",
        "é",
        "",
        "",
    ]
    docs = documents(spark, [*enumerate(texts), (0, texts[0])])
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert sorted(row.doc_id for row in deduped.collect()) == [
        0,
        2,
        4,
        5,
        6,
        8,
        9,
        10,
        11,
    ]


@pytest.fixture
def verified(monkeypatch) -> list[tuple[int, int]]:
    """Record the input tile count and output row count of each `tiles.verify` call."""
    original_verify, counts = tiles.verify, []

    def spy_verify(candidate_tiles, *args):
        links = original_verify(candidate_tiles, *args)
        counts.append((candidate_tiles.count(), links.count()))
        return links

    monkeypatch.setattr(tiles, "verify", spy_verify)
    return counts


def test_large_near_duplicate_cluster_is_not_expanded_into_pairs(spark, verified):
    rows = [(n, f"{make_text_span('w', 0, 30)} {n}") for n in range(1500)]
    result = find_near_copies(documents(spark, rows))
    assert collect_multiset(result, "component_id", "n_links") == Counter(
        {(0, 1499): 1500}
    )
    assert verified[0][1] < 10 * len(rows)


def test_large_component_needs_one_tile_per_block(spark, verified):
    rows = [(n, f"{make_text_span('w', 0, 30)} {n}") for n in range(1500)]
    result = find_near_copies(documents(spark, rows), block_sets=15, count_links=False)
    assert collect_multiset(result, "component_id") == Counter({(0,): 1500})
    assert [num_tiles for num_tiles, _ in verified] == [100, 0]


def test_prunes_templated_documents_that_cannot_reach_threshold(spark, verified):
    below_threshold = [
        f"{make_text_span('a', 0, 60)} {make_text_span(f'own{n}-', 0, 7)}"
        for n in range(1000)
    ]
    at_threshold = [
        f"{make_text_span('b', 0, 60)} {make_text_span(f'own{n}+', 0, 6)}"
        for n in range(2)
    ]
    result = find_near_copies(
        documents(spark, enumerate(below_threshold + at_threshold))
    )
    assert collect_multiset(result, "n_shingles", "n_links") == Counter(
        {(71, 0): 1000, (70, 1): 2}
    )
    assert verified == [(1, 2)]


def test_skipping_connected_sets_preserves_components(spark, verified, monkeypatch):
    monkeypatch.setattr(jaccard, "SPANNING_GAIN", 1)
    rows = make_overlapping_rows()
    result = find_near_copies(documents(spark, rows), block_sets=2, count_links=False)
    expected = Counter(
        (*row[:3], row[4]) for row in brute_force_near_duplicates(rows).elements()
    )
    assert collect_multiset(result.drop("row_key")) == expected
    assert len(verified) > 1


def test_size_threshold_is_enumeration_cost_crossover(spark):
    schema = "size long, prefix_length int, list_entries long, group_size long"
    rows = [(8, 4, 900, 1), (20, 7, 12, 1), (30, 9, 90, 1), (400, 102, 204, 1)]
    assert choose_size_threshold(spark.createDataFrame(rows, schema)) == 31
    assert choose_size_threshold(spark.createDataFrame(rows[-1:], schema)) == 0


def test_handles_empty_input_and_rejects_50_percent_threshold(spark):
    assert find_near_copies(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="above 50"):
        find_near_copies(documents(spark, []), percent=50)

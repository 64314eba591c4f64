from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from railpulse.llm import exact_dedup
from railpulse.llm.exact_dedup import drop_exact_duplicates, find_copies
from railpulse.scratch import materialize
from tests.llm.corpora import (
    CLASHING_NAMES,
    collect_multiset,
    documents,
    make_edge_case_rows,
    uses_python_udf,
)


def brute_force_exact_dedup(rows: list[tuple]) -> Counter[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0))):
        ids_by_text[text or ""].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), i == 0)
        for ids in ids_by_text.values()
        for i, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize("options", [{}, {"prefix_chars": 1, "sieve_words": 1}])
def test_duplicate_groups_match_brute_force_on_edge_cases(spark, options):
    rows = make_edge_case_rows() + [
        (1000 + n, "a third of all rows") for n in range(700)
    ]
    assert collect_multiset(
        find_copies(documents(spark, rows), **options)
    ) == brute_force_exact_dedup(rows)


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    hashed_ids = set()

    def spy_materialize(df, label):
        assert not uses_python_udf(df)
        if label == "digests":
            hashed_ids.update(
                row.doc_id for row in df.filter("digest IS NOT NULL").collect()
            )
        return materialize(df, label)

    monkeypatch.setattr(exact_dedup, "materialize", spy_materialize)
    rows = list(enumerate(["abc-1", "abc-1", "abc-2", "xbc-1", "abc-12"]))
    result = find_copies(documents(spark, rows), prefix_chars=3)
    assert hashed_ids == {0, 1, 2}
    assert dict(collect_multiset(result, "doc_id", "keep_id").keys()) == {
        0: 1,
        1: 1,
        2: 2,
        3: 3,
        4: 4,
    }


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (None, None),
        (None, ""),
        (4, "A"),
    ]
    docs = documents(spark, rows)
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert Counter(
        (row.doc_id, row.text or "", row[4:]) for row in deduped.collect()
    ) == Counter(
        (*row, CLASHING_NAMES) for row in [(2, "a"), (3, "b"), (None, ""), (4, "A")]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []

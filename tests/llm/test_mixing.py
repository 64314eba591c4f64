from __future__ import annotations

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import lit

from railpulse.llm.mixing import MixTarget, SourceShares, mix_sources, resample_sources
from tests.llm.corpora import collect_multiset, documents, make_edge_case_rows

SHARES = SourceShares(np.array([100, 1600]), np.array([1, 1]))


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(6)
    sources = ["large"] * 900 + ["middling"] * 150 + [None] * 40 + [""] * 30
    rows = [
        (n, "w " * rng.randint(1, 20), None, source) for n, source in enumerate(sources)
    ]
    return [*rows, (-1, None, None, "wordless")]


def test_bisection_reaches_target_entropy():
    target_entropy = -0.2 * math.log2(0.2) - 0.8 * math.log2(0.8)
    assert SHARES.exponent_for(MixTarget(entropy=target_entropy)) == pytest.approx(0.5)
    assert SHARES.exponent_for(MixTarget(entropy=0.0)) == 1
    assert SHARES.exponent_for(MixTarget(entropy=5.0, max_epochs=99)) == pytest.approx(
        0
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    assert SHARES.exponent_for(
        MixTarget(1.0, max_epochs=2, tokens=1000)
    ) == pytest.approx(0.5)
    with pytest.raises(ValueError, match="epochs"):
        SHARES.exponent_for(MixTarget(max_epochs=2, tokens=3401))


def test_each_source_fills_token_budget_with_full_and_partial_epochs(spark):
    rows, totals = make_skewed_rows(), Counter()
    for _, text, _, source in rows[:-1]:
        totals[source] += len(text.split())
    sampled_rows = mix_sources(documents(spark, rows)).orderBy("token_offset").collect()
    exponent = sampled_rows[0].exponent
    assert 0 < exponent < 1 and {row.source for row in sampled_rows} == set(totals)
    for source, tokens in totals.items():
        source_rows = [row for row in sampled_rows if row.source == source]
        weight = tokens**exponent / sum(n**exponent for n in totals.values())
        *offsets, sampled_tokens = accumulate(
            (row.n_tokens for row in source_rows), initial=0
        )
        assert source_rows[0].weight == pytest.approx(weight)
        assert [row.token_offset for row in source_rows] == offsets
        assert abs(sampled_tokens - weight * totals.total()) <= 10
        assert all(0 <= row.position < 1 for row in source_rows)
        sample_counts, epochs = (
            Counter(row.doc_id for row in source_rows),
            weight * totals.total() / tokens,
        )
        assert epochs <= 4 + 1e-9
        assert all(
            abs(sample_counts[row[0]] - epochs) < 1 for row in rows if row[3] == source
        )


def test_mixture_depends_on_seed_but_not_partitioning(spark):
    target = MixTarget(tokens=4000)
    baseline = collect_multiset(
        mix_sources(documents(spark, make_skewed_rows(), 1), target), "doc_id"
    )
    assert baseline == collect_multiset(
        resample_sources(documents(spark, make_skewed_rows(), 7), target), "doc_id"
    )
    assert baseline != collect_multiset(
        mix_sources(documents(spark, make_skewed_rows()), target, seed=1), "doc_id"
    )


def test_upsampling_single_source_repeats_every_edge_case_row(spark):
    docs = documents(spark, make_edge_case_rows())
    upsampled = resample_sources(
        docs, MixTarget(tokens=2 * len(make_edge_case_rows())), tokens=lit(1)
    )
    assert upsampled.columns == docs.columns
    assert collect_multiset(upsampled) == collect_multiset(docs) + collect_multiset(
        docs
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_input_without_tokens_returns_no_rows(spark, rows):
    assert mix_sources(documents(spark, rows)).collect() == []

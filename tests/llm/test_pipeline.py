from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from railpulse.llm.corpus import read_table
from railpulse.scratch import materialize
from tests.llm.corpora import (
    write_data_folder,
    documents,
    brute_force_near_duplicates,
    make_edge_case_rows,
    read_stored_rows,
)


def collect_stage_outputs(spark, docs, folder: str) -> list[list]:
    outputs, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder), "stage")
        outputs.append(docs.collect())
    return outputs


def test_each_stage_processes_previous_stage_output(spark, samples):
    folder = samples / "sf0.001"
    docs = read_table(spark, str(folder), "documents")
    filtered, exact_deduped, near_deduped, mixed, encoded = collect_stage_outputs(
        spark, docs, str(folder)
    )

    passed_ids = {row.doc_id for row in filtered}
    label_matches = [
        (n in passed_ids) == label for n, label, _ in read_stored_rows(folder, "labels")
    ]
    assert sum(label_matches) > 0.95 * len(label_matches)
    assert sorted(exact_deduped) == sorted(
        {row.text: row for row in sorted(filtered)}.values()
    )
    expected_ids = [
        doc_id
        for doc_id, *_, is_kept in brute_force_near_duplicates(exact_deduped)
        if is_kept
    ]
    assert sorted(row.doc_id for row in near_deduped) == sorted(expected_ids)
    assert len(near_deduped) < len(exact_deduped) < len(filtered) < docs.count()
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) > 1
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded)


def test_edge_case_rows_and_extra_columns_pass_through_all_stages(spark, tmp_path):
    rows = make_edge_case_rows()
    filtered, exact_deduped, near_deduped, mixed, encoded = collect_stage_outputs(
        spark, documents(spark, rows), write_data_folder(tmp_path, [])
    )
    assert len(filtered) == len(rows)
    assert len(exact_deduped) == len({text or "" for _, text in rows})
    assert len(near_deduped) == len(exact_deduped) - 1
    assert {row for row in near_deduped if (row.text or "").strip()} <= set(mixed)
    assert len(encoded) == len(mixed)


@pytest.mark.parametrize(
    "rows, ids", [([], []), ([(1, "a b"), (2, "a b"), (3, "A B")], [2])]
)
def test_pipeline_end_to_end(spark, tmp_path, rows, ids):
    encoded = corpus_pipeline.run(spark, write_data_folder(tmp_path, rows))
    assert [row.doc_id for row in encoded.collect()] == ids

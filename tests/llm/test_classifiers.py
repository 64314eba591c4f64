"""Test the language and quality classifiers for held-out accuracy and label leakage."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from railpulse.llm import language, quality, queries
from railpulse.llm.language import (
    count_ngrams,
    identify_languages,
    train_language_model,
)
from railpulse.llm.network import fit_temperature, fit_network, sigmoid
from railpulse.llm.quality import drop_low_quality, score_quality, train_quality_model
from railpulse.llm.word_vectors import (
    NUM_BUCKETS,
    DIMENSIONS,
    WordVectors,
    index_vectors,
    hash_words,
)
from tests.llm.corpora import (
    collect_multiset,
    write_data_folder,
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)


def expected_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_language_id_is_accurate_despite_wrong_held_out_labels(
    spark, samples, tmp_path
):
    rows = read_stored_rows(samples / "sf0.01")
    masked_rows = [
        (n, text, "xx" if expected_fold(n, 3) == 1 else lang)
        for n, text, lang, *_ in rows
    ]
    result = queries.language_id(
        spark, write_data_folder(tmp_path, masked_rows)
    ).collect()
    true_labels = {row[0]: row[2] for row in rows}
    assert len(result) == len(rows)
    assert all(row.held_out == (expected_fold(row.doc_id, 3) == 1) for row in result)
    assert all(row.lang_pred != "xx" and 0 <= row.score <= 1 for row in result)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        > 0.98
    )


def test_ngram_counts_are_independent_of_adjacent_texts_and_chunk_size(monkeypatch):
    _, buckets, counts = count_ngrams(pa.array(["Abab"]))
    monkeypatch.setattr(language, "_SLAB", 3)
    offsets, batch_buckets, batch_counts = count_ngrams(
        pa.array(["x😀", "abab", "", "yz"])
    )
    text_slice = slice(offsets[1], offsets[2])
    assert dict(zip(batch_buckets[text_slice], batch_counts[text_slice])) == dict(
        zip(buckets, counts)
    )
    ngrams = Counter("  abab  "[i : i + n] for n in (1, 2, 3) for i in range(6))
    assert sorted(counts) == sorted(ngrams.values())


def test_language_id_handles_edge_case_rows(spark):
    train_rows = [
        (1, "aaa", "b"),
        (2, "aaa", "a"),
        (3, "zzz", "z"),
        (4, "qqq", None),
        (5, None, "n"),
    ]
    model = train_language_model(documents(spark, train_rows))
    rows = [*make_edge_case_rows(), (90, "aa"), (91, "aaa " * 2000 + "zzz " * 3000)]
    result = identify_languages(documents(spark, rows), model).collect()
    predictions = {row.text: (row.lang_pred, row.score) for row in result}
    assert model.languages == ["a", "b", "z"] and len(result) == len(rows)
    assert predictions[None] == predictions[""] == predictions["12 345"] == ("und", 0)
    assert predictions["aa"] == ("a", pytest.approx(0.5))
    assert predictions[rows[-1][1]] == ("z", 1)


def test_language_is_undetermined_without_training_data(spark):
    model = train_language_model(documents(spark, []))
    assert (
        identify_languages(documents(spark, [(1, "text")]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_quality_scores_are_accurate_despite_flipped_held_out_labels(
    spark, samples, tmp_path
):
    true_labels = {
        doc_id: label
        for doc_id, label, _ in read_stored_rows(samples / "sf0.1", "labels")
    }
    flipped = [
        (n, label if expected_fold(n, 5) else 1 - label)
        for n, label in true_labels.items()
    ]
    folder = write_data_folder(tmp_path, read_stored_rows(samples / "sf0.1"), flipped)
    result = queries.quality_scores(spark, folder).collect()
    assert all(row.held_out == (expected_fold(row.doc_id, 5) == 0) for row in result)
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1 for row in result
    )
    held_out = [row for row in result if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted for row in held_out if true_labels[row.doc_id]]) > 0.99
    )
    assert (
        np.mean([row.predicted for row in held_out if not true_labels[row.doc_id]])
        < 0.05
    )
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in held_out]) < 0.01
    )


def test_word_vectors_sum_index_vectors_of_adjacent_words(spark):
    texts = ["a b, a", "c", "", "b!! c"]
    sums = np.zeros((NUM_BUCKETS, DIMENSIONS))
    for text in texts:
        words = hash_words(pa.array([text]))[0]
        for word, neighbor in [*zip(words, words[1:]), *zip(words[1:], words)]:
            for axes, signs in zip(*index_vectors()):
                sums[word, axes[neighbor]] += signs[neighbor]
    assert np.count_nonzero(sums.any(axis=1)) == 5
    learned = WordVectors.learn(documents(spark, enumerate(texts)))
    assert (learned.table == WordVectors(sums).table).all()


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(7).uniform(-1, 1, (3000, 2))
    labels = (points.prod(axis=1) > 0).astype(float)
    network = fit_network(points[:2000], labels[:2000])
    assert np.mean((network.probabilities(points[2000:]) > 0.5) == labels[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(8)
    logits = rng.normal(scale=2, size=50_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_quality_model_caps_training_size_and_handles_edge_cases(spark, monkeypatch):
    recorded_labels, rng = [], random.Random(9)

    def spy_fit_network(features, labels):
        recorded_labels.append(labels)
        return fit_network(features, labels)

    monkeypatch.setattr(quality, "fit_network", spy_fit_network)
    # Every other text is a synthetic low-quality example.
    train_rows = [
        (n, generate_text(rng, 40).replace(" ", ["$$ ", " "][n % 2]))
        for n in range(100, 300)
    ]
    label_rows = [(n, n % 2) for n, _ in train_rows]
    label_rows += [(None, 1), (0, None), (1, 7), (20, 0), (20, 1), (9999, 0)]
    docs = documents(spark, make_edge_case_rows() + train_rows + train_rows[:20])
    model = train_quality_model(
        docs, spark.createDataFrame(label_rows, "doc_id long, quality int"), 120
    )
    assert len(recorded_labels[0]) == 120 and set(recorded_labels[0]) <= {0, 0.5, 1}

    scored = score_quality(docs, model)
    scores = {row.text: row.score for row in scored.collect()}
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all((scores[text] >= 0.3) == n % 2 for n, text in train_rows)
    filtered = drop_low_quality(docs, model)
    assert filtered.columns == docs.columns
    assert collect_multiset(filtered, "doc_id", "text") == collect_multiset(
        scored.filter("predicted = 1"), "doc_id", "text"
    )


@pytest.mark.parametrize("rows, score", [([], 0.5), ([(1, "a b")], 2 / 3)])
def test_constant_labels_fall_back_to_smoothed_mean(spark, rows, score):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    model = train_quality_model(documents(spark, rows), labels)
    scored = score_quality(documents(spark, [(5, "text")]), model)
    assert scored.first().score == pytest.approx(score)
    assert score_quality(documents(spark, []), model).collect() == []

"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from railpulse.llm.batches import map_texts, rebatch_by_text_size

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 16
NUM_BUCKETS = 1 << BUCKET_BITS
# Fraction of each language's probability mass that is spread uniformly over all buckets.
SMOOTHING = 0.01
# Caps the broadcast matrix at 64 MB.
MAX_LANGUAGES = 256

# Small batches fit in CPU cache and let a row index and a bucket be packed into 32 bits.
_RUN_BYTES, _RUN_ROWS = 1 << 17, 1 << 12
# Chunk size, in characters, for hashing and counting the n-grams of very long texts.
_SLAB = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram counts per text in CSR format: row offsets, buckets and counts.

    Texts are lowercased and padded with spaces on both sides, so no row is empty.
    """
    lowercased = pc.utf8_lower(texts).to_numpy(zero_copy_only=False)
    padding = MAX_NGRAM_LENGTH - 1
    joined = (" " * padding).join(["", *lowercased, ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    row_start_keys = np.arange(len(texts) + 1, dtype=np.uint32) << BUCKET_BITS
    row_bits = np.repeat(
        row_start_keys[:-1], [len(text) + padding for text in lowercased]
    )

    chunks = [
        _count_cells(
            code_points[start : start + _SLAB + padding],
            row_bits[start : start + _SLAB],
        )
        for start in range(0, len(row_bits), _SLAB)
    ]
    cell_keys, counts = map(np.concatenate, zip(*chunks))
    if len(chunks) > 1:
        cell_keys, inverse = np.unique(cell_keys, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
    return (
        np.searchsorted(cell_keys, row_start_keys),
        (cell_keys % NUM_BUCKETS).astype(np.intp),
        counts,
    )


def _count_cells(
    code_points: np.ndarray, row_bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    cell_keys = np.empty((MAX_NGRAM_LENGTH, len(row_bits)), np.uint32)
    hashes = np.ones_like(row_bits)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes ^ hashes >> 15 ^ code_points[shift : shift + len(row_bits)]
        ) * _HASH_MULTIPLIER
        cell_keys[shift] = row_bits | hashes >> (32 - BUCKET_BITS)
    return np.unique(cell_keys, return_counts=True)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: sorted languages, log priors and log probabilities by language and bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            offsets, buckets, counts = count_ngrams(texts.filter(has_letter))
            log_joint = [
                log_prior + np.add.reduceat(log_probs[buckets] * counts, offsets[:-1])
                for log_prior, log_probs in zip(self.log_priors, self.log_probabilities)
            ]
            label_indices[has_letter] = np.argmax(log_joint, axis=0)
            scores[has_letter] = 1 / np.exp(log_joint - np.max(log_joint, axis=0)).sum(
                axis=0
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on all rows with a non-null `lang` and a letter in `text`, including duplicates.

    Counts are pre-aggregated per partition, so only fixed-size totals are shuffled and collected.
    """
    examples = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    partial_counts = examples.select("lang", "text").mapInArrow(
        _count_partition_ngrams, "lang string, bucket long, n long"
    )
    totals = partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    per_language = totals.groupBy("lang").agg(
        collect_list(struct("bucket", "n")).alias("sums")
    )
    table = per_language.limit(MAX_LANGUAGES + 1).toArrow().sort_by("lang")
    _validate_language_count(table.num_rows)

    counts = np.zeros((table.num_rows, NUM_BUCKETS + 1))
    for row, sums in zip(counts, table["sums"]):
        row[sums.values.field("bucket").to_numpy()] = sums.values.field("n").to_numpy()
    ngram_counts = counts[:, :NUM_BUCKETS]
    doc_counts = counts[:, NUM_BUCKETS]
    # Additive smoothing would bias every unseen n-gram toward the language with the least data.
    smoothed = (1 - SMOOTHING) * ngram_counts / ngram_counts.sum(
        axis=1, keepdims=True
    ) + SMOOTHING / NUM_BUCKETS
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(
        table["lang"].to_pylist(), log_priors, np.log(smoothed).astype(np.float32)
    )


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket. An extra bucket counts documents."""
    totals: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(NUM_BUCKETS + 1, np.int64)
    )
    for batch in rebatch_by_text_size(batches, _RUN_BYTES, _RUN_ROWS):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            _, buckets, counts = count_ngrams(texts)
            np.add.at(totals[language.as_py()], buckets, counts)
            totals[language.as_py()][NUM_BUCKETS] += len(texts)
            _validate_language_count(len(totals))
    for language, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts)
        labels = pa.repeat(language, len(nonzero_buckets))
        yield pa.record_batch(
            {"lang": labels, "bucket": nonzero_buckets, "n": counts[nonzero_buckets]}
        )


def _validate_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and its posterior probability `score`, using only the full `text`.

    Text that is null or has no letters gets `und` with a score of 0, as does all text if the model
    is empty. Ties go to the language that sorts first. All rows are preserved, including
    duplicates.
    """
    return_type = "lang_pred string, score double"
    prediction = map_texts(
        docs.sparkSession,
        col("text"),
        model.predict,
        return_type,
        _RUN_BYTES,
        _RUN_ROWS,
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )

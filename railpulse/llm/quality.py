"""A quality classifier: a calibrated two-layer network over pooled random-indexing word vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from railpulse.llm.batches import to_list_array, map_texts
from railpulse.llm.corpus import eager_shuffle_cleanup, row_key
from railpulse.llm.network import MLPClassifier, fit_network
from railpulse.llm.word_vectors import POOLED_SIZE, WordVectors
from railpulse.scratch import materialize, scratch_scope

MAX_EXAMPLES = 50_000
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: MLPClassifier

    def score(self, texts: pa.Array) -> pa.Array:
        # Round because the low-order bits of a matrix product depend on the other rows in the batch.
        return pa.array(self.network.probabilities(self.vectors.pool(texts)).round(9))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train word vectors on all texts, and the network on `labels` (`doc_id`, `quality`).

    The network is fitted in a single process, on at most `max_examples` labelled rows sampled by a
    hash of their id. Labels with a null id, or a quality other than 0 or 1, are ignored, and
    multiple labels for the same id are averaged. Duplicate rows count as one example. If there are
    no labels, every text scores 0.5.
    """
    with scratch_scope(), eager_shuffle_cleanup(docs.sparkSession):
        vectors = WordVectors.learn(docs)
        examples = _collect_training_examples(docs, labels, vectors, max_examples)
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, POOLED_SIZE)
    )
    return QualityModel(vectors, fit_network(features, examples["label"].to_numpy()))


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, vectors: WordVectors, limit: int
) -> pa.Table:
    def embed_texts(texts: pa.Array) -> pa.ListArray:
        return to_list_array(
            vectors.pool(texts).ravel(), POOLED_SIZE * np.arange(len(texts) + 1)
        )

    doc_labels = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(avg("quality").alias("label"))
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = _sample_by_hash(matched_labels, xxhash64("doc_id"), limit).drop(
        "lot"
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    features = map_texts(docs.sparkSession, col("text"), embed_texts, "array<float>")
    examples = texts.select(row_key().alias("key"), "label", features.alias("features"))
    return (
        _sample_by_hash(examples.dropDuplicates(["key"]), col("key"), limit)
        .toArrow()
        .sort_by("lot")
    )


def _sample_by_hash(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Return up to `limit` rows with the smallest 64-bit `hash_col`, added as column `lot`.

    A sort and limit alone would send `limit` rows from every task to a single task, so rows whose
    hash is far above the expected cutoff are filtered out first.
    """
    df = materialize(df.withColumn("lot", hash_col), "lots")
    fraction = (2 * limit + 100) / max(df.count(), 1)
    candidates = df.filter(col("lot") / 2.0**64 + 0.5 <= fraction)
    return materialize(candidates.orderBy("lot").limit(limit), "examples")


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, the probability that the full `text` is high quality, and `predicted` (1 or 0).

    The threshold is inclusive. A null text is scored as an empty string. All rows are kept,
    including duplicates, and existing `score` or `predicted` columns are overwritten.
    """
    scored = docs.withColumn("score", _score_column(docs, model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that `score_quality` predicts to be high quality, without adding columns."""
    return docs.filter(_score_column(docs, model) >= threshold)


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    return map_texts(docs.sparkSession, col("text"), model.score, "double")

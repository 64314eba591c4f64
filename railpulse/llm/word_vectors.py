"""Learn word vectors by random indexing and pool them into document vectors.

Every word has a fixed sparse random index vector. Its word vector is the sum of its neighbours'
index vectors across the corpus, so words used in similar contexts get similar vectors. Words are
hashed into a fixed number of buckets, which bounds the table size regardless of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.batches import (
    to_list_array,
    encode_by_distinct_word,
    flatten_lists,
    hashed_pieces,
    rebatch_by_text_size,
)
from railpulse.llm.corpus import text_or_empty

NUM_BUCKETS = 1 << 15
DIMENSIONS = 48
NONZEROS = 4
# The mean word vector plus three lexical diversity features.
POOLED_SIZE = DIMENSIONS + 3

_AXIS_COLUMNS = [f"axis_{axis}" for axis in range(DIMENSIONS)]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every word and the offsets of each text.

    Hashing is case-sensitive, and a run of symbols counts as one word.
    """

    def encode(words: pa.Array) -> pa.ListArray:
        has_symbols = pc.invert(pc.utf8_is_alnum(words))
        padded = pc.replace_substring_regex(
            words.filter(has_symbols), r"[^\pL\pN]+", r" \0 "
        )
        hashes, offsets = flatten_lists(
            hashed_pieces(pc.replace_with_mask(words, has_symbols, padded))
        )
        return to_list_array((hashes % NUM_BUCKETS).astype(np.int32), offsets)

    return flatten_lists(encode_by_distinct_word(texts, encode))


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return the axes and signs of the non-zero entries in each bucket's index vector."""
    rng = np.random.default_rng(0)
    axes = rng.integers(DIMENSIONS, size=(NONZEROS, NUM_BUCKETS))
    return axes, rng.choice([-1, 1], size=axes.shape)


class WordVectors:
    """Embedding table with a unit vector per bucket, or zeros for words with no neighbours."""

    def __init__(self, sums: np.ndarray):
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        self.table = (sums / np.maximum(norms, 1)).astype(np.float32)

    @classmethod
    def learn(cls, docs: DataFrame) -> WordVectors:
        """Learn vectors by summing contexts over all texts. Integer sums are order-independent."""
        schema = ", ".join(f"{name} long" for name in ("bucket", *_AXIS_COLUMNS))
        partial_sums = docs.select(text_or_empty().alias("text")).mapInArrow(
            _sum_context_vectors, schema
        )
        totals = (
            partial_sums.groupBy("bucket")
            .agg(*(F.sum(x).alias(x) for x in _AXIS_COLUMNS))
            .toArrow()
        )
        sums = np.zeros((NUM_BUCKETS, DIMENSIONS))
        sums[totals["bucket"].to_numpy()] = np.column_stack(
            [totals[x].to_numpy() for x in _AXIS_COLUMNS]
        )
        return cls(sums)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one mean-pooled row per text, or all zeros for a text with no words.

        The mean does not capture repetition, so three features are appended: its norm, the fraction
        of words that repeat the previous word, and the fraction that repeat any earlier word.
        """
        buckets, offsets = hash_words(texts)
        pooled = np.zeros((len(texts), POOLED_SIZE), np.float32)
        for row, words in zip(pooled, np.split(buckets, offsets[1:-1])):
            if len(words):
                distinct, counts = np.unique(words, return_counts=True)
                row[:DIMENSIONS] = vector_sum = (
                    counts.astype(np.float32) @ self.table[distinct]
                )
                adjacent_repeats = np.count_nonzero(words[1:] == words[:-1])
                row[DIMENSIONS:] = (
                    np.sqrt(vector_sum @ vector_sum),
                    adjacent_repeats,
                    len(words) - len(distinct),
                )
                row /= len(words)
        return pooled


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((NUM_BUCKETS, DIMENSIONS), np.int64)
    entries = list(zip(*index_vectors()))
    for batch in rebatch_by_text_size(batches):
        buckets, offsets = hash_words(batch["text"])
        in_same_text = np.ones(len(buckets) + 1, bool)
        in_same_text[offsets] = False
        bigrams = (buckets[:-1] * NUM_BUCKETS + buckets[1:])[in_same_text[1:-1]]
        bigrams, counts = np.unique(bigrams, return_counts=True)
        left, right = np.divmod(bigrams.astype(np.intp), NUM_BUCKETS)
        for word, context in ((left, right), (right, left)):
            for axes, signs in entries:
                np.add.at(
                    sums.ravel(),
                    word * DIMENSIONS + axes[context],
                    counts * signs[context],
                )
    nonzero_buckets = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        [nonzero_buckets, *sums[nonzero_buckets].T], names=["bucket", *_AXIS_COLUMNS]
    )

"""Exact BM25 top-k search over an inverted index shard using block-max WAND.

The search scans the shard block by block, with a threshold per query: the k-th best score so far.
A document is a pivot if the block maxima of the query's posting lists sum to at least that
threshold. Blocks without a pivot are skipped; the rest are scored, which raises the threshold. A
short posting list has about one posting per block, so each posting is its own maximum. Queries are
processed in batches, because vectorized NumPy is much faster than advancing cursors.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (SIGIR 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railpulse.llm.batches import (
    to_list_array,
    encode_by_distinct_word,
    flatten_lists,
    lengths_to_offsets,
    get_parent_indices,
    remove_empty_strings,
)

SHARD_SCHEMA = (
    "doc_ids array<long>, lengths array<int>, terms array<string>, holders array<int>, "
    "postings binary, frequencies binary"
)
# Postings are 16-bit document indices local to the shard.
MAX_DOCS_PER_SHARD = 1 << 15
DOCS_PER_BLOCK = 64
# Scores are sums of integer multiples of this unit. They are exact regardless of summation order,
# so identical documents tie even across shards.
SCORE_UNIT = 2.0**-24

# A posting list is long if it averages at least this many postings per block.
_LONG_POSTING_LIST_FACTOR = 1.5
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Shard:
    """An inverted index shard.

    Stores document ids and `lengths`, plus each term's document frequency (`holders`), `postings`
    and term `frequencies`.
    """

    doc_ids: pa.Array
    lengths: np.ndarray
    terms: pa.Array
    holders: np.ndarray
    postings: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def build(cls, doc_ids: pa.Array, texts: pa.Array) -> Shard:
        """Index the texts, using lowercased alphanumeric runs as terms."""
        vocabularies = []

        def encode_terms(words: pa.Array) -> pa.ListArray:
            tokens = remove_empty_strings(
                pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pN]+")
            )
            encoded = tokens.values.dictionary_encode()
            vocabularies.append(encoded.dictionary)
            return to_list_array(encoded.indices, tokens.offsets.to_numpy())

        terms, offsets = flatten_lists(encode_by_distinct_word(texts, encode_terms))
        term_doc_keys = terms.astype(np.int64) << 16 | get_parent_indices(offsets)
        term_doc_keys, frequencies = np.unique(term_doc_keys, return_counts=True)
        terms = term_doc_keys >> 16
        docs = term_doc_keys & 0xFFFF
        lengths = np.diff(offsets)

        # Sort documents by most frequent term (a proxy for language), then by length, so similar
        # documents are adjacent. This keeps block maxima close to the true scores.
        top_term_keys = np.zeros(len(texts), np.int64)
        np.maximum.at(top_term_keys, docs, frequencies << 32 | terms)
        order = np.lexsort((-lengths, top_term_keys & 0xFFFFFFFF))
        return cls(
            doc_ids.take(order),
            lengths[order],
            vocabularies[0],
            np.bincount(terms).astype(np.int32),
            np.argsort(order).astype("<u2")[docs],
            frequencies.astype("<u4"),
        )

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> Shard:
        return cls(
            row["doc_ids"].values,
            row["lengths"].values.to_numpy(),
            row["terms"].values,
            row["holders"].values.to_numpy(),
            np.frombuffer(row["postings"].as_buffer(), "<u2"),
            np.frombuffer(row["frequencies"].as_buffer(), "<u4"),
        )

    def to_row(self) -> pa.RecordBatch:
        arrays = {
            "doc_ids": self.doc_ids,
            "lengths": self.lengths,
            "terms": self.terms,
            "holders": self.holders,
        }
        columns = {
            name: to_list_array(values, [0, len(values)])
            for name, values in arrays.items()
        }
        columns["postings"] = [self.postings.tobytes()]
        columns["frequencies"] = [self.frequencies.tobytes()]
        return pa.record_batch(columns)


class QueryBlock:
    """A batch of queries as sparse (term, count) rows, with corpus-wide term statistics."""

    def __init__(
        self, queries: Shard, idf: np.ndarray, mean_length: float, k1: float, b: float
    ):
        self.ids = queries.doc_ids
        self.vocabulary = queries.terms
        self.idf = idf
        self.mean_length = mean_length
        self.k1 = k1
        self.b = b
        query_order = np.argsort(queries.postings, kind="stable")
        self.terms = get_parent_indices(lengths_to_offsets(queries.holders))[
            query_order
        ]
        self.counts = queries.frequencies[query_order]
        self.offsets = lengths_to_offsets(
            np.bincount(queries.postings, minlength=len(self.ids))
        )

    def impacts(
        self, terms: np.ndarray, frequencies: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each posting's BM25 score contribution, in multiples of `SCORE_UNIT`."""
        length_norm = self.k1 * (1 - self.b + self.b * lengths / self.mean_length)
        impacts = (
            self.idf[terms] * frequencies * (self.k1 + 1) / (frequencies + length_norm)
        )
        return np.ceil(impacts / SCORE_UNIT)


class Searcher:
    """Searches a shard's posting lists for a query block, using block maxima for long lists."""

    def __init__(self, shard: Shard, queries: QueryBlock):
        self._queries = queries
        self._doc_ids = shard.doc_ids
        self._tie_ranks = np.argsort(
            pc.sort_indices(shard.doc_ids, null_placement="at_start")
        )
        self._n_blocks = -(-len(shard.doc_ids) // DOCS_PER_BLOCK)
        self._width = self._n_blocks * DOCS_PER_BLOCK
        self.blocks_scored = self.blocks_skipped = 0

        shard_term_ids = (
            pc.index_in(queries.vocabulary, shard.terms).fill_null(-1).to_numpy()
        )
        self._sizes = np.append(shard.holders, 0)[shard_term_ids]
        self._starts = lengths_to_offsets(self._sizes)
        posting_indices = _concat_ranges(
            lengths_to_offsets(shard.holders)[shard_term_ids], self._sizes
        )
        self._docs = shard.postings[posting_indices].astype(np.intp)
        terms = get_parent_indices(self._starts)
        lengths = shard.lengths[self._docs]
        self._impacts = queries.impacts(
            terms, shard.frequencies[posting_indices], lengths
        )

        frequent_terms = np.argsort(-self._sizes)[: _MAX_MATRIX_CELLS // self._width]
        long_list_terms = frequent_terms[
            self._sizes[frequent_terms] >= _LONG_POSTING_LIST_FACTOR * self._n_blocks
        ]
        self._long_row = np.full(len(shard_term_ids), -1)
        self._long_row[long_list_terms] = np.arange(len(long_list_terms))
        rows = self._long_row[terms]
        blocks, positions = np.divmod(self._docs[rows >= 0], DOCS_PER_BLOCK)
        self._long_lists = np.zeros(
            (self._n_blocks, len(long_list_terms), DOCS_PER_BLOCK)
        )
        self._long_lists[blocks, rows[rows >= 0], positions] = self._impacts[rows >= 0]
        self._block_maxima = self._long_lists.max(axis=2)

    def search(self, k: int, min_scores: np.ndarray) -> Iterator[pa.ListArray]:
        """Yield each query's top k documents that meet its minimum score, as (`loss`, `doc_id`).

        `loss` is the negated score. `min_scores` holds scores already reached by k documents
        elsewhere, and is updated in place as the thresholds rise.
        """
        batch_size = max(
            _MAX_MATRIX_CELLS // 4 // max(self._width, self._block_maxima.shape[1]), 1
        )
        for start in range(0, len(min_scores), batch_size):
            thresholds = min_scores[start : start + batch_size]
            scores, weights = self._walk_short_lists(
                range(start, start + len(thresholds))
            )
            self._sweep(
                scores.reshape(len(scores), self._n_blocks, -1), weights, thresholds, k
            )
            yield self._best(scores, thresholds, k)

    def _walk_short_lists(self, query_indices: range) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's document scores from short lists, and its weights for long lists."""
        scores = np.empty((len(query_indices), self._width))
        weights = np.zeros((len(query_indices), self._block_maxima.shape[1]))
        for row, query_index in enumerate(query_indices):
            term_slice = slice(*self._queries.offsets[query_index : query_index + 2])
            terms = self._queries.terms[term_slice]
            counts = self._queries.counts[term_slice].astype(float)
            is_long = self._long_row[terms] >= 0
            weights[row, self._long_row[terms[is_long]]] = counts[is_long]
            sizes = self._sizes[terms[~is_long]]
            posting_indices = _concat_ranges(self._starts[terms[~is_long]], sizes)
            contributions = self._impacts[posting_indices] * np.repeat(
                counts[~is_long], sizes
            )
            scores[row] = np.bincount(
                self._docs[posting_indices], contributions, self._width
            )
        return scores, weights

    def _sweep(
        self, scores: np.ndarray, weights: np.ndarray, thresholds: np.ndarray, k: int
    ) -> None:
        """Fully score every block that has a pivot, updating `scores` and `thresholds` in place."""
        upper_bounds = scores.max(axis=2) + weights @ self._block_maxima.T
        top_scores = np.zeros((len(scores), min(k, self._width + 1)))
        for block, long_lists in enumerate(self._long_lists):
            active = np.flatnonzero(upper_bounds[:, block] >= thresholds)
            self.blocks_scored += len(active)
            self.blocks_skipped += len(scores) - len(active)
            scores[active, block] = block_scores = (
                scores[active, block] + weights[active] @ long_lists
            )
            candidates = np.partition(
                np.hstack([top_scores[active], block_scores]), DOCS_PER_BLOCK, axis=1
            )
            top_scores[active] = candidates[:, DOCS_PER_BLOCK:]
            np.maximum(thresholds, top_scores[:, 0], out=thresholds)

    def _best(self, scores: np.ndarray, thresholds: np.ndarray, k: int) -> pa.ListArray:
        rows, docs = np.divmod(
            np.flatnonzero(scores >= thresholds[:, None]), self._width
        )
        losses = -scores[rows, docs] * SCORE_UNIT
        hit_counts = np.bincount(rows, minlength=len(scores))
        result_counts = np.minimum(hit_counts, k)
        order = np.lexsort((self._tie_ranks[docs], losses, rows))
        top_indices = order[
            _concat_ranges(lengths_to_offsets(hit_counts)[:-1], result_counts)
        ]
        columns = [losses[top_indices], self._doc_ids.take(docs[top_indices])]
        return to_list_array(
            pa.StructArray.from_arrays(columns, ["loss", "doc_id"]),
            lengths_to_offsets(result_counts),
        )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])

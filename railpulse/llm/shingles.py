"""Build sets of hashed word shingles, and compare two blocks of sets within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from railpulse.llm.batches import (
    to_list_array,
    encode_by_distinct_word,
    flatten_lists,
    hashed_pieces,
    lengths_to_offsets,
    get_parent_indices,
)

SHINGLE_SET_SCHEMA = "size long, digest binary, shingles array<long>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Intersection sizes are accumulated over this many shingles at a time to bound the matrix size.
_MAX_MATRIX_COLUMNS = 4096


def shingle_sets(texts: pa.Array, width: int, share: float = 1.0) -> pa.StructArray:
    """Return the `size`, 128-bit `digest` and 64-bit `shingles` of each text's shingle set.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `width` words
    is a single shingle. `shingles` only includes hashes in the lowest `share` of the hash range.
    """
    words, offsets = flatten_lists(
        encode_by_distinct_word(pc.ascii_lower(texts), hashed_pieces)
    )
    # Zero-pad each text so that a short text's only window does not extend into the next text.
    padded = np.insert(words, np.repeat(offsets[1:], width), 0)
    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes ^= padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32

    n_words = np.diff(offsets)
    starts = offsets[:-1] + width * np.arange(len(texts))
    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    sets = [_sorted_unique(hashes[start:end]) for start, end in zip(starts, ends)]
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    sampled = [
        shingle_set[: shingle_set.searchsorted(max_hash, "right")]
        for shingle_set in sets
    ]
    shingles = np.concatenate(sampled).view(np.int64)
    columns = {
        "size": pa.array(map(len, sets), pa.int64()),
        "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        "shingles": to_list_array(shingles, lengths_to_offsets([*map(len, sampled)])),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def pairwise_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of every left set with every right set."""
    sides = [flatten_lists(left), flatten_lists(right)]
    common = np.intersect1d(
        *(_sorted_unique(shingles) for shingles, _ in sides), assume_unique=True
    )
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _MAX_MATRIX_COLUMNS):
        a, b = (
            _build_incidence_matrix(*side, common[start : start + _MAX_MATRIX_COLUMNS])
            for side in sides
        )
        sizes += (a @ b.T).astype(np.int64)
    return sizes


def _build_incidence_matrix(
    shingles: np.ndarray, offsets: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    in_range = np.flatnonzero((shingles >= columns[0]) & (shingles <= columns[-1]))
    column_indices = np.searchsorted(columns, shingles[in_range])
    is_match = columns[column_indices] == shingles[in_range]
    matrix = np.zeros((len(offsets) - 1, len(columns)), np.float32)
    matrix[
        get_parent_indices(offsets)[in_range[is_match]], column_indices[is_match]
    ] = 1
    return matrix


def find_component_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> list[np.ndarray]:
    """Return the minimum id in the connected component of each row and column of `adjacency`."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        next_left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        if (next_left == left).all():
            return [left, right]
        left = next_left

"""Utilities for processing text with NumPy inside Spark tasks, in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

Model = TypeVar("Model")

MAX_BATCH_BYTES = 4 << 20
MAX_BATCH_ROWS = 1 << 15
MAX_CACHE_BYTES = 32 << 20


def release_unused_memory() -> None:
    """Return freed memory retained by the Arrow and system allocators to the OS."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class BroadcastModel(Generic[Model]):
    """Broadcast a size-bounded model, serialized together with its class definition."""

    def __init__(self, spark: SparkSession, model: Model):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickle": cloudpickle.dumps(model)}
        )
        release_unused_memory()

    def load(self) -> Model:
        """Return the model, deserializing it once per worker process."""
        payload = self._broadcast.value
        if "model" not in payload:
            payload["model"] = cloudpickle.loads(payload["pickle"])
        return payload["model"]

    def release(self) -> None:
        self._broadcast.destroy()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = MAX_BATCH_BYTES,
    max_rows: int = MAX_BATCH_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, flushing at `max_bytes` of `text` or at `max_rows` rows.

    Texts are never split, so a batch can exceed `max_bytes` by less than the size of its last text.
    """
    buffer: list[pa.RecordBatch] = []
    bytes_left, rows_left = max_bytes, max_rows
    for batch in batches:
        while batch.num_rows:
            end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
            n_rows = min(
                int(np.searchsorted(end_offsets, bytes_left)) + 1,
                rows_left,
                batch.num_rows,
            )
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            bytes_left = bytes_left - end_offsets[n_rows - 1]
            rows_left = rows_left - n_rows
            if bytes_left <= 0 or not rows_left:
                yield _concat_batches(buffer)
                buffer = []
                bytes_left = max_bytes
                rows_left = max_rows
    if buffer:
        yield _concat_batches(buffer)
    # Python workers are reused, so idle ones would hold their peak memory while the JVM needs it.
    buffer = batch = None
    release_unused_memory()


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def map_texts(
    spark: SparkSession,
    text_col: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = MAX_BATCH_BYTES,
    max_rows: int = MAX_BATCH_ROWS,
) -> Column:
    """Broadcast `func` and apply it to a text column in batches, treating nulls as empty strings."""
    broadcast_func = BroadcastModel(spark, func)

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_func = broadcast_func.load()
        batches = (pa.record_batch({"text": texts}) for texts in arrays)
        for batch in rebatch_by_text_size(batches, max_bytes, max_rows):
            yield batch_func(batch["text"])

    return arrow_udf(apply, return_type)(coalesce(text_col, lit("")))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and its zero-based offsets."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def encode_by_distinct_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated word encodings of each text, encoding each distinct word once.

    Words are split on ASCII whitespace. `encode` must return an empty list for the empty string.
    """
    words = pc.ascii_split_whitespace(texts)
    word_offsets = words.offsets.to_numpy()
    dict_array = words.values.dictionary_encode()
    del words
    codes = encode(dict_array.dictionary).take(dict_array.indices)
    return to_list_array(codes.values, codes.offsets.to_numpy()[word_offsets])


class CachedWordEncoder:
    """Encode distinct words, caching results up to `max_bytes` with no eviction."""

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([""])
        self._codes = encode(self._words)

    def __call__(self, words: pa.Array) -> pa.ListArray:
        # Hash the few input words and probe with the many cached ones, so the table fits in CPU cache.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        code_indices = np.full(len(words) + 1, -1)
        code_indices[input_indices] = np.arange(len(input_indices))
        code_indices = code_indices[:-1]
        codes = self._codes
        misses = np.flatnonzero(code_indices < 0)
        if len(misses):
            new_words = words.take(misses).cast(pa.string())
            code_indices[misses] = len(codes) + np.arange(len(misses))
            codes = pa.concat_arrays([codes, self._encode(new_words)])
            if self._words.nbytes + new_words.nbytes + codes.nbytes <= self._max_bytes:
                self._words, self._codes = (
                    pa.concat_arrays([self._words, new_words]),
                    codes,
                )
        return codes.take(code_indices)


def remove_empty_strings(lists: pa.ListArray) -> pa.ListArray:
    """Remove empty strings from each list."""
    non_empty = pc.binary_length(lists.values).to_numpy() > 0
    return to_list_array(
        lists.values.filter(non_empty),
        lengths_to_offsets(non_empty)[lists.offsets.to_numpy()],
    )


def hashed_pieces(words: pa.Array) -> pa.ListArray:
    """Split each string on ASCII whitespace and return a 64-bit hash of each token."""
    tokens = remove_empty_strings(pc.ascii_split_whitespace(words))
    token_bytes = tokens.values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
    )
    return to_list_array(hashes, tokens.offsets.to_numpy())

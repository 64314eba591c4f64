"""Store a corpus as a single stream of token ids, sharded into wavelet matrices.

Each shard is a compressed, single-row Parquet file holding the bit planes, their alphabet, and the
document ids and lengths. Spark writes the files, so a lost executor leaves no partial shard and
any file system is supported. Each shard records its `part` (a range partition of document ids)
and its token `offset` within that partition.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from railpulse.folders import Folder, read_parquet
from railpulse.llm.batches import (
    BroadcastModel,
    CachedWordEncoder,
    to_list_array,
    encode_by_distinct_word,
    flatten_lists,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from railpulse.llm.corpus import eager_shuffle_cleanup, text_or_empty
from railpulse.llm.tokenizer_files import supports_per_word_encoding, read_tokenizer
from railpulse.llm.wavelet import WaveletMatrix

EOS_TOKEN_ID = 2
SHARD_TEXT_BYTES = 16 << 20
MAX_DOCS_PER_SHARD = 1 << 20
# Number of words, or whole texts, per tokenizer batch.
ENCODE_BATCH_SIZE = 512
# Normalization preserves the byte length of words made up of these characters.
PLAIN_WORD_PATTERN = "^[!-~À-ÿ]+$"

SHARD_SCHEMA = (
    "part long, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "alphabet array<int>, planes binary"
)


class HuggingFaceEncoder:
    """Hugging Face tokenizer wrapper that encodes each distinct word only once when possible."""

    def __init__(self, path: str | None = None):
        tokenizer_json = read_tokenizer(path)
        config = json.loads(tokenizer_json)
        self._by_word = supports_per_word_encoding(config)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = config["model"].get("end_of_word_suffix") or ""
        vocabulary = self._tokenizer.get_vocab()
        self._widths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._widths[list(vocabulary.values())] = [
            len(t.removesuffix(suffix)) for t in vocabulary
        ]
        self._memo = CachedWordEncoder(self._words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            encode_by_distinct_word(texts, self._memo)
            if self._by_word
            else self._texts(texts)
        )

    def _words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encoded = [
            self._any_words(words.filter(~is_plain)),
            self._plain_words(words.filter(is_plain)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _plain_words(self, words: pa.Array) -> pa.ListArray:
        """Encode the words as one text, then split the ids by byte offset (twice as fast)."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encoded = (encode([" ".join(batch)])[0].ids for batch in _batch_strings(words))
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        token_ends = lengths_to_offsets(self._widths[ids])
        word_ends = lengths_to_offsets(pc.binary_length(words).to_numpy())
        offsets = np.searchsorted(token_ends, word_ends)
        is_byte_level = (
            token_ends[-1] == word_ends[-1] and (token_ends[offsets] == word_ends).all()
        )
        return to_list_array(ids, offsets) if is_byte_level else self._any_words(words)

    def _any_words(self, words: pa.Array) -> pa.ListArray:
        ids = [np.zeros(0, np.int32)]
        lengths = [np.zeros(0, np.int64)]
        for batch in _batch_strings(words):
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        return to_list_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )

    def _texts(self, texts: pa.Array) -> pa.ListArray:
        strings = chain.from_iterable(_batch_strings(texts))
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in strings
        )
        return pa.array(
            [np.array(enc.ids, np.int32) for enc in encodings], pa.list_(pa.int32())
        )


def _batch_strings(strings: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(strings), ENCODE_BATCH_SIZE):
        yield strings.slice(start, ENCODE_BATCH_SIZE).to_numpy(
            zero_copy_only=False
        ).tolist()


def write_token_shards(
    docs: DataFrame,
    output_path: str,
    tokenizer_path: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> TokenShards:
    """Tokenize each full text, append `eos_token_id`, and write shards in ascending `doc_id` order.

    A null or empty text produces only the EOS token. Null ids sort first, rows with the same id
    are ordered by text hash, and duplicate rows are kept. Other columns are ignored, and empty
    input produces no shards. `output_path` must be empty or not exist.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, output_path)
    if folder.names():
        raise FileExistsError(f"{folder} is not empty")
    broadcast_encoder = BroadcastModel(spark, HuggingFaceEncoder(tokenizer_path))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offset = broadcast_encoder.load(), 0
        for batch in rebatch_by_text_size(
            batches, shard_text_bytes, MAX_DOCS_PER_SHARD
        ):
            encoded = (
                encoder.encode(chunk["text"]) for chunk in rebatch_by_text_size([batch])
            )
            ids, offsets = flatten_lists(pa.concat_arrays(encoded))
            matrix = WaveletMatrix.build(np.insert(ids, offsets[1:], eos_token_id))
            shard = {
                "part": batch["part"][:1],
                "offset": [offset],
                "n_tokens": [matrix.length],
                "doc_ids": to_list_array(batch["doc_id"], [0, batch.num_rows]),
                "lengths": [np.diff(offsets).astype(np.int64) + 1],
                "alphabet": [matrix.alphabet],
                "planes": [matrix.planes],
            }
            yield pa.record_batch(shard)
            offset += matrix.length

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    texts = texts.withColumn("tie", xxhash64("text"))
    ordered = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    partitioned = ordered.select(
        "doc_id", "text", spark_partition_id().cast("long").alias("part")
    )
    writer = partitioned.mapInArrow(build_shards, SHARD_SCHEMA).write.mode("append")
    with eager_shuffle_cleanup(spark):
        writer.options(maxRecordsPerFile=1, compression="zstd").parquet(folder.uri)
    return TokenShards(spark, folder.uri)


class TokenShards:
    """Reader for a folder of token shards. Positions are zero-based offsets in the full stream."""

    def __init__(self, spark: SparkSession, folder: str):
        shards = read_parquet(spark, SHARD_SCHEMA, [folder])
        # Collects only one row per task of the job that wrote the shards.
        sizes = sorted(shards.groupBy("part").sum("n_tokens").collect())
        starts = zip(
            (part for part, _ in sizes), accumulate((n for _, n in sizes), initial=0)
        )
        table = np.array(list(starts), np.int64).reshape(-1, 2)
        partition_offsets = spark.createDataFrame(
            pa.table({"part": table[:, 0], "before": table[:, 1]})
        )
        joined = shards.join(broadcast(partition_offsets), "part")
        self._shards = joined.withColumn("start", col("before") + col("offset"))

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32)."""

        def decode_documents(
            matrix: WaveletMatrix, shard_start: int, shard: pa.StructScalar
        ) -> dict:
            lengths = shard["lengths"].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            buffers = [
                None,
                pa.py_buffer(4 * offsets),
                pa.py_buffer(matrix.tokens().astype("<u4")),
            ]
            ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
            return {
                "doc_id": shard["doc_ids"].values,
                "start": shard_start + offsets[:-1],
                "n_tokens": lengths,
                "ids": ids.cast(pa.binary()),
            }

        return self._per_shard(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the `token` at each `position` from `start` (inclusive) to `end` (exclusive)."""

        def read_tokens(
            matrix: WaveletMatrix, shard_start: int, _: pa.StructScalar
        ) -> dict:
            positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, matrix.length)
            )
            return {
                "position": shard_start + positions,
                "token": matrix.access(positions),
            }

        overlaps = (col("start") < end) & (col("start") + col("n_tokens") > start)
        return self._per_shard(read_tokens, "position long, token int", overlaps)

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return each `token`'s `count` via two rank queries per plane, without decoding shards."""
        token_ids = np.unique(np.array(tokens, np.int32))

        def count_tokens(matrix: WaveletMatrix, *_: object) -> dict:
            return {
                "token": token_ids,
                "count": np.fromiter(map(matrix.count, token_ids), np.int64),
            }

        counts = self._per_shard(count_tokens, "token int, count long")
        return counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the `position` and `doc_id` of every occurrence of a token."""

        def find_occurrences(
            matrix: WaveletMatrix, shard_start: int, shard: pa.StructScalar
        ) -> dict:
            positions = matrix.occurrences(token)
            doc_indices = np.searchsorted(
                np.cumsum(shard["lengths"].values.to_numpy()), positions, "right"
            )
            return {
                "position": shard_start + positions,
                "doc_id": shard["doc_ids"].values.take(doc_indices),
            }

        contains_token = array_contains("alphabet", token)
        return self._per_shard(
            find_occurrences, "position long, doc_id long", contains_token
        )

    def _per_shard(
        self,
        read_shard: Callable[..., dict],
        schema: str,
        condition: Column | str = "true",
    ) -> DataFrame:
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(
                batch.to_struct_array() for batch in batches
            ):
                alphabet = shard["alphabet"].values.to_numpy()
                planes = shard["planes"].as_buffer()
                matrix = WaveletMatrix(shard["n_tokens"].as_py(), alphabet, planes)
                yield pa.record_batch(read_shard(matrix, shard["start"].as_py(), shard))

        return self._shards.filter(condition).mapInArrow(process_batches, schema)

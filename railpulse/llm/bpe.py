"""Vectorized byte-pair encoding (BPE) and decoding.

The symbols of many words are stored in one flat array. Each pass merges all occurrences of each
word's lowest-ranked pair, looking up ranks by binary search over the sorted pair keys. Encoding
reuses only the tokenizer file's normalizer and pre-tokenizer, to keep Unicode handling consistent.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from railpulse.llm.batches import (
    BroadcastModel,
    CachedWordEncoder,
    to_list_array,
    encode_by_distinct_word,
    map_texts,
    lengths_to_offsets,
    get_parent_indices,
)
from railpulse.llm.tokenizer_files import supports_per_word_encoding, read_tokenizer

NO_MERGE = np.iinfo(np.int32).max

_EMPTY_MODEL = {"type": "BPE", "vocab": {}, "merges": []}
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class MergeTable:
    """BPE merge rules as rows of (left id, right id, merged id), highest priority first."""

    def __init__(self, merges: np.ndarray):
        left, right, self._merged = merges.astype(np.int32).T
        ranks = np.arange(len(merges), dtype=np.int32)
        producer_ranks = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(producer_ranks, self._merged, ranks)
        # Merging all occurrences at once is only correct if no merge enables a higher-priority one.
        if (np.maximum(producer_ranks[left], producer_ranks[right]) >= ranks).any():
            raise ValueError("a merge uses a token that a later merge makes")
        keys = _pack_pair_keys(left, right)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], np.int32(NO_MERGE))

    def merge(
        self, symbols: np.ndarray, word_ids: np.ndarray, n_words: int
    ) -> pa.ListArray:
        """Apply the merges and return token ids per word. `word_ids` maps each symbol to its word."""
        done_symbols = [symbols[:0]]
        done_word_ids = [word_ids[:0]]
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            lengths = np.diff(starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks != NO_MERGE
            done_symbols.append(symbols[~is_active])
            done_word_ids.append(word_ids[~is_active])

            positions = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[positions] = self._merged[ranks[positions]]
            ranks[positions], is_active[positions + 1] = -1, False
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            word_ids = word_ids[remaining]
            ranks = ranks[remaining]

            merged = np.flatnonzero(ranks < 0)
            stale = np.concatenate([merged, merged[merged > 0] - 1])
            ranks[stale] = self._ranks_at(stale, symbols, word_ids)
        word_ids = np.concatenate(done_word_ids)
        token_ids = np.concatenate(done_symbols)[np.argsort(word_ids, kind="stable")]
        return to_list_array(
            token_ids, lengths_to_offsets(np.bincount(word_ids, minlength=n_words))
        )

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position, or `NO_MERGE`."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = _pack_pair_keys(symbols[positions], symbols[next_positions])
        idx = np.searchsorted(self._keys, keys)
        is_pair = (
            (self._keys[idx] == keys)
            & (word_ids[positions] == word_ids[next_positions])
            & (positions < next_positions)
        )
        return np.where(is_pair, self._ranks[idx], np.int32(NO_MERGE))


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, leftmost first, where pairs overlap (e.g. a repeated character)."""
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) % 2 == 0]


class BpeCodec:
    """BPE encoder and decoder for a tokenizer file. Truncation and padding settings are ignored."""

    def __init__(self, path: str | None = None):
        config = json.loads(read_tokenizer(path))
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
        unsupported += [
            name
            for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
            if any(token[name] for token in added_tokens)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"not a plain BPE tokenizer: {unsupported or model['type']}"
            )

        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": _EMPTY_MODEL, "added_tokens": []})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        self._by_word = supports_per_word_encoding(config)
        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = (
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        )
        self._merges = MergeTable(np.fromiter(merges, (np.int32, 3)))
        self._inner_ids = _build_char_id_lookup(vocab, "")
        self._final_ids = _build_char_id_lookup(
            vocab, model["end_of_word_suffix"] or ""
        )
        id_to_token = {
            token_id: token for token, token_id in {**vocab, **self._special}.items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._memo = CachedWordEncoder(self._encode)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            encode_by_distinct_word(texts, self._memo)
            if self._by_word
            else self._encode(texts)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Join tokens with the configured decoder, or with spaces if none. Unknown ids are dropped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._tokens))
        tokens = self._tokens.take(pa.array(flat_ids, mask=is_unknown))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = to_list_array(tokens.drop_null(), offsets)
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(self._decoder.decode, token_lists.to_pylist()), pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        # The encoding lookup table holds the special tokens first, then the distinct words.
        special_to_index = {token: index for index, token in enumerate(self._special)}
        word_to_index: dict[str, int] = {}
        indices, offsets = [], [0]
        for text in texts.to_numpy(zero_copy_only=False):
            for segment in self._special_pattern.split(text):
                if segment in special_to_index:
                    indices.append(special_to_index[segment])
                    continue
                for word in self._words(segment):
                    indices.append(
                        word_to_index.setdefault(
                            word, len(special_to_index) + len(word_to_index)
                        )
                    )
            offsets.append(len(indices))
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )
        lookup = pa.concat_arrays([special_ids, self._merge_words(list(word_to_index))])
        encoded = lookup.take(pa.array(indices, pa.int32()))
        return to_list_array(encoded.values, encoded.offsets.to_numpy()[offsets])

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text] if text else []
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def _merge_words(self, words: list[str]) -> pa.ListArray:
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids.take(code_points, mode="clip")
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final_ids.take(
            code_points[last_positions], mode="clip"
        )
        in_vocab = symbols >= 0
        return self._merges.merge(
            symbols[in_vocab], get_parent_indices(offsets)[in_vocab], len(words)
        )


def _build_char_id_lookup(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the id of its character plus `suffix`, or -1. Ends in a -1 sentinel."""
    char_ids = {
        ord(token[0]): token_id
        for token, token_id in vocab.items()
        if token[1:] == suffix
    }
    lookup = np.full(max(char_ids, default=0) + 2, -1, np.int32)
    lookup[list(char_ids)] = list(char_ids.values())
    return lookup


def encode(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add or replace the `ids` column with the token ids of the full `text`.

    Null or empty text yields an empty array. No special tokens are inserted, but any that appear
    literally in the text are mapped to their ids. All rows are preserved, including duplicates and
    rows with null ids, and there is no shuffle.
    """
    ids = map_texts(docs.sparkSession, col("text"), codec.encode, "array<int>")
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add or replace the `decoded` column by decoding `ids`, skipping nulls and unknown ids."""
    broadcast_codec = BroadcastModel(df.sparkSession, codec)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_codec.load().decode, batches)

    return df.withColumn("decoded", decode_udf("ids"))


def round_trip(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Run the equivalent of `encode` followed by `decode` in one Python UDF instead of two."""
    return_type = "ids array<int>, decoded string"
    result = map_texts(docs.sparkSession, col("text"), codec.round_trip, return_type)
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})

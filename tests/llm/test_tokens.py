"""Tests for byte-pair encoding and token shards against the tokenizers library and NumPy."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from railpulse.llm import bpe, queries
from railpulse.llm.token_shards import (
    HuggingFaceEncoder,
    TokenShards,
    write_token_shards,
)
from railpulse.llm.tokenizer_files import read_tokenizer
from railpulse.llm.wavelet import WaveletMatrix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    make_edge_case_rows,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request) -> tuple[Tokenizer, bpe.BpeCodec, HuggingFaceEncoder]:
    path = str(Path(os.environ["TOKENIZER_DIR"], request.param))
    return Tokenizer.from_file(path), bpe.BpeCodec(path), HuggingFaceEncoder(path)


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


FRAGMENTS = st.text() | st.text("aehst' <|>\n") | st.sampled_from(EDGE_CASE_TEXTS[1:])


@settings(deadline=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=4).map("".join), min_size=1, max_size=5))
def test_encode_and_decode_match_reference_tokenizer(encoders, texts):
    tokenizer, codec, hf_encoder = encoders
    expected = [encode_token_ids(tokenizer, text) for text in texts]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == hf_encoder.encode(pa.array(texts)).to_pylist() == expected
    decoded = tokenizer.decode_batch(expected, skip_special_tokens=False)
    assert codec.decode(ids).to_pylist() == decoded


def test_latin_character_encoding_matches_reference_tokenizer(encoders):
    tokenizer, codec, hf_encoder = encoders
    texts = [f"{c} a{c}B {c}{c}'s {c}<|endoftext|>{c}" for c in map(chr, range(0x250))]
    expected = [encode_token_ids(tokenizer, text) for text in texts]
    assert hf_encoder.encode(pa.array(texts)).to_pylist() == expected
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_overlapping_pairs_merge_left_to_right_within_words():
    table = bpe.MergeTable(np.array([[0, 0, 2], [2, 0, 3], [0, 1, 4]]))
    symbols = np.array([0, 0, 0, 0, 0, 0, 1, 0, 1])
    word_ids = np.array([0, 0, 0, 0, 0, 2, 3, 3, 3])
    assert table.merge(symbols, word_ids, 4).to_pylist() == [[2, 3], [], [0], [1, 4]]


def test_merge_table_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        bpe.MergeTable(np.array([[2, 0, 3], [0, 0, 2]]))


def test_encodes_and_decodes_edge_case_rows_on_spark(spark, encoders):
    (tokenizer, codec, _), rows = encoders, make_edge_case_rows()
    docs_df = documents(spark, rows)
    for result_df in (
        bpe.round_trip(docs_df, codec),
        bpe.decode(bpe.encode(docs_df, codec), codec),
    ):
        actual = result_df.collect()
        assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
        assert all(row.ids == encode_token_ids(tokenizer, row.text) for row in actual)
        assert all(row.decoded == tokenizer.decode(row.ids, False) for row in actual)
    assert bpe.round_trip(documents(spark, []), codec).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, library):
    ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 320, 10**6],), ([],)], "ids array<int>"
    )
    decoded = [
        row.decoded for row in bpe.decode(ids_df.coalesce(1), bpe.BpeCodec()).collect()
    ]
    assert decoded == ["", library.decode([320]), ""]


@settings(deadline=None)
@given(
    st.integers(1, 1100),
    st.sampled_from([1, 2, 5, 256, 257, 70_000]),
    st.integers(0, 99),
)
def test_wavelet_matrix_queries_match_numpy(length, vocab_size, seed):
    tokens = np.random.default_rng(seed).integers(vocab_size, size=length)
    original = WaveletMatrix.build(tokens)
    matrix = WaveletMatrix(length, original.alphabet, original.planes)
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(length)).tolist()
        == tokens.tolist()
    )
    for token in (tokens[0], tokens[-1], vocab_size):
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(tokens == token).tolist()
        )
        assert matrix.count(token) == np.count_nonzero(tokens == token)


def test_shards_preserve_order_and_support_lookups(
    spark, library, tmp_path, many_tasks
):
    rows = make_edge_case_rows()
    write_token_shards(documents(spark, rows), str(tmp_path), shard_text_bytes=400)
    shards = TokenShards(spark, str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) > 8

    stored = shards.documents().orderBy("start").collect()
    tokens = [np.frombuffer(row.ids, "<u4").tolist() for row in stored]
    doc_ids = [row.doc_id for row in stored]
    assert Counter(zip(doc_ids, map(tuple, tokens))) == Counter(
        (doc_id, (*encode_token_ids(library, text), 2)) for doc_id, text in rows
    )
    assert doc_ids == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    assert [row.start for row in stored] == list(
        accumulate(map(len, tokens[:-1]), initial=0)
    )

    stream = [
        (doc_id, token)
        for doc_id, doc_tokens in zip(doc_ids, tokens)
        for token in doc_tokens
    ]
    counts = Counter(token for _, token in stream)
    query_ids = [2, counts.most_common(1)[0][0], 49_000]
    assert dict(shards.count(query_ids).collect()) == {
        token: counts[token] for token in query_ids
    }
    assert dict(shards.tokens_between(5, 400).collect()) == {
        n: stream[n][1] for n in range(5, 400)
    }
    assert dict(shards.occurrences(2).collect()) == {
        position: doc_id
        for position, (doc_id, token) in enumerate(stream)
        if token == 2
    }
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, rows), str(tmp_path))


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path)).documents().collect()
        == []
    )


def test_sample_report_checksums_match_reference_tokenizer(spark, samples, library):
    expected_round_trip = Counter()
    expected_shards = Counter()
    start = 0
    for doc_id, text, *_ in sorted(read_stored_rows(samples / "sf0.001")):
        ids = encode_token_ids(library, text)
        hash_inputs = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected_round_trip[
            doc_id,
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in hash_inputs),
        ] += 1
        expected_shards[
            doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4"))
        ] += 1
        start += len(ids) + 1
    assert (
        collect_multiset(queries.bpe_round_trip(spark, str(samples / "sf0.001")))
        == expected_round_trip
    )
    assert (
        collect_multiset(queries.token_shards(spark, str(samples / "sf0.001")))
        == expected_shards
    )

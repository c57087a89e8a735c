"""Tests that BPE encoding matches the reference libraries and round-trips through decoding."""

import base64
import json
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelake.llm import bpe
from farelake.llm.encoder import Encoder
from farelake.llm.vocabulary import (
    BYTE_BPE,
    BYTE_BPE_RANKS,
    WORD_BPE,
    load_tokenizer_json,
    resolve_tokenizer_path,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_prose(300, 1),
    generate_prose(300, 1),
    generate_prose(40_000, 2),
]

# Characters that test where pre-tokenization must and must not split a text.
UNICODE_EDGE_CASE_CHARS = (
    "   \n\t\r\u00a0\u0085\u2003\u2028\u3000asltZ1.,'!@é×\u0301İΣЖ一"
)


def split(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def test_rank_file_encoding_matches_tiktoken(spark, scattered):
    path = resolve_tokenizer_path(BYTE_BPE_RANKS)
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    reference = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    actual = collect_sorted_by_id(bpe.encode(documents(spark, TEXTS), path))

    assert [row.token_ids for row in actual] == [
        reference.encode_ordinary(text or "") for text in TEXTS
    ]
    assert all(row.n_tokens == len(row.token_ids) for row in actual)


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_per_word_encoding_matches_full_text_encoding(name, library_encoding):
    encoder = Encoder(load_tokenizer_json(resolve_tokenizer_path(name)))

    @settings(max_examples=150, deadline=None)
    @given(
        st.lists(
            st.text(UNICODE_EDGE_CASE_CHARS)
            | st.text()
            | st.sampled_from(EDGE_CASE_TEXTS[1:]),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        expected = [library_encoding(name, text).ids for text in texts]
        assert split(*encoder.encode(pa.array(texts))) == expected

    assert_matches_reference()


def test_word_cache_eviction_does_not_change_encoding(library_encoding, monkeypatch):
    monkeypatch.setattr("farelake.llm.encoder._REMEMBERED_WORDS", 30)
    encoder = Encoder(load_tokenizer_json(resolve_tokenizer_path(BYTE_BPE)))
    for text in (generate_prose(200, seed) for seed in range(4)):
        assert split(*encoder.encode(pa.array([text]))) == [
            library_encoding(BYTE_BPE, text).ids
        ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(load_tokenizer_json(resolve_tokenizer_path(BYTE_BPE)))
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    text = generate_prose(50, 3)
    expected = Tokenizer.from_str(tokenizer_json).encode(text).ids
    assert split(*Encoder(tokenizer_json).encode(pa.array([text]))) == [expected]


def test_offsets_match_tokenizers_library(spark, library_encoding):
    encoded_df = bpe.encode(
        documents(spark, TEXTS),
        resolve_tokenizer_path(BYTE_BPE),
        offsets=True,
        end_id=7,
    )
    for row, text in zip(collect_sorted_by_id(encoded_df), TEXTS, strict=True):
        expected = library_encoding(BYTE_BPE, text)
        end = len(text or "")
        assert row.token_ids == [*expected.ids, 7]
        assert [*zip(row.token_starts, row.token_ends)] == [
            *expected.offsets,
            (end, end),
        ]


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip(spark, packed):
    path = resolve_tokenizer_path(BYTE_BPE)
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, TEXTS), path, packed=packed), path
    )
    for row in collect_sorted_by_id(decoded_df):
        text = TEXTS[row.doc_id] or ""
        assert row[-4:] == (text.encode(), text, b"", b"")


def test_multibyte_character_split_across_rows_can_be_reassembled(
    spark, library_encoding
):
    text = "cab \U0001f695 日本語"
    ids = library_encoding(BYTE_BPE, text).ids
    segments = [segment for i in range(len(ids)) for segment in (ids[:i], ids[i:])]
    segments_df = spark.createDataFrame(
        list(enumerate(segments)), "doc_id long, token_ids array<int>"
    )

    decoded = collect_sorted_by_id(
        bpe.decode(segments_df, resolve_tokenizer_path(BYTE_BPE))
    )

    assert any(row.split_tail for row in decoded)
    for left, right in zip(decoded[::2], decoded[1::2], strict=True):
        boundary_char = (left.split_tail + right.split_head).decode()
        assert left.decoded_text + boundary_char + right.decoded_text == text


def test_decode_handles_null_and_unknown_ids(spark):
    sequences = [(0, None), (1, [64, None, -5, 10**9, 64])]
    invalid_df = spark.createDataFrame(sequences, "doc_id long, token_ids array<int>")
    actual = collect_sorted_by_id(
        bpe.decode(invalid_df, resolve_tokenizer_path(BYTE_BPE))
    )
    assert [row.decoded_text for row in actual] == ["", "a\ufffd\ufffd\ufffda"]


def test_decode_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="reversed"):
        bpe.decode(documents(spark, []), resolve_tokenizer_path(WORD_BPE))

"""Tests that best-fit packing matches a linear scan of open bins and packs each token once."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from farelake.llm import packing
from farelake.llm.vocabulary import WORD_BPE, resolve_tokenizer_path
from farelake.session import materialize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_with_ids,
    generate_prose,
)

CONTEXT_LENGTH = 256
TEXTS = [*EDGE_CASE_TEXTS, "a " * 255, "a " * 256, generate_prose(9000, 0)]
TEXTS += [generate_prose(seed % 90, seed) for seed in range(400)]


def reference_best_fit(
    lengths: list[int], capacity: int, max_open_bins: int
) -> list[tuple[int, int]]:
    bin_loads, open_bins, placements = [], [], []
    for length in lengths:
        candidates = [
            bin_id for bin_id in open_bins if bin_loads[bin_id] + length <= capacity
        ]
        bin_id = max(candidates, key=bin_loads.__getitem__, default=len(bin_loads))
        open_bins.remove(bin_id) if candidates else bin_loads.append(0)
        placements.append((bin_id, bin_loads[bin_id]))
        bin_loads[bin_id] += length
        if bin_loads[bin_id] < capacity:
            if len(open_bins) == max_open_bins:
                open_bins.remove(max(open_bins, key=bin_loads.__getitem__))
            open_bins.append(bin_id)
    return placements


@pytest.fixture(scope="module")
def pieces(spark):
    return materialize(
        packing.tokenize_into_pieces(
            documents(spark, TEXTS), resolve_tokenizer_path(WORD_BPE), 0, CONTEXT_LENGTH
        )
    )


@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_bitset_packer_matches_linear_scan(lengths, max_open_bins):
    packer = packing.BestFitPacker(20, max_open_bins)
    assert list(map(packer.place, lengths)) == reference_best_fit(
        lengths, 20, max_open_bins
    )


def test_closes_fullest_bin_first():
    packer = packing.BestFitPacker(10, most_open=2)
    assert list(map(packer.place, [8, 6, 7, 2])) == [(0, 0), (1, 0), (2, 0), (2, 7)]
    with pytest.raises(ValueError, match="no place"):
        packer.place(11)


def test_splits_only_documents_exceeding_context_length(
    spark, pieces, library_encoding
):
    expected = []
    for doc_id, text in enumerate(TEXTS):
        ids = [*library_encoding(WORD_BPE, text).ids, 0]
        chunks = [
            ids[start : start + CONTEXT_LENGTH]
            for start in range(0, len(ids), CONTEXT_LENGTH)
        ]
        expected += [
            (doc_id, n, n * CONTEXT_LENGTH, len(chunk), chunk)
            for n, chunk in enumerate(chunks)
        ]
    assert sorted(pieces.collect()) == expected

    docs = documents(spark, TEXTS)
    binary_df = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(WORD_BPE), 0, CONTEXT_LENGTH, packed=True
    )
    actual = [
        (*row[:4], np.frombuffer(row.token_ids, "<u4").tolist())
        for row in binary_df.collect()
    ]
    assert sorted(actual) == expected


def test_sequences_are_contiguous_and_nearly_full(pieces, scattered):
    packed_df = materialize(
        packing.pack_pieces(pieces, streams=2, context=CONTEXT_LENGTH)
    )
    sequences = defaultdict(list)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += row.token_ids

    total_tokens = sum(row.length for row in pieces.collect())
    assert sum(map(len, sequences.values())) == total_tokens
    assert max(map(len, sequences.values())) <= CONTEXT_LENGTH
    assert total_tokens / (len(sequences) * CONTEXT_LENGTH) > 0.94
    assert {
        row[0]: row[1] for row in packing.assemble_sequences(packed_df).collect()
    } == sequences


def test_packing_is_independent_of_input_partitioning(pieces):
    results = [
        packing.pack_pieces(pieces.repartition(n), 3, CONTEXT_LENGTH).collect()
        for n in (1, 5)
    ]
    assert sorted(results[0]) == sorted(results[1])


def test_downstream_filter_does_not_change_packing(pieces):
    packed_df = packing.pack_pieces(
        pieces.selectExpr("*", "'extra' AS offset", "map(1, 2) AS row"), 1
    )
    last_doc_rows = [row for row in packed_df.collect() if row.doc_id == len(TEXTS) - 1]
    assert (
        packed_df.filter(packed_df.doc_id == len(TEXTS) - 1).collect() == last_doc_rows
    )
    assert last_doc_rows[0].row == {1: 2} and last_doc_rows[0].sequence_id > 0


def test_duplicate_rows_and_null_ids_are_all_packed(spark):
    docs = create_documents_with_ids(
        spark, [(1, "a"), (1, "a"), (None, "a"), (None, None)]
    )
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(docs, resolve_tokenizer_path(WORD_BPE), 0),
        streams=1,
    )
    end_offsets = sorted(row.offset + row.length for row in packed_df.collect())
    assert len(set(end_offsets)) == 4 and end_offsets[-1] == 7

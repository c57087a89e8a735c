"""Test statistics derived from the length histogram against per-document token counts."""

import math
from collections import Counter

import pytest

from farelake.llm import token_counts
from farelake.llm.vocabulary import BYTE_BPE, resolve_tokenizer_path
from farelake.session import materialize
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose

TEXTS = [
    *EDGE_CASE_TEXTS,
    *["same text"] * 60,
    *[generate_prose(n, n) for n in range(126)],
    generate_prose(30_000, 0),
]


@pytest.fixture(scope="module")
def lengths(library_encoding) -> list[int]:
    return sorted(len(library_encoding(BYTE_BPE, text)) for text in TEXTS)


@pytest.fixture(scope="module")
def histogram(spark):
    return materialize(
        token_counts.compute_length_histogram(
            documents(spark, TEXTS), resolve_tokenizer_path(BYTE_BPE)
        )
    )


def test_histogram_has_count_and_suffix_sums_per_length(histogram, lengths):
    def build_expected_row(length: int, count: int) -> tuple:
        suffix = [doc_length for doc_length in lengths if doc_length >= length]
        retained_tokens = sum(min(doc_length, length) for doc_length in lengths)
        return (
            length,
            count,
            len(suffix),
            sum(suffix),
            len(lengths),
            sum(lengths),
            retained_tokens,
        )

    assert sorted(histogram.collect()) == [
        build_expected_row(*entry) for entry in Counter(lengths).items()
    ]


def test_quantiles_are_exact(histogram, lengths):
    percentiles = [0, 0.5, 1, 30, 50, 99.5, 99.51, 100]
    expected = {
        p: lengths[max(math.ceil(len(lengths) * p / 100), 1) - 1] for p in percentiles
    }
    assert (
        dict(token_counts.compute_length_quantiles(histogram, percentiles).collect())
        == expected
    )


def test_truncation_totals_are_exact_for_any_limit(histogram, lengths):
    limits = [0, 1, 2, 77, 2048, lengths[-1] - 1, lengths[-1], 10**10]
    actual = sorted(token_counts.compute_truncation_totals(histogram, limits).collect())
    for limit, row in zip(limits, actual, strict=True):
        retained_tokens = sum(min(length, limit) for length in lengths)
        assert row == (
            limit,
            sum(length > limit for length in lengths),
            retained_tokens,
            sum(lengths) - retained_tokens,
        )

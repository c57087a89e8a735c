"""Tests for word counts and compression ratio bands, using synthetic repetitive and random text."""

import base64
import random

import zstandard

from farelake.llm import quality
from tests.llm.texts import (
    collect_sorted_by_id,
    documents,
    replace_random_words,
    generate_prose,
)


def generate_random_text(num_words: int) -> str:
    rng = random.Random(num_words)
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(num_words)
    )


def generate_low_entropy_text(num_words: int) -> str:
    """Generate repetitive text with no duplicate words, so only compression checks detect it."""
    return " ".join(f"buy-cheap-cab-rides-online-now-{i}" for i in range(num_words))


def run_quality_assessment(spark, texts) -> list:
    return collect_sorted_by_id(
        quality.assess_quality(documents(spark, texts).coalesce(1))
    )


def test_counts_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "": (0, 0, 0, 0, 0),
        " \n \n\x0b\x0c\r\t": (0, 0, 0, 0, 0),
        "é\u00a0\U0001f695 <b>#1": (2, 8, 3, 0, 0),
        "a b c": (3, 3, 0, 0, 0),
        "a b c x a b c": (7, 7, 0, 0, 6),
        "a a a a b": (5, 5, 0, 0, 4),
        "a b\n\na b\n\nA b\na b ": (8, 8, 0, 1, 6),
    }
    assert [row[2:7] for row in run_quality_assessment(spark, expected.keys())] == list(
        expected.values()
    )


def test_base_rules_at_threshold_boundaries(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [words[:49], words[:50], words[:75] + words[:25], words[:74] + words[:25]]
    actual = run_quality_assessment(spark, [None, *map(" ".join, texts)])
    assert [row.base_failed for row in actual] == [True, True, False, False, True]
    assert not any(row.kept for row in actual if row.base_failed)
    assert actual[0].compression_ratio is None


def test_accepts_prose_of_any_length(spark):
    for row in run_quality_assessment(
        spark,
        [
            generate_prose(num_words, num_words)
            for num_words in (50, 90, 400, 3000, 100_000)
        ],
    ):
        assert row.kept
        assert row.compression_ratio == len(
            zstandard.compress(row.text.encode())
        ) / len(row.text)


def test_rejects_repetitive_and_random_text_even_inside_prose(spark):
    expected_reasons = {
        generate_low_entropy_text(60): "repetitive",
        generate_low_entropy_text(5000): "repetitive",
        generate_random_text(60): "incompressible",
        generate_random_text(5000): "incompressible",
        f"{generate_prose(3000, 1)} {generate_low_entropy_text(400)}": "repetitive_chunks",
        f"{generate_low_entropy_text(400)} {generate_random_text(900)}": "incompressible_chunks",
        f"{generate_prose(3000, 1)} {generate_low_entropy_text(100)}": None,
    }
    actual = [
        row[-3:] for row in run_quality_assessment(spark, expected_reasons.keys())
    ]
    assert actual == [
        (reason, False, reason is None) for reason in expected_reasons.values()
    ]


def test_compression_ratio_limits_depend_on_text_length():
    (short_low, long_low), (short_high, long_high) = quality.QualityRules().limits(
        [300, 30_000]
    )
    assert long_low < 0.3 < short_low and long_high < 0.75 < short_high


def test_fitted_bands_reject_padding_and_are_robust_to_near_duplicates(spark):
    clean = [generate_prose(round(100 * 1.01**seed), seed) for seed in range(300)]
    padded = [
        generate_prose(num_words, "padded").replace(" ", " --- ")
        for num_words in (300, 600)
    ]
    high_entropy_text = generate_prose(
        400, "dense", syllables=list("abcdefghijklmnop"), small_words=["q"]
    )
    near_duplicates = [
        replace_random_words(high_entropy_text, 3, seed) for seed in range(200)
    ]
    docs = documents(spark, [None, *padded, *clean, *near_duplicates])

    def get_rejected_ids(rules: quality.QualityRules) -> list[int]:
        return [
            row.doc_id
            for row in collect_sorted_by_id(quality.assess_quality(docs, rules))
            if not row.kept
        ]

    assert get_rejected_ids(
        quality.fit_compression_bands(docs.filter("text IS NULL"))
    ) == [0]
    assert get_rejected_ids(quality.fit_compression_bands(docs)) == [0, 1, 2]

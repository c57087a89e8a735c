"""Test spot signatures and fingerprint matching against a pure-Python reference implementation."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farelake.llm import spot_matching, spot_sigs
from tests.llm.texts import (
    collect_sorted_by_id,
    documents,
    replace_random_words,
    generate_prose,
)


def plain_signatures(text: str | None, chain: int = 2, distance: int = 1) -> frozenset:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchors = [i for i, word in enumerate(words) if word in spot_sigs.COMMON_WORDS]
    stop_words = spot_sigs.COMMON_WORDS
    if 25 * len(anchors) < len(words):
        anchors, stop_words = range(len(words)), ()

    def get_following_words(i: int) -> list[str]:
        return [word for word in words[i + 1 : i + 60] if word not in stop_words]

    return frozenset(
        (words[i], *get_following_words(i)[distance - 1 :: distance][:chain])
        for i in anchors
    )


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right) if left | right else 1.0


@pytest.mark.parametrize(("chain", "distance"), [(2, 1), (3, 2)])
def test_signature_count_and_jaccard_similarity_match_reference(spark, chain, distance):
    base_text = generate_prose(200, 1)
    long_text = generate_prose(20_000, 2)
    pairs = [
        (base_text, replace_random_words(base_text, 9, 1)),
        (base_text, generate_prose(200, 3)),
        (base_text, f"Home | Login | Search\n{base_text.upper()}"),
        (long_text, f"{long_text} the very last words"),
        ("один два x y z", "два x y z"),
        ("the", "the the"),
        (None, "!!!"),
        ("", base_text),
    ]
    options = {"chain": chain, "distance": distance}
    left, right = (spot_sigs.spot_signatures(col(name), **options) for name in "ab")
    actual_df = spark.createDataFrame(pairs, "a string, b string").select(
        F.size(left), spot_sigs.jaccard_similarity(left, right)
    )
    signature_pairs = [
        [plain_signatures(text, chain, distance) for text in pair] for pair in pairs
    ]
    assert actual_df.collect() == [(len(a), jaccard(a, b)) for a, b in signature_pairs]


def test_fingerprint_ignores_page_boilerplate(spark):
    base_text = "The cab waited at a quiet corner of the old harbour town."
    texts = [
        base_text,
        f"Home | Fares | Login\n{base_text}",
        base_text.replace("quiet", "busy"),
        None,
        "",
    ]
    fingerprints = [
        row.fingerprint
        for row in collect_sorted_by_id(
            spot_sigs.with_fingerprints(documents(spark, texts))
        )
    ]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]
    assert fingerprints[3:] == ["", ""]


def compute_reference_matches(
    signature_sets: list[frozenset], percent: int
) -> list[tuple[int, int, int]]:
    groups = list(range(len(signature_sets)))
    for a, b in combinations(range(len(signature_sets)), 2):
        if (
            signature_sets[a]
            and groups[a] != groups[b]
            and jaccard(signature_sets[a], signature_sets[b]) >= percent / 100
        ):
            min_group, max_group = sorted((groups[a], groups[b]))
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (n, signature_sets.index(sigs) if sigs else n, groups[n])
        for n, sigs in enumerate(signature_sets)
    ]


def run_fingerprint_matching(
    spark, signature_sets: list[frozenset], percent: int = 80
) -> list[tuple]:
    rows = [(doc_id, sorted(sigs)) for doc_id, sigs in enumerate(signature_sets)]
    signatures_df = spark.createDataFrame(rows, "doc_id long, signatures array<long>")
    return list(
        map(
            tuple,
            collect_sorted_by_id(
                spot_matching.match_fingerprints(signatures_df, percent)
            ),
        )
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_groups_match_brute_force_comparison(spark, percent, monkeypatch):
    monkeypatch.setattr(spot_matching, "_TILE_SIDE", 2)
    base_texts = [generate_prose(20 + 17 * seed, seed) for seed in range(12)]
    texts = [None, "", *base_texts, *base_texts[:3]]
    texts += [
        replace_random_words(text, num_edits, num_edits)
        for text in base_texts
        for num_edits in (1, 2, 3, 8)
    ]
    texts += [
        text[: len(text) * tenths // 10] for text in base_texts for tenths in (5, 8, 9)
    ]

    fingerprints_df = spot_sigs.with_fingerprints(documents(spark, texts))
    actual = collect_sorted_by_id(
        spot_matching.match_fingerprints(fingerprints_df, percent)
    )

    assert list(map(tuple, actual)) == compute_reference_matches(
        list(map(plain_signatures, texts)), percent
    )
    assert sum(row.class_id != row.group_id for row in actual) > 30


def test_pruning_has_no_false_negatives(spark):
    """Pairs share no signatures with each other, so transitive matches cannot mask a missed pair."""
    signature_sets = []
    for size in range(2, 130):
        min_overlap = -(-size * 80 // 100)
        for overlap in (min_overlap, min_overlap - 1):
            start = 1000 * len(signature_sets)
            signature_sets += [
                frozenset(range(start, start + n)) for n in (size, overlap)
            ]
    assert run_fingerprint_matching(spark, signature_sets) == compute_reference_matches(
        signature_sets, 80
    )


def test_finds_all_sparse_matches_in_long_posting_lists(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr(spot_matching, "_TILE_SIDE", 8)
    rng = random.Random(1)
    signature_sets = [frozenset(rng.sample(range(16), 9)) for _ in range(200)]
    expected = compute_reference_matches(signature_sets, 80)
    assert 50 < len({group for *_, group in expected}) < 150
    assert run_fingerprint_matching(spark, signature_sets) == expected


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_similar = spot_matching._similar

    def similar_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(spot_matching, "_similar", similar_spy)
    rng = random.Random(2)
    near_duplicates = [
        frozenset([*rng.sample(range(50), 48), -i]) for i in range(1, 2001)
    ]
    non_duplicates = [
        frozenset([*range(40), *range(100 * n, 100 * n + 10)]) for n in (1, 2)
    ]

    actual = run_fingerprint_matching(spark, [*near_duplicates, *non_duplicates])

    assert [group for *_, group in actual] == [0] * 2000 + [2000, 2001]
    assert sum(pair_counts) < 10 * len(near_duplicates)

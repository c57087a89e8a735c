"""Tests that near-duplicate components match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import bottom_k, near_dedup
from farelake.llm.bottom_k import BottomK
from farelake.llm.components import connected_components
from farelake.llm.linking import link_within_groups
from farelake.session import materialize
from tests import rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    create_documents_with_ids,
    generate_prose,
)


def shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def brute_force_near_dedup(texts: list, width: int) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (m, n) for (m, a), (n, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = find_connected_components(range(len(texts)), edges)
    return [
        (n, len(shingle_set), roots[n], roots[n] == n)
        for n, shingle_set in enumerate(shingle_sets)
    ]


def make_sequential_text(start: int, shingle_count: int, width: int) -> str:
    return " ".join(map(str, range(start, start + shingle_count + width - 1)))


@pytest.mark.parametrize(
    ("width", "block_bytes"), [(2, 12_000), (5, near_dedup.BLOCK_BYTES)]
)
def test_components_match_brute_force(spark, scattered, width, block_bytes):
    base_text = generate_prose(150, 0)
    long_text = generate_prose(20_000, 1)
    prefix = generate_prose(70, 2)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base_text] * 40,
        *[
            base_text.upper(),
            "CafÉ x",
            "café x",
            long_text,
            replace_random_words(long_text, 200, 0),
        ],
        *[replace_random_words(base_text, seed % 20, seed) for seed in range(60)],
        *[f"{prefix} {generate_prose(seed, seed)}" for seed in range(30)],
        # Pairs at and just below the Jaccard threshold, and a chain whose ends share no shingles.
        *[make_sequential_text(10_000, size, width) for size in (400, 500)],
        *[make_sequential_text(20_000, size, width) for size in (399, 500)],
        *[make_sequential_text(30_000, size, width) for size in (4, 5)],
        *[make_sequential_text(start, 90, width) for start in range(0, 200, 10)],
    ]
    random.Random(1).shuffle(texts)
    result_df = near_dedup.near_duplicates(
        documents(spark, texts), BottomK(width), block_bytes
    )
    assert collect_sorted_by_id(result_df) == brute_force_near_dedup(texts, width)


def test_prunes_templated_pages_that_cannot_match(spark, monkeypatch):
    template = generate_prose(140, "template")
    texts = [f"{template} {generate_prose(60, seed)}" for seed in range(200)]
    texts += [
        replace_random_words(texts[7], 1, 1),
        f"{template} {generate_prose(5, 1)}",
        f"{template} {generate_prose(5, 2)}",
    ]
    candidate_counts = []

    def link_spy(members_df, *args):
        candidate_counts.append(members_df.select("node").distinct().count())
        return link_within_groups(members_df, *args)

    monkeypatch.setattr(near_dedup, "link_within_groups", link_spy)
    result_df = near_dedup.near_duplicates(documents(spark, texts), block_bytes=30_000)
    assert collect_sorted_by_id(result_df) == brute_force_near_dedup(texts, 5)
    assert candidate_counts[0] > 190 and candidate_counts[1] == 4


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(spark, either_size):
    base_text = generate_prose(200, 1)
    other_text = generate_prose(200, 2)
    input_rows = [
        (5, base_text),
        (5, base_text),
        (None, replace_random_words(base_text, 1, 1)),
        (5, other_text),
        (None, None),
        (9, ""),
    ]
    result_df = near_dedup.drop_near_duplicates(
        create_documents_with_ids(spark, input_rows)
    )
    assert sorted(result_df.collect(), key=tuple.__repr__) == sorted(
        set(input_rows) - {input_rows[2]}, key=repr
    )


def test_union_sketch_counts_shared_hashes_in_bottom_k():
    sketcher = BottomK(2)
    base_text = generate_prose(400, 1)
    texts = [
        base_text,
        *[
            replace_random_words(base_text, num_edits, 0)
            for num_edits in range(0, 200, 20)
        ],
    ]
    base, *variants = sketcher.shingle_sets(pa.array(texts))
    sketches = np.stack([variant[: sketcher.k] for variant in variants])
    actual = bottom_k._count_shared_in_union_sketch(
        np.tile(base[: sketcher.k], (10, 1)), sketches
    )
    union_sketches = [
        set(sorted({*base, *variant})[: sketcher.k]) for variant in variants
    ]
    assert actual.tolist() == [
        len(sketch & {*base} & {*variant})
        for sketch, variant in zip(union_sketches, variants)
    ]


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        BottomK(percent=10)


def test_finds_all_sparse_edges_in_large_group(spark, scattered):
    def make_edge_predicate(members: pa.Table):
        values = members["value"].to_numpy()
        return lambda left, right: abs(values[left] - values[right]) == 7

    members_df = spark.range(120).selectExpr(
        "0L AS group", "id AS node", "1 AS weight", "id AS value"
    )
    result_df = link_within_groups(
        materialize(members_df), make_edge_predicate, block_weight=10
    )
    assert rows.values(result_df, "node", "component") == [
        (n, n % 7) for n in range(7, 120)
    ]


def test_connected_components_of_path_star_and_random_graphs(spark, either_size):
    rng = random.Random(2)
    edges = list(pairwise(rng.sample(range(40), 40)))
    edges += [(150, leaf) for leaf in range(100, 200)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    result_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    roots = find_connected_components(range(300), edges)
    assert sorted(result_df.collect()) == [
        (node, root) for node, root in roots.items() if node != root
    ]


def test_iterations_do_not_inflate_plan_size_estimate(spark, capsys):
    """A size estimate that compounds across iterations stalls query planning for long chains."""
    result_df = connected_components(
        spark.range(300).selectExpr("xxhash64(id)", "xxhash64(id + 1)")
    )
    assert [size for _, size in result_df.groupBy("component").count().collect()] == [
        300
    ]
    result_df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out)

"""Tests that line deduplication keeps only the first occurrence of each window of lines."""

import random
import re

import pytest

from farelake.llm.line_dedup import remove_repeated_lines
from farelake.session import materialize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    create_documents_with_ids,
)


def brute_force_line_dedup(texts: list, window_size: int) -> list:
    seen, results = set(), []
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        for indices in zip(
            *[non_blank_indices[offset:] for offset in range(window_size)]
        ):
            window_lines = tuple(lines[i] for i in indices)
            if window_lines in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window_lines)
        deduplicated = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((deduplicated if removed else text, len(removed)))
    return results


def test_overlapping_windows_merge_into_spans(spark):
    texts = ["abcde", "xabcdybcdez", "abxcd", "abcde", "pqrpqrp"]
    actual = collect_sorted_by_id(
        remove_repeated_lines(documents(spark, map("\n".join, texts)))
    )
    assert [(row.text.replace("\n", ""), *row[2:]) for row in actual] == [
        ("abcde", 5, 0, []),
        ("xyz", 11, 8, [(1, 4), (6, 9)]),
        ("abxcd", 5, 0, []),
        ("", 5, 5, [(0, 4)]),
        ("pqr", 7, 4, [(3, 6)]),
    ]


@pytest.mark.parametrize("window", [1, 3])
def test_matches_brute_force(spark, scattered, window):
    rng = random.Random(1)
    lines = ["", " ", "a", "a ", "b", "ab", "é\r", "c"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, "\n".join(str(i % 40_000) for i in range(60_000))]
    actual = collect_sorted_by_id(
        remove_repeated_lines(documents(spark, texts), window)
    )
    assert [
        (row.text, row.n_removed_lines) for row in actual
    ] == brute_force_line_dedup(texts, window)


def test_duplicate_rows_get_same_result_and_null_ids_rank_last(spark):
    input_rows = [
        (None, "a\nb\nc\nown"),
        *[(4, "a\nb\nc")] * 2,
        (6, "x\ny\nz"),
        (6, "x\ny\nz\n"),
    ]
    actual = [
        row.text
        for row in collect_sorted_by_id(
            remove_repeated_lines(create_documents_with_ids(spark, input_rows))
        )
    ]
    assert actual[:2] + actual[4:] == ["a\nb\nc", "a\nb\nc", "own"]
    assert sorted(text.strip() for text in actual[2:4]) == ["", "x\ny\nz"]


def test_plan_prunes_text_from_windows_and_has_single_join(spark, capsys):
    remove_repeated_lines(materialize(documents(spark, ["a"]))).explain()
    plan = capsys.readouterr().out
    assert re.search(r"\[key#\d+\], false, \[start#\d+, hash#\d+\]", plan)
    assert plan.count("Join") == 1 and "Python" not in plan

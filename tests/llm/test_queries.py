"""Tests queries on a realistic corpus against SQL, the tokenizers library and held-out labels."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import avg

from farelake import plain_sql
from farelake.llm import queries
from farelake.llm.vocabulary import BYTE_BPE, WORD_BPE
from tests.compare import assert_same_table, run_sql
from tests.llm.texts import collect_sorted_by_id


@pytest.fixture(scope="module")
def corpus(realistic_snapshot) -> str:
    return str(realistic_snapshot)


@pytest.fixture(scope="module")
def docs(spark, corpus) -> list:
    return collect_sorted_by_id(queries.read_documents(spark, corpus))


@pytest.fixture(scope="module")
def byte_ids(docs, library_encoding) -> list[list[int]]:
    return [library_encoding(BYTE_BPE, doc.text).ids for doc in docs]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.warc_round_trip, "warc_round_trip"),
        (queries.near_duplicate_components, "near_duplicate_components"),
        (queries.repeated_line_removal, "texts_without_repeated_lines"),
        (queries.quality_verdicts, "word_measures"),
    ],
)
def test_query_matches_reference_sql(spark, corpus, query, statement):
    expected = run_sql(corpus, plain_sql.statement(statement))
    assert_same_table(
        query(spark, corpus).select(*expected.column_names).toArrow(), expected
    )


def test_bpe_round_trip_hashes_token_ids_and_text(spark, corpus, docs, byte_ids):
    actual = collect_sorted_by_id(queries.bpe_round_trip(spark, corpus))
    for row, doc, ids in zip(actual, docs, byte_ids, strict=True):
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (packed(ids), doc.text.encode())
        ]
        assert row == (doc.doc_id, len(ids), *digests, len(doc.text))


def test_token_files_preserve_corpus_content_and_order(spark, corpus, docs, byte_ids):
    lengths = [len(ids) + 1 for ids in byte_ids]
    checksums = [zlib.crc32(packed([*ids, 2])) for ids in byte_ids]
    expected = zip(
        [doc.doc_id for doc in docs], accumulate([0, *lengths]), lengths, checksums
    )
    assert collect_sorted_by_id(queries.token_file_round_trip(spark, corpus)) == list(
        expected
    )


def test_packing_has_low_padding_overhead(spark, corpus, docs, library_encoding):
    ids = {doc.doc_id: [*library_encoding(WORD_BPE, doc.text).ids, 0] for doc in docs}
    actual = queries.best_fit_packing(spark, corpus).collect()
    for row in actual:
        assert row.ids_crc32 == zlib.crc32(packed(ids[row.doc_id][row.start :][:2048]))
    total_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in actual) == total_tokens
    assert len({row.sequence_id for row in actual}) < 1.04 * total_tokens / 2048


def test_histogram_reports_each_percentile_once(spark, corpus, byte_ids):
    lengths = sorted(map(len, byte_ids))
    actual = queries.token_length_histogram(spark, corpus).collect()
    percentiles = sorted(
        (percent, row.n_tokens) for row in actual for percent in row.percentiles
    )
    assert percentiles == [
        (p, lengths[-(-len(lengths) * p // 100) - 1]) for p in range(1, 101)
    ]
    assert {row.total_tokens for row in actual} == {sum(lengths)}


def test_language_identification_accuracy_on_held_out_documents(spark, corpus, docs):
    actual = collect_sorted_by_id(queries.language_identification(spark, corpus))
    assert [row.held_out for row in actual] == [
        zlib.crc32(b"%d" % d.doc_id) % 3 == 1 for d in docs
    ]
    held_out = [
        (row, doc) for row, doc in zip(actual, docs, strict=True) if row.held_out
    ]
    assert (
        np.mean(
            [row.lang_pred == doc.lang and not row.rejected for row, doc in held_out]
        )
        > 0.98
    )


def test_compression_filter_separates_low_and_high_quality_after_base_rules(
    spark, corpus
):
    labels_df = spark.read.parquet(f"{corpus}/labels.parquet")
    quality_df = queries.quality_verdicts(spark, corpus)
    joined_df = quality_df.filter("NOT base_failed").join(labels_df, "doc_id")
    retention_rates = dict(
        joined_df.groupBy("quality").agg(avg(joined_df.kept.cast("int"))).collect()
    )
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.7

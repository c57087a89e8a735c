"""Tests every operator on empty tables, nulls, duplicates, invalid UTF-8 and column collisions."""

from functools import partial

import pytest
from pyspark.sql.functions import col, lit, when

from farelake.llm import (
    bpe,
    language,
    line_dedup,
    near_dedup,
    packing,
    quality,
    spot_matching,
    spot_sigs,
    token_counts,
    token_files,
    warc,
)
from farelake.llm.vocabulary import BYTE_BPE, resolve_tokenizer_path
from farelake.llm.warc_reader import read_warc
from farelake.session import scratch_path
from tests.llm.texts import create_documents_with_ids, generate_prose

INTERNAL_COLUMN_NAMES = (
    "_record _row _key _firsts _stream key digest node group a.b".split()
)


def round_trip_tokens(docs):
    path = resolve_tokenizer_path(BYTE_BPE)
    return bpe.decode(bpe.encode(docs, path, offsets=True), path)


def round_trip_token_files(docs):
    output_dir = scratch_path(docs.sparkSession, "tokens")
    encode = partial(bpe.encode, tokenizer_path=resolve_tokenizer_path(BYTE_BPE))
    token_files.write_token_files(docs, output_dir, encode)
    return token_files.read_token_files(docs.sparkSession, output_dir)


def round_trip_archives(docs):
    output_dir = scratch_path(docs.sparkSession, "warc")
    page_columns = {"page_id": col("doc_id"), "url": col("lang"), "html": col("text")}
    warc.write_warc(docs.withColumns(page_columns), output_dir)
    return warc.extract_archived_pages(read_warc(docs.sparkSession, output_dir))


def match(docs):
    return spot_matching.match_fingerprints(spot_sigs.with_fingerprints(docs))


def pack(docs):
    pieces = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(BYTE_BPE), end_id=0
    )
    return packing.pack_pieces(pieces, packing.estimate_stream_count(docs))


def identify(docs):
    return language.identify_languages(docs, language.fit_language_model(docs))


def count_tokens(docs):
    return token_counts.compute_length_histogram(docs, resolve_tokenizer_path(BYTE_BPE))


@pytest.mark.parametrize(
    "operator",
    [
        round_trip_tokens,
        round_trip_archives,
        round_trip_token_files,
        spot_sigs.with_fingerprints,
        match,
        near_dedup.near_duplicates,
        pack,
        line_dedup.remove_repeated_lines,
        identify,
        quality.assess_quality,
        count_tokens,
    ],
)
def test_operator_handles_edge_case_inputs(spark, operator):
    text = generate_prose(80, 1)
    base_df = create_documents_with_ids(
        spark, [(1, text), (1, text), (None, text), (2, None), (None, None)]
    )
    # Synthetic row containing an invalid UTF-8 byte.
    invalid_utf8_df = spark.sql("SELECT 3L, CAST(X'61FF62' AS STRING)")
    docs = base_df.union(invalid_utf8_df).withColumn(
        "lang", when(col("doc_id") < 3, "en")
    )
    baseline_df = operator(docs)
    expected = sorted(map(repr, baseline_df.collect()))
    assert len(expected) == (3 if operator is count_tokens else 6)

    conflicting_columns = [
        name
        for name in [*baseline_df.columns, *INTERNAL_COLUMN_NAMES]
        if name not in docs.columns
    ]
    result_df = operator(
        docs.select("*", *[lit("extra").alias(name) for name in conflicting_columns])
    )
    assert (
        sorted(map(repr, result_df.select(*baseline_df.columns).collect())) == expected
    )
    if "text" in baseline_df.columns:
        assert [result_df.first()[name] for name in INTERNAL_COLUMN_NAMES] == [
            "extra"
        ] * len(INTERNAL_COLUMN_NAMES)

    empty_df = operator(docs.filter("doc_id > 99"))
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.collect() == []

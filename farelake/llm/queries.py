"""Queries that run the text operators with production settings on `<table>.parquet` tables.

Each query takes `(spark, corpus)`, where `corpus` is the table directory. It scans the full table
and returns one row per unit of work. Large outputs such as token IDs are reduced to checksums.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    crc32,
    lit,
    sha2,
    sort_array,
    try_element_at,
)

from farelake.llm import (
    bpe,
    language,
    line_dedup,
    near_dedup,
    packing,
    quality,
    token_counts,
    token_files,
    warc,
)
from farelake.llm.bottom_k import BottomK
from farelake.llm.vocabulary import (
    BYTE_BPE,
    BYTE_BPE_RANKS,
    WORD_BPE,
    resolve_tokenizer_path,
)
from farelake.llm.warc_reader import read_warc
from farelake.session import scratch_path

# End-of-document token IDs for token streams and packed sequences, respectively.
STREAM_END_ID = 2
SEQUENCE_END_ID = 0


def read_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{corpus}/documents.parquet")


def bpe_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token IDs and decoded text."""
    ranks_path = resolve_tokenizer_path(BYTE_BPE_RANKS)
    encoded = bpe.encode(
        read_documents(spark, corpus), ranks_path, offsets=True, packed=True
    )
    chars_covered = coalesce(try_element_at("token_ends", lit(-1)), lit(0)).cast("long")
    tokens = encoded.select(
        "doc_id", "n_tokens", "token_ids", chars_covered.alias("chars_covered")
    )
    return bpe.decode(tokens, ranks_path).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "chars_covered",
    )


def warc_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Write all pages as WARC to shared scratch storage and read back each record's metadata."""
    folder = scratch_path(spark, "warc")
    warc.write_warc(spark.read.parquet(f"{corpus}/pages.parquet"), folder)
    return warc.extract_archived_pages(read_warc(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def token_file_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Write token files to shared scratch storage and read back a summary of each document."""
    folder = scratch_path(spark, "token-files")
    encode = partial(
        bpe.encode,
        tokenizer_path=resolve_tokenizer_path(BYTE_BPE),
        end_id=STREAM_END_ID,
        packed=True,
    )
    token_files.write_token_files(read_documents(spark, corpus), folder, encode)
    stored = token_files.read_token_files(spark, folder, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose two-word shingles are 80% similar."""
    return near_dedup.near_duplicates(
        read_documents(spark, corpus), BottomK(shingle_words=2)
    )


def best_fit_packing(spark: SparkSession, corpus: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    docs = read_documents(spark, corpus)
    pieces = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(WORD_BPE), SEQUENCE_END_ID, packed=True
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return packing.pack_pieces(checksummed, packing.estimate_stream_count(docs))


def repeated_line_removal(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove previously seen three-line spans from each document and report what was removed."""
    return line_dedup.remove_repeated_lines(
        read_documents(spark, corpus).select("doc_id", "text")
    )


def language_identification(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` third."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_documents(spark, corpus).withColumn("held_out", is_held_out)
    model = language.fit_language_model(docs.filter(~col("held_out")))
    unlabelled = docs.select("doc_id", "held_out", "text")
    return language.identify_languages(unlabelled, model).drop("text")


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's word counts, quality filter result and compression metrics."""
    docs = read_documents(spark, corpus).select("doc_id", "text")
    assessed = quality.assess_quality(docs, quality.fit_compression_bands(docs))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return assessed.select(*leading_cols, *assessed.drop("text", *leading_cols).columns)


def token_length_histogram(spark: SparkSession, corpus: str) -> DataFrame:
    """Count documents per token length, with totals, percentiles and post-truncation totals."""
    docs = read_documents(spark, corpus)
    histogram = token_counts.compute_length_histogram(
        docs, resolve_tokenizer_path(BYTE_BPE)
    )
    quantiles = token_counts.compute_length_quantiles(histogram, range(1, 101))
    percentiles = sort_array(collect_list(col("percent").cast("int")))
    # Safe to broadcast: at most 100 rows.
    lookup = broadcast(
        quantiles.groupBy("n_tokens").agg(percentiles.alias("percentiles"))
    )
    joined = histogram.join(lookup, "n_tokens", "left")
    return joined.withColumn("percentiles", coalesce("percentiles", array()))

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. Results are
written to shared storage as Parquet to avoid recomputation and survive executor loss.

All stages accept full texts of any length, return empty output for empty input, and allow nulls
in any column. The first four preserve their input columns, regardless of column names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from farelake.llm import language, line_dedup, near_dedup, packing, quality
from farelake.llm.queries import SEQUENCE_END_ID, read_documents
from farelake.llm.vocabulary import WORD_BPE, resolve_tokenizer_path
from farelake.session import build_session, scratch_path
from farelake.sources.store import escape_glob


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outliers by compression ratio.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return quality.drop_low_quality(docs, quality.fit_compression_bands(docs))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on rows with a `lang` label and drop texts in unknown languages.

    Null texts and texts with no letters are dropped. If no row is labeled, all other texts are
    kept. Duplicate rows are either all kept or all dropped, and `lang` is not modified.
    """
    return language.drop_unknown_languages(docs, language.fit_language_model(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, drop documents left blank as a result, and recompute `n_chars`.

    Each passage is kept in the document with the lowest `doc_id`. Null and empty input texts are
    kept, and duplicate rows are treated identically.
    """
    wrapped_docs = docs.select("doc_id", "text", struct("*").alias("row"))
    deduplicated = line_dedup.remove_repeated_lines(wrapped_docs)
    is_unchanged = col("n_removed_lines") == 0
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    return (
        deduplicated.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(when(is_unchanged, col("row")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` per near-duplicate cluster (80% five-word shingle similarity).

    Null and empty texts are never clustered and are kept. Duplicate rows are reduced to one.
    """
    return near_dedup.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence.

    A null or empty text yields one chunk containing only the end-of-sequence ID. Duplicate rows
    are packed separately.
    """
    chunks = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(WORD_BPE), SEQUENCE_END_ID
    )
    return packing.pack_pieces(chunks, packing.estimate_stream_count(docs))


PIPELINE_STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_passages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents.parquet` in the folder `sf_dir`."""
    scratch_dir = scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{scratch_dir}/{name}"))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Compute exact token counts from a histogram of tokenized document lengths.

The corpus is encoded once, and each task shuffles only one row per length. Totals, quantiles and
truncation at any context limit then come from the histogram's suffix sums, without a corpus rescan.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from farelake.llm.batches import WorkerLocal, with_batch_columns
from farelake.llm.columns import sanitize_text
from farelake.llm.encoder import Encoder
from farelake.llm.vocabulary import load_tokenizer_json
from farelake.relational.ordered import (
    WindowAggregate,
    WindowFrame,
    with_window_aggregates,
)
from farelake.session import materialize


def compute_length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per token length `n_tokens`, with its document count `n_docs`.

    `docs_at_least` and `tokens_at_least` sum over this and all greater lengths, `total_docs` and
    `total_tokens` over the corpus. `truncated_tokens` is the total after truncating to this length.

    Every row is counted, including duplicates. Null and empty texts have length 0, and long texts
    are not truncated. Empty input produces an empty histogram. Only `text` is read.
    """
    encoder = WorkerLocal(
        docs.sparkSession, Encoder, load_tokenizer_json(tokenizer_path)
    )
    lengths = with_batch_columns(
        docs.select("text"),
        sanitize_text(),
        lambda texts: {"n_tokens": np.diff(encoder.get().encode(texts)[1])},
        "n_tokens long",
    )
    counts = materialize(lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")))
    n_docs = col("n_docs")
    bin_tokens = col("n_docs") * col("n_tokens")
    histogram = with_window_aggregates(
        counts,
        [],
        ["n_tokens"],
        docs_at_least=WindowAggregate("sum", n_docs, WindowFrame.FROM_HERE),
        tokens_at_least=WindowAggregate("sum", bin_tokens, WindowFrame.FROM_HERE),
        total_docs=WindowAggregate("sum", n_docs, WindowFrame.WHOLE_GROUP),
        total_tokens=WindowAggregate("sum", bin_tokens, WindowFrame.WHOLE_GROUP),
    )
    return histogram.withColumn(
        "truncated_tokens", col("total_tokens") - _tokens_over_limit(col("n_tokens"))
    )


def compute_length_quantiles(
    histogram: DataFrame, percentiles: Sequence[float]
) -> DataFrame:
    """Return the smallest `n_tokens` that covers each `percent` (up to 100) of the documents."""
    percent_col = explode(
        lit(list(map(str, percentiles))).cast("array<decimal(12, 9)>")
    )
    cumulative_docs = col("total_docs") - col("docs_at_least") + col("n_docs")
    candidates = histogram.withColumn("percent", percent_col).filter(
        100 * cumulative_docs >= col("percent") * col("total_docs")
    )
    by_percent = candidates.groupBy(col("percent").cast("double").alias("percent"))
    return by_percent.agg(F.min("n_tokens").alias("n_tokens"))


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `docs_cut`, `tokens_kept` and `tokens_lost` for truncation at each `context_limit`."""
    limit = col("context_limit")
    is_truncated = col("n_tokens") > limit
    # The suffix sums are largest at the first length above the limit.
    tokens_lost = F.max(when(is_truncated, _tokens_over_limit(limit)).otherwise(0))
    exploded_limits = explode(lit(list(limits)).cast("array<long>"))
    return (
        histogram.withColumn("context_limit", exploded_limits)
        .groupBy(limit)
        .agg(
            F.max(when(is_truncated, col("docs_at_least")).otherwise(0)).alias(
                "docs_cut"
            ),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def _tokens_over_limit(limit: Column) -> Column:
    """Count the tokens beyond `limit` in documents at least as long as the row's `n_tokens`."""
    return col("tokens_at_least") - limit * col("docs_at_least")

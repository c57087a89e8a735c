"""Document quality filters based on length, repetition and compression ratio.

Repetitive text compresses far better than prose, and encoded or random data far worse. Short texts
compress less than long ones, so the thresholds depend on length. Fixed-size chunks are also
checked, because repetitive and random sections can average out over a whole document.

The default bands suit any prose. `fit_compression_bands` narrows them to the typical range of a
given corpus. Neither fitting nor filtering shuffles any text.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log2

from farelake.llm.batches import (
    ColumnBatch,
    lengths_to_offsets,
    flatten_bytes,
    with_batch_columns,
)
from farelake.llm.columns import filter_by_text, sanitize_text
from farelake.llm.words import is_space, hash_windows, hash_words

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_ZSTD_LEVEL = 3
_BUCKETS_PER_DOUBLING = 4
_NUM_LENGTH_BUCKETS = 31 * _BUCKETS_PER_DOUBLING + 1
_RATIO_STEP = 0.001
_SMALL_SAMPLE_SIZE = 10

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "compression_ratio double, n_chunks long, n_repetitive_chunks long, "
    "n_incompressible_chunks long, compression_fault string"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    Each entry in `bands` is a length in bytes with its minimum and maximum zstandard compression
    ratio (compressed / original size). Limits are interpolated between lengths. `most_odd_chunks`
    is the maximum fraction of a document's chunks that may fall outside their band.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    bands: tuple[tuple[float, float, float], ...] = (
        (1, 0.00, 10.00),
        (16, 0.50, 2.00),
        (64, 0.50, 1.25),
        (256, 0.42, 1.00),
        (512, 0.36, 0.86),
        (1024, 0.32, 0.76),
        (2048, 0.28, 0.70),
        (8192, 0.24, 0.62),
        (65536, 0.18, 0.56),
    )
    chunk_bytes: int = 2048
    most_odd_chunks: float = 0.3

    def limits(self, size: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum compression ratio allowed for `size` bytes."""
        sizes, *bounds = zip(*self.bands, strict=True)
        low, high = (
            np.interp(np.log(np.maximum(size, 1)), np.log(sizes), bound)
            for bound in bounds
        )
        return low, high


def fit_compression_bands(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    n_stddevs: float = 3.0,
    min_margin: float = 0.08,
) -> QualityRules:
    """Tighten the lower limits of `rules` based on the compression ratios of all texts in `docs`.

    For each length bucket, the limit is `n_stddevs` standard deviations below the median. The margin
    is at least `min_margin` times the median, and is wider for small samples. A rolling median over
    five buckets makes the limits robust to large clusters of duplicates. Limits are never lowered,
    and empty input leaves them unchanged. Only a bounded-size histogram is collected to the driver.
    """
    compression_stats = with_batch_columns(
        docs.select("text"),
        sanitize_text(),
        _measure_document_compression,
        "size long, ratio double",
    ).filter("size > 0")
    length_bucket = (
        F.round(log2("size") * _BUCKETS_PER_DOUBLING).cast("int").alias("class")
    )
    ratio = (F.round(col("ratio") / _RATIO_STEP) * _RATIO_STEP).alias("ratio")
    histogram = (
        compression_stats.groupBy(length_bucket, ratio).count().toArrow().to_pandas()
    )

    fitted_limits = np.zeros(_NUM_LENGTH_BUCKETS)
    for bucket, group in histogram.groupby("class"):
        q1, median, q3 = np.quantile(
            group["ratio"],
            [0.25, 0.5, 0.75],
            weights=group["count"],
            method="inverted_cdf",
        )
        margin = max(n_stddevs * (q3 - q1) / _NORMAL_IQR, min_margin * median)
        fitted_limits[bucket] = median - margin * np.sqrt(
            1 + _SMALL_SAMPLE_SIZE / group["count"].sum()
        )
    smoothed_limits = np.median(
        sliding_window_view(np.pad(fitted_limits, 2), 5), axis=1
    )

    sizes = 2 ** (np.arange(_NUM_LENGTH_BUCKETS) / _BUCKETS_PER_DOUBLING)
    low, high = rules.limits(sizes)
    bands = np.column_stack([sizes, np.maximum(low, smoothed_limits), high])
    return replace(rules, bands=tuple(map(tuple, bands.tolist())))


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics computed over each full `text`, and a `kept` flag.

    `word_chars` counts the code points in the `n_words` words, `n_symbols` counts markup characters,
    `n_dup_lines` counts non-blank lines that duplicate an earlier one, and `n_repeat_words` counts
    words in repeated trigrams. `base_failed` is true if the text is too short or too repetitive.
    `compression_fault` names the failed check on `compression_ratio` or the chunk counts, and is
    null otherwise. A document is kept if it passes both the base and compression checks.

    A null or empty text has zero counts and a null ratio, and fails. Values exactly at a threshold
    pass. Rows are evaluated independently, so duplicate rows get identical results and empty input
    gives empty output. Output columns overwrite input columns of the same name.
    """
    docs_with_metrics = with_batch_columns(
        docs, sanitize_text(), partial(_compute_quality_metrics, rules), _METRICS_SCHEMA
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.most_repeat_percent * n_words
    base_failed = (n_words < rules.least_words) | is_repetitive
    passes_checks = ~base_failed & col("compression_fault").isNull()
    return docs_with_metrics.withColumns(
        {"base_failed": base_failed, "kept": passes_checks}
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop the rows that fail `assess_quality` and return the rest unchanged."""
    return filter_by_text(docs, lambda texts: assess_quality(texts, rules), col("kept"))


def _compute_quality_metrics(rules: QualityRules, texts: pa.Array) -> ColumnBatch:
    data, offsets = flatten_bytes(texts)
    word_hashes, word_offsets = hash_words(texts)
    contents = texts.cast(pa.large_binary()).to_pylist()
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": pc.utf8_length(texts).to_numpy()
        - _count_marked(is_space(data), offsets),
        "n_symbols": _count_marked(
            np.any([data == symbol for symbol in _SYMBOLS], axis=0), offsets
        ),
        "n_dup_lines": list(map(_count_duplicate_lines, contents)),
        "n_repeat_words": _count_marked(
            _repeated_window_mask(word_hashes, word_offsets), word_offsets
        ),
        **_assess_compression(rules, contents),
    }


def _count_marked(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(mask).searchsorted(offsets))


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    doc_indices = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets)
    )
    starts = np.flatnonzero(
        doc_indices[: 1 - _REPEAT_WINDOW] == doc_indices[_REPEAT_WINDOW - 1 :]
    )
    window_hashes = (
        hash_windows(word_hashes, _REPEAT_WINDOW)[starts] + doc_indices[starts]
    )
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(word_hashes), bool)
    mask[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask


def _compute_compression_ratios(contents: Iterable[bytes]) -> np.ndarray:
    """Return compressed size / original size for each input, or NaN if it is empty."""
    compress = zstandard.ZstdCompressor(level=_ZSTD_LEVEL).compress
    return np.array(
        [len(compress(data)) / len(data) if data else np.nan for data in contents]
    )


def _measure_document_compression(texts: pa.Array) -> ColumnBatch:
    contents = texts.cast(pa.large_binary()).to_pylist()
    return {
        "size": list(map(len, contents)),
        "ratio": _compute_compression_ratios(contents),
    }


def _assess_compression(rules: QualityRules, contents: list[bytes]) -> ColumnBatch:
    sizes = np.array(list(map(len, contents)))
    chunk_size = rules.chunk_bytes
    ratios = _compute_compression_ratios(contents)
    low, high = rules.limits(sizes)

    n_chunks = np.where(sizes > chunk_size, -(-sizes // chunk_size), 0)
    # The last chunk overlaps the previous one so that all chunks have the same size and limits.
    chunks = (
        content[min(start, len(content) - chunk_size) : start + chunk_size]
        for content, count in zip(contents, n_chunks, strict=True)
        for start in range(0, count * chunk_size, chunk_size)
    )
    chunk_ratios = _compute_compression_ratios(chunks)
    chunk_low, chunk_high = rules.limits(chunk_size)
    n_repetitive = _count_marked(chunk_ratios < chunk_low, lengths_to_offsets(n_chunks))
    n_incompressible = _count_marked(
        chunk_ratios > chunk_high, lengths_to_offsets(n_chunks)
    )

    too_many_outliers = (
        n_repetitive + n_incompressible > rules.most_odd_chunks * n_chunks
    )
    faults = {
        "repetitive": ratios < low,
        "incompressible": ratios > high,
        "repetitive_chunks": too_many_outliers & (n_repetitive >= n_incompressible),
        "incompressible_chunks": too_many_outliers,
    }
    return {
        "compression_ratio": pa.array(ratios, mask=sizes == 0),
        "n_chunks": n_chunks,
        "n_repetitive_chunks": n_repetitive,
        "n_incompressible_chunks": n_incompressible,
        "compression_fault": np.select(
            list(faults.values()), list(faults), None
        ).tolist(),
    }

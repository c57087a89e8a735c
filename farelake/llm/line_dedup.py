"""Corpus-wide deduplication of passages using sliding windows of lines.

The first occurrence of each window is found by aggregation and joined back to its document. All
other windows are duplicates. The window is never a join key, so even one found in a third of all
documents costs one shuffled row per task. Texts are shuffled once and never leave the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from farelake.llm.columns import (
    document_key,
    let,
    array_indices,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)

WINDOW_SIZE_LINES = 3


def remove_repeated_lines(
    docs: DataFrame, window: int = WINDOW_SIZE_LINES
) -> DataFrame:
    """Remove from `text` every run of `window` lines that occurred earlier in `doc_id` order.

    Lines are split on line feeds and matched exactly, using a 128-bit hash. Blank lines are skipped
    when building windows, and are removed only inside a duplicate window. Adds the original
    `n_lines`, `n_removed_lines` and `removed_spans` (merged, zero-based, inclusive line ranges).

    No rows are dropped. Null texts and texts shorter than a window are unchanged; a duplicate of an
    earlier text becomes empty. Null IDs sort last, and different texts with the same ID are ordered
    by hash. Rows with the same ID and text count as one document and get identical results. Empty
    input gives empty output, and output columns overwrite input columns of the same name.
    """
    lines = split(sanitize_text(), "\n")
    hashes = let(
        F.filter(lines, _is_non_blank),
        lambda non_blank: _window_hashes(non_blank, window),
    )
    # Project the key first: in the same select as posexplode, it would rehash the text per window.
    keyed_docs = docs.select(document_key().alias("key"), "text")
    windows = keyed_docs.select("key", posexplode(hashes).alias("start", "hash"))
    first_occurrences = windows.groupBy("hash.high", "hash.low").agg(
        F.min(struct("key", "start")).alias("first")
    )
    key_col = unique_column_name(docs, "_key")
    first_starts_col = unique_column_name(docs, "_firsts")
    first_starts_by_doc = first_occurrences.groupBy(
        col("first.key").alias(key_col)
    ).agg(collect_list("first.start").alias(first_starts_col))
    joined = docs.withColumn(key_col, document_key()).join(
        first_starts_by_doc, key_col, "left"
    )

    def deduplicate_lines(lines: Column) -> Column:
        duplicate_indices = _find_duplicate_line_indices(
            lines, coalesce(first_starts_col, array()), window
        )
        return let(duplicate_indices, lambda indices: _remove_lines(lines, indices))

    # The join moves the join key to the front, so dropping it restores the column order.
    return with_struct_fields(joined.drop(key_col), let(lines, deduplicate_lines)).drop(
        first_starts_col
    )


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _window_starts(items: Column, window: int) -> Column:
    return F.slice(array_indices(items), 1, greatest(size(items) - window + 1, lit(0)))


def _window_hashes(non_blank_lines: Column, window: int) -> Column:
    def hash_window(start: Column) -> Column:
        window_lines = [non_blank_lines[start + offset] for offset in range(window)]
        high, low = (xxhash64(lit(seed), *window_lines) for seed in (1, 2))
        return struct(high.alias("high"), low.alias("low"))

    return transform(_window_starts(non_blank_lines, window), hash_window)


def _find_duplicate_line_indices(
    lines: Column, first_starts: Column, window: int
) -> Column:
    """Return the sorted indices of lines in any window whose start is not in `first_starts`."""

    def expand_duplicate_windows(indices: Column) -> Column:
        duplicate_starts = array_except(_window_starts(indices, window), first_starts)
        spans = transform(
            duplicate_starts, lambda i: sequence(indices[i], indices[i + window - 1])
        )
        return array_distinct(flatten(spans))

    return let(
        F.filter(array_indices(lines), lambda i: _is_non_blank(lines[i])),
        expand_duplicate_windows,
    )


def _remove_lines(lines: Column, indices: Column) -> Column:
    remaining_lines = transform(
        array_except(array_indices(lines), indices), lambda i: lines[i]
    )
    text = when(size(indices) > 0, array_join(remaining_lines, "\n")).otherwise(
        col("text")
    )
    span_starts = F.filter(
        indices, lambda line, i: ~get(indices, i - 1).eqNullSafe(line - 1)
    )
    span_ends = F.filter(
        indices, lambda line, i: ~get(indices, i + 1).eqNullSafe(line + 1)
    )
    spans = zip_with(
        span_starts,
        span_ends,
        lambda first, last: struct(first.alias("first"), last.alias("last")),
    )
    n_lines = when(octet_length("text") > 0, size(lines)).otherwise(0)
    return struct(
        text.alias("text"),
        n_lines.cast("long").alias("n_lines"),
        size(indices).cast("long").alias("n_removed_lines"),
        spans.alias("removed_spans"),
    )

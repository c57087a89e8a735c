"""A Bloom filter that is built by an aggregation and probed by a broadcast join.

The filter is a table of fixed-size pages. Each key hashes to one page and sets a few bits in
several of its words, so the filter size is chosen up front and does not depend on the keys.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    expr,
    inline,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

_WORDS_PER_PAGE = 512
_WORDS_PER_KEY = 3
_BITS_PER_WORD = 3

PAGE_BYTES = 8 * _WORDS_PER_PAGE


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, num_pages: int
) -> DataFrame:
    """Filter `df` to the keys in `keys_df`, with about 0.1% false positives at two bytes per key."""
    page, probes = _compute_probes(key, num_pages)
    bit_checks = [col("_words")[word].bitwiseAND(mask) == mask for word, mask in probes]
    same_page = page == col("_page")
    return df.join(
        broadcast(_build(keys_df, key, num_pages)),
        reduce(and_, bit_checks, same_page),
        "semi",
    )


def _compute_probes(
    key: str, num_pages: int
) -> tuple[Column, list[tuple[Column, Column]]]:
    """Return a key's page index and its (word index, bitmask) pairs within that page."""

    def compute_probe(seed: int) -> tuple[Column, Column]:
        key_hash = xxhash64(xxhash64(key), lit(seed))
        offsets = [
            shiftright(key_hash, 32 + 6 * n).bitwiseAND(63)
            for n in range(_BITS_PER_WORD)
        ]
        bits = [
            call_function("shiftleft", expr("1L"), offset.cast("int"))
            for offset in offsets
        ]
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        return key_hash.bitwiseAND(_WORDS_PER_PAGE - 1).cast("int"), mask

    return pmod(xxhash64(key), lit(num_pages)), list(
        map(compute_probe, range(_WORDS_PER_KEY))
    )


def _build(keys_df: DataFrame, key: str, num_pages: int) -> DataFrame:
    page, probes = _compute_probes(key, num_pages)
    word_masks = [
        struct((page * _WORDS_PER_PAGE + word).alias("word"), mask.alias("bits"))
        for word, mask in probes
    ]
    zero_words = keys_df.sparkSession.range(num_pages * _WORDS_PER_PAGE).select(
        "id", lit(0)
    )
    words = keys_df.select(inline(array(*word_masks))).union(zero_words)
    return (
        words.groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(expr(f"word DIV {_WORDS_PER_PAGE}").alias("_page"))
        .agg(sort_array(collect_list(struct("word", "bits")))["bits"].alias("_words"))
    )

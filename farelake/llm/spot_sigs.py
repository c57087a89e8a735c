"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, SIGIR 2008), all in the JVM.

A signature is a stopword (the anchor) plus the content words that follow it. Stopwords mostly occur
in prose, so menus, tables and other boilerplate produce few signatures. See `spot_matching` for
corpus-wide similarity matching.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from farelake.llm.columns import let, array_indices, sanitize_text

# Articles, conjunctions, prepositions and forms of "to be" in English, German, French and Spanish.
COMMON_WORDS = tuple("""
    a an the this that it and or as of to in on at by for from with is are was be
    der die das den dem ein eine und oder nicht sich von zu im auf mit für ist sind
    le la les un une et ou qui que de des du en dans sur pour par avec est sont
    el lo los las una y no se del al por para con es son
    """.split())

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_MAX_WORDS_PER_ANCHOR = 25


def spot_signatures(
    text: Column,
    anchors: Sequence[str] = COMMON_WORDS,
    chain: int = 2,
    distance: int = 1,
) -> Column:
    """Return the sorted, distinct signatures of the full text as 64-bit hashes.

    Each signature takes every `distance`-th content word after an anchor, up to `chain` words or
    the end of the text. Case and punctuation are ignored. If anchors are sparse, as in unsupported
    languages, every word starts a chain. Text that is null, empty or has no words yields none.
    """

    def is_anchor(word: Column) -> Column:
        return word.isin(list(anchors))

    def hash_chain(anchor: Column, chain_words: Column, start: Column) -> Column:
        offsets = range(distance - 1, chain * distance, distance)
        return xxhash64(
            anchor, *[get(chain_words, start + offset) for offset in offsets]
        )

    def hash_all_chains(words: Column, anchor_positions: Column) -> Column:
        # Anchor i is preceded by i anchors, and therefore by pos - i content words.
        anchored = let(
            F.filter(words, lambda word: ~is_anchor(word)),
            lambda content_words: transform(
                anchor_positions,
                lambda pos, i: hash_chain(words[pos], content_words, pos - i),
            ),
        )
        fallback = transform(words, lambda word, pos: hash_chain(word, words, pos + 1))
        has_enough_anchors = (
            F.size(anchor_positions) >= F.size(words) / _MAX_WORDS_PER_ANCHOR
        )
        return when(has_enough_anchors, anchored).otherwise(fallback)

    def extract_signatures(words: Column) -> Column:
        anchor_positions = F.filter(
            array_indices(words), lambda pos: is_anchor(words[pos])
        )
        return let(
            anchor_positions, lambda positions: hash_all_chains(words, positions)
        )

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)
    return sort_array(array_distinct(let(words, extract_signatures)))


def fingerprint(signatures: Column) -> Column:
    """Serialize a signature set to a string. Fingerprints match if and only if the sets do."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty."""
    total_size = F.size(left) + F.size(right)
    return let(
        F.size(array_intersect(left, right)),
        lambda overlap: coalesce(try_divide(overlap, total_size - overlap), lit(1.0)),
    )


def length_partition(size: Column, percent: int = 80) -> Column:
    """Return the length partition for a set of `size` signatures, or null for an empty set.

    Partition boundaries grow by the maximum size ratio of two sets with a Jaccard similarity of
    `percent`, so such sets fall in the same or adjacent partitions.
    """
    return floor(log(size) / math.log(100.1 / percent))


def passes_size_filter(size: Column, other_size: Column, percent: int = 80) -> Column:
    """Check whether sets of these sizes can reach a Jaccard similarity of `percent`."""
    sizes = size.cast("long"), other_size.cast("long")
    return 100 * least(*sizes) >= percent * greatest(*sizes)


def pruned_jaccard_similarity(left: Column, right: Column, percent: int = 80) -> Column:
    """Return `jaccard_similarity`, or null if below `percent`. Prunes pairs by set size first."""
    thresholded = let(
        jaccard_similarity(left, right),
        lambda score: when(score >= percent / 100, score),
    )
    return when(passes_size_filter(F.size(left), F.size(right), percent), thresholded)


def with_fingerprints(
    docs: DataFrame, anchors: Sequence[str] = COMMON_WORDS
) -> DataFrame:
    """Add `signatures` and `fingerprint` columns computed from `text`.

    Identical texts get identical fingerprints, and a text without signatures gets an empty one.
    Empty input produces empty output. Existing columns with these names are overwritten.
    """
    with_signatures = docs.withColumn(
        "signatures", spot_signatures(sanitize_text(), anchors)
    )
    return with_signatures.withColumn("fingerprint", fingerprint(col("signatures")))

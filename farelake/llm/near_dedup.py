"""Near-duplicate detection using MinHash with a single hash function.

1. Compute a bottom-k sketch of each text and deduplicate identical shingle sets.
2. Build an inverted index of sketch values to find overlapping sketches. A sketch that needs n
   shared values to match can skip its n - 1 longest posting lists and still find every match in
   another (prefix filtering). This stops common phrases and boilerplate from creating long lists.
3. Group sketches that may overlap enough into candidate neighbourhoods and fetch each text once.
   Prefilter pairs by their union sketch, then verify with the full sets' exact Jaccard similarity.

No step materializes pairs, and no posting list or neighbourhood must fit in a task (see `linking`).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from farelake.llm.batches import with_batch_columns
from farelake.llm.bottom_k import SKETCH_SCHEMA, BottomK
from farelake.llm.columns import document_key, unique_column_name, sanitize_text
from farelake.llm.linking import link_within_groups
from farelake.relational.joins import (
    LookupJoiner,
    estimate_broadcast_bytes,
    join_lookup,
    prefilter_by_keys,
)
from farelake.session import materialize
from farelake.steps import SaveFn, stored_steps

BLOCK_BYTES = 1024 * 1024

# Per-member overhead added to the text size, so that blocks of tiny texts are also bounded.
_MEMBER_BYTES = 1024

# The weight of a posting list entry, which carries no text.
_ENTRY_BYTES = 256

# Above this many blocks, counting a neighbourhood's shingles is cheaper than comparing non-matches.
_LARGE_NEIGHBOURHOOD_BLOCKS = 8


def near_duplicates(
    docs: DataFrame, method: BottomK = BottomK(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    Texts of any length are compared in full, ignoring ASCII case. A component contains all
    transitively connected near duplicates. Its ID is its smallest `doc_id`, and that document is
    kept. `block_bytes` limits how much a task compares at once, and does not affect the result.

    A null, empty or blank text has no shingles and forms its own component. Null IDs sort last,
    and ties on ID go to the smaller text hash. Rows with the same `doc_id` and `text` get
    identical results. Empty input gives empty output, and other columns are ignored.
    """
    return _assign_representatives(docs, method, block_bytes).select(
        "key.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        (col("key") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, method: BottomK = BottomK()) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, unchanged, with exact duplicates removed."""
    key_col = unique_column_name(docs, "_key")
    duplicate_keys = (
        _assign_representatives(docs, method, BLOCK_BYTES)
        .filter("key != keeper")
        .select("key")
        .toDF(key_col)
    )
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(duplicate_keys, key_col, "left_anti").drop(key_col)


def _assign_representatives(
    docs: DataFrame, method: BottomK, block_bytes: int
) -> DataFrame:
    """Return each row's `key`, `n_shingles` and its component's representative key (`keeper`)."""
    texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    with stored_steps(docs.sparkSession) as save:
        texts_with_sketches = with_batch_columns(
            texts, col("text"), method.sketch, SKETCH_SCHEMA
        )
        sketches = save("sketched", texts_with_sketches.drop("text"))
        shingle_sets = save("sets", _deduplicate_sets(sketches))

        inverted_index = save("lists", _build_inverted_index(shingle_sets))
        posting_list_bytes = col("length") * _ENTRY_BYTES
        neighbourhoods = link_within_groups(
            inverted_index, method.overlap_test, block_bytes, posting_list_bytes
        )
        candidates = save(
            "neighbours", _with_texts(neighbourhoods, shingle_sets, texts)
        )
        pruned_candidates = _prune_unmatchable_texts(
            candidates, method, _LARGE_NEIGHBOURHOOD_BLOCKS * block_bytes, save
        )
        components = link_within_groups(
            pruned_candidates, method.similarity_test, block_bytes
        )

        representatives = materialize(
            _get_representatives_by_digest(shingle_sets, components)
        )
        joined = join_lookup(
            sketches.select("key", "n_shingles", "digest"),
            representatives,
            ["digest"],
            "left",
        )
        representative_key = when(
            col("unnamed").isNotNull(), struct(*representatives.columns[1:])
        )
        return materialize(
            joined.select(
                "key", "n_shingles", coalesce(representative_key, "key").alias("keeper")
            )
        )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one `node` per shingle set with its minimum `key`. Node IDs are stable once saved."""
    shared_columns = [
        first(name).alias(name)
        for name in ("n_shingles", "sketch", "needed", "outline")
    ]
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("key").alias("key"), count("*").alias("copies"), *shared_columns)
        .withColumn("node", monotonically_increasing_id())
    )


def _build_inverted_index(shingle_sets: DataFrame) -> DataFrame:
    """Build a posting list (`group`) of sets per sketch value, with its unfiltered `length`."""
    postings = shingle_sets.select("node", explode("sketch").alias("value"))
    list_lengths = (
        postings.groupBy("value").agg(count("*").alias("length")).filter("length > 1")
    )
    # The table of list lengths grows with the corpus, so never broadcast it.
    shared_postings = LookupJoiner(postings, ["value"], table_bytes=math.inf).join(
        list_lengths
    )
    values_by_length = sort_array(collect_list(struct("length", "value")))
    node_values = (
        shared_postings.repartition("node")
        .groupBy("node")
        .agg(values_by_length.alias("values"))
    )
    prefix = F.slice("values", 1, greatest(size("values") - col("needed") + 1, lit(0)))
    return node_values.join(shingle_sets, "node").select(
        inline(prefix).alias("length", "group"),
        "node",
        lit(_ENTRY_BYTES).alias("weight"),
        "n_shingles",
        "outline",
    )


def _with_roots(components: DataFrame) -> DataFrame:
    return components.union(components.select("component", "component").distinct())


def _with_texts(
    neighbourhoods: DataFrame, shingle_sets: DataFrame, texts: DataFrame
) -> DataFrame:
    candidate_keys = materialize(
        _with_roots(neighbourhoods).join(shingle_sets.select("node", "key"), "node")
    )
    candidates = (
        prefilter_by_keys(texts, candidate_keys, "key")
        .dropDuplicates(["key"])
        .join(candidate_keys, "key")
    )
    weight = octet_length("text").cast("long") + _MEMBER_BYTES
    return candidates.select(
        col("component").alias("group"), "node", weight.alias("weight"), "text"
    )


def _prune_unmatchable_texts(
    candidates: DataFrame, method: BottomK, threshold_bytes: int, save: SaveFn
) -> DataFrame:
    """Drop texts in large neighbourhoods that have too many unshared shingles to match any other.

    Pages from one template share a neighbourhood but rarely match. Pruning avoids comparing them.
    """
    group_weights = candidates.groupBy("group").agg(F.sum("weight").alias("weight"))
    large_groups = materialize(
        group_weights.filter(col("weight") > threshold_bytes).select("group")
    )
    if (large_groups_bytes := estimate_broadcast_bytes(large_groups)) == 0:
        return candidates
    large_group_members = LookupJoiner(candidates, ["group"], large_groups_bytes).join(
        large_groups, "left_semi"
    )
    unmatchable_nodes = (
        with_batch_columns(
            large_group_members, col("text"), method.shingles, "shingles array<long>"
        )
        .withColumn("size", size("shingles"))
        .select("node", "size", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("texts"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter("texts = 1")
        .groupBy("node", "size")
        .count()
        .filter(f"100L * (size - count) < {method.percent}L * size")
    )
    return save("linkable", candidates.join(unmatchable_nodes, "node", "left_anti"))


def _get_representatives_by_digest(
    shingle_sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the fields of the component's minimum key for each linked or duplicated set."""
    joined = shingle_sets.join(_with_roots(components), "node", "left")
    duplicate_sets = joined.filter("component IS NOT NULL OR copies > 1")
    members = materialize(
        duplicate_sets.select(
            "digest", "key", coalesce("component", "node").alias("root")
        )
    )
    min_keys = materialize(
        members.groupBy("root").agg(F.min("key").alias("key")).select("root", "key.*")
    )
    return join_lookup(members.drop("key"), min_keys, ["root"]).drop("root")

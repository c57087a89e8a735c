"""Cluster a corpus by SpotSigs fingerprint similarity, entirely in the JVM.

Identical signature sets are deduplicated. Prefix filtering then adds each set to the posting lists
of its rarest signatures. The lists are partitioned by set size such that any two similar sets
share a list.

Posting lists are processed iteratively. In each iteration, a few pivots are compared with all
members outside their connected component and then removed. A list is dropped once all its members
are in one component. The first pivot connects most of a large near-duplicate cluster, so the pairs
within that cluster are never generated. Runtime is superlinear only for dissimilar sets that share
a long posting list.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from farelake.llm.components import connected_components
from farelake.llm.spot_sigs import (
    fingerprint,
    length_partition,
    pruned_jaccard_similarity,
    passes_size_filter,
)
from farelake.relational.joins import (
    LookupJoiner,
    estimate_broadcast_bytes,
    join_lookup,
)
from farelake.schemas import LONG, struct_of
from farelake.session import create_empty_df, materialize
from farelake.steps import SaveFn, stored_steps

# The number of pivots per posting list grows by this factor with each iteration.
_PIVOT_GROWTH_FACTOR = 8

# Approximate rows per side of a join tile. With tiling, no posting list has to fit in one task.
_TILE_SIDE = 256


def match_fingerprints(fingerprinted: DataFrame, percent: int = 80) -> DataFrame:
    """Return `doc_id`, `class_id` and `group_id` for each row, based on its `signatures`.

    `class_id` is the minimum ID with identical signatures. `group_id` is the minimum ID in the
    connected component of sets linked by a Jaccard similarity of at least `percent`. Both are exact.

    A document without signatures matches nothing and forms its own class and group. Null IDs sort
    last, duplicate rows get identical results, and empty input produces empty output. Other columns
    are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("The likeness must be a percentage above 0")
    digest = unhex(sha2(fingerprint(col("signatures")), 256)).alias("digest")
    with stored_steps(fingerprinted.sparkSession) as save:
        hashed_docs = save(
            "signed", fingerprinted.select("doc_id", "signatures", digest)
        )
        sets = save("sets", _deduplicate_sets(hashed_docs))
        components = _cluster_similar_sets(
            save("lists", _build_inverted_index(sets, percent)), sets, percent, save
        )

        classes = materialize(
            _with_component_labels(sets.drop("signatures"), components)
        )
        group_ids = materialize(
            classes.groupBy("label").agg(F.min("class_id").alias("group_id"))
        )
        ids_by_digest = materialize(
            join_lookup(classes, group_ids, ["label"]).select(
                "digest", "class_id", "group_id"
            )
        )
        members = join_lookup(
            hashed_docs.drop("signatures"), ids_by_digest, ["digest"], "left"
        )
        id_cols = [
            coalesce(name, "doc_id").alias(name) for name in ("class_id", "group_id")
        ]
        return materialize(members.select("doc_id", *id_cols))


def _deduplicate_sets(hashed_docs: DataFrame) -> DataFrame:
    """Assign a `node` ID to each distinct non-empty set. IDs are stable only once persisted."""
    return (
        hashed_docs.filter(size("signatures") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"), first("signatures").alias("signatures"))
        .withColumn("node", monotonically_increasing_id())
    )


def _build_inverted_index(sets: DataFrame, percent: int) -> DataFrame:
    """Return the `node` and `size` of every set in each posting `list`.

    Prefix filtering skips the n - 1 most frequent signatures of a set that needs an overlap of n to
    match. The rest are indexed under the set's own length partition and the one below it.
    """
    sized = sets.withColumn("size", size("signatures").cast("long"))
    postings = sized.select("node", "size", explode("signatures").alias("signature"))
    frequencies = (
        postings.groupBy("signature").agg(F.count("*").alias("n")).filter("n > 1")
    )
    ranked = (
        # Never broadcast the frequency table, since it grows with the corpus.
        LookupJoiner(postings, ["signature"], table_bytes=math.inf)
        .join(frequencies)
        .groupBy("node", "size")
        .agg(sort_array(collect_list(struct("n", "signature"))).alias("shared"))
    )
    min_overlap = ceil(col("size") * percent / 100)
    prefix = F.slice(
        "shared.signature", 1, greatest(size("shared") - min_overlap + 1, lit(0))
    )
    partition = length_partition(col("size"), percent)
    return (
        ranked.select("node", "size", explode(prefix).alias("signature"))
        .withColumn("partition", explode(array(partition, partition - 1)))
        .select(xxhash64("signature", "partition").alias("list"), "node", "size")
    )


def _cluster_similar_sets(
    postings: DataFrame, sets: DataFrame, percent: int, save: SaveFn
) -> DataFrame:
    """Compute components of similar sets. A list of n sets takes about log8(n) + 2 iterations."""
    components = create_empty_df(
        sets.sparkSession, struct_of(node=LONG, component=LONG)
    )
    for iteration in count():
        labelled = _with_component_labels(postings, components)
        list_stats = materialize(_find_multi_component_lists(labelled))
        if (stats_bytes := estimate_broadcast_bytes(list_stats)) == 0:
            return components
        with_stats = LookupJoiner(labelled, ["list"], stats_bytes, like=postings).join(
            list_stats
        )
        pending = save(
            "waiting", _with_pivots(with_stats, _PIVOT_GROWTH_FACTOR**iteration)
        )
        edges = materialize(
            _similar(
                materialize(_generate_candidate_pairs(pending, percent)), sets, percent
            )
        )
        if not edges.isEmpty():
            components = connected_components(components.union(edges))
        postings = pending.filter(~col("is_host")).select(*postings.columns)


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("label", coalesce("component", "node")).drop("component")


def _lot() -> Column:
    """Hash `node` to [0, 1] independently of its list, so similar lists pick the same pivots."""
    return xxhash64("node") / 2.0**64 + 0.5


def _find_multi_component_lists(labelled: DataFrame) -> DataFrame:
    """Find multi-component lists and count members `inside` and `outside` the largest (`main`)."""
    component_stats = labelled.groupBy("list", "label").agg(
        F.count("*").alias("n"), F.min(_lot()).alias("lot")
    )
    return (
        component_stats.groupBy("list")
        .agg(
            max_by("label", struct("n", "label")).alias("main"),
            F.max("n").alias("inside"),
            (F.sum("n") - F.max("n")).alias("outside"),
            F.min("lot").alias("least_lot"),
        )
        .filter("outside > 0")
    )


def _with_pivots(postings: DataFrame, n_pivots: int) -> DataFrame:
    """Flag about `n_pivots` members of each list, and at least one, as pivots (`is_host`)."""
    list_size = col("inside") + col("outside")
    is_pivot = _lot() <= col("least_lot") + (n_pivots - 1) / list_size
    pivot_ratio = least(n_pivots / list_size, lit(1.0))
    return postings.withColumns({"is_host": is_pivot, "host_share": pivot_ratio}).drop(
        "least_lot"
    )


def _generate_candidate_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Pair each pivot with the list members in other components that pass the size filter."""
    is_pivot = col("is_host")
    is_outside = col("label") != col("main")
    n_inside = col("inside")
    n_outside = col("outside")
    pivot_ratio = col("host_share")
    outside_pairs = _tiled_join(
        postings,
        (is_pivot, (n_inside + n_outside) * pivot_ratio),
        (is_outside, n_outside),
    )
    inside_pairs = _tiled_join(
        postings,
        (is_pivot & is_outside, n_outside * pivot_ratio),
        (~is_pivot & ~is_outside, n_inside),
    )
    pair_cols = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return (
        outside_pairs.union(inside_pairs)
        .filter("label != other_label")
        .filter(passes_size_filter(col("size"), col("other_size"), percent))
        .select(*pair_cols)
        .distinct()
    )


def _tiled_join(
    postings: DataFrame,
    pivots: tuple[Column, Column],
    candidates: tuple[Column, Column],
) -> DataFrame:
    """Cross join two subsets of each list, each given as (predicate, estimated row count)."""
    (is_pivot, n_pivots), (is_candidate, n_candidates) = pivots, candidates
    n_tiles = {
        "row": ceil(n_pivots / _TILE_SIDE),
        "column": ceil(n_candidates / _TILE_SIDE),
    }

    def assign_tiles(predicate: Column, hash_axis: str, replica_axis: str) -> DataFrame:
        return (
            postings.filter(predicate)
            .withColumn(hash_axis, pmod(xxhash64("node", "list"), n_tiles[hash_axis]))
            .withColumn(
                replica_axis, explode(sequence(lit(0), n_tiles[replica_axis] - 1))
            )
            .select("list", *n_tiles, "node", "size", "label")
        )

    renames = {"node": "other", "size": "other_size", "label": "other_label"}
    right = assign_tiles(is_candidate, "column", "row").withColumnsRenamed(renames)
    return assign_tiles(is_pivot, "row", "column").join(
        right.hint("merge"), ["list", *n_tiles]
    )


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep pairs at least `percent` similar. Pivots occur in many pairs, so hot keys are salted."""
    signatures = sets.select("node", "signatures")
    with_signatures = LookupJoiner(pairs, ["node"], table_bytes=math.inf).join(
        signatures
    )
    other_joiner = LookupJoiner(
        with_signatures, ["other"], table_bytes=math.inf, like=pairs
    )
    joined = other_joiner.join(signatures.toDF("other", "other_signatures"))
    similarity = pruned_jaccard_similarity(
        col("signatures"), col("other_signatures"), percent
    )
    return joined.filter(similarity.isNotNull()).select("node", "other")

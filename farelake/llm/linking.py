"""Connected components of group members under a pairwise predicate, without materializing pairs.

Groups are split into tiles of bounded weight. Each task compares members within its tiles, skips
pairs that are already connected, and emits one edge per member. A small group is a single tile. A
large group is split into blocks that are first compared along a tree, which connects large clusters
of duplicates in linear time. Every block outside the largest component is then compared with every
other block, so no connection is missed. Only this second pass, over members that share a large
group but are not linked, takes superlinear time.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from farelake.llm.batches import ColumnBatch, map_batches
from farelake.llm.components import connected_components
from farelake.relational.joins import LookupJoiner, estimate_broadcast_bytes
from farelake.relational.skew import shuffle_partitions
from farelake.session import materialize

# Takes a table of members and returns a vectorized predicate over pairs of row indices.
PairPredicateFactory = Callable[
    [pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

# A group that fills at most this fraction of a block is processed as a single tile.
_SMALL_GROUP_FRACTION = 0.25

# In the tree pass, small blocks spread a duplicate cluster over many tasks and still connect it.
_TREE_BLOCK_MEMBERS = 32
_TREE_FANOUT = 16

# Target minimum members per block, regardless of weight. Empty blocks would only add tiles.
_MIN_BLOCK_MEMBERS = 8


def link_within_groups(
    members: DataFrame,
    pair_test: PairPredicateFactory,
    block_weight: int,
    max_group_weight: Column | None = None,
) -> DataFrame:
    """Return the `connected_components` of nodes that share a group and satisfy `pair_test`.

    `members` has long columns `group`, `node` and `weight` (positive), plus any the predicate needs.
    A node may belong to many groups. The input is read several times, so it should be materialized.
    `max_group_weight` is an optional upper bound that lets small groups skip weight aggregation.
    """
    capped_weight = least("weight", lit(-(-block_weight // _MIN_BLOCK_MEMBERS)))
    members = members.withColumn("weight", capped_weight)
    is_small = (
        lit(False)
        if max_group_weight is None
        else max_group_weight <= block_weight * _SMALL_GROUP_FRACTION
    )
    possibly_large = members.filter(~is_small)
    large_groups = materialize(_find_large_groups(possibly_large, block_weight))
    large_groups_bytes = estimate_broadcast_bytes(large_groups)
    group_joiner = LookupJoiner(possibly_large, ["group"], large_groups_bytes)
    small_group_members = members.filter(is_small)
    with_block_counts = group_joiner.join(large_groups, "left").unionByName(
        small_group_members, allowMissingColumns=True
    )
    tree_tiles = _build_tree_tiles(with_block_counts).withColumn("label", col("node"))
    components = connected_components(_find_edges(tree_tiles, pair_test))
    if large_groups_bytes == 0:
        return components

    large_group_members = group_joiner.join(large_groups, "left_semi").join(
        components, "node", "left"
    )
    labelled = materialize(
        large_group_members.withColumn("label", coalesce("component", "node")).drop(
            "component"
        )
    )
    disconnected_groups = materialize(
        _find_multi_component_groups(labelled, block_weight)
    )
    if (disconnected_bytes := estimate_broadcast_bytes(disconnected_groups)) == 0:
        return components
    remaining_tiles = _build_remaining_tiles(
        LookupJoiner(labelled, ["group"], disconnected_bytes).join(disconnected_groups)
    )
    new_edges = materialize(_find_edges(remaining_tiles, pair_test))
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _find_large_groups(members: DataFrame, block_weight: int) -> DataFrame:
    """Return the groups that need splitting, with the number of `blocks` for each."""
    fill_ratio = F.sum("weight") / block_weight
    n_blocks = ceil(greatest(fill_ratio, count("*") / _TREE_BLOCK_MEMBERS))
    block_counts = members.groupBy("group").agg(
        when(fill_ratio > _SMALL_GROUP_FRACTION, n_blocks).alias("blocks")
    )
    return block_counts.filter("blocks > 1")


def _assign_block(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("node", "group"), n_blocks)


def _build_tree_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per non-root block, pairing the block with its parent."""
    block = _assign_block("blocks")
    last_child = least((block + 1) * _TREE_FANOUT, col("blocks") - 1)
    first_child = block * _TREE_FANOUT + 1
    children = when(first_child <= last_child, sequence(first_child, last_child))
    block_tiles = array_remove(array_append(coalesce(children, array()), block), 0)
    tiles = when(col("blocks").isNull(), array(lit(0))).otherwise(block_tiles)
    return members.withColumn("tile", explode(tiles)).drop("blocks")


def _find_multi_component_groups(labelled: DataFrame, block_weight: int) -> DataFrame:
    """Return multi-component groups, their `main` component and block counts for it and the rest."""
    component_weights = labelled.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    return (
        component_weights.groupBy("group")
        .agg(
            max_by("label", struct("weight", "label")).alias("main"),
            ceil(F.max("weight") / block_weight).alias("main_blocks"),
            ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
                "other_blocks"
            ),
        )
        .filter("other_blocks > 0")
    )


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Build a tile per block pair, unless both are main-component blocks (numbered last)."""
    in_main = col("label") == col("main")
    n_other_blocks = col("other_blocks")
    n_blocks = n_other_blocks + col("main_blocks")
    block = when(in_main, n_other_blocks + _assign_block("main_blocks")).otherwise(
        _assign_block(n_other_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(in_main, n_other_blocks).otherwise(n_blocks) - 1
    )
    replicated = members.withColumn(
        "partner", explode(array_remove(paired_blocks, block))
    )
    tile = least(block, "partner") * n_blocks + greatest(block, "partner")
    return replicated.withColumn("tile", tile).drop(
        "partner", "main", "main_blocks", "other_blocks"
    )


def _find_edges(tiles: DataFrame, pair_test: PairPredicateFactory) -> DataFrame:
    # A tile hash collision only means that the two tiles' members are also compared.
    hashed_tiles = tiles.withColumn("tile", xxhash64("group", "tile")).drop(
        "group", "node", "weight"
    )
    # Comparisons cost far more than the data size suggests, so Spark must not coalesce partitions.
    partitioned = hashed_tiles.repartition(shuffle_partitions(tiles), "tile")
    link_partition = partial(_link_tiles, pair_test)
    return map_batches(
        partitioned.sortWithinPartitions("tile", "label"),
        link_partition,
        "node long, other long",
    )


def _link_tiles(
    pair_test: PairPredicateFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Yield edges by comparing members at row offsets 1, 2, ..., vectorized across tiles."""
    for members in _rebatch_by_tile(batches):
        tiles = members["tile"].to_numpy()
        predicate = pair_test(members)
        labels, label_indices = np.unique(
            members["label"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(labels))
        rows = np.arange(len(tiles))
        max_offsets = tiles.searchsorted(tiles, "right") - 1 - rows
        for offset in range(1, max_offsets.max() + 1):
            rows = rows[max_offsets[rows] >= offset]
            candidates = rows[
                roots[label_indices[rows]] != roots[label_indices[rows + offset]]
            ]
            if len(candidates):
                matches = candidates[predicate(candidates, candidates + offset)]
                roots = _union_sets(
                    roots, label_indices[matches], label_indices[matches + offset]
                )
        is_non_root = roots != np.arange(len(labels))
        yield {"node": labels[is_non_root], "other": labels[roots[is_non_root]]}


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair's sets, compressing paths so every element points to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile spans a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        if last_tile_start := int(tiles.searchsorted(tiles[-1])):
            yield pa.Table.from_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.Table.from_batches(pending)

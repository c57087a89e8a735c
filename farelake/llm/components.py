"""Connected components of a distributed graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from farelake.relational.joins import LookupJoiner
from farelake.session import materialize
from farelake.steps import stored_steps

# Size of an edge (two longs) as an entry in a broadcast hash table.
_EDGE_BYTES = 64

_EDGES_PER_TASK = 500_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node it is connected to.

    `input_edges` has two long columns. The smallest node of a component gets no output row. In each
    iteration, a node follows its smallest neighbor's pointer and moves its other edges to that
    neighbor, until every component is a star. The edge count never grows, and each iteration is
    checkpointed, so losing an executor only requires recomputing part of one iteration.
    """
    parallelism = input_edges.sparkSession.sparkContext.defaultParallelism
    with stored_steps(input_edges.sparkSession) as checkpoint:
        edges = checkpoint(
            "edges",
            _deduplicate_edges(
                input_edges, *map(col, input_edges.columns), moved=lit(True)
            ),
        )
        edge_count = edges.count()
        any_moved = edge_count > 0
        while any_moved:
            # Shuffle partitions are sized for the corpus, which is much larger than the edge list.
            num_partitions = max(parallelism, edge_count // _EDGES_PER_TASK)
            edges = checkpoint(
                "edges", _compress_paths(edges, edge_count).coalesce(num_partitions)
            )
            edge_count, any_moved = edges.agg(count("*"), F.max("moved")).first()
        return materialize(edges.drop("moved"))


def _compress_paths(edges: DataFrame, edge_count: int) -> DataFrame:
    min_neighbors = edges.groupBy("node").agg(F.min("component").alias("least"))
    edges_with_min = LookupJoiner(edges, ["node"], edge_count * _EDGE_BYTES).join(
        min_neighbors
    )
    next_hop_joiner = LookupJoiner(
        edges_with_min, ["component"], edge_count * _EDGE_BYTES, like=edges
    )
    is_min_neighbor = col("component") == col("least")
    return _deduplicate_edges(
        next_hop_joiner.join(min_neighbors.toDF("component", "onward"), "left"),
        when(is_min_neighbor, col("node")).otherwise(col("least")),
        coalesce("onward", "component"),
        moved=~is_min_neighbor | col("onward").isNotNull(),
    )


def _deduplicate_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("component")
    edges = df.select(*endpoints, moved.alias("moved")).filter("node != component")
    return edges.groupBy("node", "component").agg(F.max("moved").alias("moved"))

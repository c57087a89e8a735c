"""Iterative graph algorithms on a DataFrame of directed edges from `node` to `target`.

The graph stays distributed. Each loop checkpoints its state to shared storage, which truncates the
lineage and survives executor loss, and runs until convergence rather than for a fixed number of
iterations.
"""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, struct

from farelake.relational.joins import (
    LookupJoiner,
    estimate_broadcast_bytes,
    join_lookup,
)
from farelake.session import materialize
from farelake.steps import stored_steps

# Columns for a PageRank estimate and the five power iterations run between convergence checks.
_STEP_COLUMNS = tuple(f"step_{i}" for i in range(6))


class _PageRankEstimate(NamedTuple):
    """Unnormalized PageRank `values`, their sum, and their total and maximum residuals."""

    values: DataFrame
    mass: float
    total_change: float
    greatest_change: float


def node_weights(edges: DataFrame) -> DataFrame:
    """Return each `node` with its total outgoing (`outflow`) and incoming (`inflow`) weight."""
    endpoints = edges.selectExpr(
        "stack(2, node, weight, 0L, target, 0L, weight) AS (node, out, in)"
    )
    return endpoints.groupBy("node").agg(
        F.sum("out").alias("outflow"), F.sum("in").alias("inflow")
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Return `node_weights` plus a weighted PageRank `score`, accurate to a relative `tolerance`.

    Teleportation is uniform, so scores are proportional to the solution of x = 1 + damping * P'x.
    If another iteration would change no node by more than e, each node's relative error is at most
    e. `edges` is read twice.
    """
    nodes = materialize(node_weights(edges))
    num_nodes, total_weight = nodes.agg(count("*"), F.sum("inflow")).first()
    if num_nodes == 0:
        return nodes.withColumn("score", lit(0.0))
    transitions = _build_transitions(edges, nodes, damping)
    initial_value = (
        col("inflow") * (num_nodes * damping / (1 - damping) / total_weight) + 1
    )
    values = nodes.select("node", initial_value.alias(_STEP_COLUMNS[0]))
    estimate = _PageRankEstimate(values, num_nodes / (1 - damping), math.inf, math.inf)
    while estimate.greatest_change > tolerance / 2:
        estimate = _extrapolate(
            materialize(_run_power_iterations(transitions, estimate.values))
        )
    scores = estimate.values.select(
        "node", (col(_STEP_COLUMNS[0]) / estimate.mass).alias("score")
    )
    return nodes.join(scores, "node")


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> LookupJoiner:
    """Build a joiner over the edges and their damped transition probabilities (`share`).

    Each node also gets a self-loop with a null `share`, which preserves the node and its earlier
    iterates in the result.
    """
    state_bytes = estimate_broadcast_bytes(
        nodes.select("node", *[lit(0.0).alias(step) for step in _STEP_COLUMNS])
    )
    probability = (damping * col("weight") / col("outflow")).alias("share")
    transitions = (
        LookupJoiner(edges, ["node"], state_bytes)
        .join(nodes)
        .select("node", "target", probability)
    )
    self_loops = nodes.selectExpr("node", "node AS target")
    return LookupJoiner(
        materialize(transitions.unionByName(self_loops, allowMissingColumns=True)),
        ["node"],
        state_bytes,
    )


def _run_power_iterations(transitions: LookupJoiner, state: DataFrame) -> DataFrame:
    """Compute the remaining `_STEP_COLUMNS` from the first, with one shuffle per iteration."""
    for i, (prev_col, next_col) in enumerate(pairwise(_STEP_COLUMNS), start=1):
        history_exprs = [
            f"sum({name}) FILTER (WHERE share IS NULL) AS {name}"
            for name in _STEP_COLUMNS[:i]
        ]
        update_expr = f"1 + coalesce(sum(share * {prev_col}), 0) AS {next_col}"
        by_target = transitions.join(state).groupBy(col("target").alias("node"))
        state = by_target.agg(*map(expr, [*history_exprs, update_expr]))
    return state


def _extrapolate(state: DataFrame) -> _PageRankEstimate:
    """Extrapolate a PageRank estimate from successive iterates.

    Reduced rank extrapolation combines the iterates so that their residuals nearly cancel, saving
    about two thirds of the iterations. The last iterate is used instead whenever its total
    residual is smaller, which guarantees convergence.
    """
    deltas = [
        f"({next_col} - {prev_col})" for prev_col, next_col in pairwise(_STEP_COLUMNS)
    ]
    dot_products = state.selectExpr(
        *[f"sum({a} * {b})" for a in deltas for b in deltas]
    ).first()
    gram = np.reshape(dot_products, (len(deltas), len(deltas)))
    value_dfs, summaries = [], []
    for weights in (np.eye(len(deltas))[-1], _solve_extrapolation_weights(gram)):
        value = _weighted_sum(weights, _STEP_COLUMNS[1:])
        residual = F.abs(_weighted_sum(weights, deltas))
        value_dfs.append(state.select("node", value.alias(_STEP_COLUMNS[0])))
        summaries.append(array(F.sum(value), F.sum(residual), F.max(residual)))
    evaluated = zip(value_dfs, state.agg(*summaries).first(), strict=True)
    candidates = [_PageRankEstimate(df, *summary) for df, summary in evaluated]
    return min(candidates, key=lambda candidate: candidate.total_change)


def _solve_extrapolation_weights(gram: np.ndarray) -> np.ndarray:
    """Solve for the weights, summing to 1, of the minimum-norm combination given a Gram matrix."""
    identity = np.eye(len(gram))
    base = identity[-1]
    directions = identity[:-1] - identity[-1]
    return (
        base
        - np.linalg.lstsq(directions @ gram @ directions.T, directions @ gram @ base)[0]
        @ directions
    )


def _weighted_sum(weights: np.ndarray, terms: Sequence[str]) -> Column:
    weighted_terms = zip(weights.tolist(), terms, strict=True)
    return expr(" + ".join(f"{weight!r}D * {term}" for weight, term in weighted_terms))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's `component` in a graph where every `node` has one `target`, or null.

    Every path ends in a cycle, whose minimum node is the component ID. Pointer jumping doubles the
    distance covered in each iteration, so a chain of n nodes takes about log2(n) iterations.
    """
    initial_state = edges.selectExpr(
        "node", "coalesce(target, node) AS ahead", "node AS least"
    )
    null_root = lit(None).cast(edges.schema["node"].dataType)
    with stored_steps(edges.sparkSession) as checkpoint:
        state = checkpoint("start", initial_state.withColumn("root", null_root))
        while not state.filter("root IS NULL").isEmpty():
            successors = state.toDF("ahead", "next_ahead", "next_least", "next_root")
            # A minimum shared by consecutive segments was visited twice, so it is on the cycle.
            next_state = join_lookup(state, successors, ["ahead"]).selectExpr(
                "node",
                "next_ahead AS ahead",
                "least(least, next_least) AS least",
                "coalesce(root, next_root, IF(least = next_least, least, NULL)) AS root",
            )
            state = checkpoint("jumped", next_state)
        return materialize(state.selectExpr("node", "root AS component"))


def shortest_paths(edges: DataFrame, nodes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each node's minimum `total` weight from any source, breaking ties by fewest `legs`.

    Both are null for unreachable nodes. Weights must be positive integers. Only nodes improved by
    the last iteration are expanded. `edges` and `nodes` are read repeatedly, so materialize them.
    """
    initial_exprs = ["0L AS total", "0 AS legs", "true AS improved"]
    edge_joiner = LookupJoiner(
        edges,
        ["node"],
        estimate_broadcast_bytes(nodes.selectExpr("node", *initial_exprs)),
    )
    distances = materialize(sources.selectExpr("node", *initial_exprs))
    while not (frontier := distances.filter("improved")).isEmpty():
        frontier_edges = edge_joiner.join(frontier)
        extended_paths = frontier_edges.selectExpr(
            "target", "total + weight", "legs + 1", "true"
        )
        candidates = distances.withColumn("improved", lit(False)).union(extended_paths)
        best = F.min(struct("total", "legs", "improved")).alias("best")
        distances = materialize(
            candidates.groupBy("node").agg(best).select("node", "best.*")
        )
    return nodes.select("node").join(distances.drop("improved"), "node", "left")

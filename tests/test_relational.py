"""Tests that the skew-safe operators match brute-force results and distribute hot keys across partitions."""

import heapq
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    nullif,
    spark_partition_id,
    when,
    xxhash64,
)

from farelake.relational import graphs
from farelake.relational.intervals import count_overlaps
from farelake.relational.joins import (
    BROADCAST_LIMIT_SETTING,
    join_lookup,
    prefilter_by_keys,
)
from farelake.relational.ordered import (
    WindowAggregate,
    WindowFrame,
    exact_percentiles,
    with_window_aggregates,
)
from farelake.relational.ranking import top_per_key
from farelake.schemas import DOUBLE, LONG, STRING, struct_of
from farelake.session import materialize, settings
from tests import rows
from tests.compare import assert_same_table

ROW_COUNT = 30_000


def table(spark, values, **column_types):
    records = [dict(zip(column_types, row, strict=True)) for row in values]
    return materialize(rows.frame(spark, records, struct_of(**column_types)))


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a null key in a third of its rows, with many shuffle partitions configured."""
    key = when(col("id") % 3 > 0, col("id") % 1000)
    value = nullif(xxhash64("id") % 50, lit(0))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        yield spark.range(ROW_COUNT).select(
            "id", key.alias("key"), value.alias("value")
        )


def largest_task_share(df) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_numpy()
    )
    return np.bincount(partition_ids).max() / len(partition_ids)


def test_window_aggregates_match_native_windows_without_partition_skew(skewed):
    value = col("value")
    ordered_window = Window.partitionBy("key").orderBy("id")
    actual_df = with_window_aggregates(
        skewed,
        ["key"],
        ["id"],
        so_far=WindowAggregate("sum", value, WindowFrame.UP_TO_HERE),
        least_ahead=WindowAggregate("min", value, WindowFrame.FROM_HERE),
        greatest=WindowAggregate("max", value, WindowFrame.WHOLE_GROUP),
    )
    expected_df = skewed.select(
        "*",
        F.sum(value).over(ordered_window).alias("so_far"),
        F.min(value).over(ordered_window.orderBy(desc("id"))).alias("least_ahead"),
        F.max(value).over(Window.partitionBy("key")).alias("greatest"),
    )
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())
    assert largest_task_share(actual_df) < 0.1 < largest_task_share(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, skewed, how):
    lookup_df = table(
        spark, [(key, str(key)) for key in (None, *range(500))], key=LONG, name=STRING
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        salted_df = join_lookup(skewed, lookup_df, ["key"], how)
    renamed_lookup_df = lookup_df.withColumnRenamed("key", "other")
    expected_df = skewed.join(renamed_lookup_df, expr("key <=> other"), how).drop(
        "other"
    )
    assert_same_table(salted_df.toArrow(), expected_df.toArrow())
    assert largest_task_share(salted_df) < 0.1


def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(
    spark, skewed, capsys
):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        for name, expect_broadcast in (("short", True), ("long" * 300, False)):
            join_lookup(
                skewed, table(spark, [(1, name)], key=LONG, name=STRING), ["key"]
            ).explain()
            assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast


def test_top_per_key_returns_highest_ranked_rows(skewed):
    two_key_df = skewed.withColumn("key", col("id") % 2)
    top_df = top_per_key(two_key_df, ["key"], [desc("id")], 2, "rank")
    expected = [
        (0, 1, ROW_COUNT - 2),
        (0, 2, ROW_COUNT - 4),
        (1, 1, ROW_COUNT - 1),
        (1, 2, ROW_COUNT - 3),
    ]
    assert rows.values(top_df, "key", "rank", "id") == expected


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(5)
    groups = {
        "large": [
            rng.choice([rng.random(), 0.5, math.inf, -math.inf]) for _ in range(3000)
        ],
        "pair": [2.0, 1.0, None],
        None: [7.0],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    actual = exact_percentiles(
        table(spark, pairs, key=STRING, value=DOUBLE),
        ["key"],
        "value",
        {"p30": 30, "p95": 95},
    ).collect()
    assert len(actual) == len(groups)
    for key, *percentiles in actual:
        sorted_values = sorted(value for value in groups[key] if value is not None)
        assert percentiles == [
            sorted_values[math.ceil(len(sorted_values) * p / 100) - 1] for p in (30, 95)
        ]


def test_overlap_counts_match_brute_force(spark):
    rng = random.Random(7)

    def make_intervals(min_length: int) -> list[tuple]:
        starts = enumerate(rng.choices(range(60), k=300))
        return [
            (n, rng.choice("aaab"), start, start + rng.randint(min_length, 5))
            for n, start in starts
        ]

    left_intervals = make_intervals(min_length=-2)
    right_intervals = make_intervals(min_length=0)
    column_types = {"id": LONG, "key": STRING, "first": LONG, "last": LONG}
    interval_dfs = [
        table(spark, intervals, **column_types)
        for intervals in (left_intervals, right_intervals)
    ]
    assert dict(count_overlaps(*interval_dfs, ["key"], "id").collect()) == {
        interval_id: sum(
            k == key and max(start, a) <= min(end, b) for _, k, a, b in right_intervals
        )
        for interval_id, key, start, end in left_intervals
    }


@pytest.fixture(scope="module")
def weights() -> dict[tuple[int, int], int]:
    """Return edge weights for a graph with a hub, self-loops, sink nodes (30 to 34) and an isolated 2-cycle."""
    rng = random.Random(11)
    random_edges = [
        (rng.choice([0, rng.randrange(30)]), rng.randrange(35)) for _ in range(120)
    ]
    fixed_edges = [(node, node + 1) for node in range(30)] + [
        (1, sink) for sink in range(30, 35)
    ]
    return {
        edge: rng.randint(1, 9)
        for edge in (*random_edges, *fixed_edges, (3, 3), (35, 36), (36, 35))
    }


@pytest.fixture
def edges(spark, weights):
    edge_rows = [(*edge, weight) for edge, weight in weights.items()]
    return table(spark, edge_rows, node=LONG, target=LONG, weight=LONG)


def test_page_rank_matches_linear_system_solution(edges, weights):
    num_nodes = 37
    adjacency = np.zeros((num_nodes, num_nodes))
    for edge, weight in weights.items():
        adjacency[edge] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transitions = adjacency / adjacency.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )

    scores = [
        score for _, score in rows.values(graphs.page_rank(edges), "node", "score")
    ]
    assert scores == pytest.approx(expected, rel=5e-4)
    assert sum(scores) == pytest.approx(1)


def test_shortest_paths_match_dijkstra(spark, edges, weights):
    expected, queue = {}, [(0, 0, 2)]
    while queue:
        distance, hops, node = heapq.heappop(queue)
        if node not in expected:
            expected[node] = (distance, hops)
            for (source, target), weight in weights.items():
                if source == node:
                    heapq.heappush(queue, (distance + weight, hops + 1, target))

    nodes_df = materialize(graphs.node_weights(edges))
    origin_df = table(spark, [(2,)], node=LONG)
    actual = rows.values(
        graphs.shortest_paths(edges, nodes_df, origin_df), "node", "total", "legs"
    )
    assert actual == [(node, *expected.get(node, (None, None))) for node in range(37)]


def test_connected_components_handle_long_chains_and_cycles(spark):
    chain = [(node, node + 1) for node in range(100)] + [(100, None)]
    cycle = [(200 + step, 200 + (step + 1) % 37) for step in range(37)] + [(150, 230)]
    edges_df = table(spark, [*chain, *cycle, (300, None)], node=LONG, target=LONG)
    sizes_df = graphs.connected_components(edges_df).groupBy("component").count()
    assert rows.values(sizes_df, "component", "count") == [
        (100, 101),
        (200, 38),
        (300, 1),
    ]


def test_iterations_do_not_inflate_plan_size_estimate(spark, capsys):
    """A size estimate that compounds across iterations stalls query planning for long chains."""
    chain_df = spark.range(60).selectExpr("id AS node", "nullif(id + 1, 60) AS target")
    graphs.connected_components(chain_df).explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out)


@pytest.mark.parametrize(
    ("bytes_per_key", "most_others"), [(47, 5), (2, 600), (0.5, 200_000)]
)
def test_prefilter_bounds_false_positives_when_key_hashes_exceed_broadcast_limit(
    spark, bytes_per_key, most_others
):
    df = spark.range(220_000).selectExpr("nullif(string(id), '0') AS key")
    keys_df = spark.range(20_000).selectExpr("nullif(string(id * 11), '0') AS key")
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(int(20_000 * bytes_per_key))}):
        filtered_df = prefilter_by_keys(df, keys_df, "key")
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() <= 20_000 + most_others

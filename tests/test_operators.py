"""Compare the generic operators with brute-force results, using thresholds low enough to cover all hot-key paths."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations, pairwise
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from saldera.operators import joins
from saldera.operators.graphs import (
    compute_connected_components,
    resolve_roots,
    compute_strongly_connected_components,
)
from saldera.operators.hot_keys import detect_hot_keys
from saldera.operators.joins import (
    broadcast_if_small,
    lookup_join,
    salted_join,
    tiled_join,
)
from saldera.operators.medians import lower_median
from saldera.operators.similarity import find_similar_sets
from saldera.operators.subset_sums import find_smallest_subsets
from saldera.session import overriding, create_small_dataframe
from tests.support import FORCE_SLICING_CONF, get_physical_plan, rows

NO_SKEW_OPTIMIZATION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def largest_task_share(df):
    """Return the fraction of rows produced by the largest task in the DataFrame's final stage."""
    rows_per_task = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def find_reachable_nodes(edges):
    """Map each node to the set of nodes reachable from it, including itself."""
    reachable = {node: {node} for edge in edges for node in edge}
    while any(not reachable[target] <= reachable[source] for source, target in edges):
        for source, target in edges:
            reachable[source] |= reachable[target]
    return reachable


@pytest.fixture
def skewed(spark):
    """Yield (key, position, value) rows as a list and a DataFrame. About half have a null key."""
    rng = Random(3)
    data = [
        (rng.choice([None, rng.randrange(40)]), position, rng.randint(-5, 9))
        for position in range(600)
    ]
    with overriding(spark, {**FORCE_SLICING_CONF, "spark.sql.shuffle.partitions": "8"}):
        yield data, create_small_dataframe(
            spark, rng.sample(data, len(data)), "key int, position int, value int"
        )


def test_detect_hot_keys_flags_only_large_groups(spark, skewed):
    _, df = skewed
    assert rows(df.filter(detect_hot_keys(df, ["key"])).select("key").distinct()) == [
        (None,)
    ]
    assert detect_hot_keys(df, ["position"]) is None


def test_detects_hot_keys_from_estimated_counts(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(-1).alias("key")
    )
    assert rows(df.filter(detect_hot_keys(df, ["key"])).distinct()) == [(-1,)]


def test_lower_median(skewed):
    data, df = skewed
    expected = {
        key: median_low(value for row_key, _, value in data if row_key == key)
        for key, _, _ in data
    }
    assert dict(rows(lower_median(df, ["key"], "value", "median"))) == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiled_join_matches_plain_join_and_distributes_hot_key(spark, how):
    common_rows = [(2, 0), (None, 0), *[(4, 0)] * 30]
    left_df = create_small_dataframe(
        spark, [*((1, n // 2) for n in range(90)), (3, 0), *common_rows], "k int, a int"
    )
    right_df = create_small_dataframe(
        spark, [*((1, n) for n in range(60)), *common_rows], "k int, b int"
    )
    with overriding(spark, {"spark.sql.shuffle.partitions": "8"}):
        joined_df = tiled_join(left_df, right_df, ["k"], how, tile_side=5)
        assert rows(joined_df) == rows(left_df.join(right_df, "k", how))
        assert largest_task_share(joined_df) < 0.4


def test_only_small_tables_are_broadcast(spark):
    large_df = spark.range(10**9)
    small_df = spark.range(10)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_physical_plan(
            large_df.join(broadcast_if_small(small_df), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            large_df.join(broadcast_if_small(large_df), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(large_df, large_df.groupBy("id").count(), ["id"])
        )


def test_lookup_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(0, 300_000, 1, 16).select(
        F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(0).alias("key")
    )
    lookup_df = (
        spark.range(2_000_000).groupBy((F.col("id") % 1000).alias("key")).count()
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, skew_join_conf):
        assert (
            largest_task_share(
                lookup_join(
                    skewed_df.withColumn("weight", F.rand(1)),
                    lookup_df,
                    ["key"],
                    "left",
                )
            )
            < 0.25
        )


def test_salted_join_matches_plain_join_and_distributes_hot_key_without_aqe(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    join_key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 101 > 0, F.col("id"))
    skewed_df = spark.range(4000).select(join_key.alias("key"), "id")
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id")
    with overriding(
        spark, {**NO_SKEW_OPTIMIZATION_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        salted_df = salted_join(skewed_df, lookup_df, ["key"])
        unsalted_df = skewed_df.join(lookup_df, "key")
        assert salted_df.columns == unsalted_df.columns and rows(salted_df) == rows(
            unsalted_df
        )
        assert (
            largest_task_share(salted_df) < 0.2
            and largest_task_share(unsalted_df) > 0.5
        )
        assert salted_join(skewed_df.limit(0), lookup_df, ["key"]).isEmpty()


def test_graph_operators_handle_high_degree_node_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    star_edges = [(leaf, 50) for leaf in range(40)]
    edges_df = create_small_dataframe(
        spark, [*star_edges, (50, 60), (60, 0), (70, 71)], "src int, dst int"
    )
    assert sorted(
        Counter(rows(compute_connected_components(edges_df), "component")).values()
    ) == [2, 42]
    scc_df = compute_strongly_connected_components(
        edges_df.withColumn("graph", F.lit(1)), task_edges=2
    )
    assert rows(scc_df, "node", "component", "size") == [
        (0, 0, 3),
        (50, 0, 3),
        (60, 0, 3),
    ]
    links_df = create_small_dataframe(
        spark, [*star_edges, (50, 60)], "node int, target int"
    ).selectExpr("*", "target = 60 AS is_root")
    assert rows(resolve_roots(links_df)) == [
        *((leaf, 60, 2) for leaf in range(40)),
        (50, 60, 1),
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(5)
    edges = [*pairwise(range(120)), *((300, leaf) for leaf in range(200, 260))]
    edges += [tuple(rng.sample(range(400, 480), 2)) for _ in range(45)]
    actual = defaultdict(set)
    for node, component in compute_connected_components(
        create_small_dataframe(spark, edges, "src int, dst int")
    ).collect():
        actual[component].add(node)
    expected = find_reachable_nodes(
        [*edges, *(edge[::-1] for edge in reversed(edges))]
    ).values()
    assert set(map(frozenset, actual.values())) == set(map(frozenset, expected))


def test_resolve_roots_follows_chains_and_drops_cycles_and_dangling_links(spark):
    chain = [(node, node - 1, node == 1) for node in range(1, 38)]
    rootless_links = [
        (50, 51, False),
        (51, 52, False),
        (52, 50, False),
        (53, 50, False),
        (60, 61, False),
        (62, 60, False),
    ]
    links_df = create_small_dataframe(
        spark, chain + rootless_links, "node int, target int, is_root boolean"
    )
    assert rows(resolve_roots(links_df)) == [(node, 0, node) for node in range(1, 38)]


@pytest.mark.parametrize("task_edges", [1000, 12], ids=["in_one_task", "across_tasks"])
def test_strongly_connected_components(spark, task_edges):
    rng = Random(8)
    graphs = {
        "ring": [*pairwise(range(20)), (19, 0), (19, 30), (30, 31), (31, 30)],
        "random": [tuple(rng.sample(range(24), 2)) for _ in range(36)],
        "acyclic": [(0, 1), (1, 2), (0, 2)],
    }
    expected = []
    for graph, edges in graphs.items():
        reachable = find_reachable_nodes(edges)
        scc_by_node = {
            node: [target for target in targets if node in reachable[target]]
            for node, targets in reachable.items()
        }
        expected += [
            (graph, node, min(scc), len(scc))
            for node, scc in scc_by_node.items()
            if len(scc) > 1
        ]
    edge_rows = [(graph, *edge) for graph, edges in graphs.items() for edge in edges]
    actual_df = compute_strongly_connected_components(
        create_small_dataframe(spark, edge_rows, "graph string, src int, dst int"),
        task_edges,
    )
    assert rows(actual_df) == sorted(expected)


@pytest.mark.parametrize(
    ("threshold", "pairs_per_entry"), [("0.75", 30), ("0.75", 0), ("0.5", 1)]
)
def test_find_similar_sets_matches_brute_force_jaccard(
    spark, threshold, pairs_per_entry
):
    rng = Random(2)
    token_sets = {
        set_id: set(rng.sample("abcdefghijklm", rng.randint(0, 12)))
        for set_id in range(150)
    }
    expected = [
        (left_id, right_id, len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(token_sets.items(), 2)
        if left and len(left & right) >= len(left | right) * Decimal(threshold)
    ]
    df = create_small_dataframe(
        spark,
        enumerate(map(sorted, token_sets.values())),
        "id int, tokens array<string>",
    )
    assert rows(find_similar_sets(df, Decimal(threshold), pairs_per_entry)) == expected


@pytest.mark.parametrize(
    ("strip_lots", "share_work"),
    [(1000, 10**6), (1000, 300), (40, 10**6)],
    ids=["one_strip", "shared_out", "many_strips"],
)
def test_find_smallest_subsets_matches_brute_force(spark, strip_lots, share_work):
    rng = Random(4)
    amounts = (rng.choice([1, 7, 40]) * rng.randint(1, 6) for _ in range(60))
    items = [(rng.choice("ab"), rng.randrange(-9, 12), amount) for amount in amounts]
    items += items[:10]
    targets = [
        (rng.choice("abc"), rng.randrange(-9, 25), rng.randint(1, 300))
        for _ in range(1500)
    ]
    expected = {}
    for group, day, amount in targets:
        candidates = sorted(
            (value, item_day)
            for item_group, item_day, value in items
            if item_group == group and 0 <= day - item_day <= 9
        )
        for set_size in (3, 2, 1):
            if matches := [
                subset
                for subset in combinations(candidates, set_size)
                if sum(value for value, _ in subset) == amount
            ]:
                expected[group, day, amount] = (
                    set_size,
                    len(matches),
                    len(matches) == 1 and set(matches[0]),
                )

    input_dfs = (
        create_small_dataframe(spark, data, "group string, day int, amount bigint")
        for data in (targets, items)
    )
    actual = find_smallest_subsets(
        *input_dfs, max_age=9, strip_lots=strip_lots, share_work=share_work
    ).collect()
    assert len(actual) == len(expected)
    assert {
        row[:3]: (row.set_size, row.set_count, row.set_count == 1 and set(row.parts))
        for row in actual
    } == expected

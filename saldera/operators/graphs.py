"""Connected components and root resolution for graphs represented as edge DataFrames.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation after executor loss
to one iteration. Label lookups use skew-tolerant joins to spread the edges of high-degree nodes across tasks.
"""

from functools import reduce
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldera.operators import small_graphs
from saldera.operators.joins import lookup_join, salted_join
from saldera.storage.scratch import materialize

# Pickle the helper module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(small_graphs)

# Maximum number of edges for cycle detection within a single task.
MAX_EDGES_PER_TASK = 200_000


def compute_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node linked to another by undirected edges (``src``, ``dst``).

    Each component is identified by one of its nodes. Every iteration contracts each node into the lowest-ranked node
    among itself and its neighbours. Ranks are re-randomised each time, so even a long path shrinks by a constant
    fraction per iteration (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    for seed in count():
        canonical = edges.select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        edges = materialize(canonical.filter(F.col("src") != F.col("dst")).distinct())
        if mappings and edges.isEmpty():
            break
        # Rank by node ID first, so the star graphs that callers build around a minimum node collapse in one iteration.
        min_rank = (
            F.least(_node_rank("src", seed), _node_rank("dst", seed))
            if seed
            else F.struct(F.col("src").alias("node"))
        )
        endpoints = edges.select(
            F.explode(F.array("src", "dst")).alias("node"), min_rank.alias("lower")
        )
        mappings.append(
            materialize(
                endpoints.groupBy("node").agg(F.min("lower")["node"].alias("component"))
            )
        )
        contracted = salted_join(edges, mappings[-1].toDF("src", "new_src"), ["src"])
        contracted = salted_join(
            contracted, mappings[-1].toDF("dst", "new_dst"), ["dst"], counted=edges
        )
        edges = contracted.select("new_src", "new_dst").toDF("src", "dst")

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = lookup_join(
            earlier, later.toDF("component", "final"), ["component"], "left"
        )
        return joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )

    return reduce(compose_mappings, reversed(mappings))


def resolve_roots(links: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for each node whose chain of links ends in a root.

    ``links`` has one row per ``node``, with its ``target`` and an ``is_root`` flag for that target. Dangling and cyclic
    chains are dropped. Pointer jumping doubles the distance covered in each iteration. The loop stops once an iteration
    resolves no nodes, because any longer chain would pass through a node at the distance just checked.
    """
    state = materialize(
        links.select(
            "node", "target", "is_root", F.lit(1).cast("bigint").alias("depth")
        )
    )
    for iteration in count():
        is_root = F.col("is_root")
        if (
            state.filter(~is_root).isEmpty()
            or state.filter(is_root & (F.col("depth") > 2**iteration // 2)).isEmpty()
        ):
            break
        next_hops = state.toDF("target", "next_target", "next_is_root", "next_depth")
        advanced = salted_join(state.filter(~is_root), next_hops, ["target"])
        advanced = advanced.select(
            "node", "next_target", "next_is_root", F.col("depth") + F.col("next_depth")
        )
        state = materialize(state.filter(is_root).union(advanced))
    return state.filter("is_root").select(
        "node", F.col("target").alias("root"), "depth"
    )


def compute_strongly_connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``graph``, ``node``, ``component`` and ``size`` for each node on a cycle.

    ``edges`` has columns ``graph``, ``src`` and ``dst``. A component is a maximal set of two or more mutually reachable
    nodes, identified by its smallest node. Edges are partitioned into zones (subgraphs that no component crosses),
    initially one per graph. A zone with at most ``task_edges`` edges is processed in a single task. In larger zones,
    each node is labelled with its lowest-ranked upstream and downstream nodes. If the labels match, the node belongs to
    that label's component. The remaining nodes are split into smaller zones by label pair.
    """
    zone_keys = ["graph", "zone"]
    schema = (
        edges.select("graph", "src", "dst").toDF("graph", "node", "component").schema
    )
    edges = materialize(edges.select("graph", "src", "dst").distinct()).withColumn(
        "zone", F.lit(0)
    )
    results = []
    for seed in count():
        oversized = materialize(
            edges.groupBy(*zone_keys).count().filter(F.col("count") > task_edges)
        )
        small_zone_edges = edges.join(oversized, zone_keys, "left_anti")
        results.append(
            small_zone_edges.groupBy(*zone_keys).applyInArrow(
                small_graphs.strong_components, schema
            )
        )
        if oversized.isEmpty():
            break
        large_zone_edges = materialize(
            _trim_sources_and_sinks(
                edges.join(oversized, zone_keys, "left_semi").drop("zone")
            )
        )
        labels = _propagate_min_labels(large_zone_edges, seed)
        is_resolved = F.col("upstream") == F.col("downstream")
        results.append(labels.filter(is_resolved).select("graph", "node", "upstream"))
        # Hash collisions between label pairs are harmless: the colliding zones are processed together.
        zones = labels.filter(~is_resolved).select(
            "graph", "node", F.xxhash64("upstream", "downstream")
        )
        with_src_zone = lookup_join(
            large_zone_edges, zones.toDF("graph", "src", "zone"), ["graph", "src"]
        )
        edges = materialize(
            lookup_join(
                with_src_zone,
                zones.toDF("graph", "dst", "zone"),
                [*zone_keys, "dst"],
                "left_semi",
            )
        )

    members = materialize(reduce(DataFrame.union, results))
    sizes = members.groupBy("graph", "component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    components = lookup_join(
        members, sizes.filter(F.col("size") > 1), ["graph", "component"]
    )
    return components.select(
        "graph", "node", F.col("smallest").alias("component"), "size"
    )


def _node_rank(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node_col).alias("rank"), F.col(node_col).alias("node")
    )


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edges or whose destination has no outgoing edges."""
    non_sources = edges.select("graph", F.col("dst").alias("src")).distinct()
    non_sinks = edges.select("graph", F.col("src").alias("dst")).distinct()
    return lookup_join(
        lookup_join(edges, non_sources, ["graph", "src"], "left_semi"),
        non_sinks,
        ["graph", "dst"],
        "left_semi",
    )


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return the lowest-ranked node ``upstream`` and ``downstream`` of each node, including the node itself.

    Labels propagate one hop per iteration in both directions. After sending its own label, a node with in-degree 1 only
    relays its predecessor's, so its outgoing edges are rewired to that predecessor. This halves long paths in every
    iteration.
    """
    keys = ["graph", "forward"]
    links = edges.select("graph", F.lit(True).alias("forward"), "src", "dst").union(
        edges.select("graph", F.lit(False), "dst", "src")
    )
    nodes = links.select(
        *keys, F.explode(F.array("src", "dst")).alias("node")
    ).distinct()
    labels = materialize(nodes.withColumn("label", _node_rank("node", seed)))
    while True:
        src_labels = labels.withColumnRenamed("node", "src")
        messages = salted_join(links, src_labels, [*keys, "src"]).select(
            *keys, "dst", "label"
        )
        current_labels = labels.select(
            *keys, "node", "label", F.col("label").alias("own")
        )
        grouped = current_labels.union(messages.select("*", F.lit(None))).groupBy(
            *keys, "node"
        )
        labels = materialize(
            grouped.agg(
                F.min("label").alias("label"),
                (F.min("label") < F.min("own")).alias("fell"),
            )
        )
        if labels.filter("fell").isEmpty():
            break
        incoming = (
            links.groupBy(*keys, "dst")
            .agg(F.min("src"), F.count("*"))
            .toDF(*keys, "src", "feeder", "feeders")
        )
        rewired = lookup_join(
            links, incoming.filter(F.col("feeders") == 1), [*keys, "src"], "left"
        )
        links = materialize(
            rewired.select(
                *keys, F.coalesce("feeder", "src").alias("src"), "dst"
            ).distinct()
        )
    return labels.groupBy("graph", "node").agg(
        F.min(F.when(F.col("forward"), F.col("label.node"))).alias("upstream"),
        F.min(F.when(~F.col("forward"), F.col("label.node"))).alias("downstream"),
    )

"""Reachability and component algorithms for graphs given as `src`, `dst` edges of string nodes.

Every loop runs to convergence, with no limit on path length, and materializes each iteration so
that losing an executor costs only the tasks it was running. An iteration's output is deleted as
soon as the next one is materialized.
"""

import itertools
from collections.abc import Iterator
from contextlib import closing
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.plans.frames import to_struct_array, constant_rows, union_all
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
    run_concurrently,
)

# Keep trimming while an iteration retains less than this fraction of the edges.
_WORTHWHILE_TRIM = 0.8
# No convergence after this many iterations indicates a high-diameter graph that needs shortcuts.
_PASSES_BEFORE_BYPASSES = 12
_HASH_DIGITS = 8


def distances_to(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the shortest hop count from each node to each reachable `target` (0 to itself).

    Distances propagate backwards from the targets, which avoids computing all pairs. After a node
    receives a neighbour's distances, its edge is extended past that neighbour (pointer jumping), so
    a chain of n edges takes about log2(n) iterations. Returns `node`, `target` and `hops`.
    """
    jumps = materialize(
        _simplify_edges(edges).withColumn("length", F.lit(1).cast("long"))
    )
    distances = materialize(
        targets.distinct().select(
            F.col("target").alias("node"), "target", F.lit(0).alias("hops")
        )
    )
    for _ in range(_PASSES_BEFORE_BYPASSES):
        stale = distances, jumps
        (distances, update_count), (jumps, jump_count) = run_concurrently(
            edges.sparkSession,
            [partial(_relaxed, distances, jumps), partial(_extended, jumps)],
        )
        release(*stale)
        if not (update_count and jump_count):
            break
    else:
        with closing(_iter_shortcut_graphs(_simplify_edges(edges))) as shortcut_graphs:
            while update_count:
                stale, (distances, update_count) = distances, _relaxed(
                    distances, next(shortcut_graphs)
                )
                release(stale)
    release(jumps)
    return distances.select("node", "target", F.col("hops").cast("int"))


def distances_between(
    edges: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute the minimum `hops` from each source `node` to each reachable `target`.

    The search starts from the smaller of the two sets, so the number of intermediate pairs is
    bounded by that set's size times the node count, regardless of the other set's size.
    """
    sources, n_sources = materialize_with_count(sources.distinct())
    targets, n_targets = materialize_with_count(targets.distinct())
    if n_targets < n_sources:
        return skew_aware_join(
            distances_to(edges, targets), sources, ["node"], "semi", spread_by="target"
        )
    distances = distances_to(_reverse_edges(edges), sources.toDF("target")).toDF(
        "target", "node", "hops"
    )
    return skew_aware_join(distances, targets, ["target"], "semi", spread_by="node")


def _relaxed(known: DataFrame, jumps: DataFrame) -> tuple[DataFrame, int]:
    """Run one edge relaxation step; return the distances and how many are new or shorter."""
    dst_distances = known.select(F.col("node").alias("dst"), "target", "hops")
    candidates = skew_aware_join(
        jumps, dst_distances, ["dst"], "inner", spread_by="src"
    )
    distances, metrics = materialize_with_metrics(
        known.selectExpr("node", "target", "hops", "hops AS former")
        .union(candidates.selectExpr("src", "target", "hops + length", "NULL"))
        .groupBy("node", "target")
        .agg(F.min("hops").alias("hops"), F.min("former").alias("former")),
        improvements=F.count_if(~F.equal_null(F.col("hops"), F.col("former"))),
    )
    return distances, metrics["improvements"]


def _extended(jumps: DataFrame) -> tuple[DataFrame, int]:
    """Run one pointer jumping step; return the extended edges and their count.

    Edges are not extended past a hub, which would cross join its incoming and outgoing edges.
    """
    hubs = _compute_degrees(jumps).filter(_is_hub(growth=2))
    self_loops = hubs.selectExpr("node AS src", "node AS dst", "0 AS length")
    next_edges = skew_aware_join(
        jumps, self_loops.select("src"), ["src"], "anti", spread_by="dst"
    ).union(self_loops)
    return materialize_with_count(_extend_edges(jumps, next_edges, "inner"))


def _iter_shortcut_graphs(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield the graph with progressively more and longer shortcut edges, preserving distances.

    Each step contracts some nodes in a working copy and adds the resulting shortcuts to the graph.
    """
    edges = contracted = edges.select(
        "src", "dst", F.lit(1).cast("long").alias("length")
    )
    try:
        for seed in itertools.count():
            stale = contracted, edges
            contracted = _contract_independent_nodes(contracted, seed)
            edges = materialize(_keep_shortest_edges(edges.union(contracted)))
            release(*stale)
            yield edges
    finally:
        release(contracted, edges)


def _contract_independent_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Contract an independent set: the non-hub nodes that hash higher than all their neighbours."""
    src_hash_is_higher = F.xxhash64("src", F.lit(seed)) > F.xxhash64("dst", F.lit(seed))
    excluded = edges.select(
        F.when(src_hash_is_higher, F.col("dst")).otherwise(F.col("src")).alias("node")
    )
    independent_set = materialize(
        _compute_degrees(edges)
        .filter(~_is_hub(growth=4))
        .join(excluded.distinct(), "node", "anti")
        .select(F.col("node").alias("src"))
    )
    next_edges = skew_aware_join(
        edges, independent_set, ["src"], "semi", spread_by="dst"
    )
    retained_edges = skew_aware_join(
        edges, independent_set, ["src"], "anti", spread_by="dst"
    )
    contracted = materialize(_extend_edges(retained_edges, next_edges, "left"))
    release(independent_set)
    return contracted


def _extend_edges(edges: DataFrame, next_edges: DataFrame, how: str) -> DataFrame:
    """Extend each edge by the `next_edges` leaving its `dst`; a left join keeps unmatched edges."""
    joined = skew_aware_join(
        edges,
        next_edges.toDF("dst", "beyond", "further"),
        ["dst"],
        how,
        spread_by="src",
    )
    return _keep_shortest_edges(
        joined.selectExpr(
            "src",
            "coalesce(beyond, dst) AS dst",
            "length + coalesce(further, 0) AS length",
        )
    )


def _keep_shortest_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.min("length").alias("length"))
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    src, dst = F.col("src"), F.col("dst")
    return edges.select(
        F.inline(to_struct_array([{"src": src, "dst": dst}, {"src": dst, "dst": src}]))
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "node"))
    return endpoints.groupBy("node").agg(
        F.count_if(F.col("end") == 0).alias("outgoing"),
        F.count_if(F.col("end") == 1).alias("incoming"),
    )


def _is_hub(growth: int) -> Column:
    """Test whether contracting a node would multiply its edge count by more than `growth`."""
    in_degree = F.col("incoming")
    out_degree = F.col("outgoing")
    return in_degree.cast("double") * out_degree > growth * (in_degree + out_degree)


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute weakly connected components. Returns `node` and an opaque `component` ID.

    Each node is first merged into its smallest neighbour. This resolves pairs and stars, usually
    most of the graph, so label propagation runs only on the remainder.
    """
    simple_edges = materialize(_simplify_edges(edges))
    leaders = materialize(
        _symmetrize_edges(simple_edges)
        .groupBy(F.col("src").alias("node"))
        .agg(F.min(F.least("src", "dst")).alias("leader"))
    )
    leader_edges = join_edge_endpoints(simple_edges, leaders, "leader").select(
        "src_leader", "dst_leader"
    )
    remaining = materialize(
        _simplify_edges(
            _symmetrize_edges(_add_hash_prefix(leader_edges.toDF("src", "dst")))
        )
    )
    labels = _propagate_min_labels(remaining, undirected=True).select(
        _strip_hash_prefix("node").alias("leader"), _strip_hash_prefix("label")
    )
    release(simple_edges, remaining)
    return skew_aware_join(leaders, labels, ["leader"], spread_by="node").select(
        "node", F.coalesce("label", "leader").alias("component")
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Compute strongly connected components. Returns `node` and an opaque `component` ID.

    Each node is labelled with its minimum upstream and downstream nodes. If the two match, they
    identify its component. An edge between different label pairs cannot be on a cycle and is
    dropped. Nodes that are not on a cycle are either omitted or returned as singleton components.
    """
    components = [
        constant_rows(edges.sparkSession, [], "node string, component string")
    ]
    remaining, edge_count = _trim_sources_and_sinks(
        _simplify_edges(_add_hash_prefix(edges))
    )
    while edge_count:
        labels = materialize(_propagate_labels_bidirectionally(remaining))
        is_resolved = F.col("upstream") == F.col("downstream")
        members = labels.filter(is_resolved).select(
            _strip_hash_prefix("node"), "upstream"
        )
        components.append(materialize(members.toDF("node", "component")))
        unresolved = labels.filter(~is_resolved).select(
            "node", F.struct("upstream", "downstream")
        )
        labelled_edges = join_edge_endpoints(
            remaining, unresolved.toDF("node", "mark"), "mark"
        )
        stale = remaining, labels
        remaining, edge_count = _trim_sources_and_sinks(
            labelled_edges.filter(F.col("src_mark") == F.col("dst_mark"))
        )
        release(*stale)
    return union_all(components)


def join_edge_endpoints(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Inner join `nodes` to both endpoints of each edge, adding `src_<column>`, `dst_<column>`."""
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        lookup_df = nodes.select(
            F.col("node").alias(endpoint), F.col(column).alias(f"{endpoint}_{column}")
        )
        edges = skew_aware_join(
            edges, lookup_df, [endpoint], "inner", spread_by=other_endpoint
        )
    return edges


def _add_hash_prefix(edges: DataFrame) -> DataFrame:
    """Prefix each node ID with its hash, so that ID ordering cannot slow label propagation."""
    return edges.filter(F.col("src") != F.col("dst")).select(
        *(
            F.concat(
                F.lpad(F.hex(F.xxhash64(endpoint)), _HASH_DIGITS, "0"), endpoint
            ).alias(endpoint)
            for endpoint in ("src", "dst")
        )
    )


def _strip_hash_prefix(name: str) -> Column:
    return F.substr(name, F.lit(_HASH_DIGITS + 1)).alias(name)


def _trim_sources_and_sinks(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop edges incident to source or sink nodes; return the remaining edges and their count."""
    edges, edge_count = materialize_with_count(edges.select("src", "dst"))
    previous_count = float("inf")
    while 0 < edge_count < _WORTHWHILE_TRIM * previous_count:
        stale, previous_count = edges, edge_count
        internal_nodes = _compute_degrees(edges).filter(
            (F.col("incoming") > 0) & (F.col("outgoing") > 0)
        )
        edges, edge_count = materialize_with_count(
            join_edge_endpoints(edges, internal_nodes, "outgoing").select("src", "dst")
        )
        release(stale)
    return edges, edge_count


def _propagate_labels_bidirectionally(edges: DataFrame) -> DataFrame:
    """Label the graph and its reverse in a single run, using an ID prefix to keep them separate."""

    def add_prefix(graph: DataFrame, prefix: str) -> DataFrame:
        return graph.select(
            *(
                F.concat(F.lit(prefix), endpoint).alias(endpoint)
                for endpoint in ("src", "dst")
            )
        )

    labels = _propagate_min_labels(
        add_prefix(edges, ">").union(add_prefix(_reverse_edges(edges), "<"))
    )
    is_forward = F.col("node").startswith(">")
    label = F.substr("label", F.lit(2))
    return labels.groupBy(F.substr("node", F.lit(2)).alias("node")).agg(
        F.min(F.when(is_forward, label)).alias("upstream"),
        F.min(F.when(~is_forward, label)).alias("downstream"),
    )


def _propagate_min_labels(edges: DataFrame, undirected: bool = False) -> DataFrame:
    """Label each node with the minimum node ID that can reach it, including its own.

    Labels propagate along edges, and each node also takes its label's label (pointer jumping) to
    shorten long paths. In an undirected graph, an improved label is also sent to the node named by
    the previous label, so whole groups merge at once. That is not valid in a directed graph, which
    instead gets progressively longer shortcut edges if convergence is slow.
    """
    labels = materialize(
        _aggregate_min_labels(
            _select_label_candidates(edges, "dst", "dst", held=True),
            _select_label_candidates(edges, "src", "src", held=True),
            _select_label_candidates(edges, "dst", "src"),
        )
    )
    is_improved = F.col("label") < F.col("former")
    shortcut_graphs = _iter_shortcut_graphs(edges)
    for iteration in itertools.count(1):
        updates = labels.filter(is_improved)
        propagated = skew_aware_join(
            edges,
            updates.withColumnRenamed("node", "src"),
            ["src"],
            "inner",
            spread_by="dst",
        )
        label_lookup = labels.select(
            F.col("node").alias("label"), F.col("label").alias("shortcut")
        )
        shortcuts = skew_aware_join(
            labels, label_lookup, ["label"], "inner", spread_by="node"
        )
        candidates = [
            _select_label_candidates(labels, "node", "label", held=True),
            _select_label_candidates(propagated, "dst", "label"),
            _select_label_candidates(shortcuts, "node", "shortcut"),
        ]
        if undirected:
            candidates.append(_select_label_candidates(updates, "former", "label"))
        stale = labels
        labels, metrics = materialize_with_metrics(
            _aggregate_min_labels(*candidates), changes=F.count_if(is_improved)
        )
        release(stale)
        if not metrics["changes"]:
            shortcut_graphs.close()
            return labels.select("node", "label")
        if iteration >= _PASSES_BEFORE_BYPASSES and not undirected:
            edges = next(shortcut_graphs)


def _select_label_candidates(
    df: DataFrame, node_col: str, label_col: str, held: bool = False
) -> DataFrame:
    return df.selectExpr(
        f"{node_col} AS node", f"{label_col} AS label", f"{held} AS held"
    )


def _aggregate_min_labels(*candidates: DataFrame) -> DataFrame:
    return (
        union_all(candidates)
        .groupBy("node")
        .agg(
            F.expr("min(label) AS label"),
            F.expr("min(label) FILTER (WHERE held) AS former"),
        )
    )

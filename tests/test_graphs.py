"""Test graph and hierarchy traversals against brute force on random graphs, chains, cycles and hubs."""

import random
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.builders import build_df, tuples
from tickmark.operators.access.roles import find_inherited_privilege
from tickmark.plans import graphs
from tickmark.plans.frames import constant_rows
from tickmark.plans.graphs import (
    connected_components,
    distances_to,
    strongly_connected_components,
)
from tickmark.plans.hierarchy import (
    find_nearest_eligible_ancestor,
    sum_descendant_weights,
)
from tickmark.plans.staging import new_staging_path, staging_scope


def chain_edges(
    prefix: str, length: int, closed: bool = False
) -> list[tuple[str, str]]:
    num_edges = length if closed else length - 1
    return [
        (f"{prefix}{n:04d}", f"{prefix}{(n + 1) % length:04d}")
        for n in range(num_edges)
    ]


def random_edges(prefix: str, num_nodes: int, edges: int) -> list[tuple[str, str]]:
    randrange = random.Random(prefix).randrange
    return [
        (f"{prefix}{randrange(num_nodes)}", f"{prefix}{randrange(num_nodes)}")
        for _ in range(edges)
    ]


def linked_cycle_edges(count: int) -> list[tuple[str, str]]:
    cycle_edges = [
        edge for n in range(count) for edge in chain_edges(f"ring{n}-", 3, closed=True)
    ]
    return cycle_edges + [
        (f"ring{n}-0000", f"ring{n + 1}-0001") for n in range(count - 1)
    ]


def linked_triangle_edges(count: int) -> list[tuple[str, str]]:
    back_edges = [
        (f"corner{n + 2:04d}", f"corner{n:04d}") for n in range(0, 2 * count, 2)
    ]
    return chain_edges("corner", 2 * count + 1) + back_edges


EDGE_SCHEMA = "src string, dst string"
HUB_EDGES = [(f"in{n}", "hub") for n in range(40)] + [
    ("hub", f"out{n}") for n in range(40)
]
GRAPHS = {
    "long": chain_edges("path", 300)
    + chain_edges("circle", 130, closed=True)
    + chain_edges("even", 8, closed=True),
    "thin": linked_triangle_edges(60) + [("corner0040", "outside")],
    "tangled": random_edges("sparse", 120, 130)
    + random_edges("dense", 30, 90)
    + linked_cycle_edges(12)
    + HUB_EDGES,
}


def shortest_distances_from(start: str, edges) -> dict[str, int]:
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def all_pairs_distances(edges) -> dict[str, dict[str, int]]:
    return {
        node: shortest_distances_from(node, edges)
        for node in {endpoint for edge in edges for endpoint in edge}
    }


def group_by_component(components_df) -> set[frozenset]:
    members = defaultdict(set)
    for node, component in tuples(components_df):
        members[component].add(node)
    return {frozenset(group) for group in members.values() if len(group) > 1}


def reference_strong_components(edges) -> set[frozenset]:
    distances = all_pairs_distances(edges)
    components = (
        frozenset(other for other in distances[node] if node in distances[other])
        for node in distances
    )
    return {component for component in components if len(component) > 1}


def check_distances(edges, graph):
    distances = all_pairs_distances(edges)
    targets = {node for node in distances if node.endswith(("7", "99"))}
    result_df = distances_to(
        graph, constant_rows(graph.sparkSession, zip(targets), "target string")
    )
    assert tuples(result_df) == {
        (node, target, hops)
        for node in distances
        for target, hops in distances[node].items()
        if target in targets
    }


def check_connected_components(edges, graph):
    undirected_edges = edges + [(target, source) for source, target in edges]
    assert group_by_component(
        connected_components(graph)
    ) == reference_strong_components(undirected_edges)


def check_strong_components(edges, graph):
    assert group_by_component(
        strongly_connected_components(graph)
    ) == reference_strong_components(edges)


CHECKS = (check_distances, check_connected_components, check_strong_components)


@pytest.fixture(scope="module")
def walks(spark):
    """Run all checks concurrently, since each is a long series of jobs that use only one core."""
    with ThreadPoolExecutor() as pool:
        yield {
            (check, name): pool.submit(
                check, edges, constant_rows(spark, edges, EDGE_SCHEMA)
            )
            for check in CHECKS
            for name, edges in GRAPHS.items()
        }


@pytest.mark.parametrize("graph", GRAPHS)
@pytest.mark.parametrize("check", CHECKS)
def test_graph_traversal_matches_brute_force(walks, check, graph):
    walks[check, graph].result()


def test_edge_and_iteration_counts_stay_bounded_on_long_chain_with_hub(
    spark, monkeypatch
):
    edges = chain_edges("path", 500) + [("path0499", "in0")] + HUB_EDGES
    original_extend = graphs._extended
    jump_counts = []

    def extend_spy(jumps):
        extended = original_extend(jumps)
        jump_counts.append(extended[1])
        return extended

    monkeypatch.setattr(graphs, "_extended", extend_spy)
    target_df = constant_rows(spark, [("out0",)], "target string")
    result_df = distances_to(constant_rows(spark, edges, EDGE_SCHEMA), target_df)
    assert ("path0000", "out0", 502) in tuples(result_df)
    assert len(jump_counts) <= 11 and max(jump_counts) <= len(edges)


def test_privileged_role_chain_is_traversed_only_from_assigned_role(spark, monkeypatch):
    roles = ["Clerk", *(f"admin {n}" for n in range(1_000))]
    links = [
        {"role_name": parent, "included_role": child}
        for parent, child in pairwise(roles)
    ]
    original_relax = graphs._relaxed
    staged_pair_counts = []

    def relax_spy(distances, jumps):
        relaxed = original_relax(distances, jumps)
        staged_pair_counts.append(relaxed[0].count())
        return relaxed

    monkeypatch.setattr(graphs, "_relaxed", relax_spy)
    with staging_scope(spark):
        access_df = build_df(spark, "access_records", [{}])
        role_links_df = build_df(spark, "role_links", links)
        result_df = find_inherited_privilege(access_df, role_links_df)
        assert tuples(result_df, "privileged_roles", "nearest_role", "hops") == {
            (1_000, "admin 0", 1)
        }
        staging_dir = Path(urlparse(new_staging_path(spark)).path).parent
        assert len(list(staging_dir.iterdir())) <= 3
    assert sum(staged_pair_counts) <= 4 * len(roles)


PARENTS = dict(
    random_edges("n", 150, 400)
    + chain_edges("deep", 200)
    + chain_edges("loop", 37, closed=True)
    + chain_edges("pair", 2, closed=True)
    + chain_edges("tail", 20)
    + [
        ("tail0019", "loop0005"),
        ("self", "self"),
        ("under self", "self"),
        ("top", None),
    ]
)


def get_ancestors(node: str) -> list[str]:
    edges = [(child, parent) for child, parent in PARENTS.items() if parent in PARENTS]
    return list(shortest_distances_from(node, edges))[1:]


def test_weight_sums_count_each_descendant_once_even_in_cycles(spark):
    weights = {node: index for index, node in enumerate(PARENTS)}
    expected = dict.fromkeys(PARENTS, 0)
    for node in PARENTS:
        for ancestor in get_ancestors(node):
            expected[ancestor] += weights[node]
    rows = [(node, parent, weights[node]) for node, parent in PARENTS.items()]
    nodes_df = constant_rows(spark, rows, "node string, parent string, weight long")
    assert tuples(sum_descendant_weights(nodes_df, ["weight"])) == set(expected.items())


def test_nearest_eligible_ancestor_excludes_node_itself(spark):
    eligible = {node for node in PARENTS if node.startswith("n") and node.endswith("3")}
    eligible |= {"deep0190", "loop0003", "self"}
    expected = set()
    for node in PARENTS:
        candidates = [
            (ancestor, hops)
            for hops, ancestor in enumerate(get_ancestors(node), 1)
            if ancestor in eligible
        ]
        if candidates:
            expected.add((node, *candidates[0]))
    rows = [(node, parent, node in eligible) for node, parent in PARENTS.items()]
    nodes_df = constant_rows(
        spark, rows, "node string, parent string, eligible boolean"
    )
    assert tuples(find_nearest_eligible_ancestor(nodes_df)) == expected

"""Tests that the path-doubling graph algorithms match reference traversals."""

import random
from functools import cache

import pytest

from rowcask.operators import graphs
from tests.support import assert_rows, create_df


def make_edge_case_graph():
    """Build a long chain, a ladder, a cycle with a tail, and a random subgraph with more cycles."""
    rng = random.Random(6)
    parents = {n: [n - 1] if n else [] for n in range(140)}
    parents |= {n: [p for p in (n - 1, n - 2) if p >= 200] for n in range(200, 240)}
    parents |= {300: [302], 301: [300], 302: [301, 5], 303: [302], 304: [303, 239]}
    for n in range(400, 470):
        parents[n] = sorted(set(rng.choices(range(400, 470), k=rng.randrange(3))) - {n})
    return parents


def distances_from(parents, start):
    distances, frontier, distance = {}, {start}, 0
    while frontier:
        distance += 1
        frontier = {p for node in frontier for p in parents[node]} - distances.keys()
        distances |= dict.fromkeys(frontier, distance)
    return distances


def expected_depths(parents):
    cycle_nodes = {node for node in parents if node in distances_from(parents, node)}

    @cache
    def get_depth(node):
        if cycle_nodes & distances_from(parents, node).keys():
            return None
        return max((get_depth(parent) + 1 for parent in parents[node]), default=0)

    return [(node, len(parents[node]), get_depth(node)) for node in parents]


@pytest.fixture
def steps(monkeypatch):
    """Record each intermediate DataFrame that the graph algorithms materialize."""
    materialized_dfs = []
    original_materialize = graphs.materialize_observed

    def record_and_materialize(df, **aggregates):
        materialized_dfs.append(df)
        return original_materialize(df, **aggregates)

    monkeypatch.setattr(graphs, "materialize_observed", record_and_materialize)
    return materialized_dfs


def test_transitive_closure_finds_shortest_distances_in_few_iterations(spark, steps):
    parents = make_edge_case_graph()
    edges = create_df(
        spark, [(n, p) for n in parents for p in parents[n]], "node int, target int"
    )
    expected = [
        (node, target, distance)
        for node in parents
        for target, distance in distances_from(parents, node).items()
        if target != node
    ]
    assert_rows(graphs.transitive_closure(edges), expected)
    assert len(steps) <= 10


def test_longest_paths_finds_depths_and_cycles_in_few_iterations(spark, steps):
    parents = make_edge_case_graph()
    nodes = create_df(spark, parents.items(), "node int, parents array<int>")
    assert_rows(graphs.longest_paths(nodes), expected_depths(parents))
    assert len(steps) <= 11


def test_salting_hub_node_does_not_change_traversal_results(spark):
    parents = {0: [], 1: [0], 2: [1]} | {n: [2] for n in range(3, 200)}
    nodes = create_df(spark, parents.items(), "node int, parents array<int>")
    assert_rows(graphs.longest_paths(nodes), expected_depths(parents))

    edges = nodes.selectExpr("node", "explode(parents) AS target")
    expected = [
        (node, *item)
        for node in parents
        for item in distances_from(parents, node).items()
    ]
    assert_rows(graphs.transitive_closure(edges), expected)

    links = nodes.selectExpr(
        "node", "get(parents, 0) AS next", "1 AS weight", "node AS outcome"
    )
    assert_rows(
        graphs.resolve_terminal_nodes(links),
        [(node, min(node, 3) + 1, 0) for node in parents],
    )


def test_ladder_graph_converges_in_logarithmic_iterations(spark, steps):
    parents = {n: list(range(max(0, n - 3), n)) for n in range(250)}
    parents |= {800: [900, 6], 900: [800, 5]}
    nodes = create_df(spark, parents.items(), "node int, parents array<int>")
    assert_rows(graphs.longest_paths(nodes), expected_depths(parents))
    assert len(steps) <= 10

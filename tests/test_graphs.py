"""Tests for hierarchies and connected components against pure Python reference implementations."""

import random
from collections import Counter

import pytest

from retailmart.operators.components import connected_components
from retailmart.operators.hierarchy import family_totals, find_roots
from tests.building import multiset, values


def make_parent_maps():
    """Build child-to-parent maps: long chain, star, long cycle with a tail, 2-cycle and random."""
    rng = random.Random(4)
    nodes = rng.sample(range(100), 40)
    return {
        "chain": dict(zip(nodes, nodes[1:])),
        "star": dict.fromkeys(nodes[1:], nodes[0]),
        "lasso": {**dict(zip(nodes, nodes[1:])), nodes[-1]: nodes[3]},
        "pair": {1: 2, 2: 1, 0: 1},
        "random": {
            node: rng.choice([n for n in nodes if n != node]) for node in nodes[:35]
        },
    }


def trace_ancestors(parents, node):
    """Return the node followed by its distinct ancestors, and whether the path ends at a root."""
    path = [node]
    while path[-1] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path, path[-1] not in parents


def test_find_roots_returns_root_and_depth(spark):
    graphs = make_parent_maps()
    edges = [(name, *edge) for name in graphs for edge in graphs[name].items()]
    expected = []
    for name, node, _ in edges:
        path, has_root = trace_ancestors(graphs[name], node)
        expected.append(
            (name, node, *((path[-1], len(path) - 1) if has_root else (None, None)))
        )
    edges_df = spark.createDataFrame(edges, "graph string, node int, parent int")
    assert values(find_roots(edges_df, ["graph"])) == multiset(*expected)


@pytest.mark.parametrize(
    "shapes", [("lasso",), ("star", "pair"), tuple(make_parent_maps())]
)
def test_family_totals(spark, shapes):
    graphs = make_parent_maps()
    nodes = [
        (name, node, graphs[name].get(node), 3 * node - 50)
        for name in shapes
        for node in {*graphs[name], *graphs[name].values()}
    ]
    counts, totals = Counter(), Counter()
    for name, node, _, amount in nodes:
        for ancestor in trace_ancestors(graphs[name], node)[0]:
            counts[name, ancestor] += 1
            totals[name, ancestor] += amount
    nodes_df = spark.createDataFrame(
        nodes, "graph string, node int, parent int, amount long"
    )
    actual = values(
        family_totals(nodes_df, ["graph"]), "graph", "node", "members", "total"
    )
    assert actual == multiset(*((*key, counts[key], totals[key]) for key in counts))


def test_connected_components_of_chains_stars_and_cycles(spark):
    edges = [
        (name, *edge)
        for name, parents in make_parent_maps().items()
        for edge in parents.items()
    ]
    edges += [("pair", 7, 7), ("pair", 9, 8), ("pair", 8, 9)]
    labels = {(name, node): node for name, *endpoints in edges for node in endpoints}
    while any(labels[name, a] != labels[name, b] for name, a, b in edges):
        for name, a, b in edges:
            labels[name, a] = labels[name, b] = min(labels[name, a], labels[name, b])
    edges_df = spark.createDataFrame(edges, "graph string, a int, b int")
    expected = [
        (*key, min_node) for key, min_node in labels.items() if key[1] != min_node
    ]
    assert values(connected_components(edges_df, ["graph"], "a", "b")) == multiset(
        *expected
    )

"""Tests that compare graph algorithms with in-memory reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest
from platetrace.graphs.components import connected_components
from platetrace.graphs.pagerank import pagerank
from platetrace.graphs.paths import shortest_paths
from platetrace.scale.scratch import materialize
from tests.comparison import collect_sorted

LEG_COUNTS_SQL = "SELECT prev_device_id, device_id, count(*) FROM legs GROUP BY ALL"


def table(spark, edges, value_col="weight"):
    edges_df = spark.createDataFrame(
        edges, f"source string, target string, {value_col} bigint"
    )
    return materialize(edges_df, "edges")


def adjacency_matrix(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    return nodes, weights


def reference_pagerank(edges, damping):
    nodes, weights = adjacency_matrix(edges)
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def modularity_matrix(edges):
    nodes, weights = adjacency_matrix(edges)
    normalized = (weights + weights.T) / (2 * weights.sum())
    return nodes, normalized - np.outer(normalized.sum(axis=0), normalized.sum(axis=0))


def modularity(edges, zone_by_node):
    nodes, matrix = modularity_matrix(edges)
    zones = np.array([zone_by_node[node] for node in nodes], dtype=object)
    return matrix[zones[:, None] == zones[None, :]].sum()


def greedy_modularity(edges):
    _, matrix = modularity_matrix(edges)
    while (gains := np.triu(matrix, 1)).max() > 0:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        matrix[target] += matrix[source]
        matrix[:, target] += matrix[:, source]
        matrix = np.delete(np.delete(matrix, source, axis=0), source, axis=1)
    return np.trace(matrix)


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(f"c{n:03d}", f"c{n + 1:03d}") for n in range(200)]
    star = [("s9", f"s{n}") for n in range(9)]
    edges = [*chain, *star, ("p", ""), ("", "p")]

    result = connected_components(spark.createDataFrame(edges, "a string, b string"))

    nodes = {node for edge in edges for node in edge}
    assert collect_sorted(result) == sorted(
        reference_connected_components(nodes, edges).items()
    )


def test_pagerank_with_dangling_and_source_nodes(spark):
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "a", 2),
        ("start", "a", 5),
        ("b", "end", 1),
    ]

    scores = pagerank(table(spark, edges), damping=0.5, tolerance=1e-4)

    assert dict(collect_sorted(scores)) == pytest.approx(
        reference_pagerank(edges, 0.5), abs=1e-4
    )


def test_shortest_paths_break_cost_ties_by_fewest_edges(spark):
    rng = random.Random(11)
    nodes = [f"n{n}" for n in range(12)]
    costs = {tuple(rng.sample(nodes, 2)): rng.randint(1, 3) for _ in range(24)}
    costs |= {("x", "y"): 1, ("y", "z"): 1, ("x", "z"): 2}
    best = defaultdict(
        lambda: (np.inf, 0), {pair: (cost, 1) for pair, cost in costs.items()}
    )
    for via in nodes:
        for a, b in ((a, b) for a in nodes for b in nodes if a != b):
            best[a, b] = min(best[a, b], tuple(np.add(best[a, via], best[via, b])))

    paths = shortest_paths(
        table(spark, [(*pair, c) for pair, c in costs.items()], "cost")
    )

    assert collect_sorted(paths) == sorted(
        (*pair, *path) for pair, path in best.items() if path[0] < np.inf
    )

"""Naive single-machine reference implementations of the Spark jobs."""

import numpy as np


def find_component_roots(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def pagerank_scores(
    nodes: list, weights: dict[tuple, int], damping: float = 0.85
) -> dict:
    """Compute the converged PageRank scores by solving the linear system directly."""
    num_nodes = len(nodes)
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(nodes, scores))

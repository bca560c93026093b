"""Naive reference implementations for validating the distributed graph algorithms."""

from collections.abc import Iterable, Mapping

import numpy as np


def find_connected_components(node_groups: Iterable[Iterable]) -> set[frozenset]:
    """Return the connected components formed by merging overlapping `node_groups`."""
    components: set[frozenset] = set()
    for nodes in filter(None, map(frozenset, node_groups)):
        overlapping = {component for component in components if component & nodes}
        components = components - overlapping | {nodes.union(*overlapping)}
    return components


def solve_pagerank(
    weights: Mapping[tuple[str, str], float], damping: float = 0.85
) -> dict:
    """Compute PageRank scores by solving the linear system directly."""
    nodes = sorted({node for edge in weights for node in edge})
    node_count = len(nodes)
    adjacency = np.zeros((node_count, node_count))
    for edge, weight in weights.items():
        i, j = map(nodes.index, edge)
        adjacency[i, j] = adjacency[j, i] = weight
    coefficients = np.eye(node_count) - damping * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(node_count, (1 - damping) / node_count)
    )
    return dict(zip(nodes, scores, strict=True))

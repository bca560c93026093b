"""Tests for connected components and PageRank against brute-force reference implementations."""

from collections import defaultdict
from random import Random

import pytest

from lakeproducts.operators.components import connected_components
from lakeproducts.operators.pagerank import compute_weighted_pagerank
from lakeproducts.schemas import BIGINT, STRING, struct
from tests.comparing import collect_sorted_tuples
from tests.graphs import find_connected_components, solve_pagerank

EDGES_SCHEMA = struct(a=STRING, b=STRING, weight=BIGINT)

# Three components: a star (where plain power iteration oscillates), a triangle and an isolated edge.
WEIGHTS = {
    ("hub", "a"): 1,
    ("hub", "b"): 5,
    ("hub", "c"): 1000,
    ("x", "y"): 2,
    ("y", "z"): 3,
    ("x", "z"): 4,
    ("é", ""): 1,
}


@pytest.fixture
def weighted(frame):
    return frame(
        EDGES_SCHEMA, *({"a": a, "b": b, "weight": w} for (a, b), w in WEIGHTS.items())
    )


def test_connected_components_of_long_chain_star_and_random_edges(frame):
    rng = Random(3)
    chain_edges = [(f"c{i}", f"c{i + 1}") for i in range(300)]
    star_edges = [("hub", f"s{i}") for i in range(200)]
    random_edges = [
        (f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(120)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *star_edges[:5],
        ("loop", "loop"),
        ("", "é"),
    ]

    labels = collect_sorted_tuples(
        connected_components(frame(EDGES_SCHEMA, *({"a": a, "b": b} for a, b in edges)))
    )
    vertices_by_component = defaultdict(set)
    for vertex, component in labels:
        vertices_by_component[component].add(vertex)
    assert len(labels) == len(dict(labels))
    assert set(
        map(frozenset, vertices_by_component.values())
    ) == find_connected_components(edges)


def test_pagerank_matches_exact_solution(weighted):
    ranks_df = compute_weighted_pagerank(weighted, tolerance=1e-12)
    assert dict(collect_sorted_tuples(ranks_df, "vertex", "score")) == pytest.approx(
        solve_pagerank(WEIGHTS), 1e-10
    )
    assert collect_sorted_tuples(
        ranks_df.filter("vertex = 'hub'"), "degree", "strength"
    ) == [(3, 1006)]


def test_pagerank_error_is_within_loose_tolerance(weighted):
    ranks_df = compute_weighted_pagerank(weighted, damping=0.5, tolerance=1e-4)
    expected = solve_pagerank(WEIGHTS, damping=0.5)
    scores = dict(collect_sorted_tuples(ranks_df, "vertex", "score"))
    assert sum(abs(scores[vertex] - score) for vertex, score in expected.items()) < 1e-4

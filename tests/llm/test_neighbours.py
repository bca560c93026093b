import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lakeproducts.llm.neighbour_graph import build_graph
from lakeproducts.llm.neighbour_search import search_graph


@pytest.fixture(scope="module")
def vectors_of(spark):
    def create_vectors_df(embeddings, ids=None):
        ids = pa.array(range(len(embeddings)) if ids is None else ids, pa.int64())
        embeddings = pa.array(list(embeddings), pa.list_(pa.float64()))
        return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": embeddings}))

    return create_vectors_df


@pytest.fixture(scope="module")
def points():
    return np.random.default_rng(0).normal(size=(5000, 16))


@pytest.fixture(scope="module")
def cosines(points):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return unit_vectors[:200] @ unit_vectors.T - 9 * np.eye(200, len(unit_vectors))


@pytest.fixture(scope="module")
def graph(vectors_of, points):
    return build_graph(vectors_of(points), degree=12)


@pytest.fixture(scope="module")
def scattered():
    return np.random.default_rng(3).normal(size=(3000, 64))


@pytest.fixture(scope="module")
def sparse_graph(vectors_of, scattered):
    return build_graph(vectors_of(scattered), degree=8)


def recall_at_five(rows, points, queries):
    """Return recall@5 against brute force. `queries` is keyed by ID; a point's ID is its index."""
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected_pairs = set()
    for query_id, query in queries.items():
        ranked_ids = np.argsort(-(unit_vectors @ query))
        expected_pairs |= {
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:5]
        }
    assert len(rows) == len(expected_pairs)
    return np.mean([(row.query_id, row.vec_id) in expected_pairs for row in rows])


def neighbour_graph_recall(graph, cosines):
    vec_ids = {row.node: row.vec_id for row in graph.rows.collect()}
    adjacency = {
        vec_ids[row.node]: set(map(vec_ids.get, row.links))
        for row in graph.nodes.rows.collect()
    }
    assert len(adjacency) == cosines.shape[1]
    nearest = enumerate(np.argsort(-cosines)[:, :12])
    return np.mean(
        [dst in adjacency[src] for src, neighbours in nearest for dst in neighbours]
    )


def test_nn_descent_improves_recall_of_initial_graph(
    vectors_of, points, cosines, graph
):
    initial_graph = build_graph(vectors_of(points), degree=12, max_passes=0)
    assert (
        neighbour_graph_recall(initial_graph, cosines)
        < 0.9
        < neighbour_graph_recall(graph, cosines)
    )


def test_search_returns_nearest_neighbours_with_exact_scores(
    vectors_of, points, cosines, graph
):
    rows = search_graph(graph, vectors_of(points[:200]), k=5, beam=32).collect()
    nearest = np.argsort(-cosines)[:, :5]
    assert len(rows) == nearest.size
    assert (
        np.mean([nearest[row.query_id, row.rank - 1] == row.vec_id for row in rows])
        > 0.97
    )
    assert (
        max(abs(row.score - cosines[row.query_id, row.vec_id]) for row in rows) < 1e-14
    )


def test_search_supports_queries_not_in_index(vectors_of, points, graph):
    queries = np.random.default_rng(1).normal(size=(50, 16))
    nearest = np.argsort(-queries @ points.T / np.linalg.norm(points, axis=1))[:, :5]
    rows = search_graph(
        graph, vectors_of(queries, range(-50, 0)), k=5, beam=32
    ).collect()
    assert (
        sum(row.vec_id in nearest[row.query_id] for row in rows) >= 0.95 * nearest.size
    )


def test_narrow_beam_is_widened_for_all_queries(vectors_of, scattered, sparse_graph):
    queries = scattered[:1500]
    rows = search_graph(sparse_graph, vectors_of(queries), k=5, beam=32).collect()
    assert recall_at_five(rows, scattered, dict(enumerate(queries))) >= 0.9


def test_beam_covering_all_nodes_gives_full_recall(vectors_of, scattered, sparse_graph):
    queries = scattered[:100]
    rows = search_graph(
        sparse_graph, vectors_of(queries), k=5, beam=len(scattered)
    ).collect()
    assert recall_at_five(rows, scattered, dict(enumerate(queries))) == 1


def test_search_finds_neighbours_in_disconnected_clusters(vectors_of, points):
    noise = np.random.default_rng(4).normal(scale=0.05, size=(2400, 16))
    clustered_points = np.repeat(points[:200], 12, axis=0) + noise
    queries = dict(enumerate(points[:50], start=-50))
    graph = build_graph(vectors_of(clustered_points), degree=6)
    rows = search_graph(
        graph, vectors_of(queries.values(), list(queries)), k=5
    ).collect()
    assert recall_at_five(rows, clustered_points, queries) == 1


def test_search_handles_large_groups_of_exact_and_near_duplicates(vectors_of, points):
    noise = np.random.default_rng(2).normal(scale=0.05, size=(1200, 16))
    embeddings = np.vstack(
        [points[:1200], np.tile(points[0], (1200, 1)), points[1] + noise]
    )
    vectors_df = vectors_of(embeddings)
    rows = search_graph(
        build_graph(vectors_df), vectors_df.filter("vec_id % 50 = 0"), k=5
    ).collect()
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    fifth_best_scores = {
        row.query_id: np.sort(unit_vectors @ unit_vectors[row.query_id])[-6]
        for row in rows
    }
    assert (
        sum(row.score > fifth_best_scores[row.query_id] - 1e-12 for row in rows)
        >= 0.95 * 72 * 5
    )
    assert [row.vec_id for row in sorted(rows) if row.query_id == 1200] == [
        0,
        *range(1201, 1205),
    ]


def test_recall_stays_high_in_dense_near_duplicate_clusters(vectors_of, scattered):
    noise = np.random.default_rng(5).normal(size=(2, 3000, 64))
    clusters = [scattered[0] + 0.01 * noise[0], scattered[1] + 0.0001 * noise[1]]
    embeddings = np.vstack([*clusters, scattered[:500]])
    vectors_df = vectors_of(embeddings)
    queries_df = vectors_df.filter("vec_id % 50 = 0 AND vec_id < 6000")
    rows = search_graph(
        build_graph(vectors_df), queries_df, k=5, min_recall=0
    ).collect()
    for start in (0, 3000):
        queries = {
            query_id: embeddings[query_id]
            for query_id in range(start, start + 3000, 50)
        }
        assert (
            recall_at_five(
                [row for row in rows if row.query_id in queries], embeddings, queries
            )
            > 0.98
        )


def test_search_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(vectors_of):
    valid = {0: [1, 0], 1: [1e300, 0], 2: [1], 3: [1e-300, 1e-300], 4: [-1, 0]}
    invalid = [None, [], [0, -0.0], [1, None], [1, float("nan")], [1, float("-inf")]]
    ids = [*valid, 3, None, *range(10, 16)]
    vectors_df = vectors_of([*valid.values(), valid[3], [1, 0], *invalid], ids)
    vectors_df = vectors_df.withColumns(
        {name: lit("mine") for name in ("node", "score", "rank")}
    )
    result_df = search_graph(
        build_graph(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id > 9"), k=5
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, pytest.approx(0.5**0.5)),
        (0, 4, 4, -1.0),
    ]


@pytest.mark.parametrize("embeddings", [[], [[1.0]]])
def test_no_candidates(vectors_of, embeddings):
    vectors_df = vectors_of(embeddings)
    assert search_graph(build_graph(vectors_df), vectors_df, k=5).collect() == []

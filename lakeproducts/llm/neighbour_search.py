"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a beam of the nearest nodes seen so far. Each hop follows the links of unexpanded
beam nodes and scores the candidates in the bounded-size shards that hold their vectors. A query
converges once its whole beam has been expanded. A sample of the queries is also answered by brute
force as ground truth, and the beams are widened until they reach the target recall.
"""

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    pmod,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from lakeproducts.llm.batches import to_list_array, sizes_to_offsets, iter_chunk_slices
from lakeproducts.llm.frames import indices, let, workspace
from lakeproducts.llm.neighbour_graph import (
    SCORED_NODES_TYPE,
    NeighbourGraph,
    top_k_threshold,
    to_scored_lists,
    normalize_embeddings,
    filter_valid_vectors,
)
from lakeproducts.operators.skew import salted_join
from lakeproducts.session import get_shuffle_partitions
from lakeproducts.storage.files import Location
from lakeproducts.storage.scratch import materialize

log = logging.getLogger(__name__)

NUM_ENTRY_NODES = 32
ENTRY_POOL_SIZE = 8_192
NODES_PER_SHARD = 2_048
RECALL_SAMPLE_SIZE = 512

_CANDIDATES_PER_BATCH = 2**20
_MAX_EXPANSIONS_PER_HOP = 1_024
_COSINE_TOLERANCE = 1e-14


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = 512,
    min_recall: float = 0.9,
) -> DataFrame:
    """Find the approximate `k` nearest rows for each valid query (`vec_id`, `embedding`).

    Returns `query_id`, 1-based `rank`, `vec_id` and `score`, the cosine similarity of the original
    vectors in double precision. Ties go to the smaller id. A query never matches its own id, and
    returns fewer than `k` rows only if no more are reachable. Rows are deduplicated by id and
    vector, so different vectors with the same id count separately. Shorter vectors are zero-padded.

    `beam` is the initial beam width. It doubles until recall@k, measured on up to
    `RECALL_SAMPLE_SIZE` queries, reaches `min_recall` after subtracting the sampling error. If the
    missing neighbours are unreachable in the graph, all queries fall back to brute force.
    """
    rerank_size = 2 * (k + 1)
    if k < 1 or beam < rerank_size:
        raise ValueError("k is positive, and the beam holds at least 2 * (k + 1) nodes")
    if not 0 <= min_recall <= 1:
        raise ValueError("a recall is between 0 and 1")
    valid_queries = filter_valid_vectors(queries).withColumnsRenamed(
        {"vec_id": "query_id", "node": "query"}
    )

    # Search once per distinct vector. An indexed vector also uses its own node as an entry point.
    search_state = valid_queries.dropDuplicates(["query"]).select(
        "query",
        "embedding",
        array().cast(SCORED_NODES_TYPE).alias("beam"),
        array_union(array("query"), _select_entry_nodes(graph)).alias("fresh"),
    )
    with workspace(queries.sparkSession) as work_dir:
        initial_state = materialize(search_state, work_dir)
        sample = materialize(
            initial_state.rows.orderBy(xxhash64("query")).limit(RECALL_SAMPLE_SIZE),
            work_dir,
        )
        ground_truth = materialize(
            _compute_exact_beams(graph, sample.rows, k + 1), work_dir
        ).rows
        beams = _run_beam_search(graph, initial_state.rows, beam, work_dir)
        while True:
            recall, error_margin, is_beam_limited = _estimate_recall(
                beams, ground_truth, k, beam, initial_state.row_count
            )
            log.info(
                "recall at %d is %.3f +- %.3f with a beam of %d",
                k,
                recall,
                error_margin,
                beam,
            )
            if recall - error_margin >= min_recall:
                break
            if not is_beam_limited:
                log.warning(
                    "no link leads to the missing neighbours; comparing with every node"
                )
                beams = materialize(
                    _compute_exact_beams(graph, initial_state.rows, rerank_size),
                    work_dir,
                ).rows
                break
            # Previously pruned nodes may fit in the wider beam, so expand the whole beam again.
            beam *= 2
            beams = _run_beam_search(
                graph, beams.withColumn("fresh", col("beam.node")), beam, work_dir
            )
        candidates = beams.select(
            "query",
            "embedding",
            explode(F.slice("beam.node", 1, rerank_size)).alias("node"),
        )
        return materialize(_rerank_exact(graph, valid_queries, candidates, k)).rows


def _select_entry_nodes(graph: NeighbourGraph) -> Column:
    """Select each query's entry nodes from a random pool to spread out the starting points."""
    pool = graph.nodes.rows.select("node").orderBy("node").limit(ENTRY_POOL_SIZE)
    offset_count = max(
        1, min(graph.nodes.row_count, ENTRY_POOL_SIZE) - NUM_ENTRY_NODES + 1
    )
    start = pmod("query", lit(offset_count)).cast("int") + 1
    return F.slice(
        pool.agg(sort_array(collect_list("node"))).scalar(), start, NUM_ENTRY_NODES
    )


def _run_beam_search(
    graph: NeighbourGraph, search_state: DataFrame, beam_width: int, work_dir: Location
) -> DataFrame:
    """Expand each query's `beam` until no unexpanded (`fresh`) nodes remain."""
    is_active, converged = size("fresh") > 0, []
    while True:
        hop = materialize(
            _expand_beams(graph, search_state, beam_width),
            work_dir,
            moving=count_if(is_active),
        )
        converged.append(hop.rows.filter(~is_active))
        if not hop.measures["moving"]:
            return reduce(DataFrame.union, converged)
        search_state = hop.rows.filter(is_active)


def _estimate_recall(
    beams: DataFrame, ground_truth: DataFrame, k: int, beam_width: int, query_count: int
) -> tuple[float, float, bool]:
    """Return the sample recall, three standard errors, and whether any beam with a miss is full.

    A query's own node is a trivial match and is excluded. A tie with a true neighbour is a hit.
    """
    non_self_neighbours = F.filter(
        "beam", lambda neighbour: neighbour["node"] != col("query")
    )
    top_cosines = F.slice(non_self_neighbours, 1, k)["cosine"]
    expected = ground_truth.select("query", top_cosines.alias("wanted")).filter(
        size("wanted") > 0
    )
    hits = F.filter(
        top_cosines, lambda cosine: cosine >= array_min("wanted") - _COSINE_TOLERANCE
    )
    query_stats = (
        beams.join(expected, "query")
        .select(size(hits) / size("wanted"), size("beam") == beam_width)
        .collect()
    )
    if not query_stats:
        return 1.0, 0.0, False
    recalls, is_full = map(np.array, zip(*sorted(query_stats), strict=True))
    variance = recalls.var() / len(recalls) * (1 - len(recalls) / query_count)
    return recalls.mean(), 3 * math.sqrt(variance), is_full[recalls < 1].any()


def _compute_exact_beams(
    graph: NeighbourGraph, queries: DataFrame, beam_width: int
) -> DataFrame:
    """Compute each query's `beam` by brute force, merging the top results from every shard."""
    queries = queries.select("query", "embedding")
    requests = queries.repartition(
        get_shuffle_partitions(queries.sparkSession), "query"
    ).withColumn("shard", explode(indices(lit(_shard_count(graph)))))
    candidates = _process_shard_requests(
        graph, requests, partial(_find_nearest_in_shard, beam_width)
    ).select("query", inline("found"))
    beam = sort_array(collect_list(struct("cosine", "node")), asc=False)
    return (
        _top_n_per_group(
            candidates,
            beam_width,
            Window.partitionBy("query").orderBy(desc("cosine"), desc("node")),
        )
        .groupBy("query")
        .agg(beam.alias("beam"))
        .join(queries, "query")
    )


def _expand_beams(
    graph: NeighbourGraph, search_state: DataFrame, beam_width: int
) -> DataFrame:
    """Expand each query's nearest `fresh` nodes, deferring the rest to bound candidates per row."""
    nodes_to_expand = F.slice("fresh", 1, _MAX_EXPANSIONS_PER_HOP)
    links_by_query = (
        search_state.select("query", explode(nodes_to_expand).alias("node"))
        .join(graph.nodes.join_side().select("node", "links"), "node")
        .groupBy("query")
        .agg(flatten(collect_list("links")).alias("links"))
    )
    candidates = array_except("links", "beam.node").alias("nodes")
    requests = (
        search_state.join(links_by_query, "query")
        .select("query", "embedding", top_k_threshold("beam", beam_width), candidates)
        .mapInArrow(
            partial(_route_to_shards, _shard_count(graph), graph.dimensions),
            "shard long, query long, unit array<double>, bar double, nodes array<long>",
        )
    )
    expanded_nodes = array_except(
        "beam.node", array_except("fresh", nodes_to_expand)
    ).alias("done")
    state_columns = (
        F.first(name, ignorenulls=True).alias(name)
        for name in ("embedding", "beam", "done")
    )
    beam = F.slice(sort_array(concat("beam", "found"), asc=False), 1, beam_width)
    return (
        search_state.select("query", "embedding", "beam", expanded_nodes)
        .unionByName(
            _process_shard_requests(graph, requests, _score_candidates),
            allowMissingColumns=True,
        )
        .groupBy("query")
        .agg(*state_columns, flatten(collect_list("found")).alias("found"))
        .select("query", "embedding", beam.alias("beam"), "done")
        .withColumn("fresh", array_except("beam.node", "done"))
        .drop("done")
    )


def _shard_count(graph: NeighbourGraph) -> int:
    return math.ceil(graph.nodes.row_count / NODES_PER_SHARD)


def _process_shard_requests(
    graph: NeighbourGraph, requests: DataFrame, answer: Callable[..., pa.RecordBatch]
) -> DataFrame:
    """Co-partition requests and nodes by `shard`, then score them with the `answer` callback."""
    shard = pmod("node", lit(_shard_count(graph) or 1)).alias("shard")
    return (
        graph.nodes.rows.select(shard, "node", "embedding")
        .unionByName(requests, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", isnull("node"))
        .mapInArrow(
            partial(_score_shard_batches, answer, graph.dimensions),
            f"query long, found {SCORED_NODES_TYPE}",
        )
    )


def _route_to_shards(
    shards: int, dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one request per query and shard, containing the query's candidates in that shard."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(
            batch["nodes"].value_lengths(), _CANDIDATES_PER_BATCH
        ):
            chunk = batch[chunk_slice]
            nodes = chunk["nodes"].flatten().to_numpy()
            row_indices = np.repeat(
                np.arange(len(chunk)), chunk["nodes"].value_lengths()
            )
            routing_keys = row_indices * shards + nodes % shards
            unique_keys, sizes = np.unique(routing_keys, return_counts=True)
            query_indices, shard_ids = np.divmod(unique_keys, shards)
            units = normalize_embeddings(chunk["embedding"], dimensions)[query_indices]
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "query": chunk["query"].take(query_indices),
                    "unit": to_list_array(
                        units.ravel(), np.full(len(query_indices), dimensions)
                    ),
                    "bar": chunk["bar"].take(query_indices),
                    "nodes": to_list_array(nodes[np.argsort(routing_keys)], sizes),
                }
            )


def _score_shard_batches(
    answer: Callable[..., pa.RecordBatch],
    dimensions: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer each shard's nodes, which arrive first, then stream its requests through `answer`."""
    nodes = units = None
    for (_, is_request), group in groupby(
        _split_batches_by_shard(batches), key=lambda item: item[0]
    ):
        chunks = (chunk for _, chunk in group)
        if is_request:
            yield from map(partial(answer, nodes=nodes, units=units), chunks)
        else:
            node_batch = pa.concat_batches(list(chunks)).sort_by("node")
            nodes = node_batch["node"].to_numpy()
            units = normalize_embeddings(node_batch["embedding"], dimensions)


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split batches at shard boundaries and between node rows and request rows."""
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy() + np.asarray(batch["node"].is_null())
        starts = np.flatnonzero(np.diff(keys, prepend=-1)).tolist()
        for start, stop in pairwise([*starts, len(batch)]):
            yield divmod(keys[start], 2), batch[start:stop]


def _score_candidates(
    requests: pa.RecordBatch, nodes: np.ndarray, units: np.ndarray
) -> pa.RecordBatch:
    """Score each request's candidates and keep those above its threshold (`bar`)."""
    candidates = requests["nodes"].flatten().to_numpy()
    sizes = requests["nodes"].value_lengths()
    node_indices = np.split(
        np.searchsorted(nodes, candidates), sizes_to_offsets(sizes)[1:-1]
    )
    query_vectors = requests["unit"].flatten().to_numpy().reshape(len(requests), -1)
    cosines = np.concatenate(
        [
            units[idx] @ unit
            for idx, unit in zip(node_indices, query_vectors, strict=True)
        ]
    )
    request_indices = np.repeat(np.arange(len(requests)), sizes)
    above_threshold = cosines > requests["bar"].to_numpy()[request_indices]
    counts = np.bincount(request_indices[above_threshold], minlength=len(requests))
    scored_lists = to_scored_lists(
        cosines[above_threshold], candidates[above_threshold], counts
    )
    return pa.record_batch({"query": requests["query"], "found": scored_lists}).filter(
        counts > 0
    )


def _find_nearest_in_shard(
    count: int, requests: pa.RecordBatch, nodes: np.ndarray, units: np.ndarray
) -> pa.RecordBatch:
    """Find the `count` nearest nodes for each request by scanning the whole shard."""
    count, results = min(count, len(nodes)), []
    for unit in normalize_embeddings(requests["embedding"], units.shape[1]):
        cosines = units @ unit
        top_indices = np.argpartition(cosines, -count)[-count:]
        results.append((cosines[top_indices], nodes[top_indices]))
    cosines, nearest_nodes = map(np.concatenate, zip(*results, strict=True))
    scored_lists = to_scored_lists(
        cosines, nearest_nodes, np.full(len(requests), count)
    )
    return pa.record_batch({"query": requests["query"], "found": scored_lists})


def _top_n_per_group(df: DataFrame, count: int, window: WindowSpec) -> DataFrame:
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= count)


def _rerank_exact(
    graph: NeighbourGraph, queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Rerank the rows of the candidate nodes by exact cosine similarity.

    Among rows with identical vectors, only the first `k + 1` by id can appear in a result.
    """
    node_window = Window.partitionBy("node").orderBy("vec_id")
    indexed_vectors = _top_n_per_group(
        graph.rows.withColumnRenamed("embedding", "found").distinct(),
        k + 1,
        node_window,
    )
    scored = salted_join(candidates, indexed_vectors, ["node"]).select(
        "query",
        "vec_id",
        _cosine_similarity(col("embedding"), col("found")).alias("score"),
    )
    matches = salted_join(
        queries.select("query", "query_id").distinct(), scored, ["query"]
    )
    rank_window = Window.partitionBy("query_id", "query").orderBy(
        desc("score"), "vec_id"
    )
    return _top_n_per_group(
        matches.filter("vec_id != query_id"), k, rank_window
    ).select("query_id", "rank", "vec_id", "score")


def _cosine_similarity(first: Column, second: Column) -> Column:
    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda a, b: coalesce(a * b, lit(0.0)))
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    def rescale(vector: Column) -> Column:
        """Scale by a power of two, which is exact, to avoid overflow or underflow when squaring."""
        max_abs = greatest(array_max(vector), -array_min(vector))
        scale = F.pow(lit(2.0), least(floor(log2(max_abs)), lit(1023)))
        return let(scale, lambda divisor: transform(vector, lambda x: x / divisor))

    def pair_cosine(pair: Column) -> Column:
        left, right = pair[0], pair[1]
        return dot(left, right) / (sqrt(dot(left, left)) * sqrt(dot(right, right)))

    return let(array(rescale(first), rescale(second)), pair_cosine)

"""A nearest-neighbour graph for cosine similarity, built with NN-descent.

Based on Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic
similarity measures" (WWW 2011): a neighbour of a neighbour is likely to be a neighbour. Each pass
groups every node's neighbours, compares them pairwise, and keeps each node's top matches. The
initial neighbours come from random-hyperplane locality-sensitive hashing (LSH).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    exists,
    explode,
    first,
    flatten,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lakeproducts.llm.batches import to_list_array, sizes_to_offsets, iter_chunk_slices
from lakeproducts.llm.frames import let, workspace
from lakeproducts.operators.skew import build_skew_aware_lookup
from lakeproducts.storage.files import Location
from lakeproducts.storage.scratch import MaterializedResult, materialize

CELL_SIZE = 128
NUM_HASH_TABLES = 6
SCORED_NODES_TYPE = "array<struct<cosine: double, node: long>>"

_CODE_BITS = 32
_MEMBERS_PER_BATCH = 2**16


@dataclass(frozen=True)
class NeighbourGraph:
    """A vector index. Identical vectors share a `node`, so duplicates cannot crowd out other edges.

    `nodes` holds each node's `embedding` and `links`, which include the node itself. `rows` holds
    the `vec_id`, `embedding` and `node` of every indexed row.
    """

    nodes: MaterializedResult
    rows: DataFrame
    dimensions: int


def build_graph(
    vectors: DataFrame, degree: int = 24, max_passes: int = 3, min_gain: float = 0.002
) -> NeighbourGraph:
    """Index all valid vectors, linking each to `degree` neighbours and to its reverse neighbours.

    NN-descent stops after `max_passes`, or once a pass improves the neighbours' mean cosine
    similarity by less than `min_gain`. Each pass is materialized to shared storage.
    """
    valid_vectors = filter_valid_vectors(vectors)
    with workspace(vectors.sparkSession) as work_dir:
        distinct_vectors = valid_vectors.select("node", "embedding").dropDuplicates(
            ["node"]
        )
        nodes = materialize(
            distinct_vectors, work_dir, dimensions=F.max(size("embedding"))
        )
        dimensions = nodes.measures["dimensions"] or 1
        signatures = materialize(
            _compute_lsh_signatures(nodes.rows, dimensions), work_dir
        ).rows

        neighbour_lists = signatures.select(
            "node", "unit", array().cast(SCORED_NODES_TYPE).alias("neighbours")
        )
        memberships, mean_cosine = (
            _assign_lsh_cells(signatures, nodes.row_count, work_dir),
            -math.inf,
        )
        cosine_sum = aggregate("neighbours.cosine", lit(0.0), lambda acc, x: acc + x)
        for _ in range(max_passes + 1):
            refined = materialize(
                _refine_neighbour_lists(neighbour_lists, memberships, degree),
                work_dir,
                quality=avg(cosine_sum) / degree,
            )
            neighbour_lists, previous_mean, mean_cosine = (
                refined.rows,
                mean_cosine,
                refined.measures["quality"] or 0.0,
            )
            if mean_cosine - previous_mean < min_gain:
                break
            memberships = _build_neighbourhoods(neighbour_lists, degree)
        linked_nodes = materialize(
            nodes.rows.join(_build_bidirectional_links(neighbour_lists, degree), "node")
        )
    return NeighbourGraph(linked_nodes, valid_vectors, dimensions)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a `vec_id` and a finite, non-zero `embedding`, and add their `node` id."""
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    is_nonzero = exists(embedding, lambda x: x != 0)
    return vectors.filter(isnotnull("vec_id") & is_finite & is_nonzero).select(
        "vec_id", embedding.alias("embedding"), xxhash64(embedding).alias("node")
    )


def normalize_embeddings(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    """L2-normalize embeddings into float64 rows, zero-padded or truncated to `dimensions`."""
    sizes = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix[:, :dimensions]


def to_scored_lists(
    cosines: np.ndarray, nodes: np.ndarray, sizes: np.ndarray
) -> pa.ListArray:
    """Group flat arrays into consecutive lists of (`cosine`, `node`) with the given `sizes`."""
    return to_list_array(
        pa.StructArray.from_arrays([cosines, nodes], ["cosine", "node"]), sizes
    )


def top_k_threshold(scored_col: str, k: int) -> Column:
    """Return the cosine a candidate must exceed to enter a top-`k` list sorted descending."""
    return coalesce(get(scored_col, k - 1)["cosine"], lit(-2.0)).alias("bar")


def _compute_lsh_signatures(nodes: DataFrame, dimensions: int) -> DataFrame:
    """Compute each node's float32 `unit` vector and LSH `codes` (one sign bit per hyperplane)."""
    hyperplanes = np.random.default_rng(0).normal(
        size=(dimensions, NUM_HASH_TABLES * _CODE_BITS)
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = normalize_embeddings(batch["embedding"], dimensions)
            codes = np.packbits(units @ hyperplanes > 0).view("<u4").astype(np.int64)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "unit": [unit.tobytes() for unit in units.astype(np.float32)],
                    "codes": to_list_array(codes, np.full(len(units), NUM_HASH_TABLES)),
                }
            )

    return nodes.mapInArrow(hash_batches, "node long, unit binary, codes array<long>")


def _assign_lsh_cells(
    signatures: DataFrame, node_count: int, work_dir: Location
) -> DataFrame:
    """Assign each `node` a comparison group (`meeting`) per hash table, salting oversized cells."""
    cell_count = 2 ** min(_CODE_BITS, (node_count // CELL_SIZE // 2).bit_length())
    members = signatures.select(
        "node", posexplode("codes").alias("table", "code")
    ).select("node", xxhash64("table", col("code") % cell_count).alias("cell"))
    cell_sizes = build_skew_aware_lookup(
        members.groupBy("cell").count(), ["cell"], "count", work_dir
    )
    salt = pmod(xxhash64("cell", "node"), ceil(col("count") / (2 * CELL_SIZE)))
    return cell_sizes.joined_to(members).select(
        "node", xxhash64("cell", salt).alias("meeting")
    )


def _find_reverse_neighbours(neighbour_lists: DataFrame, limit: int) -> DataFrame:
    """For each `node`, return the `limit` nearest `other` nodes that list it as a neighbour."""
    edges = neighbour_lists.select(col("node").alias("other"), inline("neighbours"))
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("cosine"), "other")
    )
    return (
        edges.withColumn("rank", rank)
        .filter(col("rank") <= limit)
        .select("node", "other")
    )


def _build_neighbourhoods(neighbour_lists: DataFrame, degree: int) -> DataFrame:
    """Put each node's forward and reverse neighbours into a comparison group of bounded size."""
    both_directions = array(array("node", "other"), array("other", "node"))
    edges = _find_reverse_neighbours(neighbour_lists, 2 * degree).select(
        explode(both_directions).alias("ends")
    )
    return edges.select(col("ends")[0].alias("node"), col("ends")[1].alias("meeting"))


def _refine_neighbour_lists(
    neighbour_lists: DataFrame, memberships: DataFrame, degree: int
) -> DataFrame:
    """Update the neighbour lists by comparing all pairs in each group (NN-descent's local join)."""
    groups_by_node = memberships.groupBy("node").agg(
        collect_set("meeting").alias("meetings")
    )
    member = struct("node", "unit", top_k_threshold("neighbours", degree)).alias(
        "member"
    )
    candidates = (
        neighbour_lists.join(groups_by_node, "node")
        .select(member, explode("meetings").alias("meeting"))
        .repartition("meeting")
        .groupBy("meeting")
        .agg(collect_list("member").alias("members"))
        .mapInArrow(
            partial(_propose_neighbours, degree),
            f"node long, neighbours {SCORED_NODES_TYPE}",
        )
    )

    def select_top_neighbours(ranked: Column) -> Column:
        def take_distinct(nodes: Column) -> Column:
            top_nodes = F.slice(array_distinct(nodes), 1, degree)
            return transform(
                top_nodes, lambda node: ranked[array_position(nodes, node) - 1]
            )

        return let(ranked["node"], take_distinct)

    sorted_neighbours = sort_array(flatten(collect_list("neighbours")), asc=False)
    return (
        neighbour_lists.unionByName(candidates, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            first("unit", ignorenulls=True).alias("unit"),
            let(sorted_neighbours, select_top_neighbours).alias("neighbours"),
        )
    )


def _propose_neighbours(
    degree: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each member, yield up to `degree` candidates per group that exceed its threshold."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(
            batch["members"].value_lengths(), _MEMBERS_PER_BATCH
        ):
            groups = batch["members"][chunk_slice]
            nodes, unit_bytes, thresholds = (
                np.asarray(field) for field in groups.flatten().flatten()
            )
            units = np.frombuffer(b"".join(unit_bytes), np.float32).reshape(
                len(nodes), -1
            )
            edges = []
            for start, stop in pairwise(
                sizes_to_offsets(groups.value_lengths()).tolist()
            ):
                src, dst, cosines = _find_pairs_above_threshold(
                    units[start:stop], thresholds[start:stop], degree
                )
                edges.append((nodes[start + src], nodes[start + dst], cosines))

            src, dst, cosines = map(np.concatenate, zip(*edges, strict=True))
            order = np.argsort(src)
            src_nodes, sizes = np.unique(src, return_counts=True)
            candidates = to_scored_lists(cosines[order], dst[order], sizes)
            yield pa.record_batch({"node": src_nodes, "neighbours": candidates})


def _find_pairs_above_threshold(
    units: np.ndarray, thresholds: np.ndarray, degree: int
) -> tuple[np.ndarray, ...]:
    # Renormalize: float32 error in the norms exceeds the cosine differences among near duplicates.
    units = units.astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    cosines = units @ units.T
    np.fill_diagonal(cosines, -np.inf)
    is_candidate = cosines > thresholds[:, None]
    if np.count_nonzero(is_candidate) > degree * len(units):
        is_candidate &= np.argsort(np.argsort(-cosines, axis=1), axis=1) < degree
    return *np.nonzero(is_candidate), cosines[is_candidate]


def _build_bidirectional_links(neighbour_lists: DataFrame, degree: int) -> DataFrame:
    links = concat(array("node"), "neighbours.node", coalesce("backwards", array()))
    return (
        _find_reverse_neighbours(neighbour_lists, 3 * degree)
        .groupBy("node")
        .agg(collect_list("other").alias("backwards"))
        .join(neighbour_lists, "node", "right")
        .select("node", array_distinct(links).alias("links"))
    )

"""Connected components by iterative graph contraction.

Implements the randomised contraction of Bögeholz, Brand and Todor, "In-database connected
component analysis" (ICDE 2020). Each iteration shrinks the graph by a constant factor in
expectation, so even a long chain takes a logarithmic number of iterations.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from lakeproducts.operators.skew import (
    SkewAwareLookup,
    build_skew_aware_lookup,
    salted_join,
)
from lakeproducts.storage.scratch import create_scratch_folder, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign a `component` to each `vertex` in the edge list (`a`, `b`).

    A component's ID is an arbitrary one of its vertices. Contraction repeats until no edges remain.
    Each iteration is checkpointed to the shared scratch folder to truncate the query plan and
    tolerate executor loss.
    """
    scratch = create_scratch_folder(edges_df.sparkSession)
    contractions: list[SkewAwareLookup] = []
    for seed in count():
        contractions.append(
            build_skew_aware_lookup(
                _assign_leaders(edges_df, seed), ["vertex"], "degree", scratch
            )
        )
        remaining_edges = materialize(
            _contract_edges(edges_df, contractions[-1]), scratch
        )
        if not remaining_edges.row_count:
            break
        edges_df = remaining_edges.rows

    labels_df = contractions.pop().written.rows.drop("degree")
    for leaders in reversed(contractions):
        # Only a leader's neighbours can merge into it, so only high-degree vertices cause skew.
        next_labels_df = labels_df.toDF("component", "merged_into")
        merged_df = salted_join(
            leaders.written.rows, next_labels_df, ["component"], "left", leaders.hot
        )
        labels_df = merged_df.select(
            "vertex", coalesce("merged_into", "component").alias("component")
        )
    return labels_df


def _assign_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Assign each vertex a leader: the lowest-hash vertex among itself and its neighbours."""

    def hash_vertex(vertex_col: str) -> Column:
        return xxhash64(lit(seed), vertex_col)

    candidate = when(hash_vertex("a") < hash_vertex("b"), col("a")).otherwise(col("b"))
    return (
        edges_df.select(
            candidate.alias("choice"), explode(array("a", "b")).alias("vertex")
        )
        .groupBy("vertex")
        .agg(
            min_by("choice", hash_vertex("choice")).alias("component"),
            F.count("*").alias("degree"),
        )
    )


def _contract_edges(edges_df: DataFrame, leaders: SkewAwareLookup) -> DataFrame:
    a_mapped_df = leaders.joined_to(edges_df.selectExpr("a AS vertex", "b"))
    return (
        leaders.joined_to(a_mapped_df.selectExpr("b AS vertex", "component AS of_a"))
        .withColumnRenamed("component", "of_b")
        .filter("of_a != of_b")
        .selectExpr("least(of_a, of_b) AS a", "greatest(of_a, of_b) AS b")
        .distinct()
    )

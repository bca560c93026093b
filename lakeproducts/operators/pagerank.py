"""Weighted PageRank on an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from lakeproducts.operators.skew import build_skew_aware_lookup, salted_join
from lakeproducts.storage.scratch import create_scratch_folder, materialize

DAMPING = 0.85
TOLERANCE = 1e-11
ITERATIONS_PER_CHECKPOINT = 6


def compute_weighted_pagerank(
    edges_df: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each `vertex` with its `degree`, `strength` (sum of weights) and PageRank `score`.

    `edges_df` has one row per vertex pair: `a`, `b` and a positive `weight`. Scores sum to 1, with
    total error below `tolerance`. Each iteration propagates only the latest score deltas. These
    shrink by at least the factor `damping` per iteration, which bounds the remaining error. Scores
    are periodically checkpointed to the shared scratch folder to truncate the query plan.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("the damping lies below 1, and the tolerance above 0")
    scratch = create_scratch_folder(edges_df.sparkSession)
    undirected_df = materialize(edges_df, scratch).rows
    directed_df = undirected_df.selectExpr(
        "stack(2, a, b, b, a) AS (vertex, target)", "weight"
    )
    vertex_aggs = count("*").alias("degree"), F.sum("weight").alias("strength")
    vertices = build_skew_aware_lookup(
        directed_df.groupBy("vertex").agg(*vertex_aggs), ["vertex"], "degree", scratch
    )

    # Self-loops carry each vertex's score forward, so an iteration reads the previous one only once.
    transition_prob = (col("weight") / col("strength")).alias("portion")
    out_edges_df = vertices.joined_to(directed_df).select(
        "vertex", "target", transition_prob
    )
    self_loops_df = vertices.written.rows.selectExpr("vertex", "vertex", "NULL")
    transitions = materialize(out_edges_df.union(self_loops_df), scratch)

    def run_iteration(scores_df: DataFrame, correction: float = 0.0) -> DataFrame:
        delta = damping * F.sum(col("change") * col("portion")) + correction
        score = F.sum(when(isnull("portion"), col("score"))) + delta
        contributions_df = salted_join(
            transitions.join_side(), scores_df, ["vertex"], hot=vertices.hot
        )
        by_target = contributions_df.groupBy(col("target").alias("vertex"))
        return by_target.agg(score.alias("score"), delta.alias("change"))

    initial_score = 1 / max(1, vertices.written.row_count)
    initial_df = self_loops_df.select(
        "vertex", lit(initial_score).alias("score"), lit(initial_score).alias("change")
    )
    scores_df, previous_checkpoint = (
        run_iteration(initial_df, correction=-damping * initial_score),
        None,
    )
    while True:
        for _ in range(ITERATIONS_PER_CHECKPOINT):
            scores_df = run_iteration(scores_df)
        checkpoint = materialize(
            scores_df, scratch, moved=expr("coalesce(sum(abs(change)), 0)")
        )
        if previous_checkpoint:
            previous_checkpoint.folder.discard()
        scores_df, previous_checkpoint = checkpoint.rows, checkpoint
        if checkpoint.measures["moved"] * damping / (1 - damping) < tolerance:
            return vertices.written.rows.join(scores_df.drop("change"), "vertex")

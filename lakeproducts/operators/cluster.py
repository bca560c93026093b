"""Bisecting k-means clustering of sets encoded as binary vectors."""

from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    size,
)

from lakeproducts.storage.scratch import materialize

ITERATIONS_PER_SPLIT = 8


def cluster_sets(
    df: DataFrame, items_col: str, num_clusters: int, seed: int
) -> DataFrame:
    """Add `cluster`, `cluster_size` and the squared `distance` to the cluster centroid.

    `items_col` must hold sorted, non-empty arrays without duplicates. Identical sets share a
    cluster; for training they are deduplicated and weighted by count. Splits are initialized from
    the centroid rather than sampled rows, so results do not depend on file layout or executor
    count. Centroids have one entry per distinct item, so items must come from a bounded
    vocabulary, not free text.
    """
    materialized = materialize(df)
    df = materialized.rows
    if not materialized.row_count:
        return df.selectExpr(
            "*", "0 AS cluster", "0L AS cluster_size", "0D AS distance"
        )

    vocab = sorted(
        item for (item,) in df.select(explode(items_col)).distinct().collect()
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocab, items_col, "features", binary=True
    )
    model = BisectingKMeans(
        k=num_clusters,
        seed=seed,
        maxIter=ITERATIONS_PER_SPLIT,
        weightCol="count",
        predictionCol="cluster",
    ).fit(vectorizer.transform(df.groupBy(items_col).count()))
    return _with_distances(
        model.transform(vectorizer.transform(df)).drop("features"), items_col
    )


def _with_distances(clustered_df: DataFrame, items_col: str) -> DataFrame:
    """Add `cluster_size` and each set's squared `distance` to its centroid.

    Uses |set - centroid|^2 = |set| - 2 * sum(centroid[item] for item in set) + |centroid|^2.
    """
    centroids_df = (
        clustered_df.select("cluster", posexplode(items_col).alias("nth", "item"))
        .groupBy("cluster", "item")
        .agg(expr("count(*) AS holders"), expr("count_if(nth = 0) AS sets"))
        .groupBy("cluster")
        .agg(
            expr("sum(sets) AS cluster_size"),
            expr("map_from_entries(collect_list(struct(item, holders))) AS holders"),
            expr("sum(pow(holders, 2)) / pow(sum(sets), 2) AS mean_norm"),
        )
    )
    item_count_sum = aggregate(
        items_col, lit(0.0), lambda acc, item: acc + col("holders")[item]
    )
    distance = (
        size(items_col) - 2 * item_count_sum / col("cluster_size") + col("mean_norm")
    )
    return clustered_df.join(materialize(centroids_df).join_side(), "cluster").select(
        *clustered_df.columns,
        "cluster_size",
        greatest(distance, lit(0)).alias("distance")
    )

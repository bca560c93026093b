"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, shiftright, spark_partition_id

from lakeproducts.storage.scratch import materialize


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact `median`, ignoring nulls. Even counts average the middle two.

    Spark's built-in `median` holds a group's distinct values in one task's memory. This instead
    range-partitions large groups into task-sized bands, regardless of distribution. Band counts
    identify the one or two bands containing the median, and only those are sorted.
    """
    value_counts_df = (
        df.filter(isnotnull(value_col)).groupBy(*group_cols, value_col).count()
    )
    # Materialize because range boundaries are sampled and would change on recomputation.
    partitioned_df = materialize(
        value_counts_df.repartitionByRange(*group_cols, value_col).withColumn(
            "band", spark_partition_id()
        )
    ).rows
    band_counts_df = partitioned_df.groupBy(*group_cols, "band").agg(
        F.sum("count").alias("count")
    )

    group_window = Window.partitionBy(*group_cols)
    group_size = F.sum("count").over(group_window)
    median_bands_df = (
        band_counts_df.select(
            "*",
            F.sum("count").over(group_window.orderBy("band")).alias("reached"),
            shiftright(group_size + 1, 1).alias("lower_rank"),
            (shiftright(group_size, 1) + 1).alias("upper_rank"),
        )
        .transform(_filter_to_median_ranks)
        .selectExpr(
            *group_cols,
            "band",
            "reached - count AS below_band",
            "lower_rank",
            "upper_rank"
        )
    )

    band_running_count = F.sum("count").over(
        Window.partitionBy(*group_cols, "band").orderBy(value_col)
    )
    return (
        partitioned_df.join(median_bands_df, [*group_cols, "band"])
        .withColumn("reached", col("below_band") + band_running_count)
        .transform(_filter_to_median_ranks)
        .groupBy(*group_cols)
        .agg((F.min(value_col) / 2 + F.max(value_col) / 2).alias("median"))
    )


def _filter_to_median_ranks(counts: DataFrame) -> DataFrame:
    return counts.filter("reached >= lower_rank AND reached - count < upper_rank")

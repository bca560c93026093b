"""Distributed prefix sums that do not require a whole group to fit in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from lakeproducts.session import get_shuffle_partitions
from lakeproducts.storage.scratch import materialize


def with_prefix_sums(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    **amounts: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each of `amounts`, per group, ordered by `order_cols`.

    Rows are range-partitioned, and each partition offsets its running sum by the totals of the
    preceding partitions. Nulls sort first. Tied rows get consecutive positions and may span
    partitions. The partitions are materialized so retried tasks stay consistent with the totals.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(num_partitions, *group_cols, *order_cols, "_origin")
        .select(*df.columns, spark_partition_id().alias("_range"))
    ).rows.withColumn("_group", struct(lit(0), *group_cols))

    def sum_preceding(
        amount: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(amount).over(preceding_window), lit(0))

    totals_df = partitioned_df.groupBy("_group", "_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = struct(
        *(
            sum_preceding(col(name), ["_group"], ["_range"]).alias(name)
            for name in amounts
        )
    )
    needs_offset = sum_preceding(lit(1), ["_group"], ["_range"]) > 0

    # At most one row per partition, since only its first group can start in an earlier partition.
    offsets_df = totals_df.select(
        "_group", "_range", when(needs_offset, offsets).alias("_carry")
    ).dropna()
    prefix_sums = {
        name: sum_preceding(amount, ["_range", "_group"], order_cols)
        + zeroifnull(col("_carry")[name])
        for name, amount in amounts.items()
    }
    joined_df = partitioned_df.join(broadcast(offsets_df), ["_group", "_range"], "left")
    return joined_df.withColumns(prefix_sums).select(*df.columns, *amounts)

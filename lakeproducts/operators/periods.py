"""Operators over numbered periods, such as years. Inputs must be pre-aggregated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    explode_outer,
    expr,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
    when,
)


def build_period_grid(
    counts_df: DataFrame, entity_col: str, period_col: str, count_col: str
) -> DataFrame:
    """Build a zero-filled grid of all entities and all periods that have any positive count.

    `counts_df` has one row per entity and period. `first_period` is the entity's earliest period.
    The period array is exploded for each entity to avoid a join. That array also depends on the
    counts, which lets Spark compute `counts_df` once and reuse it.
    """
    periods = counts_df.agg(
        collect_set(when(col(count_col) > 0, col(period_col)))
    ).scalar()
    period_count = coalesce(try_element_at("by_period", period_col), lit(0))
    return (
        counts_df.groupBy(entity_col)
        .agg(
            map_from_entries(collect_list(struct(period_col, count_col))).alias(
                "by_period"
            ),
            F.min(period_col).alias("first_period"),
        )
        .withColumn("periods", periods)
        .withColumn(period_col, explode_outer("periods"))
        .select(entity_col, period_col, period_count.alias(count_col), "first_period")
    )


def find_consecutive_periods(
    df: DataFrame, group_cols: Sequence[str], period_col: str
) -> DataFrame:
    """Return the `first` and `last` of each maximal run of consecutive periods per group."""
    rank = dense_rank().over(Window.partitionBy(*group_cols).orderBy(period_col))
    return (
        df.withColumn("run", col(period_col) - rank)
        .groupBy(*group_cols, "run")
        .agg(F.min(period_col).alias("first"), F.max(period_col).alias("last"))
        .drop("run")
    )


def format_period_ranges(condition: Column) -> Column:
    """Aggregate the `find_consecutive_periods` rows matching `condition` into a string.

    For example: `2018, 2023–2024`.
    """
    label = expr("if(first = last, string(first), concat(first, '–', last)) AS label")
    ranges = sort_array(collect_list(when(condition, struct("first", label))))
    return array_join(ranges["label"], ", ")

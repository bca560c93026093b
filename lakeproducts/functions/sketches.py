"""Distinct counts from HyperLogLog sketches, which merge into subtotals without another scan."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
)

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
LOG2_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch."""
    # Hash values first, because the sketch would otherwise skip empty strings.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), LOG2_REGISTERS)


def distinct_estimate(sketch_column: str) -> Column:
    """Merge sketches and return the approximate distinct count, or 0 if there are none."""
    return coalesce(hll_sketch_estimate(hll_union_agg(sketch_column, True)), lit(0))

"""Hot key detection and salted joins for handling data skew."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from lakeproducts.session import get_shuffle_partitions
from lakeproducts.storage.files import Location
from lakeproducts.storage.scratch import MaterializedResult, materialize

HOT_KEY_ROW_THRESHOLD = 1_000
MAX_HOT_KEYS = 256
MAX_SALTS = 1_024


def hot_keys(
    rows: DataFrame, key: Sequence[str], weight: str | None = None
) -> dict[int, int]:
    """Map each hot key's hash to its row count, or to the sum of its `weight` column if given.

    Any other key has at most `HOT_KEY_ROW_THRESHOLD` rows, or at most 1/`MAX_HOT_KEYS` of all rows.
    """
    row_count = F.sum(weight or lit(1)).alias("total")
    key_counts = rows.groupBy(xxhash64(*key).alias("digest")).agg(row_count)
    hot_key_counts = key_counts.filter(col("total") > HOT_KEY_ROW_THRESHOLD).orderBy(
        desc("total"), "digest"
    )
    return dict(hot_key_counts.take(MAX_HOT_KEYS))


def is_hot_key(key: Sequence[str], hot: dict[int, int]) -> Column:
    """Return whether the row's key hash is in `hot`, the result of `hot_keys`."""
    return xxhash64(*key).isin(list(hot)) if hot else lit(False)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    hot: dict[int, int] | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key. Right and full joins are not supported.

    Rows with a hot key are salted, and the matching lookup rows are replicated for each salt.
    The salt hashes the row's values and partition ID, so exact duplicates are spread out too.
    It does not use the row's position in the partition, which may change on a task retry.
    `hot` is computed from `rows` if omitted. It affects only partitioning, not the result.
    """
    hot = hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(key), how)

    salt_limit = min(MAX_SALTS, get_shuffle_partitions(rows.sparkSession))
    map_entries = (
        f"{key_hash}L, {min(salt_limit, 4 * row_count // HOT_KEY_ROW_THRESHOLD)}"
        for key_hash, row_count in hot.items()
    )
    salt_counts = expr(f"map({', '.join(map_entries)})")
    num_salts = coalesce(try_element_at(salt_counts, xxhash64(*key)), lit(1))
    salted_rows = rows.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *rows.columns), num_salts)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class SkewAwareLookup:
    """A materialized aggregate by `key`, with the row counts of its hot keys."""

    written: MaterializedResult
    key: Sequence[str]
    hot: dict[int, int]

    def joined_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the source rows back to their aggregate using `salted_join`."""
        return salted_join(rows, self.written.join_side(), self.key, how, self.hot)


def build_skew_aware_lookup(
    key_aggregates: DataFrame,
    key: Sequence[str],
    weight: str,
    scratch_location: Location | None = None,
    wanted: Column | None = None,
    **metrics: Column,
) -> SkewAwareLookup:
    """Materialize `key_aggregates`, reusing the row counts in `weight` to detect hot keys.

    Only keys that satisfy `wanted` will match in a join. Other hot keys are still salted.
    """
    wanted = lit(True) if wanted is None else wanted
    is_hot = col(weight) > HOT_KEY_ROW_THRESHOLD
    materialized = materialize(
        key_aggregates.filter(wanted | is_hot),
        scratch_location,
        heavy=count_if(is_hot),
        **metrics,
    )
    hot = (
        hot_keys(materialized.rows, key, weight)
        if materialized.measures["heavy"]
        else {}
    )
    return SkewAwareLookup(
        replace(materialized, rows=materialized.rows.filter(wanted)), key, hot
    )

"""Hash-based duplicate key detection for data whose keys are mostly unique."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull, xxhash64

from lakeproducts.operators.skew import build_skew_aware_lookup


def flag_possible_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add `may_repeat`, true for duplicate keys, with rare false positives from hash collisions.

    The first pass shuffles only key hashes. Exact full-row comparisons can then be limited to the
    flagged rows, without shuffling the rest.
    """
    hashed_df = df.withColumn("key_hash", xxhash64(*key))
    duplicate_hashes_df = (
        hashed_df.groupBy("key_hash")
        .agg(count("*").alias("key_rows"))
        .filter("key_rows > 1")
    )
    flagged_df = build_skew_aware_lookup(
        duplicate_hashes_df, ["key_hash"], "key_rows"
    ).joined_to(hashed_df, "left")
    return flagged_df.select(*df.columns, isnotnull("key_rows").alias("may_repeat"))

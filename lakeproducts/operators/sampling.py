"""Deterministic sampling with an exact sample size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

_OVERSAMPLING_FACTOR = 2


def sample_by_key_hash(
    df: DataFrame, key: str, sample_size: int, seed: int
) -> DataFrame:
    """Return the `sample_size` rows with the lowest seeded key hashes, or all rows if fewer.

    The same keys and seed give the same sample regardless of row order or file layout. A plain
    top-k would send `sample_size` rows from every partition to one task, so a hash threshold first
    filters to about twice the sample size. The threshold is raised in the rare case that too few
    rows pass.
    """
    key_hash = xxhash64(lit(seed), key)
    quantile = key_hash / 2.0**64 + 0.5
    fraction = _OVERSAMPLING_FACTOR * sample_size / max(df.count(), 1)
    while fraction < 1 and df.filter(quantile <= fraction).count() < sample_size:
        fraction *= 2
    return df.filter(quantile <= fraction).orderBy(key_hash, key).limit(sample_size)

"""Key-based comparison of two snapshots of a dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from lakeproducts.functions.flags import any_of


def diff_by_key(
    before_df: DataFrame,
    after_df: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return keys that exist on only one side or differ in `compare_cols` (null-safe).

    Keys must be unique on each side. `change` is 'added', 'removed' or 'changed'. Each non-key
    column is returned with `_before` and `_after` suffixes, null where that side lacks the key.
    """
    value_cols = [name for name in before_df.columns if name not in key]
    sides = {"before": before_df, "after": after_df}
    left_df, right_df = (
        df.select(*key, struct(*value_cols).alias(side)) for side, df in sides.items()
    )
    old, new = map(col, sides)
    change = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(
            any_of(~old[name].eqNullSafe(new[name]) for name in compare_cols), "changed"
        )
    )
    suffixed_cols = [
        col(side)[name].alias(f"{name}_{side}") for name in value_cols for side in sides
    ]
    return (
        left_df.join(right_df, list(key), "full")
        .select(*key, change.alias("change"), *suffixed_cols)
        .filter("change IS NOT NULL")
    )

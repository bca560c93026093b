"""Slowly changing dimensions (SCD type 2) over numbered releases, each a full source snapshot.

A history row is valid from `valid_from_version` (inclusive) to `valid_to_version` (exclusive),
which is null while the row is current. A valid history has one current row per key, but these
operators do not assume that: a key may have any number of rows.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from lakeproducts.functions.arrays import has_elements, coalesce_to_empty_array
from lakeproducts.functions.flags import is_true
from lakeproducts.operators.skew import hot_keys, is_hot_key, salted_join
from lakeproducts.session import run_concurrently

VALID_FROM = "valid_from_version"
VALID_TO = "valid_to_version"

# Row statuses after merging a release.
KEPT = "kept"
CLOSED = "closed"
OPENED = "opened"
PLACEHOLDER = "stand_in"
ROW_STATUSES = (KEPT, CLOSED, OPENED, PLACEHOLDER)

# Change types for a key or value between consecutive releases.
NEW = "new"
CHANGED = "changed"
WITHDRAWN = "withdrawn"
REVISED = "revised"


class HistoryCounts(NamedTuple):
    """Total, current and closed row counts of a history table."""

    rows: int
    current: int
    closed: int


def count_history_rows(history: DataFrame) -> HistoryCounts:
    """Count total, current and closed rows, including duplicates."""
    total_count, closed_count = history.agg(count("*"), count(VALID_TO)).first()
    return HistoryCounts(total_count, total_count - closed_count, closed_count)


def current_rows(history: DataFrame) -> DataFrame:
    """Return the rows that have not been closed."""
    return history.filter(isnull(VALID_TO))


def get_closed_rows(history: DataFrame) -> DataFrame:
    """Return the rows that a release revised or withdrew."""
    return history.filter(isnotnull(VALID_TO))


def to_current_rows(df: DataFrame, version: int, **audit_cols: Column) -> DataFrame:
    """Convert release rows to current history rows valid from `version`, adding `audit_cols`."""
    validity_cols = {VALID_FROM: lit(version), VALID_TO: lit(None).cast("int")}
    return df.withColumns(validity_cols | audit_cols)


def is_valid_in(version: Column | int, row: Column | None = None) -> Column:
    """Test whether the validity range of the row, or of the struct `row`, includes `version`."""
    start, end = (
        col(name) if row is None else row[name] for name in (VALID_FROM, VALID_TO)
    )
    return (start <= version) & (end.isNull() | (end > version))


def as_of_version(history: DataFrame, version: int) -> DataFrame:
    """Return the source snapshot as of `version`."""
    return history.filter(is_valid_in(version))


def apply_release(
    history: DataFrame,
    release: DataFrame,
    key: Sequence[str],
    version: int,
    **audit_cols: Column
) -> DataFrame:
    """Merge `release`, one row per key with the tracked columns, and return the full history.

    If a key is missing from the release or differs from any of its current rows (null-safe), all
    its current rows are closed at `version`. Each new or changed key gets a row valid from
    `version`, with `audit_cols` supplying the untracked columns. The merge is idempotent.
    """
    current_df = current_rows(history)
    merged_df = merge_current_rows(
        current_df, release, key, version, **audit_cols
    ).drop("held_rows")
    is_placeholder = col("fate") == PLACEHOLDER
    duplicates_df = expand_placeholder_rows(
        current_df, merged_df.filter(is_placeholder), key
    )
    return get_closed_rows(history).unionByName(
        merged_df.filter(~is_placeholder).union(duplicates_df).drop("fate")
    )


def merge_current_rows(
    current_df: DataFrame,
    release: DataFrame,
    key: Sequence[str],
    version: int,
    **audit_cols: Column
) -> DataFrame:
    """Merge `release` into the current rows, recording each row's status in `fate`.

    This is the first step of `apply_release`. It uses one aggregation instead of a join, so each
    side is shuffled once and duplicates of a hot key are combined before the shuffle. The trade-off
    is that multiple current rows for a key collapse into a placeholder, with their count in
    `held_rows`.
    """
    untracked_cols = [
        name for name in current_df.columns if name not in (*release.columns, VALID_TO)
    ]
    per_key_df = _union_and_group_by_key(
        current_df, release, key, origin=struct(*untracked_cols)
    ).agg(
        count("held").alias("held_rows"),
        F.min("held").alias("held"),
        F.max("offered").alias("offered"),
        any_value("origin", ignoreNulls=True).alias("origin"),
        is_true(_all_equal(col("held"), F.max("offered"))).alias("is_unchanged"),
    )

    def build_row(
        values_col: str, metadata: Column, valid_to: Column, status: Column
    ) -> Column:
        fields = {
            "values": col(values_col),
            "origin": metadata,
            VALID_TO: valid_to,
            "fate": status,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    current_count = col("held_rows")
    is_changed = ~col("is_unchanged")
    old_status = (
        when(current_count > 1, PLACEHOLDER).when(is_changed, CLOSED).otherwise(KEPT)
    )
    old_row = build_row("held", col("origin"), when(is_changed, version), old_status)
    audit_cols[VALID_FROM] = lit(version)
    new_metadata = struct(*(audit_cols[name].alias(name) for name in untracked_cols))
    new_row = when(
        is_changed, build_row("offered", new_metadata, lit(None), lit(OPENED))
    )
    return (
        per_key_df.select(*key, "held_rows", inline(array(old_row, new_row)))
        .filter(isnotnull("values"))
        .select("*", "values.*", "origin.*")
        .select(*current_df.columns, "fate", "held_rows")
    )


def expand_placeholder_rows(
    current_df: DataFrame,
    placeholders_df: DataFrame,
    key: Sequence[str],
    hot: dict[int, int] | None = None,
) -> DataFrame:
    """Expand each placeholder to all current rows for its key, closing them if it is closed.

    This is the second step of `apply_release`. The join salts the `hot` keys, which are detected
    from the data if not provided.
    """
    expanded_df = salted_join(
        current_df.drop(VALID_TO), placeholders_df.select(*key, VALID_TO), key, hot=hot
    )
    status = when(isnull(VALID_TO), KEPT).otherwise(CLOSED)
    return expanded_df.select(*current_df.columns, status.alias("fate"))


def diff_release(
    current_df: DataFrame, release: DataFrame, key: Sequence[str], shown: str
) -> DataFrame:
    """Return the keys that differ between the current rows and `release`, in one aggregation.

    `change` is the change type and `changed_columns` lists the differing columns. `current_value`
    is the maximum of column `shown` over the key's current rows, and `incoming_value` is its value
    in the release.
    """
    existing = col("held")
    incoming = F.max("offered")

    def is_column_unchanged(name: str) -> Column:
        # Wrap the values in arrays to make the comparison null-safe.
        return _all_equal(
            when(existing.isNotNull(), array(existing[name])), array(incoming[name])
        )

    column_diffs = [
        when(~is_column_unchanged(name), name)
        for name in release.columns
        if name not in key
    ]
    change = (
        when(count(existing) == 0, NEW)
        .when(incoming.isNull(), WITHDRAWN)
        .otherwise(CHANGED)
    )
    changed_columns = when(change == CHANGED, array_compact(array(*column_diffs)))
    return (
        _union_and_group_by_key(current_df, release, key)
        .agg(
            change.alias("change"),
            coalesce_to_empty_array(changed_columns).alias("changed_columns"),
            F.max(existing[shown]).alias("current_value"),
            incoming[shown].alias("incoming_value"),
        )
        .filter((col("change") != CHANGED) | has_elements("changed_columns"))
    )


def get_revisions(history: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Pair each closed row's `previous` value with the `revised` value of its successor.

    A successor starts at the version where the closed row ends; without one, `change_type` is
    'withdrawn'. Most rows start in a version that closed no rows and are filtered out at the scan.
    A left join can be salted for skew in the closed rows but not in the successors. Keys with many
    successors cannot be withdrawn, so they use a salted inner join instead.
    """
    join_key = [*key, VALID_TO]
    closed_df = get_closed_rows(history).select(
        *join_key, VALID_FROM, col(value_col).alias("previous")
    )
    end_versions = [
        version for (version,) in closed_df.select(VALID_TO).distinct().collect()
    ]
    successors_df = history.filter(col(VALID_FROM).isin(end_versions)).select(
        *key,
        col(VALID_FROM).alias(VALID_TO),
        col(value_col).alias("revised"),
        lit(REVISED).alias("change_type"),
    )
    hot_key_jobs = [
        partial(hot_keys, df, join_key) for df in (closed_df, successors_df)
    ]
    hot_closed_keys, hot_successor_keys = run_concurrently(
        history.sparkSession, hot_key_jobs
    )
    has_many_successors = is_hot_key(join_key, hot_successor_keys)
    left_df = closed_df.filter(~has_many_successors)
    right_df = successors_df.filter(~has_many_successors).hint("merge")
    revisions_df = salted_join(left_df, right_df, join_key, "left", hot_closed_keys)
    if hot_successor_keys:
        left_df = successors_df.filter(has_many_successors)
        right_df = closed_df.filter(has_many_successors).hint("merge")
        revisions_df = revisions_df.unionByName(
            salted_join(left_df, right_df, join_key, hot=hot_successor_keys)
        )
    return revisions_df.fillna(WITHDRAWN, "change_type")


def find_duplicate_current_keys(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys with multiple current rows, each with its `count`."""
    return current_rows(history).groupBy(*key).count().filter("count > 1")


def has_invalid_version_range() -> Column:
    """Test whether a row's validity range is empty or reversed."""
    return col(VALID_TO) <= col(VALID_FROM)


def violations(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys with multiple current rows or an invalid version range, labelled by `problem`."""
    duplicates_df = find_duplicate_current_keys(history, key).select(
        *key, lit("two current rows").alias("problem")
    )
    invalid_ranges_df = history.filter(has_invalid_version_range()).select(
        *key, lit("empty or reversed range")
    )
    return duplicates_df.union(invalid_ranges_df)


def find_version_overlaps(
    history: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Find, per key, the start versions at which two or more rows are valid.

    `valid_rows` counts those rows, and `lowest` and `highest` are their minimum and maximum values.
    Rows are pre-aggregated by validity range, so the array collected per key is bounded by the
    number of versions rather than the number of rows.
    """
    ranges_df = history.groupBy(*key, VALID_FROM, VALID_TO).agg(
        count("*").alias("rows"),
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
    )
    range_struct = struct(VALID_FROM, VALID_TO, "rows", "lowest", "highest")
    return (
        ranges_df.groupBy(*key)
        .agg(collect_list(range_struct).alias("ranges"), F.sum("rows").alias("rows"))
        .filter("rows > 1")
        .withColumn("version", explode(array_distinct(col("ranges")[VALID_FROM])))
        .withColumn(
            "valid", F.filter("ranges", lambda row: is_valid_in(col("version"), row))
        )
        .select(
            *key,
            "version",
            expr("aggregate(valid.rows, 0L, (total, rows) -> total + rows)").alias(
                "valid_rows"
            ),
            array_min("valid.lowest").alias("lowest"),
            array_max("valid.highest").alias("highest"),
        )
        .filter("valid_rows > 1")
    )


def versions(history: DataFrame) -> Column:
    """Return a scalar subquery for the sorted array of versions that opened or closed a row."""
    ranges_df = history.select(VALID_FROM, VALID_TO).distinct()
    bounds_df = ranges_df.select(explode(array(VALID_FROM, VALID_TO)).alias("version"))
    return bounds_df.agg(sort_array(collect_set("version"))).scalar()


def _union_and_group_by_key(
    current_df: DataFrame,
    release: DataFrame,
    key: Sequence[str],
    **extra_current_cols: Column
) -> GroupedData:
    """Union and group by key, with tracked values in `held` (current) and `offered` (release)."""
    tracked_values = struct(*(name for name in release.columns if name not in key))
    existing_df = current_df.withColumns({"held": tracked_values, **extra_current_cols})
    incoming_df = release.select(*key, tracked_values.alias("offered"))
    return existing_df.unionByName(incoming_df, allowMissingColumns=True).groupBy(*key)


def _all_equal(values: Column, target: Column) -> Column:
    """Return an aggregate testing whether all `values` equal `target`, using their min and max."""
    return (F.min(values) == target) & (F.max(values) == target)

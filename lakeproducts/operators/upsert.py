"""Upserts of versioned rows, where the latest version wins.

A stored row is replaced only by a strictly later version, never when either version is null.
That makes every operator here idempotent: reapplying the same changes is a no-op.

Changes are deduplicated with aggregates rather than window functions. Partial aggregation leaves
one row per key in each task before the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    isnull,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
KEEP = "keep"


def get_latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order_cols` (nulls lowest), plus per-key `aggregates`."""
    latest_row = max_by(_non_key_struct(df, key_cols), struct(*order_cols)).alias(
        "newest"
    )
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*key_cols)
        .agg(latest_row, *extra_aggs)
        .select(*key_cols, "newest.*", *aggregates)
    )


def classify_merge_actions(
    target: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    version_col: str,
    deletions: DataFrame | None = None,
) -> DataFrame:
    """Return each key's `stored` row, latest `incoming` row and merge `action`.

    `changes` has the columns of `target` plus an `in_scope` flag. A key whose latest change is
    out of scope, or that appears in `deletions`, is deleted regardless of its stored version, or
    omitted from the result if it is not in `target`. Such changes are shuffled without their
    payload, which matters when most of a source is out of scope.
    """
    payload = _non_key_struct(target, key_cols)
    incoming_rows = changes.select(
        *key_cols,
        col(version_col).alias("incoming_version"),
        when(col("in_scope"), payload).alias("incoming"),
    )
    order_cols = ["incoming_version"]
    if deletions is not None:
        tombstones = deletions.select(*key_cols, lit(True).alias("is_deleted"))
        incoming_rows = incoming_rows.unionByName(tombstones, allowMissingColumns=True)
        order_cols.insert(0, "is_deleted")
    action = (
        when(expr("is_changed AND incoming IS NULL"), DELETE)
        .when(isnull("stored"), INSERT)
        .when(col("incoming_version") > col("stored")[version_col], UPDATE)
        .otherwise(KEEP)
    )
    return (
        target.select(*key_cols, payload.alias("stored"))
        .join(
            get_latest_per_key(
                incoming_rows, key_cols, order_cols, is_changed=lit(True)
            ),
            list(key_cols),
            "full",
        )
        .filter("stored IS NOT NULL OR incoming IS NOT NULL")
        .withColumn("action", action)
    )


def merge(
    target: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    version_col: str,
    deletions: DataFrame | None = None,
) -> DataFrame:
    """Apply `classify_merge_actions` and return the merged table. Each input is shuffled once."""
    action = col("action")
    merged_row = when(action == KEEP, col("stored")).otherwise(col("incoming"))
    return (
        classify_merge_actions(target, changes, key_cols, version_col, deletions)
        .filter(action != DELETE)
        .withColumn("merged", merged_row)
        .select(*key_cols, "merged.*")
    )


def get_rows_to_upsert(
    target: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    version_col: str,
    batch_number: Column,
) -> DataFrame:
    """Return the rows to upsert into `target`, as if the `changes` batches were applied in order.

    No loop over the batches is needed: each key gets its latest version, from the earliest batch
    containing it. The exception is a new key whose first version is null, which is never replaced.
    """
    payload = _non_key_struct(changes, key_cols)
    incoming_version = col(version_col)
    unversioned_payload = when(incoming_version.isNull(), payload)
    candidates = changes.groupBy(*key_cols).agg(
        max_by(payload, struct(incoming_version, -batch_number)).alias("newest"),
        max_by(unversioned_payload, struct(-batch_number, incoming_version)).alias(
            "unversioned_start"
        ),
    )
    is_new = isnull("stored")
    upsert_row = coalesce(when(is_new, col("unversioned_start")), "newest")
    return (
        candidates.join(
            _get_stored_versions(target, changes, key_cols, version_col),
            list(key_cols),
            "left",
        )
        .filter(is_new | (col("newest")[version_col] > col("stored")[version_col]))
        .withColumn("taken", upsert_row)
        .select(*key_cols, "taken.*")
    )


def classify_upsert_actions(
    target: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    version_col: str,
    batch_col: str,
) -> DataFrame:
    """Return the upsert `action` and the `records` count for each key and batch.

    A key's version before a batch is the running maximum, or null if its initial version was null.
    """
    incoming_version = col(version_col)
    batch_versions = changes.groupBy(*key_cols, batch_col).agg(
        F.max(version_col).alias(version_col), count("*").alias("records")
    )
    batch_window = Window.partitionBy(*key_cols).orderBy(batch_col)
    preceding_window = batch_window.rowsBetween(Window.unboundedPreceding, -1)
    initial_version = coalesce("stored", first(struct(version_col)).over(batch_window))[
        version_col
    ]
    prior_version = when(
        initial_version.isNotNull(),
        greatest(initial_version, F.max(version_col).over(preceding_window)),
    )
    is_new = isnull("stored") & (row_number().over(batch_window) == 1)
    action = (
        when(is_new, INSERT)
        .when(incoming_version > prior_version, UPDATE)
        .otherwise(KEEP)
    )
    stored_versions = _get_stored_versions(target, changes, key_cols, version_col)
    return batch_versions.join(stored_versions, list(key_cols), "left").select(
        *key_cols, batch_col, "records", action.alias("action")
    )


def _get_stored_versions(
    target: DataFrame, changes: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the stored version of each changed key.

    When `changes` is small, Spark broadcasts its keys and filters `target` without a shuffle.
    """
    matched_rows = target.join(
        changes.select(*key_cols).distinct(), list(key_cols), "left_semi"
    )
    return matched_rows.select(*key_cols, struct(version_col).alias("stored"))


def _non_key_struct(df: DataFrame, key_cols: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in key_cols))

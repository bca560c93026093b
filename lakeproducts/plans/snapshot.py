"""Merge a range of snapshot partitions into the works table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from lakeproducts.functions.arrays import distinct_present
from lakeproducts.functions.flags import is_true
from lakeproducts.operators.skew import salted_join
from lakeproducts.operators.upsert import (
    merge,
    classify_merge_actions,
    get_latest_per_key,
)
from lakeproducts.plans.records import SOURCE_SNAPSHOT, with_flat_fields
from lakeproducts.schemas import WORK_KEY, WORK_VERSION, WORKS
from lakeproducts.storage.scratch import materialize

# Default subfield to load: polymers and plastics.
SUBFIELD = "https://works.example/subfields/2507"


def is_in_scope(subfield: str = SUBFIELD) -> Column:
    """Return whether a work's primary topic is in `subfield`; false if any nested level is null."""
    return col("primary_topic.subfield.id").eqNullSafe(subfield)


def count_partition_rows(snapshot: DataFrame, subfield: str = SUBFIELD) -> DataFrame:
    """Count total and in-scope rows per partition."""
    return snapshot.groupBy("partition_date").agg(
        count("*").alias("row_count"),
        count_if(is_in_scope(subfield)).alias("in_scope_rows"),
    )


def flatten(snapshot: DataFrame, subfield: str = SUBFIELD) -> DataFrame:
    """Flatten snapshot rows to the works schema, with `in_scope` instead of `loaded_at`."""
    derived_columns = {
        "is_xpac": is_true("is_xpac"),
        "institution_ids": distinct_present("institutions.id"),
        "country_codes": distinct_present("institutions.country_code"),
        "source": lit(SOURCE_SNAPSHOT),
        "in_scope": is_in_scope(subfield),
    }
    columns = [name for name in WORKS.names if name != "loaded_at"]
    return (
        with_flat_fields(snapshot)
        .withColumns(derived_columns)
        .selectExpr(*columns, "in_scope")
    )


def get_relevant_changes(
    snapshot: DataFrame, works: DataFrame, subfield: str = SUBFIELD
) -> DataFrame:
    """Return the flattened rows that are in scope or would move a stored work out of scope.

    Few works move out of scope. Finding them by id alone usually avoids shuffling full rows,
    and only the relevant rows are flattened.
    """
    out_of_scope_df = snapshot.filter(~is_in_scope(subfield))
    out_of_scope_ids = out_of_scope_df.select("id").distinct()
    matched_ids = materialize(
        works.select("id").join(out_of_scope_ids, "id", "left_semi")
    )
    matched_df = salted_join(
        out_of_scope_df, matched_ids.join_side(), ["id"], "left_semi"
    )
    return flatten(
        snapshot.filter(is_in_scope(subfield)).unionByName(matched_df), subfield
    )


def get_deletions_since(deleted_works: DataFrame, watermark: str) -> DataFrame:
    """Filter the publisher's cumulative deletion list to unapplied entries after `watermark`."""
    return deleted_works.filter(col("deleted_date") > watermark).withColumnRenamed(
        "work_id", "id"
    )


def get_latest_deletions(deletions: DataFrame) -> DataFrame:
    """Return the latest `deleted_date` for each deleted `id`."""
    return deletions.groupBy("id").agg(F.max("deleted_date").alias("deleted_date"))


def merge_snapshot(
    works: DataFrame,
    snapshot: DataFrame,
    deletions: DataFrame,
    subfield: str = SUBFIELD,
    **metadata_columns: Column,
) -> DataFrame:
    """Upsert the nested `snapshot` rows into `works` and apply `deletions`.

    `metadata_columns` are set on inserted and updated rows. Only the columns in `works` are read
    and shuffled, so callers that need a subset should select it first.
    """
    in_scope_df = flatten(snapshot.filter(is_in_scope(subfield)), subfield).withColumns(
        metadata_columns
    )
    # A second scan of three columns is cheaper than flattening every row.
    out_of_scope_df = snapshot.filter(~is_in_scope(subfield)).select(
        *WORK_KEY, WORK_VERSION, lit(False).alias("in_scope")
    )
    changes_df = in_scope_df.unionByName(out_of_scope_df, allowMissingColumns=True)
    return merge(works, changes_df, WORK_KEY, WORK_VERSION, deletions)


def preview_merge(
    works: DataFrame, snapshot: DataFrame, subfield: str = SUBFIELD
) -> DataFrame:
    """Return the merge action for each changed work that is in scope or already stored."""
    target_df = works.select("id", "updated_date", "source")
    return (
        classify_merge_actions(
            target_df, flatten(snapshot, subfield), WORK_KEY, WORK_VERSION
        )
        .filter("is_changed")
        .selectExpr(
            "id",
            "action",
            "incoming_version AS incoming_updated_date",
            "stored.updated_date AS stored_updated_date",
            "stored.source AS stored_source",
        )
    )


def reconcile_with_snapshot(
    works: DataFrame, snapshot: DataFrame, subfield: str = SUBFIELD
) -> DataFrame:
    """Compare the works table with the full snapshot and count works by reconciliation status.

    This explains why the table's row count differs from the publisher's: works never loaded,
    works seen only in the feed, and the expansion set that the publisher hides by default.
    """
    versions_df = flatten(snapshot, subfield).selectExpr(
        "id", "updated_date AS published", "in_scope", "is_xpac AS was_xpac"
    )
    finding_sql = """
        CASE WHEN source IS NULL THEN 'not stored'
             WHEN in_scope IS NULL THEN 'not in snapshot'
             WHEN NOT in_scope THEN 'out of scope'
             WHEN updated_date IS NULL OR published IS NULL THEN 'undated'
             WHEN updated_date < published THEN 'stale'
             WHEN updated_date > published THEN 'ahead'
             ELSE 'equal' END AS finding"""
    return (
        works.join(
            get_latest_per_key(versions_df, WORK_KEY, ["published"]), "id", "full"
        )
        .filter("in_scope OR source IS NOT NULL")
        .selectExpr(
            finding_sql,
            "coalesce(source, 'none') AS source",
            "coalesce(is_xpac, was_xpac) AS is_xpac",
        )
        .groupBy("finding", "source", "is_xpac")
        .agg(count("*").alias("works"))
    )


def returned_works(
    snapshot: DataFrame, deletions: DataFrame, subfield: str = SUBFIELD
) -> DataFrame:
    """Return in-scope works that the publisher updated on a later day than their latest deletion.

    Deletions take precedence regardless of date, so a rebuild omits these active works.
    """
    versions_df = flatten(snapshot, subfield).select("id", "updated_date", "in_scope")
    updated_day = col("updated_date").cast("date").cast("string")
    return (
        get_latest_per_key(versions_df, WORK_KEY, [WORK_VERSION])
        .join(get_latest_deletions(deletions), "id")
        .filter(col("in_scope") & (updated_day > col("deleted_date")))
        .select("id", "deleted_date", "updated_date")
    )

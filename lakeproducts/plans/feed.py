"""Transformations for the daily feed, which loads recent works incrementally between snapshots.

Each fetch re-reads a lookback window of publication dates to pick up works indexed a few weeks
late. Fetches therefore overlap heavily, and every transformation here tolerates duplicates.
"""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    raise_error,
    unix_date,
)

from lakeproducts.functions.arrays import distinct_filled, coalesce_to_empty_array
from lakeproducts.functions.flags import is_true
from lakeproducts.functions.times import format_timestamp, parse_date, parse_timestamp
from lakeproducts.operators.upsert import (
    INSERT,
    KEEP,
    UPDATE,
    get_latest_per_key,
    classify_upsert_actions,
    get_rows_to_upsert,
)
from lakeproducts.plans.records import SOURCE_FEED, SOURCE_SNAPSHOT, with_flat_fields
from lakeproducts.schemas import FEED_LANDING, WORK_KEY, WORK_VERSION

WINDOW_DAYS = 30
VERSION_KEY = [*WORK_KEY, WORK_VERSION]


def to_landing_records(records: DataFrame) -> DataFrame:
    """Flatten raw records to the landing schema, dropping personal data and normalizing timestamps.

    A null `id` or `fetch_date` raises an error when the result is evaluated.
    """
    derived_cols = {
        "id": _require_non_null("id"),
        "fetch_date": _require_non_null("fetch_date"),
        "sdg_ids": coalesce_to_empty_array("sdg_ids"),
        "institution_ids": coalesce_to_empty_array(distinct_filled("institutions.id")),
        "country_codes": coalesce_to_empty_array(
            distinct_filled("institutions.country_code")
        ),
        "created_date": format_timestamp(parse_timestamp(col("created_date"))),
        "updated_date": format_timestamp(parse_timestamp(col("updated_date"))),
    }
    return (
        with_flat_fields(records)
        .withColumns(derived_cols)
        .selectExpr(*FEED_LANDING.names)
    )


def cast_feed_records(landing_records: DataFrame) -> DataFrame:
    """Cast feed records to the works table's types, apply its defaults and add `source`."""
    return landing_records.withColumns(
        {
            "publication_date": parse_date(col("publication_date")),
            "is_xpac": is_true("is_xpac"),
            "created_date": parse_timestamp(col("created_date")),
            "updated_date": parse_timestamp(col("updated_date")),
            "source": lit(SOURCE_FEED),
        }
    )


def get_feed_upserts(works: DataFrame, landing_records: DataFrame) -> DataFrame:
    """Return the rows to upsert into `works` to apply all landed fetches in date order."""
    records = cast_feed_records(landing_records).withColumn(
        "fetch_date", parse_date(col("fetch_date"))
    )
    upserts = get_rows_to_upsert(
        works, records, WORK_KEY, WORK_VERSION, unix_date("fetch_date")
    )
    return upserts.drop("fetch_date")


def summarize_daily_fetches(works: DataFrame, records: DataFrame) -> DataFrame:
    """Return each fetch's record count, upsert action counts and resulting `works` row count.

    Accepts either raw or landed records.
    """
    action = col("action")
    daily_counts = (
        classify_upsert_actions(
            works, cast_feed_records(records), WORK_KEY, WORK_VERSION, "fetch_date"
        )
        .groupBy("fetch_date")
        .agg(
            F.sum("records").alias("records"),
            count_if(action == INSERT).alias("inserted"),
            count_if(action == UPDATE).alias("updated"),
            count_if(action == KEEP).alias("unchanged"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_inserts = F.sum("inserted").over(Window.orderBy("fetch_date"))
    return daily_counts.withColumn(
        "table_rows", works.agg(count("*")).scalar() + cumulative_inserts
    )


def filter_to_feed_window(
    works: DataFrame, as_of: date, lookback_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the stored works that a fetch on `as_of` re-reads. The window has no upper bound."""
    publication_date = col("publication_date")
    return works.filter(publication_date >= as_of - timedelta(lookback_days)).select(
        "id",
        publication_date,
        "updated_date",
        "source",
        (publication_date > as_of).alias("is_future_dated"),
    )


def aggregate_delivered_versions(records: DataFrame) -> DataFrame:
    """Return the first and last fetch date and the delivery count per work and dated version."""
    updated_at = parse_timestamp(col("updated_date")).alias("updated_date")
    return (
        records.filter("updated_date != ''")
        .groupBy("id", updated_at)
        .agg(
            F.min("fetch_date").alias("first_fetch_date"),
            F.max("fetch_date").alias("last_fetch_date"),
            count("*").alias("deliveries"),
        )
    )


def merge_delivered_versions(batch_aggregates: DataFrame) -> DataFrame:
    """Re-aggregate the union of `aggregate_delivered_versions` results from several batches."""
    return batch_aggregates.groupBy(VERSION_KEY).agg(
        F.min("first_fetch_date").alias("first_fetch_date"),
        F.max("last_fetch_date").alias("last_fetch_date"),
        F.sum("deliveries").alias("deliveries"),
    )


def get_latest_writes(
    initial_works: DataFrame, changes_by_day: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the latest row by `fetch_date` for each work in `changes_by_day`.

    `action` is 'updated' if the work is in `initial_works`, and 'inserted' otherwise.
    """
    empty_df = initial_works.filter("false").withColumn("fetch_date", lit(""))
    daily_changes = (
        df.withColumn("fetch_date", lit(day)) for day, df in changes_by_day.items()
    )
    latest_writes = get_latest_per_key(
        reduce(DataFrame.unionByName, daily_changes, empty_df), WORK_KEY, ["fetch_date"]
    )
    existing_keys = initial_works.select(*WORK_KEY, lit("updated").alias("action"))
    return latest_writes.join(existing_keys, list(WORK_KEY), "left").fillna(
        "inserted", "action"
    )


def get_latest_versions(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Return each work's latest version across both raw sources, with version and delivery counts.

    Ties go to the snapshot, because its null `fetch_date` sorts first, and then to the
    earliest fetch.
    """
    selected_cols = ["id", "title", "cited_by_count", "updated_date"]
    deliveries = snapshot.select(
        *selected_cols, lit(SOURCE_SNAPSHOT).alias("source")
    ).unionByName(
        cast_feed_records(records).select(*selected_cols, "source", "fetch_date"),
        allowMissingColumns=True,
    )
    versions = deliveries.groupBy("id", "updated_date").agg(
        expr(
            "min_by(struct(source, title, cited_by_count), struct(fetch_date)) AS first"
        ),
        expr("count(*) AS deliveries"),
    )
    return (
        versions.groupBy("id")
        .agg(
            expr("max(updated_date) AS updated_date"),
            expr("max_by(first, struct(updated_date)) AS winner"),
            expr("count(updated_date) AS versions"),
            expr("sum(deliveries) AS deliveries"),
        )
        .select("id", "updated_date", "winner.*", "versions", "deliveries")
    )


def _require_non_null(col_name: str) -> Column:
    return coalesce(col_name, raise_error(f"a feed record has no {col_name}"))

"""Land the daily feed and upsert it into the works table. Feed loads never delete works."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lakeproducts.dates import validate_iso_date, utc_now
from lakeproducts.functions.times import timestamp_literal
from lakeproducts.plans import feed
from lakeproducts.schemas import FEED_RECORDS
from lakeproducts.sources.feed_pages import read_pages
from lakeproducts.sources.files import read_validated_source
from lakeproducts.storage.files import Location
from lakeproducts.storage.lake import Lake
from lakeproducts.storage.scratch import (
    MaterializedResult,
    create_scratch_folder,
    materialize,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyLoadResult:
    """The landed record count and the upserted works for one daily load."""

    landed: int
    changes: MaterializedResult


def land_feed(lake: Lake, records_path: str) -> list[str]:
    """Land raw records by their required `fetch_date` and return the dates landed."""
    records_df = read_validated_source(lake.spark, records_path, FEED_RECORDS)
    return lake.feed_landing.land_each(feed.to_landing_records(records_df))


def load_feed(lake: Lake, records_path: str, fetch_date: str) -> int:
    """Land and upsert one day's feed batch. Return the number of works inserted or updated.

    Records with a different fetch date are skipped. Those without one default to `fetch_date`.
    """
    date_col = col("fetch_date")
    date_filter = (date_col == validate_iso_date(fetch_date)) | date_col.isNull()
    records_df = read_validated_source(
        lake.spark, records_path, FEED_RECORDS, optional=["fetch_date"]
    )
    with create_scratch_folder(lake.spark) as scratch:
        return _load_day(
            lake, records_df.filter(date_filter), fetch_date, scratch
        ).changes.row_count


def load_feed_pages(lake: Lake, pages_path: str, fetch_date: str) -> DailyLoadResult:
    """Land API response pages as the batch for `fetch_date` and upsert their records."""
    validate_iso_date(fetch_date)
    records_df = read_pages(lake.spark, pages_path)
    return _load_day(lake, records_df, fetch_date, create_scratch_folder(lake.spark))


def catch_up_feed(lake: Lake, records_path: str) -> DataFrame:
    """Backfill feed batches in date order and return a summary of changes per day.

    The table is rewritten only once, regardless of the number of days.
    """
    records_df = read_validated_source(lake.spark, records_path, FEED_RECORDS)
    summary_df = feed.summarize_daily_fetches(lake.works.read(), records_df)
    fetch_dates = lake.feed_landing.land_each(feed.to_landing_records(records_df))
    with create_scratch_folder(lake.spark) as scratch:
        upsert_landed(lake, lake.feed_landing.read(fetch_dates), scratch)
    return summary_df


def upsert_landed(
    lake: Lake, landed_df: DataFrame, scratch: Location
) -> MaterializedResult:
    """Upsert new or more recent landed records and return them, materialized in `scratch`."""
    version = lake.works.current()
    upserts_df = feed.get_feed_upserts(lake.works.read(version), landed_df)
    changes = materialize(
        upserts_df.withColumn("loaded_at", timestamp_literal(utc_now())), scratch
    )
    lake.works.upsert(changes, version)
    log.info("the feed inserted or replaced %d works", changes.row_count)
    return changes


def _load_day(
    lake: Lake, records_df: DataFrame, fetch_date: str, scratch: Location
) -> DailyLoadResult:
    batch_df = records_df.withColumn("fetch_date", lit(fetch_date))
    landed_count = lake.feed_landing.land(feed.to_landing_records(batch_df), fetch_date)
    log.info("landed %d feed records for %s", landed_count, fetch_date)
    return DailyLoadResult(
        landed_count, upsert_landed(lake, lake.feed_landing.read([fetch_date]), scratch)
    )

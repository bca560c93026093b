"""Loading works from the snapshot and the feed, and looking at a load before or after it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeproducts import catalog
from lakeproducts.jobs import feed_load, refresh, samples
from lakeproducts.jobs import snapshot_load as snapshot_job
from lakeproducts.jobs.publish import publish
from lakeproducts.plans import feed, research, snapshot
from lakeproducts.queries.context import QueryContext
from lakeproducts.schemas import WORK_KEY, WORK_VERSION
from lakeproducts.sources.snapshot import read_snapshot
from lakeproducts.storage.lake import INITIAL_WATERMARK
from lakeproducts.storage.scratch import create_scratch_folder


def snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest snapshot release and return the works table."""
    data = QueryContext(spark, data_dir)
    lake = data.sandbox(works=True)
    snapshot_job.load_snapshot(lake, data.snapshot_release)
    return lake.works.read().drop("loaded_at")


def apply_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and return the works that the publisher deleted since the watermark."""
    data = QueryContext(spark, data_dir)
    return snapshot_job.apply_deletions(
        data.sandbox(works=True), data.path("deleted_works")
    )


def daily_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and upsert today's fetch, then return the works table."""
    data = QueryContext(spark, data_dir)
    lake = data.sandbox(works=True)
    feed_load.load_feed(lake, data.path("feed_records"), data.state.today.isoformat())
    return lake.works.read().drop("loaded_at")


def feed_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all fetches in order and return the change counts per day."""
    data = QueryContext(spark, data_dir)
    return feed_load.catch_up_feed(data.sandbox(works=True), data.path("feed_records"))


def feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all feed records to the landing zone as JSON Lines and read them back."""
    data = QueryContext(spark, data_dir)
    lake = data.sandbox()
    return lake.feed_landing.read(feed_load.land_feed(lake, data.path("feed_records")))


def works_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the works table from scratch by loading the full snapshot, then today's fetch."""
    data = QueryContext(spark, data_dir)
    lake = data.sandbox()
    today = data.state.today.isoformat()
    refresh.rebuild_works(lake, data.snapshot_release, data.path("feed_records"), today)
    return lake.works.read().drop("loaded_at")


def works_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of the stored works."""
    works_df = QueryContext(spark, data_dir).works
    return samples.sample_works(
        works_df, str(create_scratch_folder(spark) / "sample")
    ).drop("loaded_at")


def pending_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot partitions that the next load will read, with their row counts."""
    data = QueryContext(spark, data_dir)
    return snapshot_job.plan_snapshot(
        spark, data.snapshot_release, data.state.watermark
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened rows from pending partitions that are relevant to the works table."""
    data = QueryContext(spark, data_dir)
    return snapshot.get_relevant_changes(_pending_rows(data), data.works)


def snapshot_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the next snapshot merge and return the action for each changed work."""
    data = QueryContext(spark, data_dir)
    return snapshot.preview_merge(data.works, _pending_rows(data))


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored works against all partitions of the latest snapshot release."""
    data = QueryContext(spark, data_dir)
    return snapshot.reconcile_with_snapshot(data.works, _released_rows(data))


def returned_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the works that the publisher lists as deleted but updated after the deletion date."""
    data = QueryContext(spark, data_dir)
    deletions_df = snapshot.get_deletions_since(
        data.table("deleted_works"), INITIAL_WATERMARK
    )
    return snapshot.returned_works(_released_rows(data), deletions_df)


def country_year_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published country-year metrics that the next snapshot load will change."""
    data = QueryContext(spark, data_dir)
    after_df = research.works_by_country_year(
        _countable_after_load(data, research.COUNTRY_INPUTS)
    )
    return research.diff_country_year_metrics(data.by_country_year, after_df)


def topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years whose published topic counts will be stale after the next snapshot load."""
    data = QueryContext(spark, data_dir)
    trends = publish(
        data.sandbox(), catalog.TOPIC_TRENDS, research.topic_trends(data.countable)
    )
    return research.find_topic_count_mismatches(
        _countable_after_load(data, ["topic_id"]), trends.rows
    )


def feed_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored works within the lookback window of today's fetch."""
    data = QueryContext(spark, data_dir)
    return feed.filter_to_feed_window(data.works, data.state.today)


def latest_work_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each work across the snapshot and the feed."""
    data = QueryContext(spark, data_dir)
    return feed.get_latest_versions(
        data.table("snapshot_works"), data.table("feed_records")
    )


def _pending_rows(data: QueryContext) -> DataFrame:
    return snapshot_job.read_incremental_rows(
        data.spark, data.snapshot_release, data.state.watermark
    )


def _released_rows(data: QueryContext) -> DataFrame:
    release = data.snapshot_release
    return read_snapshot(data.spark, release.works_path, after=None, until=release.date)


def _countable_after_load(data: QueryContext, columns: Sequence[str]) -> DataFrame:
    """Merge only the required columns and return the countable works, without writing a table."""
    merged_df = snapshot.merge_snapshot(
        data.works.select(
            *WORK_KEY, WORK_VERSION, *research.COUNTABLE_INPUTS, *columns
        ),
        _pending_rows(data),
        snapshot.get_deletions_since(data.table("deleted_works"), data.state.watermark),
    )
    return research.countable_works(merged_df, data.state.today)

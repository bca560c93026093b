"""Queries that run each streaming job over all available data in a dataset."""

from pyspark.sql import DataFrame, SparkSession

from lakeproducts.jobs.feed_load import land_feed
from lakeproducts.queries.context import QueryContext
from lakeproducts.streaming import feed, releases, runs


def feed_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming upsert of all landed fetches and return the works table."""
    data = QueryContext(spark, data_dir)
    lake = data.sandbox(works=True)
    land_feed(lake, data.path("feed_records"))
    feed.stream_works(lake)
    return lake.works.read().drop("loaded_at")


def feed_stream_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return research metrics per country and year, updated incrementally from the feed stream."""
    data = QueryContext(spark, data_dir)
    lake = data.sandbox(works=True)
    land_feed(lake, data.path("feed_records"))
    return feed.stream_country_year(lake, data.state.today)


def feed_stream_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's overlapping fetches to one row per work version."""
    data = QueryContext(spark, data_dir)
    return feed.stream_versions(data.sandbox(), data.stream("feed_records"))


def release_stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every valid release in the stream's source directory and return the history table."""
    data = QueryContext(spark, data_dir)
    lake = data.sandbox(history=True)
    releases.stream_history(lake, data.path("release_rows"))
    return lake.history.read().drop("loaded_at")


def run_watch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire run log and return the monitored jobs that need attention."""
    data = QueryContext(spark, data_dir)
    job_runs_df = data.stream("job_runs")
    watched_jobs_df = data.table("watched_jobs")
    return runs.stream_job_problems(
        data.sandbox(), job_runs_df, watched_jobs_df, data.state.now
    )


def run_outcomes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run counts, failures and run duration by job kind and day."""
    data = QueryContext(spark, data_dir)
    return runs.stream_outcomes(data.sandbox(), data.stream("job_runs"))

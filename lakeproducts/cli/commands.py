"""CLI commands. Each returns a DataFrame to display, a success flag, or None."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lakeproducts import schemas
from lakeproducts.dates import utc_now
from lakeproducts.jobs import (
    feed_load,
    maintenance,
    products_build,
    readers,
    release_landing,
    release_load,
    report_build,
    run_watch,
    samples,
    snapshot_load,
)
from lakeproducts.jobs import refresh as chains
from lakeproducts.jobs.products_build import CountryListPaths
from lakeproducts.jobs.snapshot_load import SnapshotRelease
from lakeproducts.plans.emissions import CHEMICAL_SECTOR
from lakeproducts.plans.releases import find_invalid_rows, get_latest_release
from lakeproducts.plans.snapshot import SUBFIELD
from lakeproducts.queries.index import find_queries
from lakeproducts.sources.files import read_source, stream_source
from lakeproducts.sources.register import is_parquet_path, open_register
from lakeproducts.sources.snapshot import read_release_date
from lakeproducts.storage.formats import PARQUET
from lakeproducts.storage.lake import Lake
from lakeproducts.storage.table import RETENTION
from lakeproducts.streaming import feed as feed_streams
from lakeproducts.streaming import releases as release_streams
from lakeproducts.streaming import runs as run_streams


def load_snapshot(
    lake: Lake, snapshot: str, deletions: str, release: str, subfield: str = SUBFIELD
) -> None:
    """Load a snapshot release into the works table, unless it is already loaded."""
    snapshot_load.load_snapshot(
        lake, _resolve_snapshot_release(lake, snapshot, deletions, release, subfield)
    )


def apply_deletions(lake: Lake, deletions: str) -> DataFrame:
    """Remove the works deleted since the last snapshot load, without waiting for the next."""
    return snapshot_load.apply_deletions(lake, deletions)


def load_feed(lake: Lake, feed: str, as_of: date | None = None) -> None:
    """Land one day's feed records and upsert them into the works table."""
    feed_load.load_feed(lake, feed, _resolve_as_of_date(as_of).isoformat())


def load_feed_pages(lake: Lake, pages: str, as_of: date | None = None) -> None:
    """Land one day's raw feed API response pages and upsert them into the works table."""
    feed_load.load_feed_pages(lake, pages, _resolve_as_of_date(as_of).isoformat())


def catch_up_feed(lake: Lake, feed: str) -> DataFrame:
    """Backfill a backlog of feed batches and show a summary of changes per day."""
    return feed_load.catch_up_feed(lake, feed)


def land_feed(lake: Lake, feed: str) -> None:
    """Write feed batches to the landing zone for a streaming job to apply later."""
    feed_load.land_feed(lake, feed)


def rebuild_works(
    lake: Lake,
    snapshot: str,
    deletions: str,
    release: str,
    feed: str,
    as_of: date | None = None,
    subfield: str = SUBFIELD,
) -> None:
    """Rebuild the works table from the full snapshot, then apply the day's feed."""
    source = _resolve_snapshot_release(lake, snapshot, deletions, release, subfield)
    chains.rebuild_works(lake, source, feed, _resolve_as_of_date(as_of).isoformat())


def load_release(lake: Lake, register: str) -> bool:
    """Apply the latest register release to the history table, unless it is already loaded."""
    outcome = release_load.load_release(lake, register)
    return outcome is None or outcome.reconciled


def replay_releases(lake: Lake, register: str) -> bool:
    """Apply all pending register releases in order, rejecting invalid ones."""
    outcomes = release_load.replay_releases(lake, open_register(lake.spark, register))
    return all(outcome.reconciled for outcome in outcomes)


def build_products(
    lake: Lake, countries: str, exits: str, as_of: date | None = None
) -> bool:
    """Rebuild, publish and validate the data products."""
    result = products_build.build_products(
        lake, CountryListPaths(countries, exits), _resolve_as_of_date(as_of)
    )
    result.summary().show(truncate=False)
    return result.succeeded


def build_report(
    lake: Lake, countries: str, exits: str, out: str, as_of: date | None = None
) -> None:
    """Generate the report from the published products and print its path."""
    print(
        report_build.build_report(
            lake, CountryListPaths(countries, exits), _resolve_as_of_date(as_of), out
        )
    )


def refresh(
    lake: Lake,
    snapshot: str,
    deletions: str,
    release: str,
    feed: str,
    register: str,
    countries: str,
    exits: str,
    as_of: date | None = None,
    subfield: str = SUBFIELD,
) -> bool:
    """Run the snapshot, feed and register loads, then build the data products."""
    source = _resolve_snapshot_release(lake, snapshot, deletions, release, subfield)
    country_paths = CountryListPaths(countries, exits)
    return chains.refresh(
        lake, source, feed, register, country_paths, _resolve_as_of_date(as_of)
    ).succeeded


def maintain(lake: Lake, retention_days: int = RETENTION.days) -> None:
    """Compact the tables, expire old versions, and print the folders that can be removed."""
    for folder in maintenance.maintain_lake(lake, timedelta(retention_days)):
        print(folder)


def stream_works(lake: Lake) -> None:
    """Upsert the feed batches landed since the last run."""
    feed_streams.stream_works(lake)


def stream_country_year(lake: Lake, as_of: date | None = None) -> DataFrame:
    """Upsert newly landed feed batches and update the aggregates by country and year."""
    return feed_streams.stream_country_year(lake, _resolve_as_of_date(as_of))


def stream_versions(
    lake: Lake, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest new raw feed files into the table of delivered versions."""
    records_df = stream_source(lake.spark, feed, schemas.FEED_RECORDS, files_per_batch)
    return feed_streams.stream_versions(lake, records_df)


def stream_history(lake: Lake, register: str) -> bool:
    """Apply the releases that have arrived since the last run, rejecting invalid ones."""
    if is_parquet_path(register):
        return all(
            outcome.applied
            for outcome in release_streams.stream_history(lake, register)
        )
    results = release_streams.stream_csv_releases(lake, register)
    return all(result.outcome != release_streams.REFUSED for result in results)


def stream_problems(
    lake: Lake,
    watched: str,
    runs: str | None = None,
    now: datetime | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the run log and show the monitored jobs that are unhealthy."""
    runs_df = stream_source(
        lake.spark, _resolve_run_log_path(lake, runs), schemas.JOB_RUNS, files_per_batch
    )
    monitored_jobs_df = read_source(lake.spark, watched, schemas.WATCHED_JOBS)
    return run_streams.stream_job_problems(
        lake, runs_df, monitored_jobs_df, now or utc_now()
    )


def stream_outcomes(
    lake: Lake, runs: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the run log and show daily run and failure counts."""
    runs_df = stream_source(
        lake.spark, _resolve_run_log_path(lake, runs), schemas.JOB_RUNS, files_per_batch
    )
    return run_streams.stream_outcomes(lake, runs_df)


def adopt_works(lake: Lake, files: str, watermark: date) -> None:
    """Bootstrap the works table from externally loaded files."""
    lake.adopt_works(files, watermark.isoformat())


def adopt_history(lake: Lake, files: str, version: int) -> None:
    """Bootstrap the register history table from externally loaded files."""
    lake.adopt_history(files, version)


def expose(lake: Lake, prefix: str = "") -> None:
    """Register the products as views in the session catalog. Later jobs keep them up to date."""
    readers.register_product_views(lake, prefix)


def write_catalog(lake: Lake) -> None:
    """Write the current product metadata to a JSON file and print its path."""
    print(readers.write_catalog(lake))


def plan_snapshot(
    lake: Lake, snapshot: str, deletions: str, release: str, subfield: str = SUBFIELD
) -> DataFrame:
    """Show the partitions that load-snapshot would read with the same options."""
    source = _resolve_snapshot_release(lake, snapshot, deletions, release, subfield)
    plan_df = snapshot_load.plan_snapshot(lake.spark, source, lake.watermark.get())
    return plan_df.orderBy("partition_date")


def show_faults(
    spark: SparkSession, register: str, out: str | None = None
) -> DataFrame | None:
    """Show or write the invalid rows that block the latest register release from loading."""
    source = open_register(spark, register)
    return _deliver(
        find_invalid_rows(source.rows([get_latest_release(source.folders()).folder])),
        out,
    )


def watch(
    lake: Lake,
    watched: str,
    out: str,
    runs: str | None = None,
    now: datetime | None = None,
) -> bool:
    """Check the latest run of each monitored job and write a report if any is unhealthy."""
    health = run_watch.check_job_health(
        lake.spark, _resolve_run_log_path(lake, runs), watched, out, now or utc_now()
    )
    return not health.problems


def freshness(lake: Lake, now: datetime | None = None) -> DataFrame:
    """Show each product's last write time against its freshness SLA."""
    return readers.freshness(lake, now or utc_now()).orderBy("product_name")


def sample_works(
    lake: Lake,
    out: str,
    size: int = samples.SAMPLE_SIZE,
    seed: int = samples.SAMPLE_SEED,
) -> None:
    """Write a reproducible random sample of the works table."""
    samples.sample_works(lake.works.read(), out, size, seed)


def sample_sector(
    spark: SparkSession, register: str, out: str, sector: str = CHEMICAL_SECTOR
) -> bool:
    """Write one sector of the latest register release as an initial history load."""
    release = release_landing.preview_latest_release(open_register(spark, register))
    samples.sample_sector(release, out, utc_now(), sector)
    return not release.faults


def sql(lake: Lake, statement: str, out: str | None = None) -> DataFrame | None:
    """Show or write the result of a SQL query over the lake's products."""
    readers.create_views(lake)
    return _deliver(lake.spark.sql(statement), out)


def query(
    spark: SparkSession, name: str, data: str, out: str | None = None
) -> DataFrame | None:
    """Show or write the result of a predefined query over a dataset."""
    return _deliver(find_queries()[name](spark, data), out)


# Scheduled commands. Each run is recorded in the lake's run log.
JOBS = (
    load_snapshot,
    apply_deletions,
    load_feed,
    load_feed_pages,
    catch_up_feed,
    land_feed,
    rebuild_works,
    load_release,
    replay_releases,
    build_products,
    build_report,
    refresh,
    maintain,
    stream_works,
    stream_country_year,
    stream_versions,
    stream_history,
    stream_problems,
    stream_outcomes,
)

TOOLS = (
    adopt_works,
    adopt_history,
    expose,
    write_catalog,
    plan_snapshot,
    show_faults,
    watch,
    freshness,
    sample_works,
    sample_sector,
    sql,
    query,
)


def _resolve_snapshot_release(
    lake: Lake, works_path: str, deletions_path: str, release: str, subfield: str
) -> SnapshotRelease:
    release_date = (
        read_release_date(lake.spark, release) if release.endswith(".json") else release
    )
    return SnapshotRelease(works_path, deletions_path, release_date, subfield)


def _resolve_as_of_date(as_of: date | None) -> date:
    return as_of or utc_now().date()


def _resolve_run_log_path(lake: Lake, path: str | None) -> str:
    if path:
        return path
    lake.run_log.make_folder()
    return str(lake.run_log)


def _deliver(df: DataFrame, out: str | None) -> DataFrame | None:
    if out is None:
        return df
    PARQUET.save(df, out)
    return None

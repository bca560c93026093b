"""Queries that load register releases and inspect the SCD Type 2 history table."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakeproducts.jobs import samples
from lakeproducts.jobs.release_landing import (
    land_latest_release,
    preview_latest_release,
)
from lakeproducts.jobs.release_load import (
    load_release,
    build_replay_summary,
    replay_releases,
)
from lakeproducts.operators import history
from lakeproducts.plans import emissions, emissions_insights, releases
from lakeproducts.queries.context import QueryContext
from lakeproducts.storage.scratch import create_scratch_folder


def release_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the register's folders and identify the release to load."""
    data = QueryContext(spark, data_dir)
    return releases.describe_folders(data.register().rows(), data.state.loaded_version)


def release_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid rows that block a release from loading."""
    return releases.find_invalid_rows(QueryContext(spark, data_dir).register().rows())


def release_landing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each release's rows by expected landing outcome."""
    return releases.count_landing_rows(QueryContext(spark, data_dir).register().rows())


def release_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest release and read it back; return no rows if it fails validation."""
    data = QueryContext(spark, data_dir)
    return land_latest_release(data.sandbox(), data.path("release_rows")).rows


def release_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest release and return the updated history table."""
    data = QueryContext(spark, data_dir)
    lake = data.sandbox(history=True)
    load_release(lake, data.path("release_rows"))
    return lake.history.read().drop("loaded_at")


def release_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest release into an empty lake and return the history, with all rows current."""
    data = QueryContext(spark, data_dir)
    lake = data.sandbox()
    load_release(lake, data.path("release_rows"))
    return lake.history.read().drop("loaded_at")


def release_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending releases in order and summarize the history changes per release."""
    data = QueryContext(spark, data_dir)
    results = replay_releases(data.sandbox(history=True), data.register())
    return build_replay_summary(
        spark, history.count_history_rows(data.history), results
    )


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys the latest release would add, update or withdraw; empty if it is invalid."""
    data = QueryContext(spark, data_dir)
    release = preview_latest_release(data.register())
    return releases.release_diff(
        data.history.filter(lit(not release.faults)), release.rows
    )


def coverage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting gaps that loading the latest release would close or open.

    After a load the current rows match the release's rows, so the load itself can be skipped.
    """
    data = QueryContext(spark, data_dir)
    release = preview_latest_release(data.register())
    would_load = not release.faults and release.version > data.state.loaded_version
    new_coverage = emissions.reporting_coverage(
        release.rows, data.countries, data.exits
    )
    return emissions.diff_coverage(data.coverage, new_coverage).filter(lit(would_load))


def sector_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest release's chemical sector rows, formatted as an initial history load."""
    data = QueryContext(spark, data_dir)
    release = preview_latest_release(data.register())
    path = str(create_scratch_folder(spark) / "sample")
    return samples.sample_sector(
        release, path, datetime.combine(data.state.today, time.min)
    )


def air_releases_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the register as of one version before the loaded version."""
    data = QueryContext(spark, data_dir)
    return history.as_of_version(data.history, data.state.loaded_version - 1).drop(
        "loaded_at"
    )


def emissions_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track restatements of annual chemical sector CO2 emissions across versions."""
    return emissions_insights.emissions_restatement(
        QueryContext(spark, data_dir).history
    )


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revised and withdrawn values per release and pollutant, with the change in tonnes."""
    revisions = emissions.air_release_revisions(QueryContext(spark, data_dir).history)
    return emissions_insights.summarize_revisions(revisions)


def release_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely unit errors by comparing current values with the facility's other years."""
    return emissions_insights.release_outliers(QueryContext(spark, data_dir).history)

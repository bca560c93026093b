"""Data quality checks and job monitoring queries."""

from pyspark.sql import DataFrame, SparkSession

from lakeproducts.jobs.audit import run_audits
from lakeproducts.jobs.products_build import publish_products, get_built_dataframes
from lakeproducts.jobs.run_watch import check_job_health
from lakeproducts.operators import history
from lakeproducts.plans import emissions, operations, quality, research
from lakeproducts.queries.context import QueryContext
from lakeproducts.schemas import RELEASE_KEY
from lakeproducts.storage.scratch import create_scratch_folder


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures for each data quality check on the source tables and country lookups."""
    data = QueryContext(spark, data_dir)
    return run_audits(
        data.sandbox(), quality.build_source_audits(data.tables)
    ).summary()


def product_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures for each data quality check on the built products."""
    data = QueryContext(spark, data_dir)
    lake = data.sandbox()
    products = get_built_dataframes(publish_products(lake, data.tables))
    return run_audits(lake, quality.build_product_audits(products)).summary()


def history_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with multiple current rows, and version ranges that are empty or reversed."""
    return history.violations(QueryContext(spark, data_dir).history, RELEASE_KEY)


def history_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with more than one history row valid in the same version."""
    return quality.find_overlapping_values(QueryContext(spark, data_dir).history)


def works_beyond_current_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find works with a publication year after the current year (warning only)."""
    data = QueryContext(spark, data_dir)
    return research.find_works_beyond_current_year(data.works, data.state.today)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find years in which a country expected to report has no facilities (warning only)."""
    return emissions.find_reporting_gaps(QueryContext(spark, data_dir).coverage)


def unlisted_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find register country names missing from the lookup table, which can block publishing."""
    return emissions.find_unlisted_countries(
        QueryContext(spark, data_dir).current_releases
    )


def run_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitored job's latest run and whether it failed, never ran or is overdue."""
    data = QueryContext(spark, data_dir)
    paths = (
        data.path("job_runs"),
        data.path("watched_jobs"),
        str(create_scratch_folder(spark)),
    )
    return check_job_health(spark, *paths, data.state.now).health


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failing job's failure count and first failure time since its last success."""
    return operations.failure_streaks(QueryContext(spark, data_dir).table("job_runs"))


def product_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each data product's last write against its freshness SLA."""
    data = QueryContext(spark, data_dir)
    products = data.table("data_products")
    commits = data.table("table_commits")
    return operations.product_freshness(products, commits, data.state.now)


def freshness_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every interval without a write that exceeded a data product's freshness SLA."""
    data = QueryContext(spark, data_dir)
    products = data.table("data_products")
    commits = data.table("table_commits")
    return operations.freshness_breaches(products, commits, data.state.now)

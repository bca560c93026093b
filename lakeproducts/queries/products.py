"""Queries for the staging views and the six derived data products.

Each product query runs pre-publish validation and returns the built rows, even if validation
rejects them.
"""

from pyspark.sql import DataFrame, SparkSession

from lakeproducts import catalog
from lakeproducts.jobs.products_build import publish_products
from lakeproducts.plans import research
from lakeproducts.queries.context import QueryContext


def staged_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored works, with defaults for nulls and flags for future dates."""
    data = QueryContext(spark, data_dir)
    return research.stage_works(data.works, data.state.today)


def work_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per countable work and country."""
    return research.explode_work_countries(QueryContext(spark, data_dir).countable)


def current_air_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current register records with country codes, tonnes and activity flags."""
    return QueryContext(spark, data_dir).current_releases


def works_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate research output, shares and impact per country and publication year."""
    return _build_product(QueryContext(spark, data_dir), catalog.WORKS_BY_COUNTRY_YEAR)


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count works per topic and publication year, with each topic's share of the yearly total."""
    return _build_product(QueryContext(spark, data_dir), catalog.TOPIC_TRENDS)


def chemical_sector_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chemical and polymer facilities and emissions per country and reporting year."""
    return _build_product(
        QueryContext(spark, data_dir), catalog.CHEMICAL_SECTOR_BY_COUNTRY_YEAR
    )


def air_release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values revised or withdrawn by a later release."""
    return _build_product(QueryContext(spark, data_dir), catalog.AIR_RELEASE_REVISIONS)


def reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage per country and reporting year, with a status that explains each gap."""
    return _build_product(QueryContext(spark, data_dir), catalog.REPORTING_COVERAGE)


def research_vs_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join research output to chemical and polymer emissions on country and year."""
    return _build_product(QueryContext(spark, data_dir), catalog.RESEARCH_VS_EMISSIONS)


def _build_product(data: QueryContext, product: catalog.Product) -> DataFrame:
    return publish_products(data.sandbox(), data.tables, [product])[product].rows

"""Queries for the full public report and its individual sections."""

from pyspark.sql import DataFrame, SparkSession

from lakeproducts.jobs.products_build import publish_products, read_stored_tables
from lakeproducts.jobs.report_build import build_report, count_section_rows
from lakeproducts.plans import findings, report, research, shared
from lakeproducts.queries.context import QueryContext


def report_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the data products, write the report from them, and return row counts per section."""
    data = QueryContext(spark, data_dir)
    lake = data.sandbox(works=True, history=True)
    today = data.state.today
    publish_products(lake, read_stored_tables(lake, data.country_lists, today))
    report_path = build_report(
        lake, data.country_lists, today, str(lake.root / "reports")
    )
    return count_section_rows(spark, report_path)


def report_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline work counts and the register version and year used in the report."""
    data = QueryContext(spark, data_dir)
    return report.build_overview(data.works, data.history, data.report_settings)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly work counts for the region's top eight countries by last year's count."""
    data = QueryContext(spark, data_dir)
    return report.top_countries(
        data.by_country_year, data.countries, data.report_settings
    )


def open_access_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional and worldwide open-access share per year."""
    data = QueryContext(spark, data_dir)
    return report.open_access_by_year(
        data.by_country_year, data.countries, data.report_settings
    )


def latest_year_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's research output and polymer facility CO2 for the latest year."""
    data = QueryContext(spark, data_dir)
    joined_df = shared.research_vs_emissions(data.by_country_year, data.chemical_sector)
    return report.latest_year_scatter(joined_df)


def topic_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank topics by the ten-year change in their share of each year's works."""
    data = QueryContext(spark, data_dir)
    return report.topic_shift(
        research.topic_trends(data.countable), data.report_settings
    )


def emissions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly chemical and polymer CO2 totals with the number of contributing countries."""
    return report.emissions_by_year(QueryContext(spark, data_dir).chemical_sector)


def like_for_like_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in chemical industry CO2 across countries that reported in both years."""
    data = QueryContext(spark, data_dir)
    return report.like_for_like_co2(data.chemical_sector, data.report_settings)


def coverage_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverage grid with country names, numbered in display order."""
    data = QueryContext(spark, data_dir)
    return report.coverage_by_name(data.coverage, data.countries)


def coverage_gap_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's reporting gaps as ranges of consecutive years."""
    data = QueryContext(spark, data_dir)
    return report.coverage_gap_spans(data.coverage, data.countries)


def headline_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's key findings on volume, open access, topics and emissions."""
    sections = (report_overview, open_access_by_year, topic_shift, like_for_like_co2)
    settings = QueryContext(spark, data_dir).report_settings
    return findings.headline_findings(
        *(section(spark, data_dir) for section in sections), settings
    )

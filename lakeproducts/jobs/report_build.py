"""Write the public report as one JSON file, using the same product versions for all sections."""

import logging
from collections.abc import Iterator, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from lakeproducts import catalog
from lakeproducts.catalog import Product
from lakeproducts.jobs.products_build import CountryListPaths, read_stored_tables
from lakeproducts.jobs.readers import describe_products, get_product_table
from lakeproducts.plans import report
from lakeproducts.plans.findings import headline_findings
from lakeproducts.plans.models import StoredTables
from lakeproducts.plans.report import ReportSettings
from lakeproducts.session import run_concurrently, create_literal_df
from lakeproducts.storage.files import Location
from lakeproducts.storage.lake import Lake
from lakeproducts.storage.ledger import AppendOnlyLog
from lakeproducts.storage.table import TableVersion

log = logging.getLogger(__name__)

# Sort columns for each report section.
SECTION_SORT_KEYS = {
    "report_overview": ["register_version"],
    "top_countries": ["position", "year"],
    "open_access_by_year": ["year"],
    "latest_year_scatter": ["position", "country_code"],
    "topic_shift": ["position"],
    "emissions_by_year": ["year"],
    "like_for_like_co2": ["year"],
    "coverage_by_name": ["position"],
    "coverage_gap_spans": ["country_name"],
    "headline_findings": ["finding"],
}
FINDINGS_INPUTS = (
    "report_overview",
    "open_access_by_year",
    "topic_shift",
    "like_for_like_co2",
)


def build_report(
    lake: Lake, country_paths: CountryListPaths, as_of: date, output_dir: str
) -> str:
    """Build the report from the published products, write it to `output_dir` and return its path.

    Reports are numbered and never overwritten. Only the overview counts and country names come
    from other tables. The report lists `missing_products`, whose sections are present but empty,
    and `stale_products`, whose sections may be inconsistent with the rest.
    """
    spark = lake.spark
    settings = ReportSettings(as_of)
    versions = {
        product: get_product_table(lake, product).current()
        for product in catalog.MODELS
    }
    product_dfs = {
        product: get_product_table(lake, product).read(version)
        for product, version in versions.items()
    }
    tables = read_stored_tables(lake, country_paths, as_of)
    section_dfs = _build_sections(tables, product_dfs, settings)
    results = run_concurrently(
        spark,
        [partial(_collect_sorted_rows, *section) for section in section_dfs.items()],
    )
    section_rows = dict(zip(section_dfs, results, strict=True))

    input_dfs = [
        create_literal_df(spark, section_rows[name], section_dfs[name].schema)
        for name in FINDINGS_INPUTS
    ]
    findings_df = headline_findings(*input_dfs, settings)
    section_rows["headline_findings"] = _collect_sorted_rows(
        "headline_findings", findings_df
    )

    missing = [
        product.name for product, version in versions.items() if not version.number
    ]
    stale = dict(_find_stale_products(versions, tables))
    if missing or stale:
        log.warning(
            "the report lacks the products %s, and has stale ones %s", missing, stale
        )
    document = {
        "as_of": as_of.isoformat(),
        "missing_products": missing,
        "stale_products": stale,
        "sections": {
            name: [row.asDict() for row in rows] for name, rows in section_rows.items()
        },
        "catalog": describe_products(lake),
    }
    return str(
        AppendOnlyLog(Location(spark, output_dir), prefix="report-").append(document)
    )


def count_section_rows(spark: SparkSession, report_path: str) -> DataFrame:
    """Read a report file and return the `row_count` of each `section`."""
    schema = "sections map<string, array<string>>"
    return (
        spark.read.json(report_path, schema, multiLine=True, mode="FAILFAST")
        .selectExpr("explode(sections) AS (section, rows)")
        .selectExpr("section", "bigint(size(rows)) AS row_count")
    )


def _build_sections(
    tables: StoredTables,
    product_dfs: Mapping[Product, DataFrame],
    settings: ReportSettings,
) -> dict[str, DataFrame]:
    country_year_df = product_dfs[catalog.WORKS_BY_COUNTRY_YEAR]
    chemical_sector_df = product_dfs[catalog.CHEMICAL_SECTOR_BY_COUNTRY_YEAR]
    coverage_df = product_dfs[catalog.REPORTING_COVERAGE]
    countries_df = tables.countries
    return {
        "report_overview": report.build_overview(
            tables.works, tables.history, settings
        ),
        "top_countries": report.top_countries(country_year_df, countries_df, settings),
        "open_access_by_year": report.open_access_by_year(
            country_year_df, countries_df, settings
        ),
        "latest_year_scatter": report.latest_year_scatter(
            product_dfs[catalog.RESEARCH_VS_EMISSIONS]
        ),
        "topic_shift": report.topic_shift(product_dfs[catalog.TOPIC_TRENDS], settings),
        "emissions_by_year": report.emissions_by_year(chemical_sector_df),
        "like_for_like_co2": report.like_for_like_co2(chemical_sector_df, settings),
        "coverage_by_name": report.coverage_by_name(coverage_df, countries_df),
        "coverage_gap_spans": report.coverage_gap_spans(coverage_df, countries_df),
    }


def _collect_sorted_rows(name: str, section: DataFrame) -> list[Row]:
    """Sort a section and collect it to the driver.

    Sections are small: at most one row per topic, or per country and year.
    """
    return section.orderBy(SECTION_SORT_KEYS[name]).collect()


def _find_stale_products(
    versions: Mapping[Product, TableVersion], tables: StoredTables
) -> Iterator[tuple[str, str]]:
    """Yield (name, reason) for each product that predates the last build or a source's last load."""
    lineage_by_product = {
        product: version.properties
        for product, version in versions.items()
        if version.number
    }
    last_built_at = max(
        (lineage.get("built_at", "") for lineage in lineage_by_product.values()),
        default="",
    )
    for product, lineage in lineage_by_product.items():
        recorded_loads, current_loads = lineage.get("loaded", {}), tables.loaded
        updated_sources = sorted(
            source.name
            for source in product.sources
            if recorded_loads.get(source.name) != current_loads[source.name]
        )
        if lineage.get("built_at") != last_built_at:
            yield product.name, "left from an earlier build"
        elif updated_sources:
            yield product.name, f"built before the last load of {' and '.join(updated_sources)}"

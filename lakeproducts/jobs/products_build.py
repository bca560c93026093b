"""Build, publish and audit the data products."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from lakeproducts import catalog, schemas
from lakeproducts.catalog import Product
from lakeproducts.dates import utc_now
from lakeproducts.jobs.audit import AuditResult, run_audits
from lakeproducts.jobs.publish import PublishResult, publish
from lakeproducts.jobs.readers import write_catalog
from lakeproducts.plans import quality, shared
from lakeproducts.plans.models import StoredTables
from lakeproducts.schemas import BIGINT, BOOLEAN, STRING, struct
from lakeproducts.session import run_concurrently, create_literal_df
from lakeproducts.sources.files import read_lookup
from lakeproducts.storage.lake import Lake

log = logging.getLogger(__name__)

BUILD_SUMMARY_SCHEMA = struct(
    product=STRING, row_count=BIGINT, published=BOOLEAN, failed_checks=BIGINT
)


@dataclass(frozen=True)
class CountryListPaths:
    """Paths to the lookups of the region's countries and those known to have stopped reporting."""

    countries_path: str
    exits_path: str


@dataclass(frozen=True)
class BuildResult:
    """The outcome of a product build."""

    publications: Mapping[Product, PublishResult]
    audit: AuditResult

    @property
    def succeeded(self) -> bool:
        """Whether every product was published and no check failed."""
        all_published = all(result.published for result in self.publications.values())
        return all_published and not self.audit.failed_checks

    def summary(self) -> DataFrame:
        """Return one row per product; `failed_checks` only counts checks defined in the catalog."""
        failed = set(self.audit.failed_checks)
        rows = [
            (
                product.name,
                result.row_count,
                result.published,
                sum(
                    (product.name, check.column, check.name) in failed
                    for check in product.checks
                ),
            )
            for product, result in self.publications.items()
        ]
        return create_literal_df(
            self.audit.violations.sparkSession, rows, BUILD_SUMMARY_SCHEMA
        )


def read_stored_tables(
    lake: Lake, country_paths: CountryListPaths, as_of: date
) -> StoredTables:
    """Read the current lake tables, and both country lookups with their declared schemas."""
    works_version = lake.works.current()
    history_version = lake.history.current()
    load_times = {
        catalog.WORKS.name: works_version.changed_at,
        catalog.AIR_RELEASES.name: history_version.changed_at,
    }
    return StoredTables(
        works=lake.works.read(works_version),
        history=lake.history.read(history_version),
        countries=read_lookup(
            lake.spark, country_paths.countries_path, schemas.REPORTING_COUNTRIES
        ),
        exits=read_lookup(
            lake.spark, country_paths.exits_path, schemas.REPORTING_EXITS
        ),
        as_of=as_of,
        loaded=load_times,
    )


def build_products(
    lake: Lake, country_paths: CountryListPaths, as_of: date
) -> BuildResult:
    """Rebuild all products from the same table versions, then run all data quality checks.

    A contract violation blocks publishing of that product. A failed check does not, but marks
    the build as failed. Neither raises an exception.
    """
    tables = read_stored_tables(lake, country_paths, as_of)
    publish_results = publish_products(lake, tables)
    write_catalog(lake)
    product_dfs = get_built_dataframes(publish_results)
    result = BuildResult(
        publish_results, run_audits(lake, quality.build_all_audits(tables, product_dfs))
    )
    log.info("the product build %s", "succeeded" if result.succeeded else "failed")
    return result


def publish_products(
    lake: Lake, tables: StoredTables, products: Collection[Product] = catalog.MODELS
) -> dict[Product, PublishResult]:
    """Build and publish `products` and their dependencies, running domain products concurrently.

    Each commit records the build start time and source load times, so readers can tell builds apart.
    """
    cross_domain_product = catalog.RESEARCH_VS_EMISSIONS
    required = {
        *products,
        *(upstream for product in products for upstream in product.built_from),
    }
    domain_products = [
        product
        for product in catalog.MODELS
        if product in required and product is not cross_domain_product
    ]
    lineage = {"built_at": utc_now().isoformat(), "loaded": dict(tables.loaded)}

    def build_and_publish(product: Product) -> PublishResult:
        return publish(lake, product, tables.build(product), **lineage)

    results = run_concurrently(
        lake.spark, [partial(build_and_publish, product) for product in domain_products]
    )
    publish_results = dict(zip(domain_products, results, strict=True))
    if cross_domain_product in required:
        research, emissions = (
            publish_results[product] for product in cross_domain_product.built_from
        )
        candidate_df = shared.research_vs_emissions(research.rows, emissions.rows)
        upstream_rejected = not (research.published and emissions.published)
        publish_results[cross_domain_product] = publish(
            lake, cross_domain_product, candidate_df, upstream_rejected, **lineage
        )
    return publish_results


def get_built_dataframes(
    publish_results: Mapping[Product, PublishResult],
) -> dict[Product, DataFrame]:
    """Return the DataFrame built for each product, including rejected products."""
    return {product: result.rows for product, result in publish_results.items()}

"""Definitions of the views and data products derived from the stored tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from lakeproducts import catalog
from lakeproducts.catalog import Product
from lakeproducts.operators.history import current_rows
from lakeproducts.plans import emissions, research


@dataclass(frozen=True)
class StoredTables:
    """A snapshot of the source tables used to build products, with the build's as-of date.

    `loaded` maps each loaded table's name to its last-modified time.
    """

    works: DataFrame
    history: DataFrame
    countries: DataFrame
    exits: DataFrame
    as_of: date
    loaded: Mapping[str, str | None] = field(default_factory=dict)

    @cached_property
    def countable_works(self) -> DataFrame:
        """The works that the research products count."""
        return research.countable_works(self.works, self.as_of)

    @cached_property
    def current_air_releases(self) -> DataFrame:
        """The register's current values with their country codes."""
        return emissions.current_air_releases(self.history, self.countries)

    def build(self, product: Product) -> DataFrame:
        """Build a product that derives directly from the stored tables."""
        match product:
            case catalog.WORKS_BY_COUNTRY_YEAR:
                return research.works_by_country_year(self.countable_works)
            case catalog.TOPIC_TRENDS:
                return research.topic_trends(self.countable_works)
            case catalog.CHEMICAL_SECTOR_BY_COUNTRY_YEAR:
                return emissions.chemical_sector_by_country_year(
                    self.current_air_releases
                )
            case catalog.AIR_RELEASE_REVISIONS:
                return emissions.air_release_revisions(self.history)
            case catalog.REPORTING_COVERAGE:
                current_snapshot = current_rows(self.history)
                return emissions.reporting_coverage(
                    current_snapshot, self.countries, self.exits
                )
        raise ValueError(f"{product.name} is not built from the stored tables")

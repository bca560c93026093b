"""Shared query inputs: a dataset's tables and sandbox lakes seeded from them."""

from functools import cached_property

from pyspark.sql import DataFrame

from lakeproducts.jobs.products_build import CountryListPaths
from lakeproducts.jobs.snapshot_load import SnapshotRelease
from lakeproducts.operators.history import current_rows
from lakeproducts.plans import emissions, research
from lakeproducts.plans.models import StoredTables
from lakeproducts.plans.report import ReportSettings
from lakeproducts.sources.dataset import Dataset
from lakeproducts.storage.lake import Lake
from lakeproducts.storage.scratch import create_scratch_folder


class QueryContext(Dataset):
    """A dataset with the views and job arguments shared across queries."""

    def sandbox(self, works: bool = False, history: bool = False) -> Lake:
        """Create a lake in the cluster's shared folder, optionally seeded with works or history.

        The dataset's files are referenced, not copied, so the cost is independent of data size.
        """
        lake = Lake(self.spark, str(create_scratch_folder(self.spark)))
        if works:
            lake.adopt_works(self.path("works"), self.state.watermark)
        if history:
            lake.adopt_history(self.path("air_releases"), self.state.loaded_version)
        return lake

    @property
    def snapshot_release(self) -> SnapshotRelease:
        """The latest complete snapshot release."""
        paths = self.path("snapshot_works"), self.path("deleted_works")
        return SnapshotRelease(*paths, self.state.snapshot_release)

    @property
    def country_lists(self) -> CountryListPaths:
        """Paths to the two country lookup tables."""
        return CountryListPaths(
            self.path("reporting_countries"), self.path("reporting_exits")
        )

    @property
    def report_settings(self) -> ReportSettings:
        """Report settings for the run date."""
        return ReportSettings(self.state.today)

    @cached_property
    def works(self) -> DataFrame:
        """The stored works table."""
        return self.table("works")

    @cached_property
    def history(self) -> DataFrame:
        """The register's SCD Type 2 history table."""
        return self.table("air_releases")

    @cached_property
    def countries(self) -> DataFrame:
        """Lookup table of countries in the register's region."""
        return self.lookup("reporting_countries")

    @cached_property
    def exits(self) -> DataFrame:
        """Lookup table of countries known to have stopped reporting."""
        return self.lookup("reporting_exits")

    @cached_property
    def tables(self) -> StoredTables:
        """The input tables and run date used to build the data products."""
        return StoredTables(
            self.works, self.history, self.countries, self.exits, self.state.today
        )

    @cached_property
    def countable(self) -> DataFrame:
        """Stored works eligible for product metrics as of the run date."""
        return research.countable_works(self.works, self.state.today)

    @cached_property
    def by_country_year(self) -> DataFrame:
        """Research metrics per country and year, computed without publishing."""
        return research.works_by_country_year(self.countable)

    @cached_property
    def current_releases(self) -> DataFrame:
        """Current register records enriched with country codes."""
        return emissions.current_air_releases(self.history, self.countries)

    @cached_property
    def chemical_sector(self) -> DataFrame:
        """Chemical sector metrics per country and year, computed without publishing."""
        return emissions.chemical_sector_by_country_year(self.current_releases)

    @cached_property
    def coverage(self) -> DataFrame:
        """Reporting coverage per country and year, computed without publishing."""
        return emissions.reporting_coverage(
            current_rows(self.history), self.countries, self.exits
        )

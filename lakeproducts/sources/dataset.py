"""A dataset is a folder that holds sources and stored tables as `<name>.parquet`."""

import json
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lakeproducts import schemas
from lakeproducts.dates import as_utc, validate_iso_date
from lakeproducts.sources.files import read_lookup, read_source, stream_source
from lakeproducts.sources.register import Register, open_register
from lakeproducts.storage.files import Location

TABLES = {
    "snapshot_works": schemas.SNAPSHOT_WORKS,
    "feed_records": schemas.FEED_RECORDS,
    "deleted_works": schemas.DELETED_WORKS,
    "works": schemas.WORKS,
    "air_releases": schemas.AIR_RELEASES,
    "reporting_countries": schemas.REPORTING_COUNTRIES,
    "reporting_exits": schemas.REPORTING_EXITS,
    "job_runs": schemas.JOB_RUNS,
    "watched_jobs": schemas.WATCHED_JOBS,
    "data_products": schemas.DATA_PRODUCTS,
    "table_commits": schemas.TABLE_COMMITS,
}

STATE_FILE = "state.json"


@dataclass(frozen=True)
class DatasetState:
    """A dataset's capture time and the load progress of its stored tables at that time.

    The defaults describe the sample datasets. Other datasets override them in `STATE_FILE`.
    """

    taken_at: str = "2026-10-06T12:00:00"
    watermark: str = "2026-06-24"
    snapshot_release: str = "2026-09-23"
    loaded_version: int = 16

    def __post_init__(self) -> None:
        validate_iso_date(self.watermark)
        validate_iso_date(self.snapshot_release)

    @property
    def now(self) -> datetime:
        """The timestamp that queries over the dataset use as the current time."""
        return as_utc(datetime.fromisoformat(self.taken_at))

    @property
    def today(self) -> date:
        """The UTC date of `now`."""
        return self.now.date()


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables in `folder`, using their declared schemas."""

    spark: SparkSession
    folder: str

    @cached_property
    def state(self) -> DatasetState:
        """The dataset's capture time and load progress."""
        file = Location(self.spark, self.folder) / STATE_FILE
        return (
            DatasetState(**json.loads(file.read_text()))
            if file.exists()
            else DatasetState()
        )

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read one of `TABLES`."""
        return read_source(self.spark, self.path(name), TABLES[name])

    def lookup(self, name: str) -> DataFrame:
        """Read one of `TABLES` as a lookup table, broadcasting it if it is small enough."""
        return read_lookup(self.spark, self.path(name), TABLES[name])

    def stream(self, name: str) -> DataFrame:
        """Read one of `TABLES` as a file stream."""
        return stream_source(self.spark, self.path(name), TABLES[name])

    def register(self) -> Register:
        """Open the register from the raw rows stored in `release_rows`."""
        return open_register(self.spark, self.path("release_rows"))

"""The layout of a lake: its tables, landing zones and progress markers under one root."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lakeproducts import schemas
from lakeproducts.dates import validate_iso_date
from lakeproducts.storage.files import Location
from lakeproducts.storage.formats import GZIPPED_CSV, JSON_LINES
from lakeproducts.storage.history import APPLIED_RELEASE_KEY, HistoryTable
from lakeproducts.storage.keyed import KeyedTable
from lakeproducts.storage.landing import LandingZone
from lakeproducts.storage.ledger import ProgressMarker
from lakeproducts.storage.table import VersionedTable

# Progress marker values before the first load.
INITIAL_WATERMARK = "2000-01-01"
INITIAL_RELEASE_VERSION = 0


class Lake:
    """Stateless handles to everything the jobs store. Constructing a `Lake` writes nothing."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

        research = self.root / "research"
        self.works = KeyedTable(research / "works", schemas.WORKS, schemas.WORK_KEY)
        self.watermark = ProgressMarker(research / "watermark", INITIAL_WATERMARK)
        self.feed_landing = LandingZone(
            research / "feed", JSON_LINES, schemas.FEED_LANDING, "fetch_date"
        )
        self.deletions_landing = LandingZone(
            research / "deletions",
            GZIPPED_CSV,
            schemas.struct(schemas.DELETED_WORKS, watermark=schemas.STRING),
            "watermark",
        )

        register = self.root / "register"
        self.history = HistoryTable(
            register / "air_releases", schemas.AIR_RELEASES, schemas.RELEASE_KEY
        )
        self.release_version = ProgressMarker(
            register / "loaded_version", INITIAL_RELEASE_VERSION
        )
        self.release_landing = LandingZone(
            register / "releases",
            GZIPPED_CSV,
            schemas.struct(schemas.RELEASE, version=schemas.INT),
            "version",
        )

        operations = self.root / "operations"
        self.violations = VersionedTable(operations / "violations", schemas.VIOLATIONS)
        self.run_log = operations / "job_runs.jsonl"
        self._streams = self.root / "streams"

    def adopt_works(self, path: str, watermark: str) -> None:
        """Bootstrap the works table from existing files covering the snapshot up to `watermark`."""
        validate_iso_date(watermark)
        self.works.adopt(path)
        self.watermark.set(watermark)

    def adopt_history(self, path: str, version: int) -> None:
        """Bootstrap the history table from existing files covering the register up to `version`."""
        self.history.adopt(path, **{APPLIED_RELEASE_KEY: version})
        self.release_version.set(version)

    def product(self, name: str, schema: StructType) -> VersionedTable:
        """Return the published table of a data product."""
        return VersionedTable(self.root / "products" / name, schema)

    def stream(self, name: str) -> Location:
        """Return the folder for a stream's checkpoint and the tables that only it writes."""
        return self._streams / name

    def stream_tables(self) -> list[VersionedTable]:
        """List the tables written by streams, with empty schemas. For maintenance only."""
        folders = (
            folder for stream in self._streams.folders() for folder in stream.folders()
        )
        tables = (VersionedTable(folder, StructType()) for folder in folders)
        return [table for table in tables if table.current().number]

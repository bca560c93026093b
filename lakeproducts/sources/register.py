"""Readers for register releases, stored as the publisher's CSV folders or as one raw table.

Both layouts yield `release_folder`, `target_release` and the nine landing columns as
unmodified strings. Facility names, cities and coordinates are dropped in this module.
"""

from collections.abc import Sequence
from functools import partial, reduce
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, split_part
from pyspark.sql.types import BinaryType, TimestampType

from lakeproducts.errors import SourceFormatError
from lakeproducts.schemas import BIGINT, STRING, struct
from lakeproducts.session import run_concurrently, create_literal_df
from lakeproducts.sources.files import stream_source
from lakeproducts.storage.files import Location
from lakeproducts.storage.formats import CSV, FILE_LISTING

AIR = "AIR"

# Maps each landing column to the publisher's column name.
SOURCE_COLUMN_NAMES = {
    "facility_id": "facility_inspire_id",
    "reporting_year": "reporting_year",
    "pollutant": "pollutant",
    "country_name": "country_name",
    "sector_code": "eprtr_sector_code",
    "sector_name": "eprtr_sector_name",
    "annex_activity": "eprtr_annex_i_main_activity",
    "releases_kg": "releases",
    "confidentiality_reason": "confidentiality_reason",
}

RAW_ROW_SCHEMA = struct(
    release_folder=STRING,
    target_release=STRING,
    **dict.fromkeys(SOURCE_COLUMN_NAMES.values(), STRING),
)

# Spark error message fragments that distinguish a malformed CSV file from a cluster failure.
_PARSER_ERROR_MARKERS = (
    "MALFORMED_",
    "CSV header does not conform",
    "CSV header is not equal",
)


class Register(Protocol):
    """Interface for a source of register releases."""

    def folders(self) -> DataFrame:
        """Return one row per `release_folder`."""

    def rows(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Return the allow-listed string columns of the rows in `folders` (default: all)."""


class RegisterTable:
    """A register backed by one DataFrame of raw rows from any number of release folders."""

    def __init__(self, raw_df: DataFrame):
        self._rows = select_allowed_columns(raw_df)

    def folders(self) -> DataFrame:
        """Return one row per `release_folder` by scanning that column."""
        return self._rows.select("release_folder").distinct()

    def rows(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Return the allow-listed string columns of the rows in `folders` (default: all)."""
        if folders is None:
            return self._rows
        return self._rows.filter(col("release_folder").isin(*folders))


class RegisterFolders:
    """A register backed by one CSV folder per release, with BOMs and quoted line breaks.

    Each folder is named after its release, as `<name>` or `release_folder=<name>`. Columns are
    resolved by header, so their order may vary between releases but not within a folder. Quoted
    line breaks make the files non-splittable, so each file is read by a single task.
    """

    def __init__(self, spark: SparkSession, root: str, line_end: str = "\r\n"):
        self._spark = spark
        self._line_end = line_end
        self._paths = {
            folder.partition_value if "=" in folder.name else folder.name: str(folder)
            for folder in Location(spark, root).folders()
        }

    def folders(self) -> DataFrame:
        """Return one row per `release_folder` without opening any files."""
        return create_literal_df(
            self._spark, zip(self._paths), struct(release_folder=STRING)
        )

    def rows(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Return the allow-listed string columns of the rows in `folders` (default: all)."""
        names = self._paths if folders is None else folders
        read_tasks = [partial(self._read, name) for name in names]
        empty_df = select_allowed_columns(
            create_literal_df(self._spark, [], RAW_ROW_SCHEMA)
        )
        return reduce(
            DataFrame.union, run_concurrently(self._spark, read_tasks), empty_df
        )

    def among(self, batch_df: DataFrame) -> list[str]:
        """Return the release folders that appear in a micro-batch of `stream_folder_names`."""
        in_batch = {row.folder for row in batch_df.distinct().collect()}
        return [
            name
            for name, path in self._paths.items()
            if path.rpartition("/")[2] in in_batch
        ]

    def count_records(self, folder: str, strict: bool = True) -> int:
        """Count a folder's records. If `strict`, raise on a missing column or malformed record."""
        if not strict:
            return self._raw(folder, mode="PERMISSIVE", enforceSchema="true").count()
        df = self._read(folder)
        try:
            # Also count a column, because count(*) alone would not parse the records.
            return df.agg(count("*"), count("facility_id")).first()[0]
        except (Py4JJavaError, PySparkException) as error:
            if not any(marker in str(error) for marker in _PARSER_ERROR_MARKERS):
                raise
            raise SourceFormatError(
                f"{folder} has a malformed record or header"
            ) from None

    def _raw(self, folder: str, **options: str) -> DataFrame:
        # Set lineSep explicitly: auto-detection would also rewrite line endings in quoted fields.
        options = {**CSV.read_options, "lineSep": self._line_end, **options}
        return self._spark.read.csv(self._paths[folder], **options)

    def _read(self, folder: str) -> DataFrame:
        raw_df = self._raw(folder)
        if any("\n" in name or "\r" in name for name in raw_df.columns):
            raise SourceFormatError(
                f"the lines of {folder} do not end in {self._line_end!r}"
            )
        return select_allowed_columns(raw_df.withColumn("release_folder", lit(folder)))


def is_parquet_path(path: str) -> bool:
    """Return whether `path` ends in `.parquet`, meaning raw Parquet rows and not CSV folders."""
    return path.rstrip("/").endswith(".parquet")


def open_register(spark: SparkSession, path: str) -> Register:
    """Open the register at `path` as either a Parquet table or CSV folders."""
    if is_parquet_path(path):
        return RegisterTable(spark.read.parquet(path))
    return RegisterFolders(spark, path)


def stream_register(spark: SparkSession, path: str) -> DataFrame:
    """Stream raw rows from a Parquet folder, excluding columns with personal data."""
    return stream_source(spark, path, RAW_ROW_SCHEMA)


def stream_folder_names(spark: SparkSession, root: str) -> DataFrame:
    """Stream the parent `folder` name of each new file under `root`, without opening the files."""
    metadata_schema = struct(
        path=STRING, modificationTime=TimestampType(), length=BIGINT
    )
    files = FILE_LISTING.read_stream(
        spark, root, struct(metadata_schema, content=BinaryType())
    )
    return files.select(split_part("path", lit("/"), lit(-2)).alias("folder"))


def select_allowed_columns(df: DataFrame) -> DataFrame:
    """Select the columns needed to load a release and rename them to their landing names.

    Matching ignores case and underscores, so `FacilityInspireId` also matches. A file without
    a `target_release` column is treated as containing only releases to air.
    """
    present = {_normalize_column_name(name): name for name in df.columns}
    required = {"release_folder": "release_folder", **SOURCE_COLUMN_NAMES}
    missing = [
        name
        for name in required.values()
        if _normalize_column_name(name) not in present
    ]
    if missing:
        raise SourceFormatError(f"the register has no column {', '.join(missing)}")
    folder_col, *landing_cols = (
        df[present[_normalize_column_name(old)]].alias(new)
        for new, old in required.items()
    )
    target_name = present.get(_normalize_column_name("target_release"))
    target_col = df[target_name] if target_name else lit(AIR)
    return df.select(folder_col, target_col.alias("target_release"), *landing_cols)


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()

"""Reader for the publisher's Parquet snapshot of all works, partitioned by last update date."""

import json
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring, substring_index

from lakeproducts.dates import validate_iso_date
from lakeproducts.schemas import SNAPSHOT_WORKS
from lakeproducts.session import run_concurrently
from lakeproducts.sources.files import read_validated_source, require_fields
from lakeproducts.storage.files import Location
from lakeproducts.storage.formats import PARQUET

_PARTITION_GLOB = "{partition_date,updated_date}=*"


def read_release_date(spark: SparkSession, manifest_path: str) -> str:
    """Return the latest complete release's `date` from the manifest, which is published last."""
    return validate_iso_date(
        json.loads(Location(spark, manifest_path).read_text()).get("date")
    )


def read_snapshot(
    spark: SparkSession, path: str, after: str | None, until: str
) -> DataFrame:
    """Read the partitions from `after` (exclusive, optional) to `until` (inclusive).

    `path` holds either one folder per date or unpartitioned files with a `partition_date` column.
    Only folders within the range are listed and read. An empty date range raises an error.

    The narrow schema keeps personal data and abstracts out of every job, and avoids fetching
    their column chunks, which make up most of the snapshot's size.
    """
    validate_iso_date(until)
    if after is not None and validate_iso_date(after) >= until:
        raise ValueError(f"no partition can be after {after} and not after {until}")
    folders = Location(spark, path).folders(_PARTITION_GLOB)
    if folders:
        selected = [
            folder
            for folder in folders
            if _in_range(folder.partition_value, after, until)
        ]
        return _read_partition_folders(spark, list(map(str, selected)))
    df = read_validated_source(spark, path, SNAPSHOT_WORKS)
    return df.filter(_in_range(col("partition_date"), after, until))


def get_snapshot_size_bytes(
    spark: SparkSession, path: str, after: str | None, until: str
) -> int:
    """Return the total size of the files that `read_snapshot` opens for the same date range."""
    root = Location(spark, path)
    folders = root.folders(_PARTITION_GLOB)
    selected = [
        folder for folder in folders if _in_range(folder.partition_value, after, until)
    ]
    return sum(location.size()[1] for location in (selected if folders else [root]))


def _in_range(day: str | Column, after: str | None, until: str) -> bool | Column:
    return day <= until if after is None else (day > after) & (day <= until)


def _read_partition_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read `folders` without partition discovery, which would overwrite `updated_date`.

    Each folder's schema is validated, as a work with no subfield would be treated as out of scope.
    """
    validate = partial(
        require_fields, spark, schema=SNAPSHOT_WORKS, optional=["partition_date"]
    )
    run_concurrently(spark, [partial(validate, folder) for folder in folders])
    df = PARQUET.read(spark, folders, SNAPSHOT_WORKS, recursiveFileLookup="true")
    day = substring(
        substring_index("_metadata.file_path", "_date=", -1), 1, len("yyyy-MM-dd")
    )
    return df.withColumn("partition_date", day) if folders else df

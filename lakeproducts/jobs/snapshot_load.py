"""Merge a new snapshot release into the works table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeproducts.dates import validate_iso_date, utc_now
from lakeproducts.functions.times import timestamp_literal
from lakeproducts.jobs.maintenance import maintain
from lakeproducts.plans import snapshot
from lakeproducts.schemas import DELETED_WORKS, SNAPSHOT_WORKS
from lakeproducts.session import create_literal_df
from lakeproducts.sources.files import read_validated_source
from lakeproducts.sources.snapshot import read_snapshot, get_snapshot_size_bytes
from lakeproducts.storage.lake import Lake
from lakeproducts.storage.scratch import materialize
from lakeproducts.storage.table import TableVersion

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SnapshotRelease:
    """A complete release: its works and deletions paths, its date, and the subfield to load."""

    works_path: str
    deletions_path: str
    date: str
    subfield: str = snapshot.SUBFIELD

    def __post_init__(self) -> None:
        validate_iso_date(self.date)


@dataclass(frozen=True)
class SnapshotLoadResult:
    """The table's row count after a load, and the folders of its expired versions."""

    works: int
    reclaimable: list[str]


def read_incremental_rows(
    spark: SparkSession, release: SnapshotRelease, watermark: str
) -> DataFrame:
    """Read the rows changed after `watermark`. The result is empty if the release is not newer."""
    if release.date <= validate_iso_date(watermark):
        return create_literal_df(spark, [], SNAPSHOT_WORKS)
    return read_snapshot(spark, release.works_path, watermark, release.date)


def plan_snapshot(
    spark: SparkSession, release: SnapshotRelease, watermark: str
) -> DataFrame:
    """Return the partitions that a load from `watermark` would read, with their row counts."""
    return snapshot.count_partition_rows(
        read_incremental_rows(spark, release, watermark), release.subfield
    )


def load_snapshot(
    lake: Lake, release: SnapshotRelease, from_nothing: bool = False
) -> SnapshotLoadResult | None:
    """Apply the changes in `release` since the stored watermark. Return None if it is not newer.

    Upserts, removals of out-of-scope works and source deletions are applied in a single write,
    with the file count capped according to the input size in bytes. The watermark is advanced last.

    `from_nothing` runs a full reload, ignoring the stored works and watermark and reading every
    partition. Both stay unchanged for readers and other loads until the new table is complete.
    """
    watermark = (
        lake.watermark.initial
        if from_nothing
        else validate_iso_date(lake.watermark.get())
    )
    if release.date <= watermark:
        log.info(
            "snapshot release %s is not after the watermark %s", release.date, watermark
        )
        return None

    current_version = lake.works.current()
    base_version = TableVersion() if from_nothing else current_version
    deletions_df = read_validated_source(
        lake.spark, release.deletions_path, DELETED_WORKS
    )
    merged_df = snapshot.merge_snapshot(
        lake.works.read(base_version),
        read_incremental_rows(lake.spark, release, watermark),
        snapshot.get_deletions_since(deletions_df, watermark),
        release.subfield,
        loaded_at=timestamp_literal(utc_now()),
    )
    pending_bytes = get_snapshot_size_bytes(
        lake.spark, release.works_path, watermark, release.date
    )
    max_files = lake.works.files_for(lake.works.size(base_version)[1] + pending_bytes)
    write_result = lake.works.replace(
        merged_df.coalesce(max_files), after=current_version
    )
    reclaimable = maintain(lake.works)
    lake.watermark.set(release.date)
    log.info(
        "loaded snapshot release %s: the table has %d works",
        release.date,
        write_result.row_count,
    )
    return SnapshotLoadResult(write_result.row_count, reclaimable)


def apply_deletions(lake: Lake, deletions_path: str) -> DataFrame:
    """Remove and return the works deleted since the watermark, without waiting for a release.

    The publisher regularly overwrites its deletion list, so the job lands a copy and reads that.
    Most listed works were never loaded, so the list is first filtered to ids in the table. This
    usually avoids shuffling the table, and skips the rewrite when nothing matches.
    """
    watermark = lake.watermark.get()
    lake.deletions_landing.land(
        read_validated_source(lake.spark, deletions_path, DELETED_WORKS), watermark
    )
    # CSV reads an empty id back as null.
    landed_df = lake.deletions_landing.read([watermark]).fillna("", "work_id")
    deletions_df = snapshot.get_latest_deletions(
        snapshot.get_deletions_since(landed_df, watermark)
    )

    current_version = lake.works.current()
    works_df = lake.works.read(current_version)
    removed = materialize(
        works_df.select("id", "source", "publication_year").join(deletions_df, "id")
    )
    if removed.row_count:
        lake.works.replace(
            works_df.join(removed.join_side(), "id", "left_anti"), after=current_version
        )
    log.info("removed %d deleted works", removed.row_count)
    return removed.rows

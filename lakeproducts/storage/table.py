"""A versioned Parquet table. Each overwrite writes a new folder, then commits a pointer to it."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from lakeproducts.dates import utc_now
from lakeproducts.storage.files import FreshLocation, Location
from lakeproducts.storage.formats import PARQUET, WriteResult
from lakeproducts.storage.ledger import AppendOnlyLog, ProgressMarker

RETENTION = timedelta(days=7)
TARGET_FILE_BYTES = 128 * 2**20

# Files may be smaller than the target size by up to this factor to avoid leaving cores idle.
MAX_UNDERSIZE = 8


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a committed table version. Version 0 means the table does not exist yet.

    Managed folders are stored relative to the data folder so the lake can be relocated; adopted
    (external) folders are stored as full URIs. Compaction preserves `changed_at`.
    """

    number: int = 0
    folder: str | None = None
    committed_at: str | None = None
    changed_at: str | None = None
    properties: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A table with snapshot reads: each DataFrame stays pinned to one version's Parquet folder."""

    def __init__(self, root: Location, schema: StructType):
        self.spark = root.spark
        self.root = root
        self.schema = schema
        self._data = root / "data"
        self._pointer = AppendOnlyLog(root / "versions")
        self._oldest_kept = ProgressMarker(root / "oldest_kept", initial=1)
        self._view = ProgressMarker(root / "view", initial=None)

    def current(self) -> TableVersion:
        """Return the latest committed version."""
        return self._version(self._pointer.last_number())

    def location(self, version: TableVersion) -> Location | None:
        """Return the folder containing a version's data files, if any."""
        if version.folder is None:
            return None
        is_external = ":" in version.folder
        return (
            Location(self.spark, version.folder)
            if is_external
            else self._data / version.folder
        )

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the given or current version. Return an empty DataFrame if the table is missing."""
        folder = self.location(version or self.current())
        df = PARQUET.read(self.spark, [str(folder)] if folder else [], self.schema)
        return df.selectExpr(*self.schema.names)

    @contextmanager
    def next_folder(self, after: TableVersion) -> Iterator[FreshLocation]:
        """Yield a staging folder for the version following `after`; delete it on exit if uncommitted."""
        folder = FreshLocation(self._data)
        next_number = after.number + 1
        try:
            yield folder
        finally:
            version_exists = self._pointer.file(next_number).exists()
            if not version_exists or self._version(next_number).folder != folder.name:
                folder.discard()

    def fill(
        self,
        folder: FreshLocation,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **measures: Column,
    ) -> WriteResult:
        """Write the schema and partition columns of `rows` to an uncommitted staging folder."""
        projected_df = rows.selectExpr(*self.schema.names, *partition_by)
        return PARQUET.write(projected_df, folder, partition_by, measures)

    def commit(
        self,
        after: TableVersion,
        folder: str,
        changed_at: str | None = None,
        **properties: Any,
    ) -> TableVersion:
        """Commit `folder` as the next version. Fail if `after` is no longer the current version."""
        now = utc_now().isoformat()
        inherited = after.properties
        version = TableVersion(
            after.number + 1, folder, now, changed_at or now, inherited | properties
        )
        self._pointer.write(version.number, asdict(version))
        self.refresh_view()
        return version

    def replace(
        self, rows: DataFrame, after: TableVersion | None = None, **properties: Any
    ) -> WriteResult:
        """Overwrite the entire table, creating it if it does not exist."""
        after = after or self.current()
        with self.next_folder(after) as folder:
            write_result = self.fill(folder, rows)
            self.commit(after, folder.name, **properties)
        return write_result

    def adopt(self, path: str, **properties: Any) -> TableVersion:
        """Create the table from existing Parquet files without copying or modifying them."""
        source = Location(self.spark, path)
        if not source.exists():
            raise FileNotFoundError(path)
        if self.current().number:
            raise FileExistsError(f"{self.root} is a table already")
        return self.commit(TableVersion(), source.uri(), **properties)

    def expose(self, view: str) -> None:
        """Register a view that every subsequent writer refreshes in its own session catalog."""
        self._view.set(view)
        self.refresh_view()

    def view(self) -> str | None:
        """Return the registered view name, if any."""
        return self._view.get()

    def refresh_view(self) -> None:
        """Point the registered view, if any, at the current version's folder."""
        view = self.view()
        if view and (folder := self.location(self.current())):
            columns = (
                f"CAST({col.name} AS {col.dataType.simpleString()})"
                for col in self.schema
            )
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {view.rpartition('.')[0]}")
            self.spark.sql(
                f"""
                CREATE OR REPLACE VIEW {view} ({", ".join(self.schema.names)})
                AS SELECT {", ".join(columns)} FROM parquet.`{folder.uri().replace("`", "``")}`"""
            )

    def size(self, version: TableVersion | None = None) -> tuple[int, int]:
        """Return a version's data file count and total size in bytes."""
        folder = self.location(version or self.current())
        return folder.size() if folder else (0, 0)

    def files_for(self, size_bytes: int) -> int:
        """Return the target number of output files for `size_bytes` of data."""
        cores = self.spark.sparkContext.defaultParallelism
        files_for_parallelism = min(
            cores, size_bytes * MAX_UNDERSIZE // TARGET_FILE_BYTES
        )
        return max(1, math.ceil(size_bytes / TARGET_FILE_BYTES), files_for_parallelism)

    def compact(self) -> bool:
        """Compact the table without a shuffle if it exceeds its target file count."""
        version = self.current()
        file_count, size_bytes = self.size(version)
        target_file_count = self.files_for(size_bytes)
        if file_count > target_file_count:
            compacted_df = self.read(version).coalesce(target_file_count)
            self.replace(compacted_df, version, changed_at=version.changed_at)
        return file_count > target_file_count

    def expire(
        self, retention: timedelta = RETENTION, now: datetime | None = None
    ) -> list[str]:
        """Mark versions older than `retention` as expired, always retaining the current version.

        Return the managed folders of all expired versions. They were written by earlier runs,
        so deleting them is left to the storage owner.
        """
        cutoff = (now or utc_now()) - retention
        previous_oldest = oldest_retained = self._oldest_kept.get()
        for version in map(
            self._version, range(previous_oldest, self.current().number)
        ):
            if datetime.fromisoformat(version.committed_at) < cutoff:
                oldest_retained = version.number + 1
        if oldest_retained > previous_oldest:
            self._oldest_kept.set(oldest_retained)
        expired_folders = {
            self._version(number).folder for number in range(1, oldest_retained)
        }
        return [
            str(folder)
            for folder in self._data.folders()
            if folder.name in expired_folders
        ]

    def _version(self, number: int) -> TableVersion:
        return TableVersion(**self._pointer.read(number)) if number else TableVersion()

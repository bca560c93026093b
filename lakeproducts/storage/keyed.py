"""A table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, isnull
from pyspark.sql.types import StructType

from lakeproducts.errors import BadKeyError
from lakeproducts.functions.flags import any_of
from lakeproducts.storage.files import FreshLocation, Location
from lakeproducts.storage.formats import WriteResult
from lakeproducts.storage.scratch import MaterializedResult
from lakeproducts.storage.table import TableVersion, VersionedTable


class KeyedTable(VersionedTable):
    """A table that rejects null keys and supports upserts."""

    def __init__(self, root: Location, schema: StructType, key: Sequence[str]):
        super().__init__(root, schema)
        self.key = list(key)

    def fill(
        self,
        folder: FreshLocation,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **measures: Column,
    ) -> WriteResult:
        """Write `rows` and raise if a key column is null, as no upsert could replace that row."""
        null_key_count = count_if(any_of(map(isnull, self.key)))
        result = super().fill(
            folder, rows, partition_by, keyless=null_key_count, **measures
        )
        if result.measures["keyless"]:
            raise BadKeyError(
                f"{result.measures['keyless']} rows for {self.root} have no key"
            )
        return result

    def upsert(
        self, changes: MaterializedResult, base_version: TableVersion | None = None
    ) -> None:
        """Upsert `changes`, which must have unique keys. Empty changes create no new version.

        This rewrites the table. Keys of small change sets are broadcast to avoid a shuffle.
        """
        base_version = base_version or self.current()
        if not changes.row_count:
            self.refresh_view()
            return
        unchanged_df = self.read(base_version).join(
            changes.join_side(), self.key, "left_anti"
        )
        num_files = self.files_for(
            self.size(base_version)[1] + changes.folder.size()[1]
        )
        self.replace(
            unchanged_df.unionByName(changes.rows).coalesce(num_files), base_version
        )

"""An SCD Type 2 history table, where each row is valid for a range of release versions."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from lakeproducts.operators import history
from lakeproducts.operators.history import CLOSED, OPENED, PLACEHOLDER
from lakeproducts.operators.skew import HOT_KEY_ROW_THRESHOLD, hot_keys
from lakeproducts.storage.files import FreshLocation, Location
from lakeproducts.storage.formats import PARQUET, WriteResult
from lakeproducts.storage.scratch import join_side
from lakeproducts.storage.table import TableVersion, VersionedTable

# Table version properties: the last release that changed the table, and its row counts by status.
APPLIED_RELEASE_KEY = "release"
_CHANGE_COUNTS_KEY = "fates"

_PREVIOUSLY_CLOSED = "closed_earlier"


class HistoryTable(VersionedTable):
    """A history table whose merges shuffle only current rows. Closed rows are copied as is."""

    def __init__(self, root: Location, schema: StructType, key: Sequence[str]):
        super().__init__(root, schema)
        self.key = list(key)

    def read_current(self, version: TableVersion | None = None) -> DataFrame:
        """Read the rows that are still valid."""
        return history.current_rows(self.read(version))

    def held_release(self) -> int:
        """Return the last release that changed the table, or 0 if there is none."""
        return self.current().properties.get(APPLIED_RELEASE_KEY, 0)

    def fates_of(self, release_number: int) -> Counter[str]:
        """Return a release's row counts by status; empty unless it was the last one committed."""
        properties = self.current().properties
        return Counter(
            properties.get(_CHANGE_COUNTS_KEY)
            if properties.get(APPLIED_RELEASE_KEY) == release_number
            else None
        )

    def apply(
        self, release: DataFrame, release_number: int, **audit_cols: Column
    ) -> Counter[str]:
        """Merge a release in one commit (none if nothing changed); return row counts by status."""
        base_version = self.current()
        stored_df = self.read(base_version)
        current_df = history.current_rows(stored_df)
        closed_df = history.get_closed_rows(stored_df)
        merged_df = history.merge_current_rows(
            current_df, release, self.key, release_number, **audit_cols
        )
        copied_df = closed_df.select("*", lit(_PREVIOUSLY_CLOSED), lit(0))
        hot_row_count = count_if(col("held_rows") > HOT_KEY_ROW_THRESHOLD)
        with self.next_folder(base_version) as folder:
            first_write = self._by_fate(
                folder, merged_df.union(copied_df), crowded=hot_row_count
            )
            counts = Counter(first_write.measures)
            skewed_keys = (
                hot_keys(current_df, self.key) if counts.pop("crowded") else {}
            )
            if counts[PLACEHOLDER]:
                partition = f"fate={PLACEHOLDER}"
                written_df = PARQUET.read(
                    self.spark, [str(first_write.folder / partition)], self.schema
                )
                placeholders_df = join_side(written_df, counts[PLACEHOLDER])
                expanded_df = history.expand_placeholder_rows(
                    current_df, placeholders_df, self.key, skewed_keys
                )
                counts.update(self._by_fate(folder, expanded_df).measures)
                first_write.folder.discard(partition)
            if counts[CLOSED] or counts[OPENED]:
                self.commit(
                    base_version,
                    folder.name,
                    **{
                        APPLIED_RELEASE_KEY: release_number,
                        _CHANGE_COUNTS_KEY: dict(counts),
                    },
                )
            else:
                self.refresh_view()
        return counts

    def _by_fate(
        self, folder: FreshLocation, df: DataFrame, **measures: Column
    ) -> WriteResult:
        counts = {
            status: count_if(col("fate") == status) for status in history.ROW_STATUSES
        }
        return PARQUET.write(
            df, folder.new_part(), ["fate"], counts | measures, ["held_rows"]
        )

"""Landing zones: cleaned source files, partitioned by fetch date or release version."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import StructType

from lakeproducts.schemas import INT, struct
from lakeproducts.storage.files import FreshLocation, Location
from lakeproducts.storage.formats import FileFormat, WriteResult

# Spark's readers skip names that start with an underscore.
_STAGING_PREFIX = "_staged-"


class LandingZone:
    """Files laid out as `<column>=<value>/delivery=<n>/`; a partition's latest delivery is current.

    Files are written to a hidden staging folder and then renamed into place, so each delivery
    is atomic and reloading one partition does not affect the others.
    """

    def __init__(
        self, root: Location, file_format: FileFormat, schema: StructType, column: str
    ):
        self.spark = root.spark
        self.root = root
        self.column = column
        self._format = file_format
        self._schema = struct(schema, delivery=INT)

    def values(self) -> list[str]:
        """Return the landed partition values in lexicographic order."""
        return [
            folder.partition_value for folder in self.root.folders() if folder.folders()
        ]

    def superseded(self) -> list[str]:
        """Return the paths of deliveries that a later delivery has superseded."""
        folders = (self._delivery(*delivery) for delivery in self._superseded())
        return [str(folder) for folder in folders if folder.exists()]

    def read(self, values: Iterable[str | int] | None = None) -> DataFrame:
        """Read the latest delivery of each of `values` (default: all) with the declared schema."""
        values = self.values() if values is None else values
        paths = [
            str(self._delivery(value, self._deliveries(value))) for value in values
        ]
        df = self._format.read(self.spark, paths, self._schema, basePath=str(self.root))
        return df.drop("delivery")

    def read_stream(self) -> DataFrame:
        """Stream every complete `delivery`. Filter each micro-batch with `without_superseded`."""
        self.root.make_folder()
        return self._format.read_stream(self.spark, str(self.root), self._schema)

    def without_superseded(self, batch_df: DataFrame) -> DataFrame:
        """Filter superseded deliveries out of a micro-batch without reading their files."""
        superseded_ids = [f"{value}/{number}" for value, number in self._superseded()]
        delivery_id = concat_ws("/", self.column, "delivery")
        return batch_df.filter(~delivery_id.isin(superseded_ids)).drop("delivery")

    def land(self, rows: DataFrame, value: str | int) -> int:
        """Write `rows`, even if empty, as a new delivery of `value` and return the row count."""
        with FreshLocation(self.root, prefix=_STAGING_PREFIX) as folder:
            result = self._format.write(rows.drop(self.column), folder)
            self._deliver(folder, value)
        return result.row_count

    def land_each(self, rows: DataFrame) -> list[str]:
        """Land every partition in `rows` in one pass and return the sorted partition values."""
        with self.staged(rows) as result:
            values = [folder.partition_value for folder in result.folder.folders()]
            for value in values:
                self.accept(result, value)
            return values

    @contextmanager
    def staged(
        self, rows: DataFrame, metric_only_cols: Sequence[str] = (), **measures: Column
    ) -> Iterator[WriteResult]:
        """Write `rows` to a hidden staging folder. Partitions not accepted are deleted on exit."""
        with FreshLocation(self.root, prefix=_STAGING_PREFIX) as folder:
            yield self._format.write(
                rows, folder, [self.column], measures, metric_only_cols
            )

    def accept(self, staged: WriteResult, value: str | int) -> None:
        """Commit the staged partition for `value`, even if empty, as its new delivery."""
        folder = staged.folder / f"{self.column}={value}"
        folder.make_folder()
        self._deliver(folder, value)

    def _superseded(self) -> list[tuple[str, int]]:
        return [
            (value, n)
            for value in self.values()
            for n in range(1, self._deliveries(value))
        ]

    def _deliver(self, folder: Location, value: str | int) -> None:
        folder.move_to(self._delivery(value, self._deliveries(value) + 1))

    def _deliveries(self, value: str | int) -> int:
        folders = (self.root / f"{self.column}={value}").folders()
        return max((int(folder.partition_value) for folder in folders), default=0)

    def _delivery(self, value: str | int, number: int) -> Location:
        return self.root / f"{self.column}={value}/delivery={number}"
